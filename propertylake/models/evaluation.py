"""Model metrics computed as distributed aggregations."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: r2 = 1 - SSE/SST, rmse = sqrt(SSE/n) and rows = n, in one pass.

    SST comes from the population variance of the label times n, which Spark
    accumulates with a numerically stable merge of partial moments.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    totals = scored.agg(
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        F.count(y).alias("rows"),
    )
    return totals.select(
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("rows").cast("double"))).alias("rmse"),
        F.col("rows").cast("long").alias("rows"),
    )


def label_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """(positives, negatives): rows with label 1 and with label 0."""
    row = df.agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col(label) == 0, F.lit(1))).alias("neg"),
    ).first()
    return int(row["pos"]), int(row["neg"])


def exact_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Area under the ROC curve over every distinct score, tied scores counting half.

    Equals the Mann-Whitney statistic over positives x negatives. MLlib sorts
    the distinct scores across the cluster with no binning (``numBins=0``);
    only one running total per partition reaches the driver. ``score`` may be
    a number or a probability vector (its second element is used). NULL when
    either class is empty.
    """
    positives, negatives = label_counts(df, label)
    if positives == 0 or negatives == 0:
        return None
    data = df.select(F.col(score).alias("score"), F.col(label).cast("double").alias("label"))
    if dict(data.dtypes)["score"] not in ("vector",):
        data = data.withColumn("score", F.col("score").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))
