"""The price model on category means: what homes of the same postcode, type, age, tenure and category sold for.

Each category value is described by the mean price of its sales, drawn towards
the overall mean where sales are few, and prices are fitted on the five means, all
in logarithms. A sale must not see its own price in its features, nor that of
another row under its id. So ids are dealt into folds, and the features of a
training row come from the other folds only. Later sales use all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propertylake.models.storage import save_model
from propertylake.operators.splits import hash_bucket
from propertylake.schema import PRICE_MODEL_CATEGORIES
from propertylake.session import run_dir

FOLDS = 10
# How many sales at the overall mean each value starts with.
PRIOR_SALES = 10
FEATURES = [f"{name}_mean" for name in PRICE_MODEL_CATEGORIES]
# The categories that are free text; the others are codes.
TEXTS = {"postcode"}


def _values() -> Column:
    """A sale's category values, one row each; a missing value is a value of its own."""
    return F.inline(F.array(*(F.struct(F.lit(name).alias("category"), F.col(name).cast("string").alias("value")) for name in PRICE_MODEL_CATEGORIES)))


def _mean(n: Column, total: Column, overall: Column) -> Column:
    return (total.cast("double") + PRIOR_SALES * overall) / (n + PRIOR_SALES)


def _with_means(rows: DataFrame, means: DataFrame, also: str | None = None) -> DataFrame:
    """``rows`` with the mean of each of their category values, NULL where it is unknown; column ``also`` must agree too."""
    for name, feature in zip(PRICE_MODEL_CATEGORIES, FEATURES, strict=True):
        own = means.where(F.col("category") == name).select(F.struct("value", *([also] if also else [])).alias("_key"), F.col("mean").alias(feature))
        # Codes have a handful of values, so that every task can hold their means and no row has to move to them.
        own = own if name in TEXTS else F.broadcast(own)
        key = F.struct(F.col(name).cast("string").alias("value"), *([also] if also else []))
        rows = rows.join(own, key == F.col("_key"), "left").drop("_key")
    return rows


def _vectors(rows: DataFrame) -> DataFrame:
    logs = rows.withColumns({name: F.log1p(F.greatest(F.col(name), F.lit(0.0))) for name in FEATURES})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(logs)


def _with_fold(train: DataFrame) -> DataFrame:
    return train.withColumn("fold", hash_bucket(F.col("transaction_id"), seed=7, buckets=FOLDS))


def value_sums(train: DataFrame) -> DataFrame:
    """Sales and their total price per category value and fold, stored: all means come from these, and ``train`` is read once for them."""
    sums = [F.count("*").alias("n"), F.sum(F.col("price").cast("decimal(20,0)")).alias("total")]
    path = run_dir(train.sparkSession, "price_sums")
    _with_fold(train).select("fold", "price", _values()).groupBy("category", "value", "fold").agg(*sums).write.parquet(path)
    return train.sparkSession.read.parquet(path)


def training_features(train: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """``train`` (transaction_id, price and the categories) with a mean per category from other folds than the row's own.

    ``counts`` are its :func:`value_sums`, if at hand.
    """
    counts = counts or value_sums(train)
    whole = counts.groupBy(F.struct("category", "value").alias("all")).agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    # Every sale has one value of each category, so any category gives the sums of a fold.
    folds = counts.where(F.col("category") == PRICE_MODEL_CATEGORIES[0]).groupBy("fold").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    every = Window.partitionBy()
    overall = F.try_divide((F.sum("total").over(every) - F.col("total")).cast("double"), F.sum("n").over(every) - F.col("n"))
    others = folds.select("fold", F.coalesce(overall, F.lit(0.0)).alias("overall"))
    known = counts.join(whole, F.struct("category", "value") == F.col("all"))
    mean = _mean(F.col("all_n") - F.col("n"), F.col("all_total") - F.col("total"), F.col("overall"))
    return _with_means(_with_fold(train), known.join(F.broadcast(others), "fold").withColumn("mean", mean), "fold")


@dataclass
class PriceMeansModel:
    """Means per category value (the overall one without a category) and the regression on them."""

    means: DataFrame
    regression: LinearRegressionModel

    def save(self, path: str) -> None:
        """Store both under ``path``, which must not exist."""
        self.means.write.parquet(f"{path}/means")
        save_model(self.regression, f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceMeansModel:
        return cls(spark.read.parquet(f"{path}/means"), LinearRegressionModel.load(f"{path}/regression"))

    def predict(self, clean: DataFrame) -> DataFrame:
        """``clean`` with ``prediction``; unknown values count as the overall mean."""
        overall = self.means.where("category is null").first()["mean"]
        rows = _with_means(clean, self.means).na.fill(overall, FEATURES)
        found = self.regression.setPredictionCol("_log").transform(_vectors(rows))
        return found.withColumn("prediction", F.expm1("_log")).drop("_log", "features", *FEATURES)


def fit_means_model(train: DataFrame) -> PriceMeansModel:
    """Fit on priced clean sales with their id."""
    train = train.select("transaction_id", "price", *PRICE_MODEL_CATEGORIES)
    counts = value_sums(train)
    rows = _vectors(training_features(train, counts)).withColumn("label", F.log1p(F.greatest(F.col("price"), F.lit(0)).cast("double")))
    regression = LinearRegression(featuresCol="features", labelCol="label").fit(rows.select("features", "label"))
    n, total = F.sum("n"), F.sum("total")
    overall = F.lit(counts.where(F.col("category") == PRICE_MODEL_CATEGORIES[0]).agg((total.cast("double") / n).alias("mean")).first()["mean"])
    means = counts.groupBy("category", "value").agg(_mean(n, total, overall).alias("mean"))
    every = train.sparkSession.range(1).select(F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("value"), overall.alias("mean"))
    return PriceMeansModel(means.unionByName(every), regression)
