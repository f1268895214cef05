"""The flight-delay classifier and the price-band classifier.

Both are MLlib pipelines of the same shape: frequency-index the codes
(keeping a slot k for NULL or unseen codes), one-hot encode each index to a
vector of width k + 1, assemble the numbers then the vectors, divide by the
sample standard deviation without centring, and fit an L2-regularised
logistic regression (strength 0.1, 10 iterations, threshold 0.5).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propertylake.models.storage import load_pipeline
from propertylake.schema import FLIGHT_CATEGORICAL_FEATURES, FLIGHT_NUMERIC_FEATURES


def classification_pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    """Index, one-hot, assemble, scale and fit, as one pipeline."""
    indexed = [f"{c}_index" for c in categorical]
    encoded = [f"{c}_vector" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, stringOrderType="frequencyDesc", handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True),
            VectorAssembler(inputCols=numeric + encoded, outputCol="features", handleInvalid="keep"),
            StandardScaler(inputCol="features", outputCol="scaled_features", withStd=True, withMean=False),
            LogisticRegression(
                featuresCol="scaled_features", labelCol=label, regParam=0.1, elasticNetParam=0.0,
                maxIter=10, fitIntercept=True, threshold=0.5,
            ),
        ]
    )


def flight_training_rows(flights: DataFrame) -> DataFrame:
    """Flights with all nine numeric features and the label present; codes may be NULL."""
    required = FLIGHT_NUMERIC_FEATURES + ["Label"]
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return flights.where(cond).select(*FLIGHT_NUMERIC_FEATURES, *FLIGHT_CATEGORICAL_FEATURES, "Label")


def scorable_flights(flights: DataFrame) -> DataFrame:
    """Flights whose nine numeric features are present (the label is not needed)."""
    cond = None
    for c in FLIGHT_NUMERIC_FEATURES:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return flights.where(cond).select(*FLIGHT_NUMERIC_FEATURES, *FLIGHT_CATEGORICAL_FEATURES)


def flight_pipeline() -> Pipeline:
    return classification_pipeline(FLIGHT_CATEGORICAL_FEATURES, FLIGHT_NUMERIC_FEATURES, "Label")


def fit_flight_classifier(training_rows: DataFrame) -> PipelineModel:
    return flight_pipeline().fit(training_rows)


def load_classifier(path: str) -> PipelineModel:
    return load_pipeline(path)


def feature_width(model: PipelineModel) -> int:
    """Width of the assembled feature vector: the numbers plus each one-hot width."""
    return int(model.stages[-1].numFeatures)


def probabilities(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus probability of class 1 and prediction (1.0 when it exceeds 0.5)."""
    scored = model.transform(rows)
    probability = vector_to_array("probability")[1]
    return scored.select(*keep, probability.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    )


# Price band classifier inputs.
BAND_CATEGORICAL = ["property_type", "tenure", "county"]
BAND_NUMERIC = ["new_build", "transfer_month"]
BAND_THRESHOLD = 330000


def price_band_rows(clean_with_id: DataFrame) -> DataFrame:
    """Priced, dated clean rows with ``band`` 1.0 at or above the threshold and the month."""
    return (
        clean_with_id.where(F.col("price").isNotNull() & F.col("transfer_date").isNotNull())
        .withColumn("band", (F.col("price") >= F.lit(BAND_THRESHOLD)).cast("double"))
        .withColumn("transfer_month", F.month("transfer_date"))
    )


def price_band_pipeline() -> Pipeline:
    return classification_pipeline(BAND_CATEGORICAL, BAND_NUMERIC, "band")
