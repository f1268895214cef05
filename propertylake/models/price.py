"""The price model: least squares of price on five category frequency indices.

postcode, property type, new-build flag, tenure and sale category are each
replaced by their frequency rank (MLlib ``StringIndexer``, most common value
0, ties by text), assembled in that order into a vector and regressed on
price with an intercept and no regularisation. With five features MLlib
solves the normal equations exactly: executors aggregate the Gram matrix,
the driver solves a 6 x 6 system.

The indexer keeps one slot for NULL and unseen values (index k), so the
stored pipeline scores any clean row. Its labels are held by the model; a
column whose distinct values could outgrow driver memory should be indexed
with :func:`propertylake.operators.indexing.frequency_index` and joined
with :func:`propertylake.operators.indexing.apply_index` instead. Postcodes are five-digit codes, so at most 100,000 labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propertylake.models.storage import load_pipeline
from propertylake.schema import PRICE_MODEL_CATEGORIES

INDEX_COLUMNS = [f"{c}_index" for c in PRICE_MODEL_CATEGORIES]


def priced(clean_with_id: DataFrame) -> DataFrame:
    """Clean rows with a price, and ``label`` = price as a double."""
    return clean_with_id.where(F.col("price").isNotNull()).withColumn("label", F.col("price").cast("double"))


def category_indexer(columns: list[str] = PRICE_MODEL_CATEGORIES) -> StringIndexer:
    return StringIndexer(
        inputCols=columns,
        outputCols=[f"{c}_index" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=INDEX_COLUMNS, outputCol="features")


def regressor() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0, fitIntercept=True)


def price_pipeline() -> Pipeline:
    """Indexer, assembler and regressor as one pipeline, stored and reloaded as a unit."""
    return Pipeline(stages=[category_indexer(), assembler(), regressor()])


def fit_price_model(train: DataFrame) -> PipelineModel:
    """Fit the whole pipeline on ``train`` (priced rows); indices learn from train only."""
    return price_pipeline().fit(train)


def load_price_model(path: str) -> PipelineModel:
    return load_pipeline(path)


def coefficients(spark: SparkSession, model: PipelineModel, rows: int) -> DataFrame:
    """One row per term (intercept and the five columns) with its coefficient and train rows."""
    regression = model.stages[-1]
    terms = [("intercept", float(regression.intercept), rows)] + [
        (name, float(value), rows) for name, value in zip(PRICE_MODEL_CATEGORIES, regression.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, coefficient double, rows bigint")


def score(model: PipelineModel, clean_with_id: DataFrame) -> DataFrame:
    """transaction_id and prediction for every row, priced or not."""
    return model.transform(clean_with_id).select("transaction_id", F.col("prediction").cast("double"))


def feature_vectors(model_or_indexer, rows: DataFrame) -> DataFrame:
    """transaction_id, the five indices as an array of doubles, and label."""
    assembled = assembler().transform(model_or_indexer.transform(rows))
    return assembled.select("transaction_id", vector_to_array("features").alias("features"), "label")
