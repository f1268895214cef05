"""Model jobs: category indices, splits, the price regression and the classifiers.

Training jobs store the whole fitted pipeline under the session's shared
folder. Evaluation and scoring jobs use the model stored at ``model_path``;
without one they train and store a model first, then load it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propertylake.models import flights as flight_models
from propertylake.models import price as price_models
from propertylake.models.evaluation import exact_auc, label_counts, regression_metrics
from propertylake.models.means import PriceMeansModel, fit_means_model
from propertylake.models.storage import save_model
from propertylake.operators.indexing import frequency_index, with_width
from propertylake.operators.splits import keyed_split, labelled_random_split, random_split
from propertylake.plans.batch import clean_sales
from propertylake.schema import FLIGHT_CATEGORICAL_FEATURES, FLIGHT_NUMERIC_FEATURES, PRICE_MODEL_CATEGORIES
from propertylake.session import run_dir
from propertylake.sources.tables import read_table


def priced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with their id and a price, with price as the label."""
    return price_models.priced(clean_sales(spark, folder, keep_id=True))


def run_category_frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency rank of each price-model category value over the priced sales."""
    return frequency_index(priced_sales(spark, folder), PRICE_MODEL_CATEGORIES)


def run_price_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five category indices (fitted on all priced sales) as features, price as label."""
    rows = priced_sales(spark, folder)
    indexer = price_models.category_indexer().fit(rows)
    return price_models.feature_vectors(indexer, rows)


def run_keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hash bucket and side of every priced sale."""
    return keyed_split(priced_sales(spark, folder)).select("transaction_id", "bucket", "split")


def run_random_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded random side of every priced sale."""
    return labelled_random_split(priced_sales(spark, folder).select("transaction_id")).select("transaction_id", "split")


def keyed_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The train and test sides of the keyed split of the priced sales."""
    split = keyed_split(priced_sales(spark, folder))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def train_and_store_price_model(spark: SparkSession, folder: str):
    """Fit the price pipeline on the keyed train side and store it; returns (path, model, train rows).

    Only the five categories and the label are cached for the fit.
    """
    train, _ = keyed_sides(spark, folder)
    train = train.select(*PRICE_MODEL_CATEGORIES, "label").persist()
    rows = train.count()
    model = price_models.fit_price_model(train)
    path = f"{run_dir(spark, 'price_model')}/model"
    save_model(model, path)
    train.unpersist()
    return path, model, rows


def run_train_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the price model; one row per term with its coefficient."""
    _, model, rows = train_and_store_price_model(spark, folder)
    return price_models.coefficients(spark, model, rows)


def stored_price_model(spark: SparkSession, folder: str, model_path: str | None = None):
    """The price model at ``model_path``, or one trained and stored now."""
    return price_models.load_price_model(model_path or train_and_store_price_model(spark, folder)[0])


def run_evaluate_price_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """R squared and RMSE of the stored model, loaded from disk, on the keyed test side."""
    model = stored_price_model(spark, folder, model_path)
    _, test = keyed_sides(spark, folder)
    return regression_metrics(model.transform(test))


def run_score_transactions(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every clean row with its id scored by the stored price model, priced or not."""
    model = stored_price_model(spark, folder, model_path)
    return price_models.score(model, clean_sales(spark, folder, keep_id=True))


def run_price_model_on_means(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Price and prediction of the keyed test side by the model on category means, stored at ``model_path`` or trained now."""
    train, test = keyed_sides(spark, folder)
    if not model_path:
        model_path = f"{run_dir(spark, 'price_means_model')}/model"
        fit_means_model(train).save(model_path)
    model = PriceMeansModel.load(spark, model_path)
    return model.predict(test).select("transaction_id", "price", "prediction")


def run_price_model_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """The project's own run: index all priced rows, split randomly, fit, store the regressor, measure."""
    rows = priced_sales(spark, folder)
    indexer = price_models.category_indexer().fit(rows)
    assembled = price_models.assembler().transform(indexer.transform(rows)).select("features", "label")
    train, test = random_split(assembled, (0.8, 0.2), 42)
    regression = price_models.regressor().fit(train)
    save_model(regression, f"{run_dir(spark, 'price_regressor')}/model")
    return regression_metrics(regression.transform(test))


def run_price_band_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Classify sales at or above 330,000; store the whole model, measure AUC on the test side."""
    columns = flight_models.BAND_CATEGORICAL + flight_models.BAND_NUMERIC + ["band", "split"]
    rows = keyed_split(flight_models.price_band_rows(clean_sales(spark, folder, keep_id=True))).select(*columns)
    rows = rows.persist()
    train = rows.where(F.col("split") == "train")
    model = flight_models.price_band_pipeline().fit(train)
    path = f"{run_dir(spark, 'price_band_classifier')}/model"
    save_model(model, path)
    test = rows.where(F.col("split") == "test")
    scored = flight_models.probabilities(flight_models.load_classifier(path), test, ["band"]).persist()
    auc = exact_auc(scored, "probability", "band")
    n = scored.count()
    scored.unpersist()
    rows.unpersist()
    return spark.createDataFrame([(n, auc)], "rows bigint, auc double")


def training_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights usable for training the delay classifier."""
    return flight_models.flight_training_rows(read_table(spark, folder, "flights"))


def run_flight_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with every numeric feature and the label present."""
    return training_flights(spark, folder)


def flight_code_index(rows: DataFrame) -> DataFrame:
    """Frequency index of the flight codes with one-hot widths."""
    return with_width(frequency_index(rows, FLIGHT_CATEGORICAL_FEATURES))


def run_flight_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of carrier, origin and destination codes, with one-hot widths."""
    return flight_code_index(training_flights(spark, folder))


def run_flight_feature_scales(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of each classifier feature, numbers then one-hot slots.

    A one-hot slot holding c of n rows has sample variance c(n - c) / (n(n - 1)),
    so slot scales follow from the code counts without building the vectors.
    One aggregate row (n, the numeric deviations, missing-code counts) and one
    count of codes per column reach the driver; the per-code rows stay a
    distributed table.
    """
    rows = training_flights(spark, folder)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in FLIGHT_NUMERIC_FEATURES],
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}_missing") for c in FLIGHT_CATEGORICAL_FEATURES],
    ).first()
    n = float(stats["n"])
    codes = flight_code_index(rows)
    k = {r["column"]: r["k"] for r in codes.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    offsets, position = {}, len(FLIGHT_NUMERIC_FEATURES)
    for column in FLIGHT_CATEGORICAL_FEATURES:
        offsets[column] = position
        position += k.get(column, 0) + 1

    def slot_std(count):
        return F.sqrt(F.try_divide(count * (F.lit(n) - count), F.lit(n * (n - 1.0))))

    numeric = [(i, c, stats[c]) for i, c in enumerate(FLIGHT_NUMERIC_FEATURES)]
    missing_slots = [
        (offsets[c] + k.get(c, 0), f"{c}=?", float(stats[f"{c}_missing"])) for c in FLIGHT_CATEGORICAL_FEATURES
    ]
    numeric_std = spark.createDataFrame(numeric, "position int, feature string, std double")
    missing_std = spark.createDataFrame(missing_slots, "position int, feature string, rows double").select(
        "position", "feature", slot_std(F.col("rows")).alias("std")
    )
    offset_of = F.create_map(*[x for c in FLIGHT_CATEGORICAL_FEATURES for x in (F.lit(c), F.lit(offsets[c]))])
    one_hot = codes.select(
        (offset_of[F.col("column")] + F.col("index")).cast("int").alias("position"),
        F.concat(F.col("column"), F.lit("="), F.col("value")).alias("feature"),
        slot_std(F.col("rows").cast("double")).alias("std"),
    )
    return numeric_std.unionByName(missing_std).unionByName(one_hot)


def train_and_store_flight_classifier(spark: SparkSession, folder: str):
    """Fit the flight classifier on the usable rows and store it; returns (path, model, cached rows).

    The caller unpersists the rows when done with them.
    """
    rows = training_flights(spark, folder).persist()
    model = flight_models.fit_flight_classifier(rows)
    path = f"{run_dir(spark, 'flight_classifier')}/model"
    save_model(model, path)
    return path, model, rows


def run_train_flight_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the flight classifier on all usable rows; training AUC and widths."""
    path, model, rows = train_and_store_flight_classifier(spark, folder)
    scored = flight_models.probabilities(model, rows, ["Label"])
    auc = exact_auc(scored, "probability", "Label")
    n = rows.count()
    rows.unpersist()
    return spark.createDataFrame([(n, flight_models.feature_width(model), auc)], "rows bigint, features int, auc double")


def stored_flight_classifier(spark: SparkSession, folder: str, model_path: str | None = None):
    """The flight classifier at ``model_path``, or one trained and stored now."""
    if not model_path:
        model_path, _, rows = train_and_store_flight_classifier(spark, folder)
        rows.unpersist()
    return flight_models.load_classifier(model_path)


def run_evaluate_flight_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """AUC of the stored classifier, loaded from disk, over the usable flight rows."""
    model = stored_flight_classifier(spark, folder, model_path)
    rows = training_flights(spark, folder).persist()
    scored = flight_models.probabilities(model, rows, ["Label"])
    auc = exact_auc(scored, "probability", "Label")
    positives, negatives = label_counts(rows, "Label")
    rows.unpersist()
    return spark.createDataFrame([(auc, positives, negatives)], "auc double, positives bigint, negatives bigint")


def run_score_flights(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every flight with its nine numbers present, unseen codes included."""
    model = stored_flight_classifier(spark, folder, model_path)
    scorable = flight_models.scorable_flights(read_table(spark, folder, "flights"))
    return flight_models.probabilities(model, scorable, FLIGHT_NUMERIC_FEATURES + FLIGHT_CATEGORICAL_FEATURES)


def run_flight_delay_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of departure delay alone as a score for the label."""
    rows = read_table(spark, folder, "flights").where(F.col("DepDelay").isNotNull() & F.col("Label").isNotNull())
    rows = rows.select("DepDelay", "Label").persist()
    auc = exact_auc(rows, "DepDelay", "Label")
    positives, negatives = label_counts(rows, "Label")
    rows.unpersist()
    return spark.createDataFrame([(auc, positives, negatives)], "auc double, positives bigint, negatives bigint")
