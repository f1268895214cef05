"""From raw documents to training shards: filter by quality, drop near duplicates and benchmark passages, mix, shuffle.

Each stage takes the session, the documents its predecessor kept and the
folder of the input tables. Null texts count as empty ones, repeated rows are
documents of their own until near duplicates go, and an empty table stays empty. :func:`run` writes every stage's result to the
shared folder before the next one reads it, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propertylake.llm import decontamination, mixing, queries, quality_classifier, sharding, simhash
from propertylake.session import run_dir
from propertylake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_classifier.quality_score(F.col("text"), queries.fitted_quality(spark, docs, folder))
    return docs.where(score >= queries.GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources: a document stands once for each copy taken, or not at all."""
    rows = docs.select(F.struct("*").alias("row"), "source", queries.count_words("text").alias("words"))
    return mixing.take_copies(mixing.mix(rows, F.col("words"), queries.MIX_WEIGHTS, queries.MIX_SHARE), "row")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training order: every document's shard and its slot there."""
    return sharding.shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("shuffle_into_shards", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; returns the last stage's table."""
    docs, base = read_table(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
