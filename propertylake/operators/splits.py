"""Train/test splits: reproducible by key hash, or seeded random as MLlib draws it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of MD5('seed:' + key), as an unsigned number, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def keyed_split(df: DataFrame, key: str = "transaction_id", seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Adds ``bucket`` and ``split``: train when the key's bucket is below ``train_percent``.

    Rows with the same key land on the same side whatever the partitioning,
    and no shuffle is needed.
    """
    bucket = hash_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))
    )


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded random split drawn row by row; which rows go where depends on partitioning.

    The input is checkpointed to the shared checkpoint folder first, so both
    sides are cut from the same materialised rows even if executors are lost
    and parts are recomputed.
    """
    stable = df.checkpoint(eager=True)
    train, test = stable.randomSplit(list(weights), seed)
    return train, test


def labelled_random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Every row once, with ``split`` train or test from :func:`random_split`."""
    train, test = random_split(df, weights, seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
