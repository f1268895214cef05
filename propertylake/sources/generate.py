"""Seeded synthetic raw sale tables for load tests.

Every value is drawn from an MD5 of (seed, row id, column), so a table is the
same under any partitioning and can be generated at any size in parallel
from ``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propertylake.schema import RAW_COLUMNS

# Values the generator draws from, as the feed spells them.
PROPERTY_TYPES = ["Detached", "Semi-Detached", "Terraced", "Flat/Maisonette", "Other"]
TENURES = ["Freehold", "Leasehold"]
NEW_BUILD = ["Y", "N"]
SALE_CATEGORIES = ["A", "B"]
RECORD_STATUSES = ["A", "C"]
PRICE_RANGE = (50_000, 2_000_000)


def _draw(seed: int, name: str) -> Column:
    """A uniform number in [0, 1) from the row id and column name."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(name)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0**32)


def _pick(seed: int, name: str, values: list[str]) -> Column:
    index = (F.floor(_draw(seed, name) * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def _uuid(seed: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit("uuid")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def generate_transactions(spark: SparkSession, n: int, seed: int = 42, as_of: dt.date | None = None, partitions: int | None = None) -> DataFrame:
    """An ``n``-row raw sale table: uniform prices and categories, dates in the ten years to ``as_of``.

    ``saon`` is set for about 30% of rows. Addresses are numbered placeholders.
    """
    as_of = as_of or dt.date.today()
    low, high = PRICE_RANGE
    days = 3652
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    values = {
        "transaction_id": _uuid(seed),
        "price": (F.floor(_draw(seed, "price") * (high - low + 1)) + low).cast("bigint").cast("string"),
        "transfer_date": F.date_sub(F.lit(as_of), F.floor(_draw(seed, "date") * days).cast("int")).cast("string"),
        "postcode": F.lpad(F.floor(_draw(seed, "postcode") * 100000).cast("int").cast("string"), 5, "0"),
        "property_type": _pick(seed, "property_type", PROPERTY_TYPES),
        "new_build": _pick(seed, "new_build", NEW_BUILD),
        "tenure": _pick(seed, "tenure", TENURES),
        "paon": (F.floor(_draw(seed, "paon") * 300) + 1).cast("int").cast("string"),
        "saon": F.when(_draw(seed, "saon_set") < 0.3, F.concat(F.lit("Unit "), (F.floor(_draw(seed, "saon") * 100) + 1).cast("int").cast("string"))),
        "street": F.concat(F.lit("Street "), (F.floor(_draw(seed, "street") * 5000)).cast("int").cast("string")),
        "locality": F.concat(F.lit("Locality "), (F.floor(_draw(seed, "locality") * 500)).cast("int").cast("string")),
        "town": F.concat(F.lit("Town "), (F.floor(_draw(seed, "town") * 200)).cast("int").cast("string")),
        "district": F.concat(F.lit("District "), (F.floor(_draw(seed, "district") * 100)).cast("int").cast("string")),
        "county": F.concat(F.lit("County "), (F.floor(_draw(seed, "county") * 50)).cast("int").cast("string")),
        "sale_category": _pick(seed, "sale_category", SALE_CATEGORIES),
        "record_status": _pick(seed, "record_status", RECORD_STATUSES),
    }
    return ids.select(*[values[c].alias(c) for c in RAW_COLUMNS])
