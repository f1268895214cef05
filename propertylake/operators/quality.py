"""Data-quality reports: what the cleaning cannot map, parse or place.

Each is a filter and a grouped count over the raw or clean table, so it
shares the report's cost profile: one scan, partial aggregation, one
exchange keyed by the offending value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propertylake.functions.codes import ACCEPTED_VALUES
from propertylake.functions.values import INTEGER_PATTERN, parse_date, strip_spaces, to_int32
from propertylake.schema import RAW_COLUMNS


def unmapped_code_values(raw: DataFrame) -> DataFrame:
    """Per coded field, each raw value (NULL included) that no code table accepts."""
    pairs = F.array(
        *[
            F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value"))
            for field in ACCEPTED_VALUES
        ]
    )
    accepted = None
    for field, values in ACCEPTED_VALUES.items():
        test = (F.col("field") == F.lit(field)) & F.col("raw_value").isin(values)
        accepted = test if accepted is None else accepted | test
    return (
        raw.select(F.inline(pairs))
        .where(~F.coalesce(accepted, F.lit(False)))
        .groupBy("field", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def invalid_transfer_dates(raw: DataFrame) -> DataFrame:
    """Present transfer-date texts that do not parse as a date, with their row counts."""
    return (
        raw.where(F.col("transfer_date").isNotNull() & parse_date(F.col("transfer_date")).isNull())
        .groupBy(F.col("transfer_date").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unparsed_prices(raw: DataFrame) -> DataFrame:
    """Present price texts that are not whole numbers, with their row counts."""
    return (
        raw.where(F.col("price").isNotNull() & ~strip_spaces(F.col("price")).rlike(INTEGER_PATTERN))
        .groupBy(F.col("price").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def repeated_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids found in two or more raw rows, with row, distinct-row and changed-row counts.

    Two aggregations: first over whole rows, then per id, both with map-side
    partial aggregation, so an id repeated very often costs one partial row
    per task rather than one task holding its rows. A digest stands for the
    whole row in the shuffle; JSON leaves NULL fields out and keeps empty ones.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)).alias("digest")
    whole_rows = raw.groupBy("transaction_id", "record_status", digest).agg(F.count(F.lit(1)).alias("copies"))
    return (
        whole_rows.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("record_status") == F.lit("C"), F.col("copies")).otherwise(F.lit(0))).alias("changed_rows"),
        )
        .where(F.col("rows") >= 2)
    )


def counties_without_coords(clean: DataFrame, coords: DataFrame) -> DataFrame:
    """Clean counties with no coordinates row of exactly the same text, with row counts."""
    counts = clean.groupBy("county").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(coords.select("county"), on="county", how="left_anti")


def search_field_losses(clean: DataFrame) -> DataFrame:
    """Clean rows whose building number or unit is not a 32-bit integer for the index."""
    lost = clean.agg(
        F.count(F.when(to_int32(F.col("paon")).isNull(), F.lit(1))).alias("paon"),
        F.count(F.when(to_int32(F.col("saon")).isNull(), F.lit(1))).alias("saon"),
    )
    return lost.select(
        F.inline(
            F.array(
                F.struct(F.lit("paon").alias("field"), F.col("paon").alias("rows")),
                F.struct(F.lit("saon").alias("field"), F.col("saon").alias("rows")),
            )
        )
    )
