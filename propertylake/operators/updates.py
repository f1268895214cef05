"""Monthly files of added and changed sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propertylake.operators.clean import clean_transactions


def version_order() -> Column:
    """What the versions of a sale are ordered by: changed rows last, then file and row; a missing status is no change."""
    return F.struct(F.col("record_status").eqNullSafe("C").alias("changed"), "file_month", "row_no")


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per ``transaction_id`` its last changed row, or its last row if none is changed.

    Last means the latest file, then the highest row number. One aggregation
    with partial results keeps an id with very many versions off the shuffle.
    """
    return rows.groupBy("transaction_id").agg(F.max_by(F.struct(*rows.columns), version_order()).alias("last")).select("last.*")


def apply_updates(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """The clean table with the monthly files applied.

    Every sale in ``updates`` stands once, as its latest version has it; all
    rows that ``clean`` held of it are gone. Other rows stay, repeats included.
    Applying the same files again changes nothing.
    """
    versions = clean_transactions(latest_versions(updates), keep_id=True)
    return clean.join(versions.select("transaction_id"), "transaction_id", "left_anti").unionByName(versions)
