"""The cleaning job: raw sale records to the typed clean table.

One projection over the raw columns, so it runs the same on a batch or a
stream, pushes no work to Python and removes no rows. Repeated rows and
repeated ids stay; deduplication is not part of cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propertylake.functions.codes import (
    encode_new_build,
    encode_property_type,
    encode_sale_category,
    encode_tenure,
)
from propertylake.functions.values import parse_date, parse_price

# NULL replacements for the kept text fields.
TEXT_DEFAULTS = {
    "paon": "0",
    "saon": "0",
    "postcode": "UNKNOWN",
    "locality": "UNKNOWN",
    "district": "UNKNOWN",
    "county": "UNKNOWN",
}


def clean_columns(keep_id: bool = False) -> list[Column]:
    """The clean table's columns as expressions over the raw fields."""
    c = F.col
    cols = [] if not keep_id else [c("transaction_id").alias("transaction_id")]
    cols += [
        parse_price(c("price")).alias("price"),
        parse_date(c("transfer_date")).alias("transfer_date"),
        F.coalesce(c("postcode"), F.lit(TEXT_DEFAULTS["postcode"])).alias("postcode"),
        encode_property_type(c("property_type")).alias("property_type"),
        encode_new_build(c("new_build")).alias("new_build"),
        encode_tenure(c("tenure")).alias("tenure"),
        F.coalesce(c("paon"), F.lit(TEXT_DEFAULTS["paon"])).alias("paon"),
        F.coalesce(c("saon"), F.lit(TEXT_DEFAULTS["saon"])).alias("saon"),
        F.coalesce(c("locality"), F.lit(TEXT_DEFAULTS["locality"])).alias("locality"),
        F.coalesce(c("district"), F.lit(TEXT_DEFAULTS["district"])).alias("district"),
        F.coalesce(c("county"), F.lit(TEXT_DEFAULTS["county"])).alias("county"),
        encode_sale_category(c("sale_category")).alias("sale_category"),
    ]
    return cols


def clean_transactions(raw: DataFrame, keep_id: bool = False) -> DataFrame:
    """Typed clean rows, one per raw row.

    price is the integer of whole-number text; transfer_date a valid
    ``yyyy-MM-dd`` (a trailing time is ignored); property type and tenure are
    coded from letters or words, new-build and sale category are 0/1 flags;
    missing address numbers become ``0`` and missing text ``UNKNOWN``. The id,
    street, town and record status are dropped unless ``keep_id``.
    """
    return raw.select(*clean_columns(keep_id))


def empty_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Empty strings as NULL, as CSV landing and reading back would make them."""
    return df.select(
        *[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
