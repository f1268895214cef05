"""Code tables and labels for the categorical sale fields.

Raw feeds spell categories either as letters or as words; both code alike.
Matching is exact and case-sensitive: ``d``, ``y`` or `` D`` do not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Property type: letter or word -> code.
PROPERTY_TYPE_CODES = {
    "D": 1, "Detached": 1,
    "S": 2, "Semi-Detached": 2,
    "T": 3, "Terraced": 3,
    "F": 4, "Flat/Maisonette": 4,
    "O": 5, "Other": 5,
}

# Tenure (the feed's "Duration"): letter or word -> code.
TENURE_CODES = {
    "F": 1, "Freehold": 1,
    "L": 2, "Leasehold": 2,
    "U": 3,
}

# Raw values that the cleaning maps, per coded field.
ACCEPTED_VALUES = {
    "property_type": list(PROPERTY_TYPE_CODES),
    "tenure": list(TENURE_CODES),
    "new_build": ["Y", "N"],
    "sale_category": ["A", "B"],
}

# Report labels for coded values.
TENURE_LABELS = {1: "Freehold", 2: "Leasehold"}
AGE_LABELS = {1: "New", 0: "Old"}
PROPERTY_TYPE_LABELS = {1: "Detached", 2: "Semi-Detached", 3: "Terraced", 4: "Flat/Maisonette", 5: "Other"}


def lookup(col: Column, table: dict) -> Column:
    """Map ``col`` through ``table`` as one CASE expression; no match gives NULL."""
    expr = None
    for key, value in table.items():
        expr = F.when(col == F.lit(key), F.lit(value)) if expr is None else expr.when(col == F.lit(key), F.lit(value))
    return expr


def encode_property_type(col: Column) -> Column:
    return lookup(col, PROPERTY_TYPE_CODES).cast("int")


def encode_tenure(col: Column) -> Column:
    return lookup(col, TENURE_CODES).cast("int")


def encode_flag(col: Column, true_value: str) -> Column:
    """1 when the text is exactly ``true_value``, else 0 (NULL included)."""
    return col.eqNullSafe(F.lit(true_value)).cast("int")


def encode_new_build(col: Column) -> Column:
    return encode_flag(col, "Y")


def encode_sale_category(col: Column) -> Column:
    return encode_flag(col, "A")


def tenure_label(col: Column) -> Column:
    return lookup(col, TENURE_LABELS)


def age_label(col: Column) -> Column:
    return lookup(col, AGE_LABELS)


def property_type_label(col: Column) -> Column:
    return lookup(col, PROPERTY_TYPE_LABELS)
