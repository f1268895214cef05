"""Scalar parsing and formatting of sale fields, all as built-in column expressions.

Spark runs in ANSI mode, where a bad cast raises, so every parse here is
guarded by a pattern and a ``try_`` function and yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: an optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An ISO date, alone or followed by a space or T and a time.
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
DATE_PATTERN = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{TIME_PATTERN})?\z"


def strip_spaces(col: Column) -> Column:
    """Remove surrounding space characters (only spaces, as ``trim`` does)."""
    return F.trim(col)


def is_integer_text(col: Column) -> Column:
    """True when the text, surrounding spaces ignored, is a sign and digits."""
    return strip_spaces(col).rlike(INTEGER_PATTERN)


def parse_integer(col: Column, type_name: str = "bigint") -> Column:
    """Integer value of whole-number text, NULL when not whole or out of range."""
    text = strip_spaces(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_price(col: Column) -> Column:
    return parse_integer(col, "bigint")


def to_int32(col: Column) -> Column:
    """Text or number as a 32-bit integer, NULL when not an integer in range."""
    return parse_integer(col.cast("string"), "int")


def parse_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text, optionally followed by a time, as a date; else NULL."""
    return F.when(col.rlike(DATE_PATTERN), F.substring(col, 1, 10).try_cast("date"))


def transfer_year(date_col: Column) -> Column:
    return F.year(date_col).cast("int")


def total_price(price: Column) -> Column:
    """Sum of whole prices; NULL where it exceeds a 64-bit integer, instead of an error."""
    return F.sum(price.cast("decimal(20,0)")).try_cast("bigint")


def ratio(total: Column, n: Column) -> Column:
    """Unrounded floating-point division; NULL when ``n`` is 0 or NULL."""
    return F.try_divide(total.cast("double"), n.cast("double"))


def format_date(col: Column, pattern: str) -> Column:
    return F.date_format(col, pattern)


def format_money(col: Column) -> Column:
    """Pound sign, thousands separators, no decimals; halves round to even."""
    return F.when(col.isNotNull(), F.concat(F.lit("£"), F.format_number(col, 0)))
