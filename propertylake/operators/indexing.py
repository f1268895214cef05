"""Frequency indices of categorical columns, as tables.

The most common value of a column gets index 0, the next 1 and so on, ties
broken by the value's text in ascending binary order (so ``10`` precedes
``2``). NULL gets no index; wherever an index is applied, NULL and values
not listed take index k, the number of values listed. These tables state
the same ranking MLlib's ``StringIndexer`` learns, in a form that can be
inspected, joined and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, non-NULL value as text), with map-side partial counts."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def frequency_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, value, rows and the 0-based frequency rank ``index`` per column.

    The ranking window runs per column over distinct values, not rows, so
    its size is bounded by each column's number of distinct codes.
    """
    ranked = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return value_counts(df, columns).withColumn("index", (F.row_number().over(ranked) - 1).cast("int"))


def with_width(index: DataFrame) -> DataFrame:
    """Adds ``width`` = k + 1, the one-hot width with a slot for missing or unseen codes."""
    per_column = Window.partitionBy("column")
    return index.withColumn("width", (F.count(F.lit(1)).over(per_column) + 1).cast("int"))


def apply_index(df: DataFrame, index: DataFrame, columns: list[str], suffix: str = "_index") -> DataFrame:
    """Add ``<column><suffix>`` with each value's frequency index, NULL and unseen values taking k.

    The index rows of a column are joined on the value's text, broadcast when
    their number allows and shuffled otherwise, so the labels never have to
    fit on the driver; in the shuffled case AQE's skew-join handling splits a
    value that holds a large share of rows. Indices are doubles, as MLlib's
    indexer gives them.
    """
    out = df
    for column in columns:
        rows = index.where(F.col("column") == F.lit(column))
        k = rows.count()
        value_key, index_col = f"_{column}_value", f"{column}{suffix}"
        table = rows.select(F.col("value").alias(value_key), F.col("index").cast("double").alias(index_col))
        out = out.join(table, on=out[column].cast("string") == table[value_key], how="left")
        out = out.drop(value_key).withColumn(index_col, F.coalesce(F.col(index_col), F.lit(float(k))))
    return out
