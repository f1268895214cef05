"""Dashboard reports brought up to date by monthly files, from stored sums and counts.

A store is a folder of three tables:

- ``sales``: what the reports need of every sale known before the first file;
- ``changes``: per file, the last version it holds of each sale;
- ``totals``: per file, the sums and counts behind each report line after it.

A file's sales enter the totals, and the versions that they replace leave them,
so its cost grows with the file and not with the sums of all sales. Each step
writes only its own month's folders from those of earlier months: applying a
month again, also after a failure, gives the same totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propertylake.operators.clean import clean_transactions
from propertylake.operators.report_totals import SALE_FIELDS, TOTALS_SCHEMA, added_totals, line_totals, report_lines
from propertylake.operators.reports import with_year
from propertylake.operators.updates import version_order
from propertylake.plans.batch import clean_sales, write_table
from propertylake.session import run_dir
from propertylake.sources.tables import read_table

# The state before the first file stands under this month.
START = date(1900, 1, 1)
_SALE = f"transaction_id string, {SALE_FIELDS}"
_CHANGES = f"{_SALE}, version struct<changed: boolean, file_month: date, row_no: bigint>, file_month date"
_TOTALS = f"{TOTALS_SCHEMA}, file_month date"
_FIELDS = [field.split()[0] for field in _SALE.split(", ")]


def _write_month(table: DataFrame, path: str, month: date) -> None:
    write_table(table, f"{path}/file_month={month}", mode="overwrite")


def create_store(clean: DataFrame, store: str) -> None:
    """Start a store at ``store`` from the clean sales with their id."""
    spark = clean.sparkSession
    write_table(with_year(clean).select(*_FIELDS), f"{store}/sales")
    _write_month(spark.createDataFrame([], _CHANGES).drop("file_month"), f"{store}/changes", START)
    _write_month(line_totals(spark.read.parquet(f"{store}/sales")), f"{store}/totals", START)


def sales_to_replace(spark: SparkSession, store: str, updates: DataFrame) -> DataFrame:
    """The stored sales under an id of ``updates``, found in one search and stored apart."""
    path = run_dir(spark, "sales_to_replace")
    write_table(spark.read.parquet(f"{store}/sales").join(updates.select("transaction_id"), "transaction_id", "left_semi"), path)
    return spark.read.parquet(path)


def files_by_month(spark: SparkSession, updates: DataFrame) -> DataFrame:
    """``updates`` stored apart with a folder for each month, so that applying a month reads its own rows only."""
    path = run_dir(spark, "files_by_month")
    write_table(updates.hint("rebalance", "file_month"), path, partition_by=["file_month"])
    return spark.read.schema(updates.schema).parquet(path)


def apply_month(spark: SparkSession, store: str, month: date, rows: DataFrame, replaced: DataFrame | None = None) -> None:
    """Bring the totals up to date with one monthly file, after all earlier ones; an added row never undoes a change.

    Who applies several files passes ``replaced``, the stored sales under any
    of their ids, so that the store is searched once and not for each file.
    """
    replaced = replaced or spark.read.parquet(f"{store}/sales")
    last = rows.groupBy("transaction_id").agg(F.max_by(F.struct(*rows.columns), version_order()).alias("last"), F.max(version_order()).alias("version"))
    cleaned = with_year(clean_transactions(last.select("last.*"), keep_id=True)).select(*_FIELDS)
    _write_month(cleaned.join(last.select("transaction_id", "version"), "transaction_id"), f"{store}/changes", month)

    changes = spark.read.schema(_CHANGES).parquet(f"{store}/changes")
    new = changes.where(F.col("file_month") == month).select("transaction_id", F.struct(*_FIELDS).alias("new"), "version")
    known = changes.where(F.col("file_month") < month).groupBy("transaction_id")
    known = known.agg(F.max_by(F.struct(*_FIELDS), "version").alias("old"), F.max("version").alias("old_version"))
    newer = new.join(known, "transaction_id", "left").where("old_version is null or version > old_version")
    # Stored, or each of its uses below would read and compare the changes of all months again.
    path = run_dir(spark, "newer_versions")
    write_table(newer, path)
    newer = spark.read.schema(newer.schema).parquet(path)
    first = replaced.join(newer.where("old_version is null").select("transaction_id"), "transaction_id", "left_semi")
    comes, goes = F.lit(1).alias("sign"), F.lit(-1).alias("sign")
    moved = newer.select("new.*", comes).unionByName(newer.where("old is not null").select("old.*", goes)).unionByName(first.select(*_FIELDS, goes))
    before = spark.read.schema(_TOTALS).parquet(f"{store}/totals").where(F.col("file_month") < month)
    before = before.where(F.col("file_month") == before.agg(F.max("file_month")).first()[0]).drop("file_month")
    _write_month(added_totals(before.unionByName(line_totals(moved, F.col("sign")))), f"{store}/totals", month)


def dashboard_lines(spark: SparkSession, store: str) -> DataFrame:
    """The dashboard after each month applied."""
    return report_lines(spark.read.schema(_TOTALS).parquet(f"{store}/totals").where(F.col("file_month") > START), ["file_month"])


def run_update_reports_by_month(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The dashboard as it stands after each monthly file, kept in a new store at ``store``."""
    store = store or run_dir(spark, "monthly_reports")
    create_store(clean_sales(spark, folder, keep_id=True), store)
    updates = read_table(spark, folder, "sale_updates")
    replaced = sales_to_replace(spark, store, updates)
    files = files_by_month(spark, updates)
    for row in files.select("file_month").distinct().orderBy("file_month").collect():
        apply_month(spark, store, row.file_month, files.where(F.col("file_month") == row.file_month), replaced)
    return dashboard_lines(spark, store)
