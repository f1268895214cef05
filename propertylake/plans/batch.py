"""Batch jobs over the raw sale table: clean, report, check quality.

Each ``run_*`` function is a complete job: it takes the session and the
folder holding the input tables, reads them with declared schemas, builds
one lazy plan and, where the job's output is a file, writes it under the
session's shared folder and returns what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propertylake.operators import quality, reports, updates
from propertylake.operators.clean import clean_transactions
from propertylake.session import run_dir
from propertylake.sources.csv_files import read_report, write_csv
from propertylake.sources.tables import read_raw_table, read_table

YEARLY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("transactions", T.LongType(), True),
        T.StructField("total_value", T.LongType(), True),
        T.StructField("avg_value", T.DoubleType(), True),
    ]
)
CATEGORY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("transactions", T.LongType(), True),
        T.StructField("total_value", T.LongType(), True),
        T.StructField("avg_value", T.DoubleType(), True),
    ]
)


def clean_sales(spark: SparkSession, folder: str, keep_id: bool = False) -> DataFrame:
    return clean_transactions(read_raw_table(spark, folder), keep_id=keep_id)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table; ``mode="overwrite"`` replaces an earlier one, the default refuses."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_clean_transactions(spark: SparkSession, folder: str, keep_id: bool = False) -> DataFrame:
    """Clean the raw table and write the clean table, replacing any earlier one."""
    path = run_dir(spark, "clean_transactions_with_id" if keep_id else "clean_transactions")
    write_table(clean_sales(spark, folder, keep_id=keep_id), path, mode="overwrite")
    return spark.read.parquet(path)


def run_clean_transactions_with_id(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table with the raw sale id kept as the first column."""
    return run_clean_transactions(spark, folder, keep_id=True)


def run_write_clean_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table partitioned by transfer year, then read it back whole.

    A reader filtering on ``year`` touches only that year's folder. NULL years
    land in Spark's default partition and read back as NULL.
    """
    path = run_dir(spark, "clean_by_year")
    clean = reports.with_year(clean_sales(spark, folder))
    # Cluster rows by year so each task writes few year folders; AQE splits a
    # year too large for one task and merges small ones.
    write_table(clean.hint("rebalance", "year"), path, mode="overwrite", partition_by=["year"])
    back = spark.read.parquet(path)
    return back.select(*clean.columns).withColumn("year", F.col("year").cast("int"))


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A small ordered report as one CSV file with a header."""
    write_csv(df, path, mode=mode, header=True, single_file=True)


def run_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Priced sales and their total per transfer year, every year that occurs."""
    return reports.yearly_totals(clean_sales(spark, folder))


def run_yearly_report(spark: SparkSession, folder: str, n: int = 10, latest: bool = False, mode: str = "errorifexists") -> DataFrame:
    """Write the yearly report as one CSV file in year order and return it read back."""
    path = run_dir(spark, "yearly_report_latest" if latest else "yearly_report")
    write_report(reports.yearly_report(clean_sales(spark, folder), n=n, latest=latest), path, mode=mode)
    return read_report(spark, path, YEARLY_REPORT_SCHEMA)


def run_yearly_report_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly report for the newest ten years, in ascending order."""
    return run_yearly_report(spark, folder, latest=True)


def run_category_report(spark: SparkSession, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write the tenure and age report as CSV and return it read back."""
    path = run_dir(spark, "category_report")
    write_report(reports.category_report(clean_sales(spark, folder)), path, mode=mode)
    return read_report(spark, path, CATEGORY_REPORT_SCHEMA)


def run_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenure or age label's share of its dimension's sales."""
    return reports.category_shares(reports.category_report(clean_sales(spark, folder)))


def run_county_report(spark: SparkSession, folder: str) -> DataFrame:
    """Average price per county, ranked dearest first."""
    return reports.county_report(clean_sales(spark, folder))


def run_county_map_points(spark: SparkSession, folder: str) -> DataFrame:
    """County averages with the coordinates of the same county text."""
    averages = reports.county_averages(clean_sales(spark, folder))
    return reports.county_map_points(averages, read_table(spark, folder, "county_coords"))


def run_national_average(spark: SparkSession, folder: str) -> DataFrame:
    """The unweighted mean of county averages."""
    return reports.national_average(reports.county_averages(clean_sales(spark, folder)))


def run_county_report_display(spark: SparkSession, folder: str) -> DataFrame:
    """The county ranking with averages written as whole pounds."""
    return reports.county_report_display(reports.county_report(clean_sales(spark, folder)))


def run_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Priced counts, totals and averages per transfer year and month."""
    return reports.monthly_totals(clean_sales(spark, folder))


def run_county_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each county's yearly average beside its previous year's."""
    return reports.county_price_trend(clean_sales(spark, folder))


def run_county_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Priced counts, totals and averages per county and transfer year."""
    return reports.county_yearly_totals(clean_sales(spark, folder))


def run_property_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Average price per property type over all its sales."""
    return reports.property_type_report(clean_sales(spark, folder))


def run_yearly_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """The tenure and age report within each transfer year."""
    return reports.yearly_category_report(clean_sales(spark, folder))


def run_unmapped_code_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw code values the code tables do not accept, per field."""
    return quality.unmapped_code_values(read_raw_table(spark, folder))


def run_invalid_transfer_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Present transfer-date texts that do not parse, with row counts."""
    return quality.invalid_transfer_dates(read_raw_table(spark, folder))


def run_unparsed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Present price texts that are not whole numbers, with row counts."""
    return quality.unparsed_prices(read_raw_table(spark, folder))


def run_repeated_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in two or more raw rows, with distinct and changed-status counts."""
    return quality.repeated_transaction_ids(read_raw_table(spark, folder))


def run_counties_without_coords(spark: SparkSession, folder: str) -> DataFrame:
    """Clean counties without a coordinates row."""
    return quality.counties_without_coords(clean_sales(spark, folder), read_table(spark, folder, "county_coords"))


def run_search_field_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose building number or unit cannot be a 32-bit integer."""
    return quality.search_field_losses(clean_sales(spark, folder))


def run_preview_transactions(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw rows, whole; ``df.show`` does the display."""
    return read_raw_table(spark, folder).limit(n)


def run_latest_sale_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per sale id of the monthly files, so that repriced sales count once."""
    return updates.latest_versions(read_table(spark, folder, "sale_updates"))
