"""Batch jobs over landed sale CSV files: the stage after the stream has landed them.

Landed files carry a header of the sixteen external names and one sale per
line in feed order, with words for property type and tenure. These jobs read
them with the header, clean them like the raw table and report on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propertylake.operators import reports
from propertylake.operators.clean import clean_transactions
from propertylake.plans.batch import CATEGORY_REPORT_SCHEMA, YEARLY_REPORT_SCHEMA, write_report, write_table
from propertylake.sources.csv_files import read_csv, read_raw, read_report


def read_landed_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Landed files as sixteen nullable strings; the header line of each file is skipped.

    Quoting, leading zeros, spaces and repeated lines are kept. A line cut
    short keeps what it has and gives NULL for the missing fields.
    """
    return read_raw(spark, path, header=True, **options)


def read_inferred_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Landed files with inferred column types; postcode, PAON and SAON stay text."""
    return read_csv(spark, path, infer=True, text_columns=["postcode", "PAON", "SAON"], **options)


def clean_landed_files(spark: SparkSession, path: str, out_path: str, mode: str = "errorifexists", **options) -> DataFrame:
    """Clean the landed files into the clean table at ``out_path``; ``mode="overwrite"`` replaces it."""
    write_table(clean_transactions(read_landed_csv(spark, path, **options)), out_path, mode=mode)
    return spark.read.parquet(out_path)


def landed_yearly_report(spark: SparkSession, path: str, out_path: str, n: int = 10, mode: str = "errorifexists", **options) -> DataFrame:
    """The yearly report of the landed files, written as one CSV file with a header."""
    clean = clean_transactions(read_landed_csv(spark, path, **options))
    write_report(reports.yearly_report(clean, n=n), out_path, mode=mode)
    return read_report(spark, out_path, YEARLY_REPORT_SCHEMA)


def landed_category_report(spark: SparkSession, path: str, out_path: str, mode: str = "errorifexists", **options) -> DataFrame:
    """The tenure and age report of the landed files, written as CSV with a header."""
    clean = clean_transactions(read_landed_csv(spark, path, **options))
    write_report(reports.category_report(clean), out_path, mode=mode)
    return read_report(spark, out_path, CATEGORY_REPORT_SCHEMA)


def landed_county_report(spark: SparkSession, path: str, coords: DataFrame, **options) -> DataFrame:
    """County averages of the landed files, ranked dearest first, with coordinates."""
    clean = clean_transactions(read_landed_csv(spark, path, **options))
    ranked = reports.county_report(clean)
    return reports.county_map_points(ranked, coords).select("county", "avg_value", "position", "latitude", "longitude")
