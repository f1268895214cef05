"""Jobs that keep a stored clean table: dashboard reports, monthly updates, and market figures.

Jobs that write take an optional ``output`` folder. Without one they use a
fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propertylake.operators import market, percentiles, places, quality, repeat_sales, reports
from propertylake.operators.updates import apply_updates
from propertylake.plans.batch import CATEGORY_REPORT_SCHEMA, YEARLY_REPORT_SCHEMA, clean_sales, write_report, write_table
from propertylake.session import run_dir
from propertylake.sources.csv_files import read_report
from propertylake.sources.tables import read_table

COUNTY_TOTALS_SCHEMA = "county string, transactions bigint, total_value bigint, avg_value double"


def run_refresh_dashboard(spark: SparkSession, folder: str, output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Clean the raw sales once, store them, and write the yearly, category and county reports from the stored table.

    Under ``output`` the clean table replaces an earlier one; a report that
    exists is an error unless ``mode`` is ``overwrite``. Returns the lines of
    all three reports.
    """
    output = output or run_dir(spark, "dashboard")
    write_table(clean_sales(spark, folder), f"{output}/clean", mode="overwrite")
    clean = spark.read.parquet(f"{output}/clean")
    write_report(reports.yearly_report(clean, latest=True), f"{output}/yearly", mode)
    write_report(reports.category_report(clean), f"{output}/category", mode)
    write_report(reports.county_totals(clean), f"{output}/county", mode)

    yearly = read_report(spark, f"{output}/yearly", YEARLY_REPORT_SCHEMA).withColumn("label", F.col("year").cast("string"))
    category = read_report(spark, f"{output}/category", CATEGORY_REPORT_SCHEMA).withColumn("label", F.col("type"))
    # A clean county is never missing, so an empty field is an empty name.
    county = read_report(spark, f"{output}/county", COUNTY_TOTALS_SCHEMA).withColumn("label", F.coalesce("county", F.lit("")))
    lines = [
        report.select(F.lit(name).alias("report"), "label", "transactions", "total_value", "avg_value")
        for name, report in (("yearly", yearly), ("category", category), ("county", county))
    ]
    return lines[0].unionByName(lines[1]).unionByName(lines[2])


def run_apply_monthly_updates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Bring the clean table stored at ``output`` up to date with the monthly files.

    The table is first stored from the raw sales. The updated rows are written
    beside it before they replace it, so a failure leaves one whole table.
    """
    output = output or f"{run_dir(spark, 'updated_sales')}/clean"
    write_table(clean_sales(spark, folder, keep_id=True), output, mode="overwrite")
    return update_table(spark, output, read_table(spark, folder, "sale_updates"))


def update_table(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Apply monthly files to the clean table stored at ``path`` and return it."""
    aside = f"{run_dir(spark, 'update')}/clean"
    write_table(apply_updates(spark.read.parquet(path), updates), aside)
    write_table(spark.read.parquet(aside), path, mode="overwrite")
    return spark.read.parquet(path)


def run_house_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly price index at an unchanged mix of counties and property types."""
    return market.house_price_index(clean_sales(spark, folder))


def run_property_resales(spark: SparkSession, folder: str) -> DataFrame:
    """Homes sold again, beside the sale before, over the table that the monthly files brought up to date."""
    return market.property_resales(run_apply_monthly_updates(spark, folder))


def run_comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale beside the median price of like homes in its postcode over the year before."""
    return market.comparable_sales(clean_sales(spark, folder, keep_id=True))


def run_suspect_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose price looks a digit too long or too short for homes like them."""
    return market.suspect_prices(clean_sales(spark, folder, keep_id=True))


def updated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sales with the monthly files applied, not stored."""
    return apply_updates(clean_sales(spark, folder, keep_id=True), read_table(spark, folder, "sale_updates"))


def run_repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly price index from homes sold more than once."""
    return repeat_sales.repeat_sales_index(market.property_resales(updated_sales(spark, folder)))


def run_double_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Sales probably registered twice under different ids."""
    return market.double_registrations(updated_sales(spark, folder))


def run_county_price_percentiles(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Price percentiles per county and span of years, answered from the summaries stored at ``output``."""
    output = output or run_dir(spark, "price_summaries")
    write_table(percentiles.price_summaries(clean_sales(spark, folder)), output)
    return percentiles.span_percentiles(spark.read.parquet(output))


def run_price_density_map(spark: SparkSession, folder: str) -> DataFrame:
    """County averages spread over the pixels of the price map."""
    averages = reports.county_averages(clean_sales(spark, folder))
    return places.price_density(reports.county_map_points(averages, read_table(spark, folder, "county_coords")))


def run_suggest_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Likely counties for names that the price map cannot place."""
    coords = read_table(spark, folder, "county_coords")
    return places.suggest_counties(quality.counties_without_coords(clean_sales(spark, folder), coords), coords)
