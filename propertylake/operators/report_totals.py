"""The sums and counts behind the dashboard's reports, which can be added up and taken away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propertylake.functions.codes import age_label, tenure_label
from propertylake.functions.values import ratio

# What the reports need of a sale, and what is kept of each of their lines.
SALE_FIELDS = "price bigint, year int, tenure int, new_build int, county string"
TOTALS_SCHEMA = "report string, label string, sales bigint, priced bigint, total decimal(38,0)"
# The yearly report shows this many of the newest years.
YEARS = 10


def line_totals(sales: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Sales, priced sales and their total for every report line; ``sign`` -1 takes sales away."""
    labels = [
        ("yearly", F.col("year").cast("string")),
        ("category", tenure_label(F.col("tenure"))),
        ("category", age_label(F.col("new_build"))),
        ("county", F.col("county")),
    ]
    lines = F.array(*(F.struct(F.lit(report).alias("report"), label.alias("label")) for report, label in labels))
    signed = F.lit(sign) if isinstance(sign, int) else sign
    rows = sales.select("price", signed.alias("sign"), F.inline(lines)).where("label is not null")
    priced = F.when(F.col("price").isNotNull(), F.col("sign")).otherwise(0)
    total = F.coalesce(F.col("price").cast("decimal(20,0)") * F.col("sign"), F.lit(0))
    return added_totals(rows.select("report", "label", F.col("sign").alias("sales"), priced.alias("priced"), total.alias("total")))


def added_totals(totals: DataFrame) -> DataFrame:
    sums = [F.sum("sales").alias("sales"), F.sum("priced").alias("priced"), F.sum("total").cast("decimal(38,0)").alias("total")]
    return totals.groupBy("report", "label").agg(*sums)


def report_lines(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The yearly, category and county reports of ``totals``, for each value of ``by``; labels without a sale are not listed."""
    by = by or []
    totals = totals.where("sales > 0")
    newest = F.row_number().over(Window.partitionBy(*by, "report").orderBy(F.col("label").try_cast("int").desc()))
    shown = totals.withColumn("place", newest).where((F.col("report") != "yearly") | (F.col("place") <= YEARS))
    count = F.when(F.col("report") == "category", F.col("sales")).otherwise(F.col("priced"))
    total = F.when(F.col("priced") > 0, F.col("total"))
    return shown.select(*by, "report", "label", count.alias("transactions"), total.try_cast("bigint").alias("total_value"), ratio(total, count).alias("avg_value"))
