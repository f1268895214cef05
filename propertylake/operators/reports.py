"""Reports over the clean sale table: by year, category, property type and county.

Every report is one grouped aggregation over the clean rows, so each runs a
single scan and a single hash exchange; partial aggregation before the
exchange absorbs skewed keys such as a county holding a large share of
sales. Two averages are deliberately different: yearly and county averages
divide by priced rows, while category and property-type averages divide a
label's priced total by all of its sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propertylake.functions.codes import age_label, property_type_label, tenure_label
from propertylake.functions.values import format_money, ratio, total_price, transfer_year


def with_year(clean: DataFrame) -> DataFrame:
    return clean.withColumn("year", transfer_year(F.col("transfer_date")))


def _priced_measures() -> list:
    return [
        F.count("price").alias("transactions"),
        total_price(F.col("price")).alias("total_value"),
    ]


def yearly_totals(clean: DataFrame) -> DataFrame:
    """Per transfer year (NULL a group of its own): priced sales and their total."""
    return with_year(clean).groupBy("year").agg(*_priced_measures())


def with_average(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_value", ratio(F.col("total_value"), F.col("transactions")))


def yearly_report(clean: DataFrame, n: int = 10, latest: bool = False) -> DataFrame:
    """Yearly count, total and average price, limited to ``n`` year groups.

    By default the earliest ``n`` groups in ascending order, the NULL year
    first and taking a slot. With ``latest`` the newest ``n`` non-NULL years,
    still returned in ascending order.
    """
    totals = with_average(yearly_totals(clean))
    if latest:
        newest = totals.where(F.col("year").isNotNull()).orderBy(F.col("year").desc()).limit(n)
        return newest.orderBy(F.col("year").asc())
    return totals.orderBy(F.col("year").asc_nulls_first()).limit(n)


def _label_measures() -> list:
    return [
        F.count(F.lit(1)).alias("transactions"),
        total_price(F.col("price")).alias("total_value"),
    ]


def labelled_rows(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (dimension, label) a sale carries: its tenure label and its age label.

    Sales without a tenure label contribute only their age row.
    """
    extra = extra or []
    pairs = F.array(
        F.struct(F.lit("tenure").alias("dimension"), tenure_label(F.col("tenure")).alias("type")),
        F.struct(F.lit("age").alias("dimension"), age_label(F.col("new_build")).alias("type")),
    )
    return (
        clean.select(*extra, "price", F.inline(pairs))
        .where(F.col("type").isNotNull())
    )


def category_report(clean: DataFrame) -> DataFrame:
    """Average price by tenure (Freehold, Leasehold) and by age (New, Old).

    transactions counts all sales of the label, priced or not; avg_value is
    the label's priced total over that count.
    """
    report = labelled_rows(clean).groupBy("dimension", "type").agg(*_label_measures())
    return with_average(report)


def yearly_category_report(clean: DataFrame) -> DataFrame:
    """The category report computed within each transfer year."""
    rows = labelled_rows(with_year(clean), extra=["year"])
    return with_average(rows.groupBy("year", "dimension", "type").agg(*_label_measures()))


def category_shares(report: DataFrame) -> DataFrame:
    """Each label's share of its dimension's sales (the report has at most four rows)."""
    per_dimension = Window.partitionBy("dimension")
    return report.select(
        "dimension",
        "type",
        "transactions",
        ratio(F.col("transactions"), F.sum("transactions").over(per_dimension)).alias("share"),
    )


def property_type_report(clean: DataFrame) -> DataFrame:
    """Average price per property type, each type's priced total over all its sales."""
    rows = clean.where(F.col("property_type").isNotNull()).select(
        property_type_label(F.col("property_type")).alias("type"), "price"
    )
    return with_average(rows.groupBy("type").agg(*_label_measures()))


def mean_price() -> Column:
    """Mean of non-NULL prices as the exact integer total divided once by the count.

    ``avg`` would accumulate a double, which stops being exact (and starts
    depending on partitioning) once a group's total passes 2^53.
    """
    return ratio(F.sum(F.col("price").cast("decimal(20,0)")), F.count("price"))


def county_averages(clean: DataFrame) -> DataFrame:
    """Mean of priced sales per county text, exact (case and spaces matter)."""
    return clean.groupBy("county").agg(mean_price().alias("avg_value"))


def rank_counties(averages: DataFrame) -> DataFrame:
    """Dearest first, missing averages last, ties by county name (binary order).

    The ranking window runs over the aggregated counties, one row each, not
    over sales.
    """
    order = Window.orderBy(F.col("avg_value").desc_nulls_last(), F.col("county").asc())
    return averages.withColumn("position", F.row_number().over(order).cast("int"))


def county_report(clean: DataFrame) -> DataFrame:
    return rank_counties(county_averages(clean)).select("county", "avg_value", "position")


def county_map_points(averages: DataFrame, coords: DataFrame) -> DataFrame:
    """County averages with coordinates from the exactly matching coordinates row."""
    points = averages.join(coords.select("county", "latitude", "longitude"), on="county", how="left")
    return points


def national_average(averages: DataFrame) -> DataFrame:
    """Unweighted mean of county averages: each county weighs the same.

    The averages are summed as decimals, so the result does not depend on
    the order in which partitions are combined.
    """
    exact = F.avg(F.col("avg_value").cast("decimal(38,18)"))
    return averages.agg(exact.cast("double").alias("avg_value"))


def county_report_display(report: DataFrame) -> DataFrame:
    """County ranking with averages as whole pounds, e.g. ``£1,234,568``."""
    return report.select("county", "position", format_money(F.col("avg_value")).alias("avg_text"))


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Priced counts, totals and averages per transfer year and month (NULL date: one group)."""
    dated = with_year(clean).withColumn("month", F.month("transfer_date").cast("int"))
    return with_average(dated.groupBy("year", "month").agg(*_priced_measures()))


def county_price_trend(clean: DataFrame) -> DataFrame:
    """Per county and transfer year, the average price beside the county's previous year.

    previous_year is the county's nearest earlier year that occurs, with its
    average; change is the difference, NULL when either average is missing.
    The window runs over each county's year rows (a few dozen), not over sales;
    the NULL year is left out because it has no place in time.
    """
    yearly = (
        with_year(clean)
        .where(F.col("year").isNotNull())
        .groupBy("county", "year")
        .agg(mean_price().alias("avg_value"))
    )
    earlier = Window.partitionBy("county").orderBy("year")
    return (
        yearly.withColumn("previous_year", F.lag("year").over(earlier))
        .withColumn("previous_avg_value", F.lag("avg_value").over(earlier))
        .withColumn("change", F.col("avg_value") - F.col("previous_avg_value"))
    )


def county_totals(clean: DataFrame) -> DataFrame:
    """Priced counts, totals and averages per county, dearest first."""
    totals = clean.groupBy("county").agg(*_priced_measures(), mean_price().alias("avg_value"))
    return totals.orderBy(F.col("avg_value").desc_nulls_last(), "county")


def county_yearly_totals(clean: DataFrame) -> DataFrame:
    """Priced counts, totals and averages per (county, transfer year)."""
    return with_average(with_year(clean).groupBy("county", "year").agg(*_priced_measures()))


def filter_labels(report: DataFrame, labels: list[str]) -> DataFrame:
    """Rows of a category report whose label is one of ``labels`` (e.g. the age rows)."""
    return report.where(F.col("type").isin(labels))
