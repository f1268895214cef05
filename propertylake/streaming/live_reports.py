"""Reports kept up to date as sale messages arrive.

The same grouped aggregations as the batch reports, run incrementally:
Spark keeps one state row per group (year, county or label) in the
checkpoint, so state grows with the number of groups, not with sales.
Late messages count like any other; there is no watermark because no
record may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propertylake.operators import reports
from propertylake.streaming.landing import clean_stream


def yearly_totals_stream(messages: DataFrame) -> DataFrame:
    return reports.with_average(reports.yearly_totals(clean_stream(messages)))


def county_averages_stream(messages: DataFrame) -> DataFrame:
    return reports.county_averages(clean_stream(messages))


def category_report_stream(messages: DataFrame) -> DataFrame:
    return reports.category_report(clean_stream(messages))


def scored_stream(messages: DataFrame, model) -> DataFrame:
    """Arriving records scored by a fitted price model (loaded once by the caller)."""
    return model.transform(clean_stream(messages)).select("transaction_id", F.col("prediction").cast("double"))
