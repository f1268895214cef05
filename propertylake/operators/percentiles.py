"""How prices spread in each county over any span of years, from mergeable summaries.

One sketch per county and year is stored. The sketches of a span's years merge
into the span's own, so no span reads a sale again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propertylake.operators.reports import with_year

# Values that a sketch keeps on its top level. Ranks are then off by a quarter of a percent or so, always under one.
SKETCH_SIZE = 1024
SHARES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def price_summaries(clean: DataFrame) -> DataFrame:
    """Number of priced sales and a sketch of their prices per county and year."""
    sold = with_year(clean).where("price is not null and year is not null")
    return sold.groupBy("county", "year").agg(F.count("*").alias("sales"), F.kll_sketch_agg_bigint("price", SKETCH_SIZE).alias("prices"))


def span_percentiles(summaries: DataFrame) -> DataFrame:
    """Sales and price percentiles of every span between two years in which a county has sales.

    Spans that begin in one year grow year by year, each adding one sketch to the last.
    """
    starts = summaries.select("county", F.col("year").alias("first_year"))
    spans = starts.join(summaries, "county").where("year >= first_year")
    so_far = Window.partitionBy("county", "first_year").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select(
        "county",
        "first_year",
        F.col("year").alias("last_year"),
        F.sum("sales").over(so_far).alias("sales"),
        F.kll_merge_agg_bigint("prices", SKETCH_SIZE).over(so_far).alias("prices"),
    )
    found = merged.withColumn("found", F.kll_sketch_get_quantile_bigint("prices", F.array(*map(F.lit, SHARES.values()))))
    return found.select("county", "first_year", "last_year", "sales", *(F.col("found")[i].alias(name) for i, name in enumerate(SHARES)))
