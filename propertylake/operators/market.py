"""What sales say about the market: a price index, resales, comparable sales and suspect prices.

All of these read the clean sale table. Groups that may hold a large share of
sales (a county, a property type) are aggregated before they are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propertylake.operators.reports import with_year

# How far back comparable sales lie, in days, and about how many sales one task values.
COMPARABLE_DAYS = 365
ROWS_PER_TASK = 100_000


def house_price_index(clean: DataFrame) -> DataFrame:
    """Per year, how far prices lie above or below their all-time level at an unchanged mix of homes (100: level).

    Homes of one county and property type form a cell. A year's index is the
    mean over its cells of how much the cell's prices that year differ from
    the cell's usual ones (in logarithms), each cell weighing as many sales as
    it has in all years.
    """
    cell = ["county", "property_type"]
    sold = with_year(clean).where("price > 0 and year is not null and property_type is not null")
    yearly = sold.groupBy(*cell, "year").agg(F.count("*").alias("sales"), F.sum(F.ln("price")).alias("logs"))
    whole = Window.partitionBy(*cell)
    cells = yearly.withColumn("weight", F.sum("sales").over(whole)).withColumn("usual", F.sum("logs").over(whole) / F.col("weight"))
    above = F.sum(F.col("weight") * (F.col("logs") / F.col("sales") - F.col("usual"))) / F.sum("weight")
    return cells.groupBy("year").agg(F.sum("sales").alias("sales"), (100 * F.exp(above)).alias("price_index"))


HOME = ["postcode", "paon", "saon"]


def home_sales(clean: DataFrame) -> DataFrame:
    """Priced and dated sales whose home is known: its postcode, building and unit."""
    return clean.where("price > 0 and transfer_date is not null and postcode != 'UNKNOWN' and paon != '0'")


def property_resales(clean: DataFrame) -> DataFrame:
    """Every sale of a home that was sold before, beside the sale before it; ``growth`` is the ratio of their prices.

    A home is a postcode, building and unit. Several rows of a home on one day
    are one sale at the highest price, so the window sees one row a day.
    """
    sales = home_sales(clean).groupBy(*HOME, "transfer_date").agg(F.max("price").alias("price"))
    earlier = Window.partitionBy(*HOME).orderBy("transfer_date")
    paired = sales.withColumn("previous_date", F.lag("transfer_date").over(earlier)).withColumn("previous_price", F.lag("price").over(earlier))
    return paired.where("previous_date is not null").withColumn("growth", F.col("price") / F.col("previous_price"))


def close_sales(sales: DataFrame, days: int) -> DataFrame:
    """Rows with another one of their home at most ``days`` before or after them, each with its ``period`` of that length.

    Two such rows lie in one period or in two that follow each other. Every
    span holds three periods and shares the last with the next span, so they
    always meet in one, and a home with very many sales is spread over its
    spans. A row of a shared period may come out twice.
    """
    period = F.col("period")
    spans = F.array_distinct(F.array(F.floor((period - 1) / 2), F.floor(period / 2)))
    dealt = sales.withColumn("period", F.floor(F.unix_date("transfer_date") / days)).withColumn("span", F.explode(spans))
    in_turn = Window.partitionBy(*HOME, "span").orderBy("transfer_date")
    before = F.date_diff("transfer_date", F.lag("transfer_date").over(in_turn))
    after = F.date_diff(F.lead("transfer_date").over(in_turn), "transfer_date")
    # A join on the period would ask for it on one side only, and Spark would then work out both sides apart.
    return dealt.withColumn("gap", F.least(before, after)).where((F.col("gap") <= days) & period.isNotNull()).drop("span", "gap")


def double_registrations(clean: DataFrame, days: int = 90) -> DataFrame:
    """Two sales of one home under different ids, at most ``days`` apart and a tenth of the higher price.

    Few sales have another of their home so close, so only these are compared.
    Each meets those of its own period of ``days`` and of the two beside it, so
    a home with very many sales is spread over its periods. Rows equal in id,
    home, date and price are one sale.
    """
    sales = close_sales(home_sales(clean).select("transaction_id", *HOME, "transfer_date", "price"), days).distinct()
    others = sales.withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn("period", F.col("period") + F.col("shift"))
    others = others.select(*HOME, "period", *(F.col(name).alias(f"other_{name}") for name in ("transaction_id", "transfer_date", "price")))
    met = sales.join(others, [*HOME, "period"])
    gap = F.abs(F.date_diff("transfer_date", "other_transfer_date"))
    # Whole numbers: ten times the difference exceeds a price just when the difference exceeds a tenth of it, rounded down.
    close = F.abs(F.col("price") - F.col("other_price")) <= F.call_function("div", F.greatest("price", "other_price"), F.lit(10))
    pairs = met.where((F.col("transaction_id") < F.col("other_transaction_id")) & (gap <= days) & close)
    return pairs.select("transaction_id", F.col("other_transaction_id").alias("other_id"), *HOME, "transfer_date", F.col("other_transfer_date").alias("other_date"), "price", "other_price")


def suspect_prices(clean: DataFrame, factor: int = 10) -> DataFrame:
    """Sales priced over ``factor`` times the median of homes like them, or under that part of it.

    Like homes share county, property type and year. Medians are exact: each
    task first counts its prices, so a large group sends distinct prices only.
    """
    like = ["county", "property_type", "year"]
    sold = with_year(clean).where("price is not null and year is not null and property_type is not null")
    medians = sold.groupBy(*like).agg(F.median("price").alias("median_price"))
    judged = sold.join(medians, like)
    suspect = (F.col("price") > factor * F.col("median_price")) | (F.col("price") < F.col("median_price") / factor)
    return judged.where(suspect).select("transaction_id", *like, "price", "median_price")


def _value(sales: pd.DataFrame) -> pd.DataFrame:
    """Number and median price of the comparables of every sale that is ``asked`` for."""
    sales = sales.sort_values(["postcode", "property_type", "period", "day"], ignore_index=True)
    group = sales.groupby(["postcode", "property_type", "period"], sort=False).ngroup().to_numpy()
    sale, _ = pd.factorize(sales["transaction_id"], use_na_sentinel=False)
    # One ascending number for group and day; groups lie further apart than comparables reach.
    day = sales["day"].to_numpy() - sales["day"].min()
    moment = group * (day.max() + COMPARABLE_DAYS + 1) + day
    price, asked = sales["price"].to_numpy(), np.flatnonzero(sales["asked"])
    first, last = np.searchsorted(moment, moment[asked] - COMPARABLE_DAYS), np.searchsorted(moment, moment[asked])
    repeated = np.bincount(sale)[sale] > 1
    found, estimate = last - first, np.full(len(asked), np.nan)
    known: tuple[int, int, float] = (0, 0, np.nan)
    for i in np.flatnonzero(found):
        start, end, row = first[i], last[i], asked[i]
        if repeated[row] and (own := sale[start:end] == sale[row]).any():
            others = price[start:end][~own]
            found[i], estimate[i] = len(others), np.median(others) if len(others) else np.nan
            continue
        if known[:2] != (start, end):
            known = (start, end, float(np.median(price[start:end])))
        estimate[i] = known[2]
    valued = sales.loc[asked, ["transaction_id", "transfer_date", "price"]]
    return valued.assign(comparables=found, estimate=pd.Series(estimate, valued.index).astype(object).where(~np.isnan(estimate), None))


def comparable_sales(clean: DataFrame) -> DataFrame:
    """Each sale beside the median price of its comparables and their number.

    Comparables are other sales of the same property type and postcode, 1 to
    ``COMPARABLE_DAYS`` days earlier. Sales are cut into periods of that
    length, and each period is valued with the one before it at hand, so a
    task holds two periods of a postcode at most beside other whole ones.
    """
    day = F.unix_date("transfer_date")
    sold = clean.where("price is not null and transfer_date is not null and property_type is not null and postcode != 'UNKNOWN'")
    sold = sold.select("transaction_id", "transfer_date", "price", "postcode", "property_type", day.alias("day"))
    tasks = max(1, -(-sold.count() // ROWS_PER_TASK))
    period = F.floor(F.col("day") / COMPARABLE_DAYS)
    roles = F.array(F.struct(period.alias("period"), F.lit(True).alias("asked")), F.struct((period + 1).alias("period"), F.lit(False).alias("asked")))
    dealt = sold.select("*", F.inline(roles)).withColumn("task", F.pmod(F.xxhash64("postcode", "property_type", "period"), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(_value, "transaction_id string, transfer_date date, price bigint, comparables bigint, estimate double")
