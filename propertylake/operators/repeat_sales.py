"""A price index from homes sold more than once, so that only price changes of the same home count."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked(weights: np.ndarray, base: int) -> np.ndarray:
    """Which years a chain of pairs links to ``base``, itself included."""
    linked = np.arange(len(weights)) == base
    while (more := linked | (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    return linked


def solve_levels(cells: pd.DataFrame) -> pd.DataFrame:
    """Yearly levels that fit the weighted growth between years best (least squares).

    ``cells`` has one row for two years: earlier, later, pairs, weight and
    growth, the weighted sum of logarithms.
    """
    years = np.union1d(cells["earlier"], cells["later"]).astype(int)
    earlier, later = np.searchsorted(years, cells["earlier"]), np.searchsorted(years, cells["later"])
    weights, growth, pairs = np.zeros((len(years), len(years))), np.zeros(len(years)), np.zeros(len(years), np.int64)
    for one, other, sign in ((earlier, later, -1), (later, earlier, 1)):
        np.add.at(weights, (one, other), cells["weight"])
        np.add.at(growth, one, sign * cells["growth"])
        np.add.at(pairs, one, cells["pairs"])
    base = int(np.flatnonzero(pairs == pairs.max())[-1])
    levels = np.where(_linked(weights, base), 0.0, np.nan)
    free = np.flatnonzero((levels == 0) & (np.arange(len(years)) != base))
    equations = np.diag(weights.sum(axis=1)) - weights
    levels[free] = np.linalg.solve(equations[np.ix_(free, free)], growth[free])
    return pd.DataFrame({"year": years, "pairs": pairs, "price_index": 100 * np.exp(levels)})


def repeat_sales_index(resales: DataFrame) -> DataFrame:
    """Per year, prices as a percentage of those in the year with most pairs, the latest of several.

    ``resales`` are consecutive sales of a home; those in one calendar year say
    nothing. Longer gaps weigh less. Years that no chain of sales links to the
    base have no index. Spark adds up one row for every two years, and only those
    rows reach the driver.
    """
    dated = resales.select(
        F.year("previous_date").alias("earlier"),
        F.year("transfer_date").alias("later"),
        (1 / (1 + F.date_diff("transfer_date", "previous_date") / 365)).alias("weight"),
        F.ln("growth").alias("growth"),
    ).where("earlier != later")
    cells = dated.groupBy("earlier", "later").agg(F.count("*").alias("pairs"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("growth")).alias("growth"))
    found = cells.toPandas()
    rows = [] if found.empty else [(int(year), int(pairs), None if np.isnan(index) else float(index)) for year, pairs, index in solve_levels(found).itertuples(index=False)]
    return resales.sparkSession.createDataFrame(rows, "year int, pairs bigint, price_index double")
