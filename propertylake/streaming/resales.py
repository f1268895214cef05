"""Notices of homes sold again, given as sales arrive.

Every home has a state of its own: its sales, each with the time of the batch
that brought it. Stored sales enter it like arriving ones, in any order, so a
notice depends on what has come and not on when. A sale that fits between two
others corrects the notice already given for the later one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propertylake.operators.clean import clean_transactions
from propertylake.operators.market import HOME, home_sales
from propertylake.streaming.landing import clean_stream

NOTICES = "postcode string, paon string, saon string, transfer_date date, price bigint, previous_date date, previous_price bigint, growth double"
NOTICE_TYPES = dict.fromkeys(HOME, pa.string()) | {
    "transfer_date": pa.date32(),
    "price": pa.int64(),
    "previous_date": pa.date32(),
    "previous_price": pa.int64(),
    "growth": pa.float64(),
}
EPOCH = date(1970, 1, 1)


def notices_of(sales: Iterable[dict]) -> set[tuple[int, int, int, int]]:
    """Day and highest price of every day with an arrived sale that follows another day, with those of the day before."""
    days: dict[int, tuple[int, bool]] = {}
    for sale in sales:
        highest, came = days.get(sale["day"], (sale["price"], False))
        days[sale["day"]] = max(sale["price"], highest), came or sale["arrived"]
    return {(day, days[day][0], before, days[before][0]) for before, day in pairwise(sorted(days)) if days[day][1]}


def _new_notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for home in batch.to_pylist():
            given = notices_of(sale for sale in home["sales"] if sale["batch"] != home["now"])
            for day, price, before, was in notices_of(home["sales"]) - given:
                rows.append((*(home[name] for name in HOME), EPOCH + timedelta(day), price, EPOCH + timedelta(before), was, price / was))
        columns = zip(*rows, strict=True) if rows else [()] * len(NOTICE_TYPES)
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, NOTICE_TYPES.values(), strict=True)], list(NOTICE_TYPES))


def resale_notices(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """New and corrected notices for the sales arriving in ``messages``; ``stored`` is the raw sale table as a stream.

    A notice replaces an earlier one of the same home and date. State grows
    with the number of homes and their sales; a sale that is sent again counts
    once a batch. Only homes with an arrived sale and another one leave the state for Python.
    """
    # The time that a batch was planned at, which a batch that runs again keeps.
    now = F.unix_millis(F.current_timestamp())

    def sales(clean: DataFrame, arrived: bool) -> DataFrame:
        sale = F.struct(F.unix_date("transfer_date").alias("day"), "price", F.lit(arrived).alias("arrived"), now.alias("batch"))
        return home_sales(clean).select(*HOME, sale.alias("sale"))

    every = sales(clean_stream(messages), True).unionByName(sales(clean_transactions(stored), False))
    # Most homes have one sale, so they are dealt out before they are grouped, not after.
    homes = every.repartition(*HOME).groupBy(*HOME).agg(F.collect_set("sale").alias("sales"))
    resold = homes.where((F.size("sales") > 1) & F.exists("sales", lambda sale: sale["arrived"]))
    return resold.withColumn("now", now).mapInArrow(_new_notices, NOTICES)
