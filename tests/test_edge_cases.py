"""Hand-made raw rows with every awkward case, through cleaning and every report."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from propertylake.operators import quality, reports
from propertylake.operators.clean import clean_transactions
from propertylake.schema import RAW_SCHEMA
from propertylake.sources.generate import generate_transactions

# Made-up sales for the test: a quoted comma, a trailing time, an impossible
# date, word codes, a lower-case flag, missing fields and unparseable prices.
EDGE_CSV = """t1,100,2020-01-15,01234,D,Y,F,007,,High St,north,Ayton,D1,Alpha,A,A
t2,300,2020-06-30 00:00,01234,S,N,L,12A,Unit 2,"Mill Lane, East",,Ayton,D1,Alpha,B,A
t3,,2020-12-31,,T,N,F,,,Low St,south,Beeton,D2,Beta,A,C
t4,800,2021-02-28,99999,Flat/Maisonette,,Leasehold,5,,Low St,south,Beeton,D2,Beta,,A
t5,500,2021-02-30,99999,X,y,U,6,,Low St,south,Beeton,,,B,A
t6,n/a,2022-03-01,55555,O,Y,,7,,Top St,west,Ceeton,D3,Gamma,A,A
"""

D = dt.date
EXPECTED_CLEAN = [
    ("t1", 100, D(2020, 1, 15), "01234", 1, 1, 1, "007", "0", "north", "D1", "Alpha", 1),
    ("t2", 300, D(2020, 6, 30), "01234", 2, 0, 2, "12A", "Unit 2", "UNKNOWN", "D1", "Alpha", 0),
    ("t3", None, D(2020, 12, 31), "UNKNOWN", 3, 0, 1, "0", "0", "south", "D2", "Beta", 1),
    ("t4", 800, D(2021, 2, 28), "99999", 4, 0, 2, "5", "0", "south", "D2", "Beta", 0),
    ("t5", 500, None, "99999", None, 0, 3, "6", "0", "south", "UNKNOWN", "UNKNOWN", 0),
    ("t6", None, D(2022, 3, 1), "55555", 5, 1, None, "7", "0", "west", "D3", "Gamma", 1),
]


def test_money_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1234567.5,), (2500.5,)], "v double")
    assert [r[0] for r in df.select(reports.format_money(F.col("v"))).collect()] == ["£1,234,568", "£2,500"]


def test_generated_table_is_seeded_and_partition_independent(spark):
    a = generate_transactions(spark, 500, seed=7, as_of=dt.date(2025, 1, 1), partitions=1)
    b = generate_transactions(spark, 500, seed=7, as_of=dt.date(2025, 1, 1), partitions=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    clean = clean_transactions(a)
    stats = clean.agg(F.min("price"), F.max("price"), F.count("transfer_date"), F.avg((F.col("saon") != "0").cast("double"))).first()
    assert 50_000 <= stats[0] and stats[1] <= 2_000_000 and stats[2] == 500 and 0.2 < stats[3] < 0.4


def test_loose_dates_prices_and_huge_totals(spark):
    values = [("2021-01-01 junk", "123\n"), ("2021-01-01T10:30:00Z", str(2**63 - 1)), ("2021-01-01 00:00", str(2**63 - 1)), ("2022-01-01\n", "7")]
    raw = spark.createDataFrame([(None, price, date) + (None,) * 13 for date, price in values], RAW_SCHEMA)
    clean = clean_transactions(raw)
    assert [(r.transfer_date is not None, r.price) for r in clean.collect()] == [(False, None), (True, 2**63 - 1), (True, 2**63 - 1), (False, 7)]
    totals = {r.year: (r.transactions, r.total_value) for r in reports.yearly_totals(clean).collect()}
    assert totals == {None: (1, 7), 2021: (2, None)}
