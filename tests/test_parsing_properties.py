"""Property tests: the column parsers agree with plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from propertylake.functions.values import parse_date, parse_price, to_int32

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?")
WHOLE = re.compile(r"[+-]?[0-9]+")


def python_date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    try:
        return dt.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def python_integer(text, bits):
    if text is None:
        return None
    stripped = text.strip(" ")
    if not WHOLE.fullmatch(stripped):
        return None
    value = int(stripped)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


date_texts = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["", " 00:00", "T12:30:00", " ", "x", "00:00", "/"]),
    ),
    st.text(alphabet="0123456789-/ T:ap", max_size=16),
)
number_texts = st.one_of(
    st.none(),
    st.builds(lambda pre, n, post: f"{pre}{n}{post}", st.sampled_from(["", " ", "+", "-", "  ", "0"]),
              st.integers(-(2**70), 2**70), st.sampled_from(["", " ", ".5", ".0", "x", "  "])),
    st.text(alphabet="0123456789 +-.,na/", max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(date_texts, number_texts), min_size=50, max_size=200))
def test_parsers_match_python(spark, rows):
    df = spark.createDataFrame(rows, "d string, p string")
    got = df.select(
        "d", "p", parse_date(F.col("d")).alias("date"), parse_price(F.col("p")).alias("price"), to_int32(F.col("p")).alias("i32")
    ).collect()
    for r in got:
        assert r["date"] == python_date(r["d"]), r["d"]
        assert r["price"] == python_integer(r["p"], 64), r["p"]
        assert r["i32"] == python_integer(r["p"], 32), r["p"]
