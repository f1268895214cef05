"""Format-exchange jobs: CSV round trips, message codec, search documents."""

from __future__ import annotations

import functools
import json
import pathlib
import uuid

import pytest
from pyspark.sql import functions as F
from propertylake.sources import messages
from propertylake.sources.tables import read_table
from tests.conftest import data_root, rows_of


# Made-up message values for the test, covering each decoding outcome.
EDGE_MESSAGES = [
    (b'{"price":1}', 1, False),
    (b'[{"price":2},{"price":3,"extra":9}]', 2, False),
    (b"[]", 0, False),
    (b"[null]", 0, True),
    (b'[{"price":1},5]', 0, True),
    (b"oops", 0, True),
    (b"5", 0, True),
    (None, 0, True),
    (b"null", 0, True),
    (b'"text"', 0, True),
    (b'{"price": 12', 0, True),
    (b"\xff\xfe{}", 0, True),
    (b"{'price': 5}", 0, True),
    (b'{"price":1} junk', 0, True),
    (b'[{"price":1}], 2', 0, True),
    (b'{"price":"1"}]', 0, True),
    (b'{"price":"1"}],[5', 0, True),
    (b'{"price":"1"}] garbage', 0, True),
    (b'[{"price":"1"}]]', 0, True),
    (b'{"price":"1"},5],[1', 0, True),
    (b'', 0, True),
    (b' {"price":1}\n', 1, False),
    (b'{"PRICE": 7, "Old/New": "Y", "SAON": ""}', 1, False),
]


def test_message_outcomes(spark):
    rows = [("t", 0, i, None, 0, None, v) for i, (v, _, _) in enumerate(EDGE_MESSAGES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary")
    decoded = messages.decode_messages(df)
    per_offset = {r["offset"]: r["n"] for r in decoded.groupBy("offset").agg(F.count("*").alias("n")).collect()}
    rejected = {r["offset"] for r in messages.reject_messages(df).collect()}
    for i, (_, n, is_rejected) in enumerate(EDGE_MESSAGES):
        assert per_offset.get(i, 0) == n, i
        assert (i in rejected) == is_rejected, i
    last = decoded.where(F.col("offset") == len(EDGE_MESSAGES) - 1).first()
    assert last["price"] is None and last["new_build"] == "Y" and last["saon"] == ""
    second = decoded.where(F.col("offset") == 1).orderBy("element").collect()
    assert [(r["element"], r["price"]) for r in second] == [(0, "2"), (1, "3")]


def test_numbers_keep_their_text(spark):
    texts = ["325000.50", "25000000.0", "1e3", "-0", "7"]
    values = [f'{{"SAON": "\\"price\\": 1.50", "price" : {text}}}'.encode() for text in texts]
    rows = [("t", 0, i, None, 0, None, value) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary")
    decoded = messages.decode_messages(df).orderBy("offset").collect()
    assert [row["price"] for row in decoded] == texts
    assert {row["saon"] for row in decoded} == {'"price": 1.50'}


class FailingClient:
    def create_index_if_absent(self, index, definition):
        return True

    def bulk(self, body):
        raise RuntimeError("bulk load failed")


def _python_reason(value):
    if value is None:
        return "null value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not UTF-8"
    try:
        parsed = json.loads(text)
    except ValueError:
        return "not JSON"
    if isinstance(parsed, dict):
        return None
    if not isinstance(parsed, list):
        return "not an object or array"
    return None if all(isinstance(e, dict) for e in parsed) else "non-object array element"


def test_late_messages_agree_across_chunk_widths(spark):
    from propertylake.operators.lateness import late_message_report

    messages = read_table(spark, f"{data_root()}/odd", "sale_messages")
    whole = rows_of(late_message_report(messages, chunk_offsets=10**9))
    assert rows_of(late_message_report(messages, chunk_offsets=7)) == whole
    assert rows_of(late_message_report(messages, chunk_offsets=1)) == whole


class FakeResponse:
    def __init__(self, body: bytes):
        self.body = body

    def read(self):
        return self.body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


class RecordingClient:
    """Keeps every bulk body it is given as a file of ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    def create_index_if_absent(self, index: str, definition: dict) -> bool:
        return True

    def bulk(self, body: str) -> int:
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w", encoding="utf-8") as handle:
            handle.write(body)
        return body.count("\n") // 2


def test_rejection_reason_of_each_edge_message(spark):
    rows = [("t", 0, i, None, 0, None, v) for i, (v, _, _) in enumerate(EDGE_MESSAGES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary")
    got = {r["offset"]: r["reason"] for r in df.select("offset", messages.rejection_reason(F.col("value")).alias("reason")).collect()}
    for i, (value, _, rejected) in enumerate(EDGE_MESSAGES):
        expected = _python_reason(value) if rejected else None
        assert got[i] == expected, (value, got[i])
