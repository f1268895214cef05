"""Resale notices over a stream that stops, starts again and brings sales out of order."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from propertylake.operators.market import HOME
from propertylake.schema import MESSAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from propertylake.streaming.resales import resale_notices
from propertylake.streaming.sinks import AVAILABLE_NOW, await_all, read_latest_rows, start_result_table, state_on_disk, stream_folder
from tests.conftest import  rows_of


def test_late_sales_correct_notices_after_a_restart(spark, scratch):
    stored = dict.fromkeys(RAW_COLUMNS) | {"price": "100", "transfer_date": "2010-01-01", "postcode": "01234", "paon": "7"}
    spark.createDataFrame([stored, stored | {"paon": "8", "transfer_date": "2021-01-01"}], RAW_SCHEMA).write.parquet(f"{scratch}/stored")

    def arrive(*sales: tuple[str, int, str]) -> None:
        """Made-up messages: building, price and date."""
        values = [{"postcode": "01234", "PAON": paon, "price": price, "Date_of_Transfer": day} for paon, price, day in sales]
        rows = [("t", 0, i, datetime(2025, 6, 1), 0, None, json.dumps(value).encode()) for i, value in enumerate(values)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/messages")

    def notices() -> list[tuple]:
        messages = stream_folder(spark, f"{scratch}/messages", max_files_per_trigger=1)
        changes = resale_notices(messages, stream_folder(spark, f"{scratch}/stored", RAW_SCHEMA))
        await_all(start_result_table(changes, f"{scratch}/notices", f"{scratch}/checkpoint", AVAILABLE_NOW, mode="update"))
        return [row[1:2] + row[3:7] for row in rows_of(read_latest_rows(spark, f"{scratch}/notices", [*HOME, "transfer_date"]))]

    arrive(("7", 400, "2020-01-01"), ("8", 50, "2020-01-01"), ("9", 60, "2020-01-01"))
    assert notices() == [("7", date(2020, 1, 1), 400, date(2010, 1, 1), 100)]
    # Between the two sales, a dearer row of one day, and the first sale of another home.
    arrive(("7", 200, "2015-01-01"), ("7", 500, "2020-01-01"), ("9", 30, "2019-01-01"))
    expected = [
        ("7", date(2015, 1, 1), 200, date(2010, 1, 1), 100),
        ("7", date(2020, 1, 1), 500, date(2015, 1, 1), 200),
        ("9", date(2020, 1, 1), 60, date(2019, 1, 1), 30),
    ]
    assert notices() == expected and notices() == expected


def test_state_on_disk_leaves_the_settings_as_they_were(spark):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    with state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(name)
    assert spark.conf.get(name, None) == before
