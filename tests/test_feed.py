"""The feed in several batches, with failures between its writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from propertylake.sources.messages import decode_messages, read_messages, reject_messages
from propertylake.schema import MESSAGE_SCHEMA
from propertylake.sources.tables import read_table
from propertylake.streaming import feed, jobs_sql
from propertylake.streaming.sinks import AVAILABLE_NOW, await_all, stream_folder
from tests.conftest import assert_same_rows, data_root, duck_rows, rows_of


@pytest.fixture()
def topic(spark, scratch):
    """The stored topic as four files, each with the next offsets of every partition."""
    messages = read_table(spark, f"{data_root()}/sf0.001", "sale_messages")
    ends = [messages.agg(F.percentile_approx("offset", share)).first()[0] for share in (0.25, 0.5, 0.75)]
    quarter = sum((F.col("offset") > end).cast("int") for end in ends)
    for i in range(4):
        messages.where(quarter == i).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    return stream_folder(spark, f"{scratch}/topic", max_files_per_trigger=1)


def test_hours_do_not_depend_on_batches(spark, scratch, topic):
    await_all(feed.start_hourly_counts(topic, f"{scratch}/hours", f"{scratch}/checkpoint", AVAILABLE_NOW))
    expected = duck_rows(jobs_sql.HOURLY_FEED_REPORT_SQL, f"{data_root()}/sf0.001", ["sale_messages"])
    assert_same_rows(rows_of(feed.hourly_counts(spark, f"{scratch}/hours")), expected)
    assert sum(row[2] for row in expected) > 0


class Recorder:
    """Stands in for a session's stream reader, which needs a connector for Kafka."""

    def __init__(self):
        self.given, self.readStream = {}, self

    def format(self, name):
        return self

    def options(self, **options):
        self.given |= options
        return self

    def load(self):
        return self


def test_subscription_starts_at_the_latest_offset_unless_told():
    assert read_messages(Recorder(), subscribe="sales").given == {"subscribe": "sales", "startingOffsets": "latest"}
    assert read_messages(Recorder(), startingOffsets="earliest").given == {"startingOffsets": "earliest"}


def test_a_stored_topic_is_replayed(spark, scratch, topic):
    stream = read_messages(spark, "parquet", f"{scratch}/topic", MESSAGE_SCHEMA)
    await_all(stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/replay").trigger(**AVAILABLE_NOW).start(f"{scratch}/copy"))
    assert rows_of(spark.read.parquet(f"{scratch}/copy")) == rows_of(spark.read.parquet(f"{scratch}/topic"))
