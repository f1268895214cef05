"""The whole sale feed as one stream, read and parsed once, and its counts by the hour.

Every micro-batch writes only folders of its own, from its messages and the
folders of the batch before. A batch that runs again after a failure, between
any two writes, replaces what it wrote, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propertylake.operators.clean import clean_transactions, empty_to_null
from propertylake.operators.lateness import with_running_max
from propertylake.operators.report_totals import added_totals, line_totals, report_lines
from propertylake.operators.reports import with_year
from propertylake.schema import RAW_COLUMNS
from propertylake.sources.csv_files import WRITE_OPTIONS
from propertylake.sources.messages import explode_records, is_rejected, parse_messages, parsed_records
from propertylake.streaming.landing import as_landed

LATE_AFTER = 24 * 3600


def _start(messages: DataFrame, write_batch, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_feed(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep landed CSV files, rejected messages, the clean table and the report totals under ``output`` up to date together.

    Read the reports with :func:`feed_reports`; the other folders are read
    whole (CSV with ``recursiveFileLookup``).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def folder(name: str, number: int = batch_id) -> str:
            return f"{output}/{name}/batch_id={number}"

        parsed = parse_messages(batch).persist()
        try:
            records = explode_records(parsed.drop("value"))
            as_landed(records).write.mode("overwrite").options(**WRITE_OPTIONS, header="true").csv(folder("landed"))
            parsed.where(is_rejected(F.col("records"))).select("partition", "offset", "value").write.mode("overwrite").parquet(folder("rejects"))
            clean_transactions(empty_to_null(records, RAW_COLUMNS), keep_id=True).write.mode("overwrite").parquet(folder("clean"))
        finally:
            parsed.unpersist()
        totals = line_totals(with_year(spark.read.parquet(folder("clean"))))
        if batch_id:
            totals = added_totals(spark.read.parquet(folder("totals", batch_id - 1)).unionByName(totals))
        totals.write.mode("overwrite").parquet(folder("totals"))

    return _start(messages, write_batch, checkpoint, trigger)


def feed_reports(spark: SparkSession, output: str) -> DataFrame:
    """The dashboard's reports as of the last batch of :func:`start_feed`."""
    totals = spark.read.parquet(f"{output}/totals")
    latest = totals.agg(F.max("batch_id")).first()[0]
    return report_lines(totals.where(F.col("batch_id") == latest))


def _by_hour(rows: DataFrame, **counts) -> DataFrame:
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    names = ("messages", "late", "records", "rejected")
    return rows.groupBy(hour.alias("hour")).agg(*(F.sum(counts.get(name, F.lit(0))).cast("long").alias(name) for name in names))


def start_hourly_counts(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, late_after: int = LATE_AFTER) -> StreamingQuery:
    """Count messages, late messages, records and rejects per hour of message time, batch by batch, under ``output``.

    A message is late if one at a lower offset of its partition is more than
    ``late_after`` seconds newer. Each batch keeps the newest time of every
    partition for the next one; batches must follow the partitions' offsets.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, partition = batch.sparkSession, ["topic", "partition"]
        newest = batch.groupBy(*partition).agg(F.max("timestamp").alias("newest"))
        marked = with_running_max(batch).withColumn("newest", F.lit(None).cast("timestamp"))
        if batch_id:
            before = spark.read.parquet(f"{output}/newest/batch_id={batch_id - 1}")
            marked = with_running_max(batch).join(before, partition, "left")
            newest = newest.unionByName(before).groupBy(*partition).agg(F.max("newest").alias("newest"))
        ahead = F.unix_micros(F.greatest("earlier_max", "newest")) - F.unix_micros("timestamp")
        late = F.coalesce(ahead > late_after * 1_000_000, F.lit(False)).cast("int")
        rejected = is_rejected(F.col("records"))
        records = F.when(rejected, 0).otherwise(F.size("records"))
        parsed = batch.select("timestamp", parsed_records(F.col("value")).alias("records"))
        counts = _by_hour(marked, messages=1 - late, late=late).unionByName(_by_hour(parsed, records=records, rejected=rejected.cast("int")))
        counts.write.mode("overwrite").parquet(f"{output}/counts/batch_id={batch_id}")
        newest.write.mode("overwrite").parquet(f"{output}/newest/batch_id={batch_id}")

    return _start(messages, write_batch, checkpoint, trigger)


def hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """All hours counted so far by :func:`start_hourly_counts`."""
    counts = spark.read.parquet(f"{output}/counts")
    return counts.groupBy("hour").agg(*(F.sum(name).alias(name) for name in ("messages", "late", "records", "rejected")))
