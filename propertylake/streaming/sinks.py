"""Stream sources and sinks with checkpointed, exactly-once output.

Appends use Spark's file sink, whose metadata log commits each micro-batch
once, so a restart from the checkpoint neither loses nor repeats a batch.
Running aggregates keep their state in the checkpoint and write each
micro-batch's full result to its own ``batch_id=N`` folder; a replayed batch
rewrites only its own folder, and readers take the latest batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propertylake.schema import MESSAGE_SCHEMA
from propertylake.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, schema=MESSAGE_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored Parquet table ``folder/name.parquet`` (a file or a folder of files) as a stream."""
    path = table_path(folder, name)
    if _is_folder(spark, path):
        return stream_folder(spark, path, schema, max_files_per_trigger)
    # A file stream reads folders only, so a lone file is picked out of its folder.
    return spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store Spark reads it from."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def stream_folder(spark: SparkSession, path: str, schema=MESSAGE_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, each new file a new part of the topic."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


# Settings of streams whose state outgrows the executors' memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1000",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on the executors' disks, in bounded memory. The session's settings come back after it."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    try:
        for name, value in DISK_STATE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    options: dict | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's rows as part files of ``path`` (exactly once)."""
    writer = df.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.options(**(options or {}))
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start(path)


def start_result_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    mode: str = "complete",
) -> StreamingQuery:
    """Write the running aggregate's full result after every micro-batch to ``path/batch_id=N``.

    Each folder is written only by its own micro-batch, so replaying a batch
    after a failure replaces just that batch's output. Read the current
    result with :func:`read_result_table`. With ``mode="update"`` only changed
    rows are written; read those with :func:`read_latest_rows`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start()


def read_result_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest micro-batch's result written by :func:`start_result_table`."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def read_latest_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The last row written for each ``key`` by :func:`start_result_table` in update mode."""
    versions = spark.read.parquet(path)
    row = F.struct(*(name for name in versions.columns if name != "batch_id"))
    return versions.groupBy(*key).agg(F.max_by(row, "batch_id").alias("last")).select("last.*")


def start_console(df: DataFrame, trigger: dict | None = None, truncate: bool = False) -> StreamingQuery:
    """Print each micro-batch as it arrives, for watching a feed."""
    writer = df.writeStream.format("console").outputMode("append").option("truncate", str(truncate).lower())
    return _with_trigger(writer, trigger).start()


def start_publish(messages: DataFrame, checkpoint: str, format: str = "kafka", path: str | None = None, trigger: dict | None = None, **options) -> StreamingQuery:
    """Publish a stream of key/value messages: to Kafka (``topic`` and
    ``kafka.bootstrap.servers`` options), or as text values to ``path`` offline."""
    if format == "text":
        return start_append(messages.selectExpr("CAST(value AS STRING) AS value"), path, checkpoint, format="text", trigger=trigger)
    writer = messages.writeStream.format(format).option("checkpointLocation", checkpoint).options(**options)
    return _with_trigger(writer, trigger).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for bounded queries (``availableNow``) to finish; re-raise a failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


AVAILABLE_NOW = {"availableNow": True}
