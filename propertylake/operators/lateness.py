"""Out-of-order messages per topic partition, computed without one task per partition.

A message is late when its timestamp is earlier than that of some message
at a lower offset of the same partition; its lag is the gap to the latest
such timestamp. A running maximum over a whole partition would put every
message of a hot partition in one task, so offsets are cut into chunks:
the maximum of each chunk, carried forward over the (few) chunk rows, gives
the running maximum at each chunk's start, and a window inside each chunk,
whose size the chunk width bounds, finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Offsets per chunk: the most rows one window task holds.
CHUNK_OFFSETS = 1_000_000


def with_running_max(messages: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Messages with ``earlier_max``: the latest timestamp at a lower offset of the partition."""
    keys = ["topic", "partition"]
    rows = messages.select(*keys, "offset", "timestamp", F.floor(F.col("offset") / F.lit(chunk_offsets)).alias("chunk"))
    chunk_max = rows.groupBy(*keys, "chunk").agg(F.max("timestamp").alias("chunk_max"))
    before_chunk = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(*keys, "chunk", F.max("chunk_max").over(before_chunk).alias("carried_max"))
    in_chunk = Window.partitionBy(*keys, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(carried, on=[*keys, "chunk"], how="left")
        .withColumn("earlier_max", F.greatest(F.col("carried_max"), F.max("timestamp").over(in_chunk)))
        .drop("carried_max", "chunk")
    )


def late_message_report(messages: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Per topic partition: messages, late messages and the largest lag in seconds (NULL if none)."""
    marked = with_running_max(messages, chunk_offsets)
    late = F.col("timestamp") < F.col("earlier_max")
    lag = (F.unix_micros("earlier_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return marked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, F.lit(1))).alias("late_messages"),
        F.max(F.when(late, lag)).alias("max_lag_seconds"),
    )
