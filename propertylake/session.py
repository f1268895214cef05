"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs never invent a machine-local scratch folder. Tables, reports, models
and stream checkpoints go under the folder the session names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/propertylake/{job}/{uuid.uuid4().hex}"


# Settings these jobs are designed for: adaptive execution coalesces small
# shuffle partitions, splits skewed ones (a county or carrier may hold a
# large share of rows) and may turn a shuffle join into a broadcast once it
# sees real sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_conf(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder.

    ``shuffle_partitions`` should be sized so one partition holds about
    128-256 MB of shuffle data at the largest input (thousands at tens of
    terabytes); AQE coalesces it down for small inputs.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
