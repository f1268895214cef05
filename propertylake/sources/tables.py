"""Reading the Parquet tables a job is given, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from propertylake.schema import FLIGHT_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA

COUNTY_COORDS_SCHEMA = T.StructType(
    [
        T.StructField("county", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)
LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SCHEMAS = {
    "transfers_raw": RAW_SCHEMA,
    "sale_messages": MESSAGE_SCHEMA,
    "county_coords": COUNTY_COORDS_SCHEMA,
    "flights": FLIGHT_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Session setting: partitions that each table is dealt over after reading it.
# Off unless set. It helps where a table is a single row group, which one
# task reads and, without a shuffle, works on alone.
SCAN_PARTITIONS = "spark.propertylake.scanPartitions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema where there is one (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(folder, name))
    partitions = spark.conf.get(SCAN_PARTITIONS, "")
    return df.repartition(int(partitions)) if partitions else df


def read_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transfers_raw")
