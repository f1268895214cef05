"""Classifier on separable data, and the console, publish and preview helpers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from propertylake.models import flights as flight_models
from propertylake.models.evaluation import exact_auc
from propertylake.plans import batch
from propertylake.sources.messages import encode_messages
from propertylake.sources.tables import read_table
from propertylake.streaming.sinks import AVAILABLE_NOW, await_all, start_console, start_publish, stream_folder
from tests.conftest import data_root


def test_classifier_separates_separable_rows(spark):
    rows = spark.range(400).select(
        F.when(F.col("id") % 2 == 0, F.lit("north")).otherwise(F.lit("south")).alias("region"),
        (F.col("id") % 2).cast("double").alias("signal"),
        (F.col("id") % 7).cast("double").alias("noise"),
        (F.col("id") % 2).cast("double").alias("label"),
    )
    model = flight_models.classification_pipeline(["region"], ["signal", "noise"], "label").fit(rows)
    scored = flight_models.probabilities(model, rows, ["label"])
    assert exact_auc(scored, "probability", "label") == 1.0
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0


def test_console_preview_and_show(spark, scratch, capsys):
    folder = f"{data_root()}/sf0.001"
    batch.run_preview_transactions(spark, folder).show(5)
    assert "transaction_id" in capsys.readouterr().out
    messages_dir = os.path.join(scratch, "topic")
    read_table(spark, folder, "sale_messages").write.parquet(messages_dir)
    stream = stream_folder(spark, messages_dir).selectExpr("partition", "offset", "CAST(value AS STRING) AS text")
    query = start_console(stream, trigger=AVAILABLE_NOW)
    await_all(query)
    assert query.lastProgress["numInputRows"] == read_table(spark, folder, "sale_messages").count()


def test_stream_publish_to_text(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    raw_dir = os.path.join(scratch, "raw")
    read_table(spark, folder, "transfers_raw").write.parquet(raw_dir)
    raw_stream = spark.readStream.schema(read_table(spark, folder, "transfers_raw").schema).parquet(raw_dir)
    out = os.path.join(scratch, "published")
    await_all(start_publish(encode_messages(raw_stream), os.path.join(scratch, "ck"), format="text", path=out, trigger=AVAILABLE_NOW))
    published = sorted(r[0] for r in spark.read.text(out).collect())
    expected = sorted(r[0] for r in encode_messages(read_table(spark, folder, "transfers_raw")).selectExpr("CAST(value AS STRING)").collect())
    assert published == expected
