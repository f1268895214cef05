"""Small documents with the cases that text operators meet: all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
        # Names that operators add themselves.
        T.StructField("shard", T.StringType()),
        T.StructField("size", T.StringType()),
    ]
)


def made_up_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice(["ta", "mé", "or", "lin", "SU", "ka"]) for _ in range(rng.randint(1, 4))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "one", "Two words", "a b c d e"]
    for _ in range(60):
        words = made_up_words(rng, rng.randint(3, 80))
        texts.append(" ".join(words))
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    texts += [texts[10]] * 5 + [None]
    texts.append(" ".join(made_up_words(rng, 30_000)))
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, text, "en", [None, "a", "b", "ä"][i % 4], len(text or ""), "old", None) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def repeated(spark, docs):
    """Every row twice, some with null keys."""
    return docs.unionByName(docs).unionByName(docs.withColumn("doc_id", docs.doc_id + None).where("doc_id < 4"))


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
