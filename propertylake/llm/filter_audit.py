"""What each filter removes, in every order that the filters may run in.

A document's outcome at each step of each order depends only on which filters
it fails. Every such set of failures has one big integer, whose 64-bit fields
hold its outcomes at all steps of all orders. Adding the integers of all
documents counts every outcome at once, and no field can overflow into the next
with fewer than 2 ** 64 documents.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propertylake.llm.text import spaced_words

# Under 100 words; few distinct words; many capitals; marks of markup or code; the text of an earlier document.
SHORT, REPETITIVE, CAPITALS, MARKS, COPY = FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
OUTCOMES = ["kept", "removed", "redundant", "unique_fails"]
_CAPITALS, _MARKS = string.ascii_uppercase.encode(), b"#$%&*|"


def failures(text: str | None) -> int:
    """The filters that a text fails by itself, as bits in the order of ``FILTERS``."""
    octets, words = (text or "").encode(), spaced_words(text)
    capitals = len(octets) - len(octets.translate(None, _CAPITALS))
    fails = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * len(text or ""),
        len(octets.translate(None, _MARKS)) < len(octets),
    ]
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


@cache
def packed_outcomes(fails: int) -> int:
    """The outcomes of a document that fails the filters ``fails``: a field for each order, step and outcome."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(OUTCOMES)), "<u8")
    for order, steps in zip(ORDERS, fields, strict=True):
        gone = False
        for name, step in zip(order, steps, strict=True):
            bit = 1 << FILTERS.index(name)
            failed = bool(fails & bit)
            step[:] = [not (gone or failed), failed and not gone, failed and gone, fails == bit]
            gone |= failed
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The fields of added integers: [order, step, outcome]."""
    shape = (len(ORDERS), len(FILTERS), len(OUTCOMES))
    return np.frombuffer(total.to_bytes(8 * np.prod(shape), "little"), "<u8").reshape(shape).astype(np.int64)


def _audit(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from its numbers of documents by failures and labels."""

    def total(chosen: pd.DataFrame) -> np.ndarray:
        return unpacked(sum(n * packed_outcomes(fails) for fails, n in zip(chosen["fails"].tolist(), chosen["n"].tolist(), strict=True)))

    steps, removed = total(counts), OUTCOMES.index("removed")
    letters = np.array([list(order) for order in ORDERS])
    shapley = {name: steps[..., removed][letters == name].sum() for name in FILTERS}
    found = {name: steps[..., i].ravel() for i, name in enumerate(OUTCOMES)}
    found |= {f"{label}_lost": total(counts[counts[label]])[..., removed].ravel() for label in ("good", "toxic")}
    place = {
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
    }
    return pd.DataFrame({**place, **found, "shapley": [shapley[name] for name in letters.ravel()]})


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per ``part``, filter order and step: documents kept and removed, and what a removal costs.

    ``redundant`` fail the step's filter but are gone already, ``unique_fails``
    fail no other filter, ``good_lost`` and ``toxic_lost`` are removed documents
    with that label, and ``shapley`` adds up the filter's removals over all
    orders. A null part is an empty one, a null text an empty text. The
    document with the least ``key`` keeps a text, null keys come last, and of
    rows repeated under one key one keeps it. Labels may repeat; a document is
    good or toxic if any says so. An empty table gives no rows.
    """

    @F.pandas_udf("fails int, digest binary")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests = [hashlib.blake2b((value or "").encode(), digest_size=16).digest() for value in batch]
            yield pd.DataFrame({"fails": pd.Series(map(failures, batch), dtype="int32"), "digest": pd.Series(digests, dtype=object)})

    judged = docs.select(F.coalesce(part, F.lit("")).alias("part"), F.col(key).alias("key"), judge(F.col(text)).alias("found"))
    marks = [F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(label) for name, label in (("quality", "good"), ("toxic", "toxic"))]
    labelled = judged.select("part", "key", "found.*").join(labels.groupBy(F.col(key).alias("key")).agg(*marks), "key", "left").na.fill(False)
    # Documents of one text differ in part and labels only, so that few rows stand for any number of copies.
    kinds = ["part", "fails", "good", "toxic"]
    copies = labelled.groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("key").alias("first"))
    earliest = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *kinds)
    original = (F.row_number().over(earliest) == 1).cast("long")
    split = F.array(
        F.struct("fails", original.alias("n")),
        F.struct(F.col("fails").bitwiseOR(1 << FILTERS.index(COPY)).alias("fails"), (F.col("n") - original).alias("n")),
    )
    counts = copies.select("part", "good", "toxic", split.alias("split")).select("part", "good", "toxic", F.inline("split"))
    counts = counts.groupBy(*kinds).agg(F.sum("n").alias("n"))
    numbers = ", ".join(f"{name} long" for name in [*OUTCOMES, "good_lost", "toxic_lost", "shapley"])
    return counts.groupBy("part").applyInPandas(_audit, f"part string, filter_order string, step int, {numbers}")
