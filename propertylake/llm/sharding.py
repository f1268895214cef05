"""Uniform random shuffle into shards whose row counts differ by one at most.

The rows lie in parts. How many rows each part sends to each shard is drawn
first, as a communication matrix with the exact shard sizes as column sums
(multivariate hypergeometric, part by part). Each part then orders its rows at
random and deals them out by its matrix row, and each shard orders what it
received at random again. Every assignment of rows to shards is equally
likely, and no step sees more than one part.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propertylake.llm.text import with_added

# Rows that one task orders at a time.
ROWS_PER_PART = 50_000


def hypergeometric(wanted: int, others: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` rows, taken from ``wanted + others``, are wanted ones; for counts of any size."""
    low, high = max(0, drawn - others), min(drawn, wanted)
    total = wanted + others
    if low >= high:
        return low
    mean = drawn * wanted / total
    reach = 12 * (mean * (1 - wanted / total)) ** 0.5 + 12
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((wanted - k) * (drawn - k)) - np.log((k + 1) * (others - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1]))


def communication_matrix(parts: dict[int, int], shards: int, seed: int) -> dict[int, list[int]]:
    """Per part, the rank after which its rows go to the next shard; shard sizes differ by one at most."""
    total = sum(parts.values())
    rest = [total // shards + (shard < total % shards) for shard in range(shards)]
    rng, matrix = np.random.default_rng(seed), {}
    for part, rows in sorted(parts.items()):
        ends, dealt, open_places = [], 0, sum(rest)
        for shard in range(shards):
            sent = hypergeometric(rest[shard], open_places - rest[shard], rows - dealt, rng)
            open_places -= rest[shard]
            rest[shard] -= sent
            dealt += sent
            ends.append(dealt)
        matrix[part] = ends
    return matrix


def _range_of(hashed: Column, ranges: Column | int) -> Column:
    """The equal range of hash values, of so many, that holds ``hashed``."""
    return F.shiftright(F.shiftrightunsigned(hashed, 33) * ranges, 31)


def _part_sizes(rows: DataFrame) -> dict[int, int]:
    return {row["part"]: row["count"] for row in rows.groupBy("part").count().collect()}


def _spread_copies(rows: DataFrame, full: list[int], parts: int) -> DataFrame:
    """``rows`` with those of the parts ``full`` dealt anew, each copy of a row by its own number."""
    copies = rows.where(F.col("part").isin(full)).groupBy("row", "draw").agg(F.count("*").alias("n"))
    numbered = copies.select("row", "draw", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    numbered = numbered.select("row", F.xxhash64("draw", "copy").alias("draw"))
    return rows.where(~F.col("part").isin(full)).unionByName(numbered.withColumn("part", _range_of(F.col("draw"), parts)))


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard); they replace columns of those names.

    Parts come from hashes of whole rows, so a task that runs again deals its
    rows out as before, and reruns agree. Rows equal in every column are
    interchangeable; they go their own ways from their part on, and a part that
    they overfill is spread over all parts. Nulls are values like any other; an
    empty table stays empty.
    """
    total = docs.count()
    parts = max(1, -(-total // rows_per_part))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), *(F.col(f"`{name}`") for name in docs.columns)).alias("draw"))
    rows = rows.withColumn("part", _range_of(F.col("draw"), parts))
    sizes = _part_sizes(rows)
    if full := [part for part, size in sizes.items() if size > 2 * rows_per_part]:
        rows = _spread_copies(rows, full, parts)
        sizes = _part_sizes(rows)
    matrix = [{"part": part, "ends": ends} for part, ends in communication_matrix(sizes, shards, seed).items()]
    sends = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(matrix)), "array<struct<part: bigint, ends: array<bigint>>>")))

    # Equal rows have equal draws, but never equal places; the order that counts is drawn from the place.
    place = F.row_number().over(Window.partitionBy("part").orderBy("draw"))
    placed = rows.withColumn("draw", F.xxhash64(F.lit(seed + 1), "part", place))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy("draw"))).join(sends, "part")
    sent = ranked.select(
        "row",
        F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("shard"),
        F.xxhash64(F.lit(seed + 2), "draw").alias("draw"),
    ).withColumn("bin", _range_of(F.col("draw"), -(-parts // shards)))

    # A shard is ordered bin by bin; a bin's first slot is the number of rows in the bins before it.
    bins = sent.groupBy("shard", "bin").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bin")) - F.col("n")
    placed = sent.join(bins.select("shard", "bin", before.alias("before")), ["shard", "bin"])
    slot = F.col("before") + F.row_number().over(Window.partitionBy("shard", "bin").orderBy("draw")) - 1
    return with_added(placed.withColumn("slot", slot), "row", {"shard": F.col("shard"), "slot": F.col("slot")})
