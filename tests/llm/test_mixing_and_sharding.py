"""Source mixes and random shards: targets, sizes and uniformity."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from propertylake.llm import mixing, queries, sharding

WEIGHTS, SHARE = [3, 1, 2], 1.5


def plain_targets(sizes: dict, share: float) -> dict:
    """Share out by weight, cap, and share the rest out again."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: WEIGHTS[i % 3] for i, name in enumerate(order)}
    target, left, still = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while still and left > 1e-9:
        part = left / sum(weight[name] for name in still)
        left = 0.0
        for name in list(still):
            target[name] += part * weight[name]
            if target[name] >= 2 * sizes[name]:
                left += target[name] - 2 * sizes[name]
                target[name] = 2.0 * sizes[name]
                still.discard(name)
    return target


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs, queries.count_words("text"), WEIGHTS, SHARE).collect()
    sizes, taken, most = defaultdict(int), defaultdict(int), defaultdict(int)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode().split()) and 0 <= row["copies"] <= 2
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
        most[row["source"]] = max(most[row["source"]], row["size"])
    expected = plain_targets(sizes, SHARE)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(expected[row["source"]])
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 1.5 * most[source]
    assert sum(expected.values()) == pytest.approx(SHARE * sum(sizes.values()))


def test_mix_is_the_same_again_under_other_partitions(docs):
    runs = [mixing.mix(frame, queries.count_words("text"), WEIGHTS, SHARE) for frame in (docs, docs.repartition(7, "text"))]
    first, second = ({row.doc_id: row.copies for row in run.collect()} for run in runs)
    assert first == second


def test_copies_are_whole_rows(docs, empty):
    """Columns that bear the mix's own names come through unchanged."""
    rows = docs.withColumns({"copy": F.lit("old"), "target": F.lit("old"), "size": F.lit("old")})
    wrapped = rows.select(F.struct("*").alias("row"), "source", queries.count_words("text").alias("words"))
    mixed = mixing.mix(wrapped, F.col("words"), WEIGHTS, SHARE)
    out = mixing.take_copies(mixed, "row")
    assert out.columns == rows.columns and {(row.copy, row.target, row.size) for row in out.collect()} == {("old",) * 3}
    assert Counter(row.doc_id for row in out.collect()) == Counter({row.row.doc_id: row.copies for row in mixed.collect() if row.copies})
    assert mixing.mix(empty, queries.count_words("text"), WEIGHTS, SHARE).count() == 0


def slots_of(rows) -> dict[int, list[int]]:
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    return slots


@pytest.mark.parametrize("rows_per_part", [10, 1000])
def test_shards_have_equal_counts_and_gapless_slots(docs, repeated, empty, rows_per_part):
    for frame in (docs, repeated):
        placed = sharding.shuffle_into_shards(frame, 5, rows_per_part=rows_per_part).collect()
        slots = slots_of(placed)
        assert Counter(row.doc_id for row in placed) == Counter(row.doc_id for row in frame.collect())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and set(slots) == set(range(5))
        assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.shuffle_into_shards(empty, 5).count() == 0


def test_shards_are_uniform(spark):
    """Over many seeds every row reaches every shard about equally often, in every place."""
    rows = spark.range(40).withColumnRenamed("id", "doc_id")
    seen = np.zeros((40, 4))
    for seed in range(25):
        for row in sharding.shuffle_into_shards(rows, 4, seed=seed, rows_per_part=9).collect():
            seen[row.doc_id, row.shard] += 1
    assert ((seen - 25 / 4) ** 2 / (25 / 4)).sum() < 200  # chi-square, about 120 expected


def test_copies_part_ways(spark):
    """Two equal rows meet in a shard about as often as chance has it, and not side by side."""
    rows = spark.range(4000).unionByName(spark.range(4000))
    places = defaultdict(list)
    for row in sharding.shuffle_into_shards(rows, 8, rows_per_part=1000).collect():
        places[row.id].append((row.shard, row.slot))
    together = [abs(one[1] - other[1]) for one, other in places.values() if one[0] == other[0]]
    assert 400 < len(together) < 600 and sum(gap == 1 for gap in together) < 10


def test_very_many_equal_rows_are_spread_over_parts(spark):
    rows = spark.range(3000).select((F.col("id") * (F.col("id") % 3)).alias("id"))
    placed = sharding.shuffle_into_shards(rows, 4, rows_per_part=100)
    found = placed.collect()
    assert Counter(row.id for row in found) == Counter(row.id for row in rows.collect())
    assert Counter(row.shard for row in found) == dict.fromkeys(range(4), 750)
    assert all(200 < n < 300 for n in Counter(row.shard for row in found if row.id == 0).values())


def test_drawn_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(0)
    drawn = np.array([sharding.hypergeometric(30, 50, 20, rng) for _ in range(20_000)])
    plain = np.random.default_rng(1).hypergeometric(30, 50, 20, 20_000)
    assert drawn.mean() == pytest.approx(plain.mean(), abs=0.06) and drawn.std() == pytest.approx(plain.std(), abs=0.06)
    assert sharding.hypergeometric(10**12, 10**12, 1000, rng) in range(350, 650)


def test_shards_run_without_python_workers(docs):
    placed = sharding.shuffle_into_shards(docs.select(F.col("doc_id"), F.length("text")), 3)
    assert "Python" not in placed._jdf.queryExecution().toString()
