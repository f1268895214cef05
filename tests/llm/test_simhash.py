"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from propertylake.llm import simhash


def plain_fingerprint(text: str | None, shingle: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints: list[int], radius: int) -> dict[int, int]:
    root = {f: f for f in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if root[b] < root[a] and (a ^ b).bit_count() <= radius:
                    root[a], changed = root[b], True
    return root


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_match_the_definition(docs):
    got = docs.select("text", simhash.fingerprint(docs.text)).collect()
    assert all(value == signed(plain_fingerprint(text)) for text, value in got)


def near_fingerprints() -> list[int]:
    rng = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            values.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    return sorted(values)


def check_groups(spark, radius):
    values = near_fingerprints()
    frame = spark.createDataFrame([(signed(v),) for v in values] * 2, "fingerprint long")
    moved = {row.fingerprint: row.root for row in simhash.near_duplicate_groups(frame, radius).collect()}
    expected = plain_groups(values, radius)
    same = {}
    for value in values:
        same.setdefault(expected[value], set()).add(moved.get(signed(value), signed(value)))
    assert all(len(roots) == 1 for roots in same.values())
    assert len({root for roots in same.values() for root in roots}) == len(same)


def test_groups_equal_all_pairs(spark):
    for radius in (1, 3, 6):
        check_groups(spark, radius)


def test_full_keys_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 3)
    check_groups(spark, 3)


def test_bit_sliced_distances():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 1, dtype=np.uint64)
    members = np.unique(base ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 9, 300, dtype=np.uint64)))
    nodes, roots = simhash.linked_groups([members.view(np.int64), np.array([8, 10], np.int64)], 2)
    expected = plain_groups([int(m) for m in members], 2)
    assert len(set(roots[:-2])) == len(set(expected.values())) and roots[-1] == roots[-2]
    assert set(nodes[:-2]) == set(members.view(np.int64))


@pytest.mark.parametrize("words", [1, 2, 1024, 1025])
def test_any_number_of_words_is_compared(words):
    """One piece per word, each of two fingerprints that lie one bit apart."""
    pieces = [np.array([4 * i, 4 * i + 1], np.int64) for i in range(words)]
    nodes, roots = simhash.linked_groups(pieces, 1)
    assert nodes.tolist() == [v for piece in pieces for v in piece] and roots.tolist() == [piece[0] for piece in pieces for _ in piece]


def test_one_row_of_each_group_stays(docs, repeated, empty):
    kept = simhash.drop_near_duplicates(docs)
    texts = {row.doc_id: row.text for row in docs.collect()}
    root = plain_groups([plain_fingerprint(text) for text in texts.values()], 3)
    first = {}
    for key, text in sorted(texts.items()):
        first.setdefault(root[plain_fingerprint(text)], key)
    assert sorted(row.doc_id for row in kept.collect()) == sorted(first.values())
    assert kept.columns == docs.columns
    assert simhash.drop_near_duplicates(repeated).count() == len(first)
    assert simhash.drop_near_duplicates(empty).count() == 0
