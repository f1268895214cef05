"""Near duplicates by SimHash, found by bit-sliced comparison.

A fingerprint has a bit for each majority among the hashes of a text's
shingles. Fingerprints within a radius of differing bits agree on enough
blocks of bits that they meet under one key. Under a key, fingerprints lie in
lanes of 64: one machine word holds one bit of 64 fingerprints, so a handful
of bitwise operations adds that bit's differences to 64 counters at once, and
a word is abandoned when all its lanes have passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propertylake.llm.components import connected_components
from propertylake.llm.text import lower_spaced_words

BITS, LANES = 64, 64
HASH_SEED = 42
ALL = np.uint64(2**64 - 1)
# Blocks that must agree whatever the radius; more make rarer keys and more copies of each fingerprint.
AGREEING = 2
# Fingerprints compared in one piece; a fuller key is compared piece by piece.
PIECE = 4096
# Pairs of a fingerprint and a word that are compared at once.
SLICE = 1 << 15


def fingerprint_of(text: str | None, shingle: int) -> int:
    words = lower_spaced_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype("<u8"))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SLICE):
        octets = hashes[start : start + SLICE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of ``text`` as a signed long.

    Words are lower-cased runs between ASCII white space; a text of fewer
    words than ``shingle`` is one shingle, one without words (or null) has
    fingerprint 0.
    """

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(text, shingle) for text in batch], dtype="int64")

    return compute(text)


def _masks(radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree under one at least."""
    blocks = radius + AGREEING
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << end) - (1 << start) for start, end in zip(ends, ends[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, AGREEING)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _planes(lanes: np.ndarray) -> np.ndarray:
    """Words of bits: [word, bit] holds that bit of the 64 fingerprints of a row of ``lanes``."""
    bits = np.unpackbits(lanes.view(np.uint8).reshape(len(lanes), LANES, 8), axis=2, bitorder="little")
    octets = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    # A single word comes back in column order, which can't be read as whole words.
    return np.ascontiguousarray(octets).view("<u8")[..., 0]


def near_lanes(queries: np.ndarray, planes: np.ndarray, used: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of queries that are near some lane of their word, and those lanes as bits of a word.

    ``queries[i]`` is compared with the 64 lanes of ``planes[i]``, of which
    ``used[i]`` are filled.
    """
    levels = max(1, radius.bit_length())
    # Counters start so high that one difference too many carries out of the top level.
    start = (1 << levels) - 1 - radius
    counters = [np.full(len(queries), ALL if start >> level & 1 else 0, np.uint64) for level in range(levels)]
    index, passed = np.arange(len(queries)), ~used
    for bit in range(BITS):
        differs = planes[:, bit] ^ (np.uint64(0) - (queries >> np.uint64(bit) & np.uint64(1)))
        for level in range(levels):
            carry = counters[level] & differs
            counters[level] ^= differs
            differs = carry
        passed |= differs
        if bit % 8 == 7:
            live = passed != ALL
            if live.mean() < 0.5:
                index, passed, queries, planes = index[live], passed[live], queries[live], planes[live]
                counters = [counter[live] for counter in counters]
    near = passed != ALL
    return index[near], ~passed[near]


def _unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each pair; ``root`` leads every member straight to its group's least member."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def linked_groups(pieces: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints of ``pieces``, and for each the one that stands for its group within its piece."""
    sizes = np.array([len(piece) for piece in pieces])
    words = -(-sizes // LANES)
    first_word = np.cumsum(words) - words
    members = np.concatenate(pieces).astype(np.int64).view(np.uint64)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(members)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Where each fingerprint lies: its word and its lane there.
    word = first_word[piece] + place // LANES
    lanes, member_at = np.zeros((words.sum(), LANES), np.uint64), np.zeros((words.sum(), LANES), np.int64)
    lanes[word, place % LANES], member_at[word, place % LANES] = members, np.arange(len(members))
    used = np.bitwise_or.reduceat(np.uint64(1) << (place % LANES).astype(np.uint64), np.flatnonzero(place % LANES == 0))
    planes = np.concatenate([_planes(lanes[i : i + 1024]) for i in range(0, len(lanes), 1024)])
    root = np.arange(len(members))
    # Each fingerprint meets its own word and the later ones of its piece.
    until = (first_word + words)[piece]
    done = np.concatenate([[0], np.cumsum(until - word)])
    for start in range(0, done[-1], SLICE):
        task = np.arange(start, min(start + SLICE, done[-1]))
        query = np.searchsorted(done, task, side="right") - 1
        other = word[query] + task - done[query]
        index, near = near_lanes(members[query], planes[other], used[other], radius)
        bits = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, lane = np.nonzero(bits)
        _unite(root, query[index[hit]], member_at[other[index[hit]], lane])
    return members.view(np.int64), members[root].view(np.int64)


def linked_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``node``, ``other``) that connect all distinct values of column ``fingerprint`` within ``radius`` bits.

    Within a piece only one link per fingerprint is kept, to the one that
    stands for its group, so a large group gives no list of all its pairs.
    """
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(mask).alias("bits")) for i, mask in enumerate(_masks(radius)))))
    keyed = fingerprints.select("fingerprint").distinct().select("fingerprint", keys.alias("key")).select("fingerprint", "key.*")
    counts = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PIECE).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    # Every two parts of a full key meet in one piece; a key of one part has one piece.
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    met = keyed.join(counts, ["mask", "bits"]).select("fingerprint", "mask", "bits", own.alias("own"), other.alias("other"))
    piece = [F.col("mask"), F.col("bits"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    pieces = met.groupBy(*piece).agg(F.collect_list("fingerprint").alias("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                node, other = linked_groups(batch["members"].iloc[start : start + 2000].tolist(), radius)
                apart = node != other
                yield pd.DataFrame({"node": node[apart], "other": other[apart]})

    return pieces.select("members").mapInPandas(compare, "node long, other long")


def near_duplicate_groups(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """``fingerprint`` and ``root`` for every fingerprint that has neighbours and is not its group's root itself."""
    found = connected_components(linked_fingerprints(fingerprints, radius))
    return found.withColumnRenamed("node", "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, the one with the least ``key``; columns unchanged.

    Texts link when their fingerprints differ in ``radius`` bits or fewer, and
    groups are the connected texts. Rows with a null key come last; rows equal
    in every column count as copies. Texts without words form one group.
    """
    printed = docs.select(F.struct("*").alias("row"), fingerprint(F.col(text), shingle).alias("fingerprint"))
    groups = near_duplicate_groups(printed.select("fingerprint"), radius)
    rooted = printed.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = Window.partitionBy("root").orderBy(F.col("row")[key].asc_nulls_last(), F.xxhash64("row"))
    return rooted.withColumn("rank", F.row_number().over(first)).where("rank = 1").select("row.*")
