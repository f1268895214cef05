"""Scores of whole texts: plain word frequencies, and a suffix tree over words.

The tree's contexts are the one or two words before a token. A context is
kept if what followed it differs from what followed its own suffix, and every
token is scored from the longest kept context before it, smoothed towards the
shorter ones. Below the words lies the tree over letters, which tells apart
words that no learned text holds.

The tree grows with the corpus, so no task holds all of it. Documents are
dealt into blocks of bounded size. Each block numbers its words and runs of
words by hashes and sends its counts to the tasks that add them up; those
answer with the sums in the same order, so that no hash is sent back.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propertylake.llm.suffix_tree import SuffixTree
from propertylake.llm.text import lower_spaced_words, with_added

BLOCK_BYTES = 12_000_000
SMOOTHING = 0.1
# Stands for a text's end among the words, none of which is empty. It also stands before the first word.
END = b""
# For contexts of one word, and of two and more if given: the pseudo-counts with which each takes over its suffix's distribution.
PRIORS = (300.0,)
# How much the letters' chances count beside the corpus's words.
SPELLED_SHARE = 0.1
# Gains are added up as whole numbers of this part, so that sums do not depend on their order.
GAIN_UNIT = 1e-3
SENT = "bucket long, block long, sums binary"
ANSWERED = "block long, bucket long, sums binary, words long"


def _numbers(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) & ~np.uint64(3) | np.uint64(1)


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Numbers of runs of words. Their low 16 bits are 0, which saves room when they are sent; single words end in the bits 01."""
    number = before * np.uint64(0x9E3779B97F4A7C15) + word
    number = (number ^ (number >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (number ^ (number >> np.uint64(32))) & np.uint64(0xFFFFFFFFFFFF0000)


class Tokens:
    """The tokens of some texts, one after the other, with the run of words that ends at each."""

    def __init__(self, texts: list[str | None], longest: int):
        words: list[bytes] = []
        ends = []
        for text in texts:
            words += lower_spaced_words(text)
            words.append(END)
            ends.append(len(words))
        self.lengths = np.diff(ends, prepend=0)
        self.starts = np.array(ends, np.int64) - self.lengths
        coded = pa.array(words, pa.binary()).dictionary_encode()
        # The distinct words' numbers, and the place of every token's word among them.
        self.words, self.word = _numbers(coded.dictionary.to_numpy(zero_copy_only=False)), coded.indices.to_numpy()
        # The runs of one word, two and so on that end at each token, and the contexts of up to ``longest`` words: the runs before it.
        self.runs = [self.words[self.word]]
        self.contexts = []
        for length in range(longest):
            before = np.roll(self.runs[-1], 1)
            # No two words stand before a first word; 0 numbers no run.
            before[self.starts] = 0 if length else _numbers([END])[0]
            self.contexts.append(before)
            self.runs.append(_joined(before, self.runs[0]))


def places_in_order(keys: np.ndarray) -> np.ndarray:
    """The places of ``keys`` in rising order. Each place is sorted within its key's low bits, as plain sorting is much faster."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    both = np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64))
    order = (both & low).view(np.int64)
    found = keys[order]
    if np.any(found[1:] < found[:-1]):
        # Some keys differ in their low bits only. Stable sorting is fast where little is out of order.
        order = order[np.argsort(found, kind="stable")]
    return order


def add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the sum of each one's whole-numbered values, and the place of every given key among them."""
    order = places_in_order(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    first = np.flatnonzero(new)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0], place


def count_runs(runs: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``add_up`` of ones and zeros without the places. The free second bit holds the value, as plain sorting is much faster."""
    both = np.sort(runs | learned.astype(np.uint64) << np.uint64(1))
    keys = both & ~np.uint64(2)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat((both & np.uint64(2)).astype(np.int64) >> 1, first)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 8-byte numbers, all first bytes first and so on: like bytes lie together and compress well."""
    return np.ascontiguousarray(np.stack([column.view(np.int64) for column in columns], axis=1).view(np.uint8).T).tobytes()


def unpack(part: bytes, columns: int) -> list[np.ndarray]:
    rows = np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(8 * columns, -1).T).view(np.int64)
    return [column.copy() for column in rows.T]


def _sent(block: int, keys: np.ndarray, sums: np.ndarray, buckets: int) -> pa.Table:
    """A block's sums, cut by key into the buckets in which those of all blocks meet."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    packed = [pack(keys[a:b], sums[a:b]) for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)]
    return pa.table({"bucket": pa.array(bucket[cuts]), "block": pa.array([block] * len(cuts), pa.int64()), "sums": pa.array(packed, pa.binary())})


def _answers(sent: pa.Table, signs: bool) -> pa.Table:
    """The sums over all blocks (or just their signs) of the keys that each block sent, in its own order; block -1 gets the number of learned words."""
    parts = [unpack(part, 2) for part in sent["sums"].to_pylist()]
    keys, sums, place = add_up(np.concatenate([part[0] for part in parts]).view(np.uint64), np.concatenate([part[1] for part in parts]))
    words = np.count_nonzero((keys & np.uint64(1) == 1) & (sums > 0))
    totals = np.split((np.sign(sums) if signs else sums)[place], np.cumsum([len(part[0]) for part in parts])[:-1])
    return pa.table({
        "block": pa.array([*sent["block"].to_pylist(), -1], pa.int64()),
        "bucket": pa.array([*sent["bucket"].to_pylist(), -1], pa.int64()),
        "sums": pa.array([*map(pack, totals), b""], pa.binary()),
        "words": pa.array([*[None] * len(parts), words], pa.int64()),
    })


def _totals(place: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The answered sum of every key, given its place among the distinct ones."""
    parts = [unpack(part, 1)[0] for part in answers.sort_by("bucket")["sums"].to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *parts])[place]


def _learned(rows: pa.Table, tokens: Tokens) -> np.ndarray:
    return np.repeat(rows["learn"].to_numpy(), tokens.lengths).astype(np.int64)


def _counts(tokens: Tokens, answers: pa.Table) -> list[np.ndarray]:
    """How often the learned texts of all blocks hold each token's runs."""
    runs = np.concatenate([tokens.words, *tokens.runs[1:]])
    totals = _totals(add_up(runs, np.zeros(len(runs), np.int64))[2], answers)
    words, longer = np.split(totals, [len(tokens.words)])
    return [words[tokens.word], *np.split(longer, len(tokens.runs) - 1)]


def _followed(tokens: Tokens, counts: list[np.ndarray]) -> list[np.ndarray]:
    """How often each context of each token was followed by any token; 0 for two words where a text has only begun."""
    followed = [np.roll(count, 1) for count in counts[:-1]]
    for words, count in enumerate(followed):
        # The last token is an end, and each end also stands before a first word.
        count[tokens.starts] = 0 if words else counts[0][-1]
    return followed


def _gains(tokens: Tokens, learned: np.ndarray, counts: list[np.ndarray], total: int, priors: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Per context, how much likelier it makes the learned tokens after it than its suffix does, each token judged as if it were not learned."""
    chance = np.maximum(counts[0], 1) / max(total, 1)
    keys, gains = [], []
    for context, seen, before, prior in zip(tokens.contexts, counts[1:], _followed(tokens, counts), priors, strict=True):
        gain = np.log((np.maximum(seen - 1, 0) / chance + prior) / (np.maximum(before - 1, 0) + prior))
        keys.append(context[before > 1])
        gains.append((np.rint(gain / GAIN_UNIT).astype(np.int64) * learned)[before > 1])
        chance = np.where(before > 0, (seen + prior * chance) / (before + prior), chance)
    return np.concatenate(keys), np.concatenate(gains)


def _log_sum(count: np.ndarray, logs: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(count), logs)


def score_texts(docs: DataFrame, tree: SuffixTree, text: str = "text", learn: str = "learn", priors: tuple[float, ...] = PRIORS) -> DataFrame:
    """``docs`` without ``text`` and ``learn``, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are a text's lower-cased words and its end. Counts come from rows
    where ``learn`` is true. ``base_score`` adds up log10 of each token's
    smoothed share; ``n_known`` counts the tokens seen in learning. ``score``
    is the text's log10 probability by the suffix tree over words, with
    contexts of up to as many words as there are ``priors``. Its root smooths
    the words' counts towards the chance that ``tree`` gives their letters.

    Words count by hashes of 62 random bits; two words of one hash, of which a
    billion words hold 0.1 pairs on average, would share their count.

    Null texts count as empty. Repeated rows are rows like any other. Added
    columns replace those of the same name. An empty table gives an empty one.
    """
    learned_words = F.when(F.col(learn), F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1)
    size, total = docs.agg(*(F.coalesce(F.sum(part), F.lit(0)) for part in (F.octet_length(text), learned_words))).first()
    blocks = int(size // BLOCK_BYTES) + 1
    row = F.struct(*(name for name in docs.columns if name not in (text, learn)))
    dealt = docs.select(row.alias("row"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    # All steps below share this one shuffle of the texts.
    by_block = dealt.withColumn("block", F.pmod(F.xxhash64("row", "text"), F.lit(blocks)).cast("long")).groupBy("block")
    new_words = SPELLED_SHARE * (total + 1)
    shipped = docs.sparkSession.sparkContext.broadcast(tree)

    def count(rows: pa.Table) -> pa.Table:
        tokens = Tokens(rows["text"].to_pylist(), len(priors))
        keys, counts = count_runs(np.concatenate(tokens.runs), np.tile(_learned(rows, tokens), len(tokens.runs)))
        return _sent(rows["block"][0].as_py(), keys, counts, blocks)

    def weigh(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(rows["text"].to_pylist(), len(priors))
        counts = _counts(tokens, answers)
        keys, gains, _ = add_up(*_gains(tokens, _learned(rows, tokens), counts, total, priors))
        return _sent(rows["block"][0].as_py(), keys, gains, blocks)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = rows["text"].to_pylist()
        tokens = Tokens(texts, len(priors))
        of_gains = answers["gains"].to_numpy()
        counts = _counts(tokens, answers.filter(pa.array(~of_gains)))
        followed = _followed(tokens, counts)
        # The contexts that were weighed, in the same order.
        judged = [np.flatnonzero(before > 1) for before in followed]
        contexts = np.concatenate([context[at] for context, at in zip(tokens.contexts, judged, strict=True)])
        gain = _totals(add_up(contexts, np.zeros(len(contexts), np.int64))[2], answers.filter(pa.array(of_gains)))
        gains = np.split(gain, np.cumsum([len(at) for at in judged])[:-1])

        # Natural logarithms: the letters of a very long word have a chance too small for a plain number.
        spelled = np.log(new_words) + np.log(10) * shipped.value.score_tokens(texts)
        chance = _log_sum(counts[0], spelled) - np.log(total + new_words)
        for seen, before, prior, at, gain in zip(counts[1:], followed, priors, judged, gains, strict=True):
            kept = at[gain > 0]
            chance[kept] = _log_sum(seen[kept], np.log(prior) + chance[kept]) - np.log(before[kept] + prior)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, tokens.starts)

        return pa.table({
            "row": rows["row"],
            "n_tokens": tokens.lengths,
            "n_known": per_text((counts[0] > 0).astype(np.int64)),
            "counts": per_text(np.log10(counts[0] + SMOOTHING)),
            "score": per_text(chance / np.log(10)),
        })

    def answer_counts(sent: pa.Table) -> pa.Table:
        return _answers(sent, signs=False)

    def answer_gains(sent: pa.Table) -> pa.Table:
        return _answers(sent, signs=True)

    counted = by_block.applyInArrow(count, SENT).groupBy("bucket").applyInArrow(answer_counts, ANSWERED)
    counts = counted.where("block >= 0").select("block", "bucket", "sums", F.lit(False).alias("gains"))
    weighed = by_block.cogroup(counts.groupBy("block")).applyInArrow(weigh, SENT)
    gains = weighed.groupBy("bucket").applyInArrow(answer_gains, ANSWERED).where("block >= 0").select("block", "bucket", "sums", F.lit(True).alias("gains"))
    found = [T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known")] + [T.StructField(name, T.DoubleType()) for name in ("counts", "score")]
    scored = by_block.cogroup(counts.unionByName(gains).groupBy("block")).applyInArrow(score, T.StructType([dealt.schema["row"], *found]))

    distinct = counted.where("block < 0").agg(F.sum("words")).scalar()
    norm = F.log10(total + SMOOTHING * (distinct + 1))
    added = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known"),
        "train_tokens": F.lit(total).cast("long"),
        "base_score": F.col("counts") - F.col("n_tokens") * norm,
        "score": F.col("score"),
    }
    return with_added(scored, "row", added)
