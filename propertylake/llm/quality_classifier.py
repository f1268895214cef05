"""Text quality classifier: a byte-level convolutional network in NumPy.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over the bytes; each filter's strongest response in a chunk feeds a
small dense layer that rates how poor the chunk looks. The poorest chunk
decides, so junk is found wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chunks have 2 * HALF bytes and start every HALF bytes.
HALF, WIDTH, FILTERS, HIDDEN = 256, 5, 16, 16
# Half chunks convolved at once; keeps the responses in the processor's cache.
SLICE = 16
# Labelled texts used for fitting, and the longest text among them.
FIT_ROWS, FIT_CHARS = 1500, 50_000


class QualityNetwork:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "dense": rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
            "dense_bias": np.zeros(HIDDEN, np.float32),
            "out": rng.normal(0, 0.3, HIDDEN).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    def _responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at all but the last WIDTH - 1 bytes of each row."""
        size = data.shape[1] - WIDTH + 1
        total = np.zeros((len(data), size, FILTERS), np.float32)
        tapped = np.empty_like(total)
        for tap in range(WIDTH):
            # Bytes are always in range; "clip" only spares take() a checked copy.
            np.take(self.weights["filters"][tap], data[:, tap : tap + size], axis=0, out=tapped, mode="clip")
            total += tapped
        return total

    def _badness(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.weights["dense"] + self.weights["dense_bias"], 0)
        return hidden @ self.weights["out"] + self.weights["out_bias"], hidden

    def rate(self, halves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Badness of every chunk, each text's first chunk, and each chunk's first half."""
        pooled = np.concatenate([self._responses(halves[i : i + SLICE]).max(axis=1) for i in range(0, len(halves), SLICE)])
        last = np.append(first[1:], len(halves)) - 1
        joined = np.maximum(pooled, np.roll(pooled, -1, axis=0))
        joined[last] = pooled[last]
        # A text's last half belongs to the chunk before it, unless it is the only one.
        is_chunk = np.ones(len(halves), bool)
        is_chunk[last[last > first]] = False
        starts = np.cumsum(is_chunk)[first] - 1
        return self._badness(joined[is_chunk])[0], starts, np.flatnonzero(is_chunk)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is of good quality; null counts as empty."""
        if not len(texts):
            return np.zeros(0)
        badness, starts, _ = self.rate(*cut(texts))
        return 1 / (1 + np.exp(np.clip(np.maximum.reduceat(badness, starts).astype(float), -30, 30)))

    def _gradients(self, chunks: np.ndarray, bad: np.ndarray) -> dict[str, np.ndarray]:
        responses = self._responses(chunks)
        at = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, at[:, None], axis=1)[:, 0]
        badness, hidden = self._badness(pooled)
        error = (1 / (1 + np.exp(-np.clip(badness, -30, 30))) - bad) / len(chunks)
        to_hidden = np.outer(error, self.weights["out"]) * (hidden > 0)
        to_pooled = to_hidden @ self.weights["dense"].T
        filters = np.zeros_like(self.weights["filters"])
        for tap in range(WIDTH):
            np.add.at(filters[tap], (np.take_along_axis(chunks, at + tap, axis=1), np.arange(FILTERS)), to_pooled)
        return {
            "filters": filters,
            "dense": pooled.T @ to_hidden,
            "dense_bias": to_hidden.sum(axis=0),
            "out": hidden.T @ error,
            "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[str], good: np.ndarray, epochs: int = 16, batch: int = 64, rate: float = 0.01, seed: int = 0) -> QualityNetwork:
        """Learn from each text's poorest chunk, and from a random chunk of good texts, where every chunk is good."""
        rng, good = np.random.default_rng(seed), np.asarray(good, dtype=bool)
        halves, first = cut(texts)
        moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            badness, starts, half_of = self.rate(halves, first)
            ends = np.append(starts[1:], len(badness))
            poorest = [start + badness[start:end].argmax() for start, end in zip(starts, ends, strict=True)]
            other = rng.integers(starts, ends)[good]
            chunks = half_of[np.concatenate([poorest, other])]
            of = np.concatenate([np.arange(len(texts)), np.flatnonzero(good)])
            order = rng.permutation(len(chunks))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                data = self._windows(halves, chunks[chosen], first, of[chosen])
                gradients = self._gradients(data, (~good[of[chosen]]).astype(np.float32))
                step += 1
                for name, gradient in gradients.items():
                    mean, square = moments[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    scale = rate / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
                    self.weights[name] -= (scale * mean).astype(np.float32)
        return self

    @staticmethod
    def _windows(halves: np.ndarray, chunks: np.ndarray, first: np.ndarray, of: np.ndarray) -> np.ndarray:
        """The bytes of whole chunks; the second half is empty where the text has only one."""
        after = np.append(first[1:], len(halves))[of]
        second = np.where((chunks + 1 < after)[:, None], halves[np.minimum(chunks + 1, len(halves) - 1)], 0)
        return np.concatenate([halves[chunks][:, :HALF], second], axis=1)


def cut(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Half chunks of all texts as rows, each followed by the WIDTH - 1 bytes after it, and each text's first row."""
    encoded = [(text or "").encode() for text in texts]
    counts = np.array([len(data) // HALF + 1 for data in encoded])
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    joined = b"".join(data.ljust(count * HALF, b"\0") for data, count in zip(encoded, counts, strict=True))
    rows = np.frombuffer(joined, np.uint8).reshape(-1, HALF)
    after = np.roll(rows[:, : WIDTH - 1], -1, axis=0)
    after[first - 1] = 0
    return np.concatenate([rows, after], axis=1), first


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = FIT_ROWS
) -> QualityNetwork:
    """Fit on at most ``max_rows`` labelled documents of up to ``FIT_CHARS`` characters, chosen by a hash of their key.

    Rows without a label, key or text are left out. Without any labelled row
    the network is untrained and every score says little.
    """
    labelled = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("label_key"), F.col(label).cast("int").alias("label"))
    short = docs.where(F.length(text) <= FIT_CHARS).select(F.col(key).alias("label_key"))
    chosen = labelled.join(short, "label_key", "left_semi").orderBy(F.xxhash64("label_key"), "label_key", "label").limit(max_rows)
    texts = docs.select(F.col(key).alias("label_key"), F.col(text).alias("fit_text"))
    rows = texts.join(F.broadcast(chosen), "label_key").where("fit_text is not null").collect()
    rows.sort(key=lambda row: (row.label_key, row.fit_text, row.label))
    network = QualityNetwork()
    return network.fit([row.fit_text for row in rows], np.array([row.label == 1 for row in rows])) if rows else network


def quality_score(text: Column, network: QualityNetwork) -> Column:
    """The probability that ``text`` is of good quality, from its whole length; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            # Few texts at a time: the cut copies are as large as the texts.
            yield pd.Series(np.concatenate([network.score(texts[i : i + 500]) for i in range(0, len(texts), 500)] or [np.zeros(0)]))

    return score(text)
