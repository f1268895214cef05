"""Find benchmark passages in documents by a prefix-filtered join on word windows.

Every benchmark item is cut into windows of consecutive words. A document
holds a window only if it holds the window's rarest word, so that word alone
is looked up; where it stands, the window's place follows from the word's
position in it, and the words there are compared one to one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propertylake.llm.text import plain_words, with_added

WINDOW = 10
# Words of benchmark text per block. A block goes to every executor whole
# (about 100 MB); a larger benchmark takes several blocks.
BLOCK_WORDS = 200_000


@dataclass
class WindowBlock:
    """Windows of some items: by words, the items they come from; by rarest word, the windows and its index in them."""

    items: dict[tuple[bytes, ...], set[str]] = field(default_factory=lambda: defaultdict(set))
    anchors: dict[bytes, list[tuple[int, tuple[bytes, ...]]]] = field(default_factory=lambda: defaultdict(list))

    def vocabulary(self) -> set[bytes]:
        return {word for window in self.items for word in window}

    def anchor(self, frequency: dict[bytes, int]) -> None:
        """Order each window's words by rarity and file the window under the rarest."""
        for window in self.items:
            at = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
            self.anchors[window[at]].append((at, window))


def window_blocks(benchmark: DataFrame, window: int, item: str, text: str) -> Iterator[WindowBlock]:
    """The benchmark's windows, in blocks of bounded size; one block at least."""
    block, size = WindowBlock(), 0
    for item_id, value in benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), text).toLocalIterator():
        words = plain_words(value)
        if size and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = WindowBlock(), 0
        size += len(words)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            block.items[tuple(words[start : start + window])].add(item_id)
    yield block


def word_frequency(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` stands in all ``docs``."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.iloc[:, 0]:
                counts.update(filter(wanted.value.__contains__, plain_words(value)))
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    counted = docs.select(text).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counted.collect()}


def find_windows(words: list[bytes], block: WindowBlock) -> tuple[list[tuple[int, int]], set[str]]:
    """Stretches of ``words`` (start, end) that equal a window, and the items those windows come from."""
    spans, items = set(), set()
    for place in [i for i, word in enumerate(words) if word in block.anchors]:
        for at, window in block.anchors[words[place]]:
            start, end = place - at, place - at + len(window)
            if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                spans.add((start, end))
                items |= block.items[window]
    return sorted(spans), items


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``hit_items``; they replace columns of those names.

    ``n_hit`` counts the words inside any benchmark window and ``hit_items``
    lists the ids (as text) of the items found. An item shorter than
    ``window`` words is one window; an empty or null item has none. Null
    documents have no words. Repeated rows are marked alike.
    """
    context = docs.sparkSession.sparkContext
    parts = docs.select(F.struct("*").alias("row"))
    found = []
    for number, block in enumerate(window_blocks(benchmark, window, item, item_text)):
        block.anchor(word_frequency(docs, text, block.vocabulary()))
        block.anchors.default_factory = block.items.default_factory = None
        parts = parts.withColumn(f"found{number}", _search(context.broadcast(block))(F.col("row")[text]))
        found.append(f"found{number}")
    spans = F.array_sort(F.concat(*(F.col(name).spans for name in found)))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen.stop, span.stop).alias("stop"),
            (seen.n + F.greatest(F.lit(0).cast("long"), span.stop - F.greatest(seen.stop, span.start))).alias("n"),
        ),
        lambda seen: seen.n,
    )
    items = F.array_sort(F.array_distinct(F.concat(*(F.col(name)["items"] for name in found))))
    return with_added(parts, "row", {"n_words": F.col("found0.n_words"), "n_hit": covered, "hit_items": items})


def _search(block):
    @F.pandas_udf("n_words long, spans array<struct<start: long, stop: long>>, items array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words in map(plain_words, batch):
                spans, items = find_windows(words, block.value)
                rows.append((len(words), [{"start": start, "stop": stop} for start, stop in spans], sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, columns unchanged."""
    row = docs.select(F.struct("*").alias("row"), F.col(options.get("text", "text")).alias("text"))
    marked = mark_contamination(row, benchmark, **{**options, "text": "text"})
    return marked.where("n_hit = 0").select("row.*")
