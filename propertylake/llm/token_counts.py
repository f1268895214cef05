"""Token counts of documents without tokenizing them.

No piece of the vocabulary reaches from one pre-token into the next, so a
text's tokens are those of its pre-tokens. The pieces of each distinct
pre-token are counted once and joined to the frequencies per document.

Frequent pre-tokens are looked up in a dictionary that every task holds. It has
those that make up ``FREQUENT`` of the corpus by length, as far as the parts
that they are frequent in show, so at most 1 / ``FREQUENT`` entries and all with
twice that share. Only the others are joined, and none of those can fill a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propertylake.llm.text import with_added
from propertylake.session import shared_dir

FREQUENT = 5e-7
# Longest pre-token, in characters, that the dictionary takes.
LONGEST = 32
# Spaces belong to what follows them; Latin letters, line feeds and all else never share a piece.
PRE_TOKEN = re.compile(r" *(?:[A-Za-zÀ-ɏ]+|[^A-Za-zÀ-ɏ \n]+|\n)| +")
SPACE = "▁"


def pre_tokens(text: str | None) -> list[str]:
    """The pre-tokens of a text, with the space that the vocabulary puts before it; none for an empty text or null."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


class PieceCounter:
    """Counts the pieces of pre-tokens under a SentencePiece model, given as the model file's bytes."""

    def __init__(self, model: bytes):
        self.model = model

    def __reduce__(self):
        return PieceCounter, (self.model,)

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def before(self) -> int:
        return len(self.processor.encode("\n"))

    def check(self) -> None:
        """Raise an error if the vocabulary has pieces that reach over pre-tokens, or changes the text first."""
        pieces = self.processor
        special = (pieces.is_control, pieces.is_unknown, pieces.is_byte, pieces.is_unused)
        whole = (pieces.id_to_piece(i).replace(SPACE, " ") for i in range(pieces.get_piece_size()) if not any(test(i) for test in special))
        if not all(PRE_TOKEN.fullmatch(piece) for piece in whole) or pieces.normalize(" ﬁ  Ĳ\n") != "▁▁ﬁ▁▁Ĳ\n":
            raise ValueError("the tokenizer's pieces do not keep to pre-tokens")

    def count(self, parts: list[str]) -> list[int]:
        """Pieces of each pre-token. The line feed before it keeps the model from adding a space of its own."""
        return [len(ids) - self.before for ids in self.processor.encode(["\n" + part for part in parts], num_threads=1)]


def frequent_pre_tokens(docs: DataFrame, text: str) -> list[str]:
    """Short pre-tokens that surely make up ``FREQUENT`` of all text, among them all short ones with twice that share.

    Each part of the corpus reports those frequent within it; what goes
    unreported is less than ``FREQUENT`` of the corpus for any pre-token.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, size = Counter(), 0
            for value in batch["text"]:
                seen.update(pre_tokens(value))
                size += len(value or "") + 1
            often = [(part, n) for part, n in seen.items() if len(part) <= LONGEST and n * len(part) >= FREQUENT * size]
            if often:
                yield pd.DataFrame(often, columns=["part", "n"])

    size = docs.agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 1)).first()[0] or 0
    counts = docs.select(F.col(text).alias("text")).mapInPandas(tally, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return [row.part for row in counts.where(F.col("n") * F.length("part") >= FREQUENT * size).select("part").collect()]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_bytes`` (UTF-8) and ``n_tokens``; they replace columns of those names.

    The counts are those of the SentencePiece model itself, without begin and
    end tokens. Null and empty texts have 0 tokens; repeated rows are counted
    each; an empty table stays empty.
    """
    shared_dir(docs.sparkSession)
    counter = PieceCounter(model)
    counter.check()
    frequent = frequent_pre_tokens(docs, text)
    known = dict(zip(frequent, counter.count(frequent), strict=True))

    @F.pandas_udf("known long, rest array<struct<part string, n int>>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, rests = [], []
            for value in batch:
                parts = Counter(pre_tokens(value))
                rest = [(part, n) for part, n in parts.items() if part not in known]
                found.append(sum(n * known[part] for part, n in parts.items() if part in known))
                rests.append(rest)
            yield pd.DataFrame({"known": pd.Series(found, dtype="int64"), "rest": pd.Series(rests, dtype=object)})

    @F.pandas_udf("int")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()), dtype="int32")

    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(others.alias("row"), size.alias("n_bytes"), look_up(F.col(text)).alias("found"))
    # The stored rows keep their numbers, whatever is computed again later.
    rows = rows.select("row", "n_bytes", "found.*", F.monotonically_increasing_id().alias("id")).checkpoint()
    rest = rows.select("id", F.inline("rest"))
    counted = rest.select("part").distinct().withColumn("pieces", pieces("part"))
    sums = rest.join(counted, "part").groupBy("id").agg(F.sum(F.col("n") * F.col("pieces")).alias("joined"))
    tokens = F.col("known") + F.coalesce("joined", F.lit(0))
    return with_added(rows.join(sums, "id", "left"), "row", {"n_bytes": F.col("n_bytes"), "n_tokens": tokens})
