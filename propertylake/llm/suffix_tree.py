"""Language model: a probabilistic suffix tree over the bytes of lower-cased words.

The tree holds contexts of up to ``DEPTH`` symbols. A longer context gets a
state of its own only if what follows it differs clearly from what follows
its longest kept suffix; its distribution is smoothed towards that one. Words
are scored from the longest kept suffix before each of their symbols.

Bytes are grouped into 64 symbols, so that all counts of a corpus of any size
fit in 64 ** (DEPTH + 1) numbers; a byte's share within its symbol completes
the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propertylake.llm.text import lower_spaced_words

SYMBOLS, BITS, DEPTH = 64, 6, 3
CONTEXTS, CODES = SYMBOLS**DEPTH, SYMBOLS ** (DEPTH + 1)
# Pseudo-counts with which a context takes over its suffix's distribution.
PRIOR = 5.0
# A context is kept if its own distribution makes what followed it this much likelier (natural logarithm).
DIVERGENCE = 20.0
# Bytes of text that are turned into symbols at once.
SLICE = 4_000_000
# A space follows every word, so a line break is free to mark a text's end and the void before it.
END = b"\n"


def _symbol(byte: int) -> int:
    if byte == END[0]:
        return 0
    if byte >= 0xC0:
        return 31
    if byte >= 0x80:
        return 32 + byte % 32
    char = chr(byte)
    if char == " ":
        return 1
    if "a" <= char <= "z":
        return 2 + byte - ord("a")
    return 28 if char.isdigit() else 29 if char in ".," else 30


SYMBOL_OF = np.array([_symbol(byte) for byte in range(256)], np.int32)


@dataclass
class Symbols:
    """Texts as one row of bytes, each text after DEPTH ends and before one."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def contexts(self) -> np.ndarray:
        """The number of the DEPTH symbols before each byte from DEPTH on."""
        symbols = SYMBOL_OF[self.data]
        context = symbols[: len(symbols) - DEPTH]
        for back in range(1, DEPTH):
            context = (context << BITS) | symbols[back : len(symbols) - DEPTH + back]
        return context


def encode(texts: list[str | None]) -> Iterator[Symbols]:
    """``texts`` in order, in pieces of about SLICE bytes; texts stay whole."""
    waiting: list[bytes] = []
    size = 0
    for number, text in enumerate(texts, 1):
        # The empty last word gives every real one its space.
        waiting.append(b" ".join([*lower_spaced_words(text), b""]))
        size += len(waiting[-1])
        if size >= SLICE or number == len(texts):
            lengths = np.array([len(data) for data in waiting])
            ends = np.cumsum(lengths + DEPTH)
            void = END * DEPTH
            yield Symbols(np.frombuffer(void + void.join(waiting) + END, np.uint8), ends - lengths, ends)
            waiting, size = [], 0


class SuffixTree:
    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        """``codes`` number a context and the symbol after it; from CODES on they number single bytes."""
        followed = np.zeros(CODES, np.float32)
        grams = codes < CODES
        followed[codes[grams]] = counts[grams]
        by_byte = np.ones(256)
        by_byte[codes[~grams] - CODES] += counts[~grams]
        self.byte_share = np.log10(by_byte / np.bincount(SYMBOL_OF, by_byte, SYMBOLS)[SYMBOL_OF])

        # Counts after every context, longest contexts first; a context's suffix leaves out its oldest symbol.
        levels = [followed.reshape(CONTEXTS, SYMBOLS)]
        for _ in range(DEPTH):
            longer = levels[-1].reshape(SYMBOLS, -1, SYMBOLS)
            levels.append(longer.sum(axis=0, dtype=np.float64))
        root = levels[-1][0] + 1
        states = [root / root.sum()]
        state_of = np.zeros(1, np.int32)
        for counted in levels[-2::-1]:
            shorter = len(state_of)
            longer_state = np.tile(state_of, SYMBOLS)
            table = np.array(states)
            for oldest in range(SYMBOLS):
                part = counted[oldest * shorter : (oldest + 1) * shorter].astype(np.float64)
                suffix = table[state_of]
                own = (part + PRIOR * suffix) / (part.sum(axis=1, keepdims=True) + PRIOR)
                kept = np.flatnonzero((part * np.log(own / suffix)).sum(axis=1) > DIVERGENCE)
                longer_state[oldest * shorter + kept] = len(states) + np.arange(len(kept))
                states.extend(own[kept])
            state_of = longer_state
        self.state_of = state_of
        self.log_share = np.log10(np.array(states)).astype(np.float32)

    def score_tokens(self, texts: list[str | None]) -> np.ndarray:
        """The log10 probability of every word and of each text's end, one after the other, given what stands before."""
        scores = []
        for symbols in encode(texts):
            state, data = self.state_of[symbols.contexts()], symbols.data[DEPTH:]
            each = self.log_share.ravel()[state * SYMBOLS + SYMBOL_OF[data]] + self.byte_share[data]
            first = np.zeros(len(each) + 1, np.int8)
            first[symbols.starts - DEPTH] = first[np.flatnonzero(data == ord(" ")) + 1] = 1
            # What lies between two texts is summed apart and left out.
            first[symbols.ends + 1 - DEPTH] = 2
            bounds = np.flatnonzero(first)
            scores.append(np.add.reduceat(np.append(each, 0.0), bounds)[first[bounds] == 1])
        return np.concatenate(scores or [np.zeros(0)])


def fit_suffix_tree(docs: DataFrame, text: str = "text") -> SuffixTree:
    """Count every context of every text in ``docs`` and grow the tree. Null texts count as empty."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        followed, by_byte = np.zeros(CODES, np.int64), np.zeros(256, np.int64)
        for batch in batches:
            for symbols in encode(batch.iloc[:, 0].tolist()):
                code = (symbols.contexts() << BITS) | SYMBOL_OF[symbols.data[DEPTH:]]
                void = (symbols.ends[:-1, None] + np.arange(1, DEPTH)).ravel() - DEPTH
                followed += np.bincount(np.delete(code, void), minlength=CODES)
                by_byte += np.bincount(symbols.data, minlength=256)
        every = np.concatenate([followed, by_byte])
        codes = np.flatnonzero(every)
        yield pd.DataFrame({"code": codes, "n": every[codes]})

    counted = docs.select(text).mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return SuffixTree(counted["code"].to_numpy(), counted["n"].to_numpy())
