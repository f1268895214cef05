"""Rule-based quality filter: a cascade that tries the rule with the most rejections per cost first."""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propertylake.llm.text import spaced_words

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode()
# Texts on which the rules are timed; it sets their order only, never a verdict.
SAMPLE_ROWS = 500


class Measures:
    """The measures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return spaced_words(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any run of five words that stands at least twice in the text."""
        words = self.words
        windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
        if len(set(windows)) == len(windows):
            return 0
        seen, covered, end = Counter(windows), 0, 0
        for start, window in enumerate(windows):
            if seen[window] > 1:
                covered += start + WINDOW - max(start, end)
                end = start + WINDOW
        return covered

    @cached_property
    def capital_share(self) -> float:
        letters = len(self.data) - len(self.data.translate(None, _LETTERS))
        capitals = len(self.data) - len(self.data.translate(None, _CAPITALS))
        return capitals / letters if letters else 0.0


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


def _short(m: Measures) -> bool:
    return m.n_words < 10


def _repeats(m: Measures) -> bool:
    return 100 * m.n_repeat_words > 20 * m.n_words


def _symbols(m: Measures) -> bool:
    return 100 * m.n_symbols > 30 * m.n_words


def _long_words(m: Measures) -> bool:
    return m.word_chars > 25 * m.n_words


def _repeated_lines(m: Measures) -> bool:
    return 2 * m.n_dup_lines > len(m.lines)


def _capitals(m: Measures) -> bool:
    return m.capital_share > 0.6


RULES = [
    Rule("fewer than 10 words", _short),
    Rule("over 20% of words in repeated passages", _repeats),
    Rule("over 30 symbols per 100 words", _symbols),
    Rule("words over 25 characters on average", _long_words),
    Rule("over half of the lines repeated", _repeated_lines),
    Rule("over 60% capitals", _capitals),
]


def order_rules(texts: list[str | None], rules: list[Rule] = RULES) -> list[Rule]:
    """Order ``rules`` by rejections per second over sample ``texts``; rules that reject none go by cost."""
    rated = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Measures(text)) for text in texts)
        cost = time.perf_counter() - began
        rated.append((-rejected / max(cost, 1e-9), cost, rule))
    return [rule for _, _, rule in sorted(rated, key=lambda r: r[:2])]


def cascade(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` in the order that a random sample of about ``sample_rows`` texts of ``docs`` suggests."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    return order_rules([row[0] for row in docs.select(text).sample(share, seed=1).collect()], rules)


def passes(text: Column, rules: list[Rule]) -> Column:
    """Whether ``text`` passes every rule; stops at the first that rejects it."""

    @F.pandas_udf("boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([not any(rule.rejects(m) for rule in rules) for m in map(Measures, batch)], dtype=bool)

    return judge(text)


def keep_passing(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, columns unchanged.

    Null and empty texts have no words and are rejected by the length rule.
    Repeated rows are judged alike and all kept or all dropped.
    """
    return docs.where(passes(F.col(text), cascade(docs, rules, text)))


def measured(text: Column, rules: list[Rule]) -> Column:
    """A struct of every measure of ``text`` and ``kept``, the cascade's verdict; null counts as empty."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, kept boolean")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for m in map(Measures, batch):
                kept = not any(rule.rejects(m) for rule in rules)
                rows.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, kept))
            yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept"])

    return measure(text)
