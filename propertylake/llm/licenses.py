"""License notices in texts: a suffix automaton of notice words gives matching statistics, long matches are chained.

All notices share one automaton. Reading a text word by word keeps the
longest run of words ending here that occurs in some notice. Where such a
run breaks off it is a match; matches of one notice that follow each other in
the notice's order and stand close together are chained into one span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from propertylake.llm.text import plain_words

# Phrases that name a license wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Names that make a short notice by themselves. They count as spans, not as places of phrases.
NAMES = {
    "Apache License": "apache",
    "Apache 2.0": "apache",
    "MIT License": "mit",
    "BSD License": "bsd",
    "GNU GPL": "gpl",
    "Creative Commons Attribution": "cc-by",
    "Mozilla Public License": "mpl",
}

# Usual notices by license, as authors put them into files.
NOTICES = [
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache", "licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
]

# A match has at least this many words; chained matches lie at most GAP words apart, in text and notice.
MIN_MATCH, GAP = 3, 8
# A span counts when it covers this share of its notice.
MIN_COVER = 0.7


@dataclass
class State:
    length: int = 0
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    # (notice, index of the word after) for every occurrence of the state's runs.
    ends: list[tuple[int, int]] = field(default_factory=list)


class NoticeAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, sequences: list[list[bytes]]):
        self.sequences = sequences
        self.states = [State()]
        for number, words in enumerate(sequences):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.states[last].ends.append((number, end))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends.extend(state.ends)
        self.states[0].ends.clear()

    def _split(self, start: int, word: bytes, length: int) -> int:
        """The state for ``start``'s run plus ``word``, cut off from a longer one where needed."""
        old = self.states[start].next[word]
        if self.states[old].length == length:
            return old
        self.states.append(State(length, self.states[old].link, dict(self.states[old].next)))
        new = len(self.states) - 1
        self.states[old].link = new
        while start >= 0 and self.states[start].next.get(word) == old:
            self.states[start].next[word] = new
            start = self.states[start].link
        return new

    def _extend(self, last: int, word: bytes) -> int:
        length = self.states[last].length + 1
        if word in self.states[last].next:
            return self._split(last, word, length)
        self.states.append(State(length))
        new = len(self.states) - 1
        while last >= 0 and word not in self.states[last].next:
            self.states[last].next[word] = new
            last = self.states[last].link
        self.states[new].link = 0 if last < 0 else self._split(last, word, self.states[last].length + 1)
        return new

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(index after the word, state, length) of the longest known run that ends at each word, where there is one."""
        states, state, length, known = self.states, 0, 0, self.states[0].next
        for end, word in enumerate(words, 1):
            if word not in known:
                state = length = 0
                continue
            while word not in states[state].next:
                state = states[state].link
                length = states[state].length
            state = states[state].next[word]
            length += 1
            yield end, state, length


@dataclass
class Span:
    label: str
    start: int
    end: int
    cover: float


class LicenseScanner:
    def __init__(self, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES, names: dict[str, str] = NAMES):
        self.labels = [label for label, _ in notices] + list(phrases.values()) + list(names.values())
        self.first_phrase, self.first_name = len(notices), len(notices) + len(phrases)
        self.automaton = NoticeAutomaton([plain_words(text) for text in [*(text for _, text in notices), *phrases, *names]])
        sizes = [len(words) for words in self.automaton.sequences]
        self.sizes = sizes
        # Phrases and names that end wherever a state's runs do, with their lengths.
        self.phrases_at = [
            [(number, sizes[number]) for number in range(self.first_phrase, len(sizes)) if self._ends_with(state, number)]
            for state in range(len(self.automaton.states))
        ]

    def _ends_with(self, state: int, phrase: int) -> bool:
        wanted = self.automaton.sequences[phrase]
        for number, end in self.automaton.states[state].ends[:1]:
            return self.automaton.sequences[number][max(0, end - len(wanted)) : end] == wanted
        return False

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[Span]]:
        """Places of phrases as (first word, label), and spans that hold a name or cover most of a notice."""
        places, named, matches, before = [], [], [], (0, 0, 0)
        for end, state, length in self.automaton.statistics(words):
            for number, size in self.phrases_at[state]:
                if size <= length and number < self.first_name:
                    places.append((end - size, self.labels[number]))
                elif size <= length:
                    named.append(Span(self.labels[number], end - size, end, 1.0))
            if before[2] >= MIN_MATCH and (end != before[0] + 1 or length <= before[2]):
                matches.append(before)
            before = (end, state, length)
        if before[2] >= MIN_MATCH:
            matches.append(before)
        return places, self._chain(matches) + named

    def _chain(self, matches: list[tuple[int, int, int]]) -> list[Span]:
        # Per notice the open chain: start and end in the text, end in the notice, words covered.
        chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        for end, state, length in matches:
            for number, at in self.automaton.states[state].ends:
                if number >= self.first_phrase:
                    continue
                first, into, stop, covered = chains[number][-1] if chains[number] else (0, -GAP - 1, 0, 0)
                near = end - length - into <= GAP and 0 <= at - stop and at - length - stop <= GAP
                if near:
                    chains[number][-1] = (first, end, at, covered + min(length, end - into, at - stop))
                else:
                    chains[number].append((end - length, end, at, length))
        return [
            Span(self.labels[number], first, end, covered / self.sizes[number])
            for number, found in chains.items()
            for first, end, _, covered in found
            if covered >= MIN_COVER * self.sizes[number]
        ]


FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, start: long, stop: long, cover: double>>"
)


def license_notices(text: Column) -> Column:
    """A struct describing the license notices of ``text``; null counts as empty.

    ``n_base`` counts the places of the known phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start (words from 0).
    ``spans`` are the stretches that cover a notice or name a license, with the
    share covered; ``score`` is the best share, 1 where a phrase stands and 0 for none.
    """
    scanner = LicenseScanner()

    def describe(value: str | None) -> tuple:
        words = plain_words(value)
        places, spans = scanner.scan(words)
        starts = [start for start, _ in places]
        base = {label for _, label in places}
        score = 1.0 if places else max((span.cover for span in spans), default=0.0)
        return (
            len(words),
            len(places),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | {span.label for span in spans})),
            min(score, 1.0),
            [{"label": s.label, "start": s.start, "stop": s.end, "cover": min(s.cover, 1.0)} for s in spans],
        )

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in FOUND.split(", ")[:7]] + ["spans"]
        for batch in batches:
            found = pd.DataFrame([describe(value) for value in batch], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)
