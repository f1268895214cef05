"""Distances between sources against a loop over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from propertylake.llm import source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, count long, term string"


def plain_divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    """Columns lang, source, part, item, value and rank; ``rows`` are (lang, source, text)."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    result = set()
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= min_docs]
        sources = [source for a, source in counts if a == lang]

        def shares(count: Counter) -> dict[str, int]:
            size = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 2) // size for term in kept}

        share = {source: shares(counts[lang, source]) for source in sources}
        usual = shares(sum((counts[lang, source] for source in sources), Counter()))

        def distance(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        for source in sources:
            own = share[source]
            pairs = [(-sum(distance(own[t], share[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            typical = [(-distance(own[t], usual[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
            for part, found, last in (("pair", pairs, None), ("term", typical, top)):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found)[:last], 1)}
    return result


def table(spark, docs):
    """The shared documents in three languages, one of them without terms, and a source that uses none."""
    langs = {0: "en", 1: None, 2: "en"}
    rows = [(row.doc_id, langs[row.doc_id % 3], row.source, row.text, 1, "old") for row in docs.collect()]
    rows += [(-1, "xx", "a", "1 2 3", 1, ""), (-2, "xx", "b", None, 1, ""), (-3, "en", "silent", "...", 1, ""), (-4, "en", "mar", "Ä ä Ça-va ça " * 30, 1, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), [(row[1], row[2], row[3]) for row in rows]


@pytest.mark.parametrize("block,min_docs", [(4096, 2), (16, 2), (4096, 10), (4096, 10**6)])
def test_equals_a_loop_over_terms(spark, docs, monkeypatch, block, min_docs):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    frame, rows = table(spark, docs)
    got = source_divergence.source_divergence(frame, min_docs=min_docs, top=5).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == plain_divergence(rows, min_docs, 5)


def test_repeated_rows_and_empty_tables(spark, docs, empty):
    frame, rows = table(spark, docs)
    got = source_divergence.source_divergence(frame.unionByName(frame), min_docs=4, top=3).collect()
    assert {tuple(row) for row in got} == plain_divergence(rows * 2, 4, 3)
    assert source_divergence.source_divergence(empty).count() == 0
