"""Rules, classifier, licenses, decontamination and URL lists against plain versions."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest

from propertylake.llm import decontamination, licenses, quality_classifier, queries, quality_rules, url_filter
from propertylake.llm.text import plain_words
from tests.conftest import data_root

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str) -> tuple:
    words = SPACED.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_measures_match_the_definition(spark, docs):
    extra = ["a b c d e f a b c d e", "x\nx\n\ny\nx", "é| <b>#</b>", "k k k k k k k k k k k k"]
    texts = [row.text for row in docs.where("length(text) < 5000 or text is null").collect()] + extra
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    rules = quality_rules.cascade(frame)
    found = frame.select("text", quality_rules.measured(frame.text, rules).alias("m")).select("text", "m.*").collect()
    for row in found:
        assert tuple(row)[1:6] == plain_measures(row.text or "")
        assert row.kept == (not any(rule.rejects(quality_rules.Measures(row.text)) for rule in quality_rules.RULES))


def test_cascade_puts_cheap_rejections_first(docs, repeated, empty):
    texts = ["short"] * 50 + ["a b c d e f g h i j k l " * 30] * 2
    assert quality_rules.order_rules(texts)[0].name == "fewer than 10 words"
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality_rules.keep_passing(repeated).count() == 2 * kept.count()
    assert quality_rules.keep_passing(empty).count() == 0


def test_classifier_tells_held_out_documents_apart(spark):
    folder = f"{data_root()}/sf0.1"
    scored = queries.run_quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and 0 <= row.score <= 1 for row in rows)
    good = np.array([row.quality == 1 for row in rows])
    accepted = np.array([row.predicted == 1 for row in rows])
    assert accepted[good].mean() > 0.97 and accepted[~good].mean() < 0.2


def test_classifier_scores_any_text_by_itself(docs, empty):
    network = quality_classifier.QualityNetwork(seed=3)
    texts = [row.text for row in docs.collect()]
    together = network.score(texts)
    alone = np.array([network.score([text])[0] for text in texts])
    assert np.allclose(together, alone, atol=1e-5) and len(network.score([])) == 0
    assert network.score([None]) == network.score([""])
    assert empty.select(quality_classifier.quality_score(empty.text, network)).count() == 0


def test_classifier_gradient():
    network = quality_classifier.QualityNetwork(seed=1)
    data = np.random.default_rng(0).integers(0, 256, (3, 40), dtype=np.uint8)
    bad = np.array([1, 0, 1], np.float32)

    def loss() -> float:
        z = network._badness(network._responses(data).max(axis=1))[0].astype(float)
        return float(np.mean(np.log1p(np.exp(z)) - bad * z))

    gradients = network._gradients(data, bad)
    for name in network.weights:
        at = np.unravel_index(np.abs(gradients[name]).argmax(), gradients[name].shape)
        network.weights[name][at] += 1e-2
        above = loss()
        network.weights[name][at] -= 2e-2
        below = loss()
        network.weights[name][at] += 1e-2
        assert (above - below) / 2e-2 == pytest.approx(gradients[name][at], rel=0.1, abs=1e-3)


def test_license_phrases_and_notices(spark, docs, empty):
    texts = {
        "Licensed under CC BY-NC 4.0, cc by": (2, 2, "cc-by", "cc-by"),
        "x. Released under the MIT license": (0, None, "", "mit"),
        "GNU General\nPublic License! All rights reserved.": (2, 1, "gpl,reserved", "gpl,reserved"),
        "the license of a general public house": (0, None, "", ""),
        " ".join(licenses.NOTICES[2][1].replace("hereby", "thereby").split()): (0, None, "", "mit"),
        None: (0, None, "", ""),
    }
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, found in frame.select("text", licenses.license_notices(frame.text)).collect():
        assert (found.n_base, found.first_word, found.base_labels, found.labels) == texts[text]
        assert found.n_words == len(plain_words(text)) and 0 <= found.score <= 1
    assert docs.select(licenses.license_notices(docs.text).alias("f")).where("f.n_base > 0").count() == 0
    assert empty.select(licenses.license_notices(empty.text)).count() == 0


def test_short_license_notices():
    texts = {
        "Licensed under the Apache License 2.0": {"apache"},
        "Apache-2.0": {"apache"},
        "Use is under the BSD license.": {"bsd"},
        "Under the terms of the Mozilla Public License 2.0": {"mpl"},
        "Licensed under the Example License 2.0": set(),
        "the license, version 2.0": set(),
    }
    scanner = licenses.LicenseScanner()
    for text, labels in texts.items():
        assert {span.label for span in scanner.scan(plain_words(text))[1]} == labels, text


def test_automaton_gives_matching_statistics():
    rng = np.random.default_rng(4)
    sequences = [[bytes([97 + c]) for c in rng.integers(0, 3, 12)] for _ in range(4)]
    automaton = licenses.NoticeAutomaton(sequences)
    text = [bytes([97 + c]) for c in rng.integers(0, 4, 300)]
    runs = {tuple(s[i:j]) for s in sequences for i in range(12) for j in range(i + 1, 13)}
    expected = {end: max((n for n in range(13) if tuple(text[end - n : end]) in runs), default=0) for end in range(1, 301)}
    found = {end: length for end, _, length in automaton.statistics(text)}
    assert found == {end: length for end, length in expected.items() if length}
    for end, state, length in automaton.statistics(text):
        run = text[end - length : end]
        places = {(n, j) for n, s in enumerate(sequences) for j in range(length, 13) if s[j - length : j] == run}
        assert set(automaton.states[state].ends) == places and len(automaton.states[state].ends) == len(places)


def plain_hits(words: list[bytes], items: dict[str, list[bytes]]) -> tuple[int, list[str]]:
    hit, found = set(), set()
    for item, asked in items.items():
        size = min(10, len(asked))
        for window in [asked[i : i + size] for i in range(len(asked) - size + 1)] if asked else []:
            for start in range(len(words) - size + 1):
                if words[start : start + size] == window:
                    hit |= set(range(start, start + size))
                    found.add(item)
    return len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [30, 200_000])
def test_contamination_equals_a_plain_search(spark, docs, empty, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    texts = [row.text for row in docs.orderBy("doc_id").collect()]
    passages = [" ".join((texts[i] or "").split()[3:25]) for i in range(8, 20)] + ["TWO, words", None, "", "one one"]
    benchmark = spark.createDataFrame([(i, text) for i, text in enumerate(passages)] + [(None, "one")], "item_id long, text string")
    items = {str(i): plain_words(text) for i, text in enumerate(passages)} | {"": [b"one"]}
    for row in decontamination.mark_contamination(docs.where("length(text) < 5000 or text is null"), benchmark).collect():
        assert (row.n_hit, row.hit_items) == plain_hits(plain_words(row.text), items)
        assert row.n_words == len(plain_words(row.text)) and row.shard == "old"
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert decontamination.drop_contaminated(empty, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def plain_verdict(url: str | None, rules) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return host, path, best and best.name, best.verdict if best else "allow" if host else "block"


def test_url_rules(spark):
    rules = [*queries.URL_RULES, url_filter.UrlRule("a.net", "", "block"), url_filter.UrlRule("a.net", "/x/yy", "allow")]
    hosts = ["org", "Example.org", "m.example.org", "xexample.org", "a.com", "com", "a.net", "b.a.net", ""]
    paths = ["", "/", "/es", "/es/", "/en/1", "/en/17/x", "/en/2?a=/en/1", "/fr/x#y", "/de/", "/x/yyz", "/x/y", "?q=://b.org/"]
    urls = [f"http://{host}{path}" for host in hosts for path in paths] + [None, "", "example.org/es/", "x\ny://org/"]
    frame = spark.createDataFrame([(url, 1) for url in urls], "url string, host int")
    judged = url_filter.judge_urls(frame, rules).collect()
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in judged} == {url: plain_verdict(url, rules) for url in urls}
    assert url_filter.judge_urls(frame.limit(0), rules).count() == 0
