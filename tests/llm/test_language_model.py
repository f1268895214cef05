"""Suffix tree and word frequencies against plain counts, and the model's gain on held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from propertylake.llm import queries, suffix_tree, word_scores
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tree(docs):
    return suffix_tree.fit_suffix_tree(docs)


def test_tree_is_a_distribution_over_texts(tree):
    """After any context the shares of all bytes, each in its symbol, add up to 1."""
    assert np.allclose((10.0 ** tree.log_share).sum(axis=1), 1, atol=1e-4)
    assert np.allclose(np.bincount(suffix_tree.SYMBOL_OF, 10.0**tree.byte_share), 1)
    assert 1 < len(tree.log_share) < suffix_tree.CONTEXTS


def test_scores_follow_the_longest_kept_suffix(tree):
    expected = []
    texts = ["Ta méor", None, "", "x", "taor  TA\nta"]
    for text in texts:
        symbols = [0] * 3
        for token in [*(word + b" " for word in (text or "").encode().lower().split()), b"\n"]:
            expected.append(0.0)
            for byte in token:
                symbols.append(int(suffix_tree.SYMBOL_OF[byte]))
                a, b, c, symbol = symbols[-4:]
                expected[-1] += tree.log_share[tree.state_of[a << 12 | b << 6 | c], symbol] + tree.byte_share[byte]
    assert np.allclose(tree.score_tokens(texts), expected, atol=1e-4)


def test_counts_do_not_depend_on_slices(docs, tree, monkeypatch):
    texts = [row.text for row in docs.limit(60).collect()]
    whole = tree.score_tokens(texts)
    monkeypatch.setattr(suffix_tree, "SLICE", 50)
    assert np.allclose(tree.score_tokens(texts), whole)


def plain_scores(texts, learned, tree, priors):
    """Each text's log10 probability by counts kept in dictionaries."""
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    runs, followed = Counter(), Counter()

    def places(found):
        """Every token with its contexts, the shorter first; None stands for the void before a text."""
        for i, word in enumerate(found):
            yield word, [(found[i - 1] if i else None,), *([(found[i - 2] if i > 1 else None, found[i - 1])] if i else [])]

    for found, learn in zip(tokens, learned, strict=True):
        for word, contexts in places(found) if learn else ():
            for context in [(), *contexts]:
                runs[*context, word] += 1
                followed[context] += 1
    total = followed[()]
    new = word_scores.SPELLED_SHARE * (total + 1)

    gains = Counter()
    for found, learn in zip(tokens, learned, strict=True):
        for word, contexts in places(found) if learn else ():
            chance = runs[word,] / total
            for context, prior in zip(contexts, priors, strict=False):
                seen, before = runs[*context, word], followed[context]
                own = (seen - 1 + prior * chance) / (before - 1 + prior)
                gains[context] += round(math.log(own / chance) / word_scores.GAIN_UNIT)
                chance = (seen + prior * chance) / (before + prior)

    spelled, scores = iter(10.0 ** tree.score_tokens(texts)), []
    for found in tokens:
        scores.append(0.0)
        for word, contexts in places(found):
            chance = (runs[word,] + new * next(spelled)) / (total + new)
            for context, prior in zip(contexts, priors, strict=False):
                if gains[context] > 0:
                    chance = (runs[*context, word] + prior * chance) / (followed[context] + prior)
            scores[-1] += math.log10(chance)
    return scores


@pytest.mark.parametrize(("block_bytes", "priors"), [(10**9, (300.0,)), (20_000, (300.0,)), (20_000, (500.0, 5.0))])
def test_scores_match_plain_counts_of_all_contexts(docs, tree, monkeypatch, block_bytes, priors):
    """However many blocks share the work. The columns bear names that the scores use themselves."""
    monkeypatch.setattr(word_scores, "BLOCK_BYTES", block_bytes)
    rows = docs.selectExpr("doc_id as block", "text", "doc_id % 4 != 0 as learn", "source as row", "1 as score")
    got = {row.block: row.score for row in word_scores.score_texts(rows, tree, priors=priors).collect()}
    asked = rows.collect()
    expected = plain_scores([row.text for row in asked], [row.learn for row in asked], tree, priors)
    assert np.allclose([got[row.block] for row in asked], expected, rtol=1e-6)


def test_packed_sums_come_back():
    keys, sums, place = word_scores.add_up(np.array([7, 2**63 + 5, 7, 1], np.uint64), np.array([2, -4, 3, 0]))
    assert place.tolist() == [1, 2, 1, 0]
    assert keys.tolist() == [1, 7, 2**63 + 5] and sums.tolist() == [0, 5, -4]
    counted = word_scores.count_runs(np.array([5, 2**63, 5, 9, 5], np.uint64), np.array([1, 1, 0, 0, 1]))
    assert [part.tolist() for part in counted] == [[5, 9, 2**63], [2, 0, 1]]
    again = word_scores.unpack(word_scores.pack(keys, sums), 2)
    assert again[0].view(np.uint64).tolist() == keys.tolist() and again[1].tolist() == sums.tolist()
    assert [len(part) for part in word_scores.add_up(keys[:0], sums[:0])] == [0, 0, 0]


@pytest.mark.parametrize("bits", [0, 3, 20, 63])
def test_keys_are_ordered_by_all_their_bits(bits):
    """Also where many keys are alike in their high bits; equal keys keep their order."""
    keys = np.random.default_rng(bits).integers(0, 2**bits, 5000, np.uint64) | np.uint64(2**63)
    assert word_scores.places_in_order(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    assert word_scores.places_in_order(keys[:0]).tolist() == []


def check_scores(frame, tree):
    rows = frame.select("doc_id", "text").collect()
    tokens = [[*(row.text or "").encode().lower().split(), None] for row in rows]
    counts = Counter(token for row, found in zip(rows, tokens, strict=True) if row.doc_id is None or row.doc_id % 3 for token in found)
    total = sum(counts.values())
    expected = Counter()
    for row, found in zip(rows, tokens, strict=True):
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        expected[row.doc_id, len(found), sum(t in counts for t in found), total, round(base, 4)] += 1
    learned = frame.selectExpr("doc_id", "text", "doc_id is null or doc_id % 3 != 0 as learn", "source")
    got = word_scores.score_texts(learned, tree).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == expected


def test_word_frequencies_match_plain_counts(docs, repeated, empty, tree, monkeypatch):
    check_scores(docs, tree)
    monkeypatch.setattr(word_scores, "BLOCK_BYTES", 20_000)
    check_scores(repeated, tree)
    assert word_scores.score_texts(empty.selectExpr("doc_id", "text", "true as learn"), tree).count() == 0


def test_held_out_texts_are_likelier_than_their_letters_in_another_order(spark):
    documents = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    tree = suffix_tree.fit_suffix_tree(documents.where("doc_id % 10 != 0"))
    texts = [row.text.lower() for row in documents.where("doc_id % 10 = 0").collect()]
    backwards = [" ".join(word[::-1] for word in text.split()) for text in texts]
    assert tree.score_tokens(texts).sum() > 0.9 * tree.score_tokens(backwards).sum()
    rows = queries.run_language_scores(spark, f"{data_root()}/sf0.01").where("held_out").collect()
    assert all(row.score < 0 for row in rows)
    # Closer than word frequencies, though these give every unseen word the same share.
    assert sum(row.score for row in rows) > 0.95 * sum(row.base_score for row in rows)


def test_word_order_counts(spark):
    """Held-out texts are clearly likelier than the same words shuffled."""
    documents = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("doc_id", "text")
    learned = documents.where("doc_id % 10 != 0")
    shuffled = "concat_ws(' ', shuffle(split(trim(text), '[ \\\\t\\\\n]+'), 7)) as text"
    asked = documents.where("doc_id % 10 = 0").selectExpr("'as written' as kind", "text")
    asked = asked.union(asked.selectExpr("'shuffled' as kind", shuffled))
    rows = learned.selectExpr("'learned' as kind", "text", "true as learn").union(asked.selectExpr("*", "false as learn"))
    scored = word_scores.score_texts(rows, suffix_tree.fit_suffix_tree(learned)).groupBy("kind").sum("score").collect()
    total = dict(map(tuple, scored))
    assert total["as written"] > 0.9 * total["shuffled"]
