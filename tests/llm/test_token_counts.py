"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import sentencepiece

from propertylake.llm import token_counts

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
# Spaces in every place, marks that look like special tokens, scripts, and letters that touch digits or signs.
TEXTS = [
    None, "", " ", "\n", "a", " a  b ", "a\n\n b\r\n\tc", "<s>x</s> <unk>", "▁a ▁", "x²y½ 12ab3", "naïve Ĳssel×2÷3", "привет, мир!", "日本語の 文 章", "a b​c", "👩‍👩‍👧 ok\x00",
]


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    marks = ["the", "tion", "é", " ", "  ", "\n", ".", "();\r", "7", "²", "▁", "ß", "ж", "語", "-", "'"]
    return TEXTS + ["".join(rng.choice(marks) for _ in range(rng.randint(1, 60))) for _ in range(300)]


def plain_count(text: str | None) -> int:
    return len(sentencepiece.SentencePieceProcessor(model_proto=MODEL).encode(text or ""))


@pytest.mark.parametrize("frequent", [1e-6, 1e-2, 2])
def test_counts_equal_the_tokenizer(spark, docs, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    texts = spark.createDataFrame([(i, text, "old") for i, text in enumerate(made_up_texts() * 2)], "doc_id long, text string, n_tokens string")
    for frame, columns in ((texts, ["doc_id", "n_bytes", "n_tokens"]), (docs.drop("lang"), ["doc_id", "source", "n_chars", "shard", "size", "n_bytes", "n_tokens"])):
        counted = token_counts.count_tokens(frame, MODEL)
        assert counted.columns == columns
        got = {row.doc_id: (row.n_bytes, row.n_tokens) for row in counted.collect()}
        assert got == {row.doc_id: (len((row.text or "").encode()), plain_count(row.text)) for row in frame.collect()}


def test_repeated_rows_null_keys_and_empty_tables(repeated, empty):
    counted = token_counts.count_tokens(repeated, MODEL).select("doc_id", "n_tokens").collect()
    texts = repeated.select("doc_id", "text").collect()
    assert sorted(map(str, counted)) == sorted(f"Row(doc_id={row.doc_id}, n_tokens={plain_count(row.text)})" for row in texts)
    assert token_counts.count_tokens(empty, MODEL).count() == 0


def test_vocabularies_that_join_words_are_refused(monkeypatch):
    counter = token_counts.PieceCounter(MODEL)
    counter.check()
    monkeypatch.setattr(token_counts, "PRE_TOKEN", token_counts.re.compile(r"[a-m]+|[^a-m]+"))
    with pytest.raises(ValueError, match="pre-tokens"):
        counter.check()
