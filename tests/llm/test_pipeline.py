"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
from tests.llm.conftest import made_up_words


def test_pipeline_keeps_good_new_documents_once_or_twice(spark, scratch):
    rng = random.Random(8)
    passage = " ".join(made_up_words(rng, 30))
    good = [" ".join(made_up_words(rng, rng.randint(80, 200))) for _ in range(150)]
    junk = ["#$%& 123 " * 40 + str(i) for i in range(60)]
    copies, leaks = [text + " end" for text in good[:20]], [f"{text} {passage} {text}" for text in good[20:25]]
    texts = good + junk + copies + leaks + [None, ""]
    rows = [(i, text, "en", ["a", "b", None][i % 3], len(text or "")) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{scratch}/documents.parquet")
    marks = [(i, int(text in good), 0) for i, text in enumerate(texts) if i % 3]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    kept = Counter(row.doc_id for row in found)
    assert set(kept.values()) <= {1, 2} and len(kept) > 80
    assert not set(kept) & set(range(150, 210)), "junk"
    assert not any(passage in (texts[i] or "") for i in kept)
    assert not any(len(set(pair) & set(kept)) > 1 for pair in zip(range(20), range(210, 230), strict=True)), "near copies"
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
