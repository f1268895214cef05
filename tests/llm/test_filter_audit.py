"""The filter audit against running every order over every document."""

from __future__ import annotations

import re
from itertools import permutations

from propertylake.llm import filter_audit


def plain_failures(docs: list[tuple]) -> list[set[str]]:
    """``docs`` are (key, text) under distinct keys."""
    first = {}
    for key, text in sorted(docs, key=lambda doc: doc[0]):
        first.setdefault(text or "", key)
    found = []
    for key, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < key,
        }
        found.append({name for name, failed in checks.items() if failed})
    return found


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    """``docs`` are (key, text, part)."""
    fails, result = plain_failures([doc[:2] for doc in docs]), set()
    for part in {doc[2] or "" for doc in docs}:
        own = [(doc[0], failed) for doc, failed in zip(docs, fails, strict=True) if (doc[2] or "") == part]
        lines, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [key for key, failed in left if name in failed]
                redundant = sum(name in failed for _, failed in own) - len(removed)
                left = [(key, failed) for key, failed in left if name not in failed]
                shapley[name] += len(removed)
                lost = [sum(labels.get(key, (0, 0))[i] == 1 for key in removed) for i in (0, 1)]
                lines.append((part, order, step, len(left), len(removed), redundant, sum(failed == {name} for _, failed in own), *lost))
        result |= {(*line, shapley[line[1][line[2] - 1]]) for line in lines}
    return result


def table(spark, docs):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [row.text for row in docs.collect()] + [long, long, long + " #", long.upper(), "same " * 150, long + "\n" + long]
    rows = [(i, text, ["en", None, "", "fr"][i % 4]) for i, text in enumerate(texts)]
    labels = {i: (i % 2 if i % 3 else None, int(i % 5 == 0)) for i in range(0, len(rows) + 9, 2)}
    frame = spark.createDataFrame([(*row, "old", 1) for row in rows], "doc_id long, text string, lang string, good string, n long")
    return rows, labels, frame.repartition(3), spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int")


def test_equals_running_every_order(spark, docs):
    rows, labels, frame, marks = table(spark, docs)
    got = filter_audit.audit_filters(frame, marks.unionByName(marks)).collect()
    assert len(got) == 3 * 600 and {tuple(row) for row in got} == plain_audit(rows, labels)


def test_repeated_rows_and_null_keys(spark, empty):
    long = " ".join(f"w{i}" for i in range(120))
    rows = [(None, long, "en"), (4, long, "en"), (4, long, "en"), (None, "x", "fr"), (None, "x", "fr")]
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"), marks)
    last = {row.part: row.kept for row in got.where("filter_order = 'EABCD' and step = 1").collect()}
    assert last == {"en": 1, "fr": 1}
    assert filter_audit.audit_filters(empty, marks).count() == 0


def test_fields_do_not_overflow():
    total = filter_audit.unpacked(filter_audit.packed_outcomes(0b10101) * (2**62) + filter_audit.packed_outcomes(0))
    assert total.max() == 2**62 + 1 and total[..., 0].min() == 1
