"""Strict finds against Python's patterns, and what the trees add; all data is made up for the tests."""

from __future__ import annotations

import random
import re

from propertylake.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PLAIN.items():
        for found in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", found[0])
            passes = {
                "email": True,
                "ip": all(int(part) <= 255 for part in found[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if passes[kind]:
                out.append((kind, found.start(), found.end()))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["a", "é", "𝄞", "@", ".", "_", "-", " ", "+", "(", ")", "1", "25", "255", "256", "0", "b.c", "x@y.zz", "4111111111111111", "10.0.0.1", "+1 (555) 010-9999", "%", "\n"]
    texts: list[str | None] = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)]
    return [*texts, None, "", "1" * 40_000, "a." * 20_000 + "@", "x@" + "a." * 20_000 + "b", "1 " * 20_000, "4111 1111-1111 1111 and 4111 1111-1111  1111"]


def test_strict_finds_match_the_patterns(spark):
    frame = spark.createDataFrame([(text,) for text in made_up_texts()], "text string").repartition(8)
    for text, found in frame.select("text", personal_data.strict_spans(frame.text)).collect():
        assert [tuple(span) for span in found] == plain_spans(text), (text or "")[:200]


def test_trees_add_look_alikes_and_redaction_covers_all(spark, docs, empty):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        number = "".join(rng.choices("0123456789", k=15))
        card = next(number + d for d in "0123456789" if luhn(number + d))
        rows.append((f"word {i} pay by card {card} soon, order 12-34-{rng.randint(100, 999)}",))
    odd = "pay by card 4111111111111112 soon"
    frame = spark.createDataFrame([*rows, (odd,), (None,)], "text string")
    looks = personal_data.learn_looks(frame)
    assert set(looks.values()) == {"card"}
    found = {row[0]: row[1] for row in frame.select("text", personal_data.personal_spans(frame.text, looks)).collect()}
    assert not found[odd].strict and [tuple(span) for span in found[odd].added] == [("card", 12, 28)]
    redacted = [row.text for row in personal_data.redact(frame).collect()]
    assert redacted[-2:] == ["pay by card <card> soon", None] and redacted[0].startswith("word 0 pay by card <card> soon, order 12-34-")
    assert personal_data.learn_looks(docs) == {} and personal_data.redact(empty).count() == 0


def test_data_beside_other_numbers_and_unknown_forms_are_added(spark):
    """All numbers and addresses are made up; the cards are well-known test numbers."""
    card, other, phone = "4111111111111111", "5500000000000004", "+1 (826) 555-0181"
    expected = {
        f"{card} {other}": [("card", card), ("card", other)],
        f"on {card} 123 é": [("card", card)],
        "1234 4111 1111 1111 1111": [("card", "4111 1111 1111 1111")],
        f"𝄞 {phone} 190.137.223.204 du": [("phone", phone)],
        f"{phone} 4111 1111 1111 1111": [("card", "4111 1111 1111 1111"), ("phone", phone)],
        "ask 826-555-0181 or (826) 555-0182": [("phone", "(826) 555-0182"), ("phone", "826-555-0181")],
        "Tel. 555-0199, 030 1234567": [("phone", "030 1234567"), ("phone", "555-0199")],
        "an jörg.müller@example.com.": [("email", "jörg.müller@example.com")],
        f"{card}, {phone}, a@example.com, 10.0.0.1": [],
        "order 12-34-567 of 01.02.2024, pages 100 200 300 400 500": [],
        "12 34 56 78 90 12 34 56 78 90 12 34 56": [],
    }
    frame = spark.createDataFrame([(text,) for text in expected], "text string")
    for text, found in frame.select("text", personal_data.personal_spans(frame.text, {})).collect():
        assert sorted((kind, text[start:stop]) for kind, start, stop in found.added) == expected[text], text
    redacted = {row.text for row in personal_data.redact(frame).collect()}
    assert {"<card> <card>", "𝄞 <phone> <ip> du", "an <email>."} <= redacted


def test_no_python_workers(spark, docs):
    planned = docs.select(personal_data.personal_spans(docs.text, {"at 0 0 1 1 0 0": "email"}))
    assert "Python" not in planned._jdf.queryExecution().toString()
