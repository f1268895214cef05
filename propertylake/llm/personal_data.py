"""Personal data in texts: strict formats, and further finds selected by boosted trees. SQL functions and MLlib only.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers that pass their checks. They take each run of characters whole, so
they miss a card beside another number or a phone number before an address.
Looser generators therefore propose overlapping parts of such runs, and forms
the strict patterns do not know, such as local phone numbers. Proposals that
pass a check of their own are added to the strict finds. Gradient-boosted
trees learn from the format and context of all proposals which looks pass
almost always, with a threshold per kind set on documents they have not seen;
proposals of such looks are added even if they fail, as a mistyped card does.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propertylake.session import shared_dir

KINDS = ["email", "ip", "card", "phone"]

# Possessive loops keep Java's matcher linear in time and flat in stack on any text. Where a run of characters could
# begin a match only at its start, the look-behind spares trying the rest of it; \G lets it begin after the last match.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# What a text needs to hold any match that can pass its check; spares most texts the search for places.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}

# Loose proposals of each kind. They match no characters themselves but look ahead, so that proposals may overlap.
_WORD = r"[\p{IsLatin}0-9._%+-]"
_DOTTED = r"[0-9]++(?:\.[0-9]++){3}"
_FOURS = r"[0-9]{4}(?:[\x20-]?[0-9]{4}){3}"
# Between the digits of a phone number; a space before an IP address or a card ends it.
_BETWEEN = rf"(?:[().-]|\x20(?!{_DOTTED}|{_FOURS})){{0,3}}"
# With a country code; +1 is always followed by ten digits.
_ABROAD = rf"\+1(?:{_BETWEEN}[0-9]){{10}}(?![0-9])|\+[0-9](?:{_BETWEEN}[0-9]){{7,14}}(?![0-9])"
# Ten digits as 3-3-4, or an area code with its leading 0 and further groups, each behind the same separator.
_LOCAL_PHONE = (
    r"(?:1[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
    r"|\(?0[0-9]{1,4}\)?([\x20.-])[0-9]{2,8}(?:\2[0-9]{2,4}){0,3}(?![0-9])"
)
PROPOSED = {
    "email": rf"(?<!{_WORD})(?=({_WORD}++@[\p{{IsLatin}}0-9-]++(?:\.[\p{{IsLatin}}0-9-]++)*+))",
    "ip": rf"(?<![0-9.])(?=({_DOTTED}))",
    "card": r"(?<![0-9])(?=([0-9](?:[\x20-]?[0-9]){15,18}(?![0-9])))",
    "phone": rf"(?<![0-9+(])(?<![0-9][.-])(?=({_ABROAD}|{_LOCAL_PHONE}|[0-9](?:{_BETWEEN}[0-9]){{6,14}}(?![0-9])))",
}
PROPOSAL_HINTS = HINTS | {"phone": r"[0-9](?:[\x20().-]{0,3}[0-9]){6}"}
# Inside longer runs of numbers only the usual layouts tell a card: no separators, or groups of four.
CARD_LAYOUT = r"^(?:[0-9]{16,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1?[0-9]{1,3})?)$"
PHONE_CONTEXT = r"(?i)(?<![a-z])(?:phone|telephone|tel|telefon|telefono|call|fax|mobile|cell)[^A-Za-z0-9]*$"
CONTEXT = r"(?i)(?:mail|contact|write|phone|tel|call|fax|mobile|card|visa|pay|ip|host|server)[^A-Za-z]*$"
CONTEXT_CHARS = 20
FEATURES = ["of_kind", "digits", "marks", "letters", "dots", "plus", "context"]
# The look of a phone number that begins with a plus.
ABROAD_LOOK = "^phone .* 1 [01]$"

SPAN = "struct<start: int, stop: int, value: string>"
# Share of passing proposals that a kind's threshold must reach on unseen documents.
PRECISION = 0.95


def _places(text: Column, pattern: str, hint: str) -> Column:
    """Start, stop (code points) and text of every match, in order; empty for texts without ``hint``."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("value")))

    def add(seen: Column, match: Column) -> Column:
        start = seen.at + match.gap
        stop = start + F.length(match.value)
        span = F.struct(start.alias("start"), stop.alias("stop"), match.value.alias("value"))
        return F.struct(stop.alias("at"), F.concat(seen.spans, F.array(span)).alias("spans"))

    nothing = F.array().cast(f"array<{SPAN}>")
    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    # The piece after the last match has no match beside it.
    real = F.filter(found, lambda match: match.value.isNotNull())
    return F.when(text.rlike(hint), F.aggregate(real, begin, add, lambda seen: seen.spans)).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """Array of (kind, start, stop) for every match that passes its check, by kind and then start; empty for null."""
    text = F.coalesce(text, F.lit(""))
    found = []
    for kind in KINDS:
        passed = F.filter(_places(text, PATTERNS[kind], HINTS[kind]), lambda span: _valid(kind, span.value))
        found.append(F.transform(passed, lambda span: F.struct(F.lit(kind).alias("kind"), span.start.alias("start"), span.stop.alias("stop"))))
    return F.concat(*found)


def _overlapping_places(text: Column, pattern: str, hint: str) -> Column:
    """Start, stop and text of what ``pattern`` sees ahead (its first group) from each place it matches, in order."""
    both = F.struct(F.split(text, pattern, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("matches"))

    def pair(cut: Column) -> Column:
        gaps = F.transform(cut.pieces, lambda piece: F.length(piece))
        # Every piece but the first ends at a match; a match at the very start cuts nothing off.
        gaps = F.when(F.size(cut.pieces) > F.size(cut.matches), gaps).otherwise(F.concat(F.array(F.lit(0)), gaps))
        return F.zip_with(gaps, cut.matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("value")))

    found = F.transform(F.array(both), pair)[0]

    def add(seen: Column, match: Column) -> Column:
        start = seen.at + match.gap
        span = F.struct(start.alias("start"), (start + F.length(match.value)).alias("stop"), match.value.alias("value"))
        return F.struct(start.alias("at"), F.concat(seen.spans, F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    real = F.filter(found, lambda match: match.value.isNotNull())
    return F.when(text.rlike(hint), F.aggregate(real, begin, add, lambda seen: seen.spans)).otherwise(begin.spans)


def _card_lengths(span: Column) -> Column:
    """The parts of a proposed card that begin with it and end with a group of digits, of 16 to 19 digits."""

    def part(digits: int) -> Column:
        value = F.regexp_extract(span.value, rf"^[0-9](?:[\x20-]?[0-9]){{{digits - 1}}}(?![0-9])", 0)
        return F.struct(span.start.alias("start"), (span.start + F.length(value)).alias("stop"), value.alias("value"))

    return F.filter(F.array(*map(part, range(16, 20))), lambda found: found.value != "")


def _passes(kind: str, value: Column, before: Column) -> Column:
    """Whether a proposal passes the check of its own form."""
    if kind == "email":
        return value.rlike(r"@.*\.")
    if kind == "card":
        return _valid(kind, value) & value.rlike(CARD_LAYOUT)
    if kind == "phone":
        # The back-reference counts groups from the start of the pattern.
        local = value.rlike(rf"^()(?:{_LOCAL_PHONE})$") & F.length(_digits(value)).between(9, 12)
        form = value.rlike(rf"^(?:{_ABROAD})$") | local
        return (form | before.rlike(PHONE_CONTEXT)) & ~value.rlike(rf"^{_DOTTED}$")
    return _valid(kind, value)


def proposals(text: Column) -> Column:
    """Array of loose spans with their kind, format and context features, and whether they pass their check; empty for null."""
    text = F.coalesce(text, F.lit(""))

    def describe(kind: str, span: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), span.start + 1 - CONTEXT_CHARS), F.least(span.start, F.lit(CONTEXT_CHARS)))
        features = {
            "digits": F.least(F.length(_digits(span.value)), F.lit(20)),
            "marks": F.least(F.length(F.regexp_replace(span.value, r"[^\x20()-]", "")), F.lit(5)),
            "letters": F.least(F.length(F.regexp_replace(span.value, "[^A-Za-z]", "")), F.lit(1)),
            "dots": F.least(F.length(F.regexp_replace(span.value, r"[^.]", "")), F.lit(4)),
            "plus": F.startswith(span.value, F.lit("+")).cast("int"),
            "context": before.rlike(CONTEXT).cast("int"),
        }
        look = F.concat_ws(" ", F.lit(kind), *features.values())
        passes = _passes(kind, span.value, before)
        return F.struct(F.lit(kind).alias("kind"), span.start.alias("start"), span.stop.alias("stop"), look.alias("look"), passes.alias("passes"))

    found = []
    for kind, pattern in PROPOSED.items():
        places = _overlapping_places(text, pattern, PROPOSAL_HINTS[kind])
        if kind == "card":
            places = F.flatten(F.transform(places, _card_lengths))
        found.append(F.transform(places, lambda span: describe(kind, span)))
    return F.concat(*found)


def _touches(spans: Column, other: Column) -> Column:
    return F.exists(spans, lambda s: (s.start < other.stop) & (other.start < s.stop))


def learn_looks(docs: DataFrame, text: str = "text") -> dict[str, str]:
    """The looks of proposals that are taken for personal data, each with its kind.

    All proposals of all documents are counted by look and kind, so the trees
    are fitted on a table whose size is bounded by the features' values. A
    fifth of the documents, by hash, sets the thresholds only. Unless some
    proposals pass their check and others fail, there is nothing to learn and
    no look is taken.
    """
    unseen = F.pmod(F.xxhash64(text), F.lit(5)) == 0
    loose = docs.select(F.explode(proposals(F.col(text))).alias("span"), unseen.alias("unseen"))
    label = F.col("span.passes").cast("double").alias("label")
    counted = loose.groupBy("span.look", "span.kind", "unseen", label).agg(F.count("*").cast("double").alias("rows"))
    shared_dir(docs.sparkSession)
    table = counted.coalesce(1).checkpoint()
    if table.where("not unseen").select("label").distinct().count() < 2:
        return {}

    values = F.split("look", " ")
    columns = {name: values[i].cast("double") for i, name in enumerate(FEATURES[1:], 1)}
    columns["of_kind"] = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double")
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table.withColumns(columns))
    trees = GBTClassifier(weightCol="rows", maxIter=5, maxDepth=3, stepSize=0.5, seed=1, minInstancesPerNode=1).fit(table.where("not unseen"))
    scored = trees.transform(table).select("look", "kind", "unseen", "label", "rows", vector_to_array("probability")[1].alias("score")).collect()
    thresholds = {kind: _threshold([row for row in scored if row.kind == kind and row.unseen]) for kind in KINDS}
    best: dict[str, tuple[float, str]] = defaultdict(lambda: (0.0, ""))
    for row in scored:
        if row.score >= thresholds[row.kind]:
            best[row.look] = max(best[row.look], (row.score, row.kind))
    return {look: kind for look, (_, kind) in best.items()}


def _threshold(rows: list) -> float:
    """The lowest score from which on ``PRECISION`` of the proposals pass; above 1 if there is none."""
    lowest, true, every = 2.0, 0.0, 0.0
    scores = sorted({row.score for row in rows}, reverse=True)
    for score in scores:
        true += sum(row.rows for row in rows if row.score == score and row.label == 1.0)
        every += sum(row.rows for row in rows if row.score == score)
        if true >= PRECISION * every:
            lowest = score
    return lowest


def personal_spans(text: Column, looks: dict[str, str]) -> Column:
    """A struct of ``strict`` finds and ``added`` ones, which may overlap.

    Added are the proposals that pass their check, unless a strict find of
    their kind covers them or they are local phone numbers within something
    else, and those whose look is in ``looks`` and that touch no other find.
    """
    known = F.array(*map(F.lit, sorted(looks))).cast("array<string>")
    both = F.array(F.struct(strict_spans(text).alias("strict"), proposals(text).alias("loose")))

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda span: F.struct(span.kind.alias("kind"), span.start.alias("start"), span.stop.alias("stop")))

    def check(found: Column) -> Column:
        passed = F.filter(found.loose, lambda span: span.passes)
        firm = F.concat(found.strict, plain(F.filter(passed, lambda span: (span.kind != "phone") | span.look.rlike(ABROAD_LOOK))))

        def new(span: Column) -> Column:
            covered = F.exists(found.strict, lambda s: (s.kind == span.kind) & (s.start <= span.start) & (span.stop <= s.stop))
            local = (span.kind == "phone") & ~span.look.rlike(ABROAD_LOOK)
            return ~covered & ~(local & _touches(firm, span))

        alike = F.filter(found.loose, lambda span: ~span.passes & F.array_contains(known, span.look))
        return F.struct(found.strict.alias("strict"), plain(F.filter(passed, new)).alias("checked"), plain(alike).alias("alike"))

    def choose(found: Column) -> Column:
        free = F.filter(found.alike, lambda span: ~_touches(found.strict, span) & ~_touches(found.checked, span))
        return F.struct(found.strict.alias("strict"), F.concat(found.checked, free).alias("added"))

    return F.transform(F.transform(both, check), choose)[0]


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind in angle brackets; other columns unchanged.

    Null texts stay null. Overlapping finds are replaced together, under the first one's kind.
    """
    found = personal_spans(F.col(text), learn_looks(docs, text))
    every = F.transform(F.array(found), lambda one: F.concat(one.strict, one.added))[0]
    spans = F.array_sort(every, lambda a, b: a.start - b.start)

    def replace(seen: Column, span: Column) -> Column:
        between = F.substring(F.col(text), seen.at + 1, F.greatest(F.lit(0), span.start - seen.at))
        shown = F.when(span.start >= seen.at, F.concat(between, F.lit("<"), span.kind, F.lit(">"))).otherwise("")
        return F.struct(F.greatest(seen.at, span.stop).alias("at"), F.concat(seen.out, shown).alias("out"))

    rest = lambda seen: F.concat(seen.out, F.substring(F.col(text), seen.at + 1, F.length(text)))
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace, rest)))
