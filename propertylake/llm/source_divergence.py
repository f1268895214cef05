"""How far the sources of a language differ in the words they use.

A term's share in a group depends on its count there alone, and so does its
part in the distance of two groups. Terms are therefore kept as bitmaps, one
per group and count: the bits that two bitmaps share are the terms with those
two counts, and each such cell of the joint distribution is weighed once. Terms
that a group never uses have a bitmap too, the complement of its others.

Shares are whole numbers (billionths, smoothed), so sums do not depend on how
the work is divided.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propertylake.session import shared_dir

# Terms in one block of bitmaps, about.
BLOCK = 4096
_LETTERS = {ord(c): ord(c.lower()) for c in string.ascii_letters}
_TERMS = bytes(b if b >= 0x80 else _LETTERS.get(b, 0x20) for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and non-ASCII characters, A-Z in lower case; null has none."""
    return (text or "").encode().translate(_TERMS).split()


def _tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for (lang, source), texts in batch.groupby(["lang", "source"])["text"]:
            said, held = Counter(), Counter()
            for text in texts:
                terms = terms_of(text)
                said.update(terms)
                held.update(set(terms))
            if said:
                tallied = {"term": [term.decode() for term in said], "count": list(said.values()), "docs": [held[term] for term in said]}
                yield pd.DataFrame({"lang": [lang] * len(said), "source": [source] * len(said), **tallied})


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``count`` of every term in each group (lang, source) using it, and in the language (``lang_count``).

    Terms in fewer than ``min_docs`` documents of the language are left out.
    ``leads`` marks one row of each term and language.
    """
    counts = docs.mapInPandas(_tally, "lang string, source string, term string, count long, docs long")
    # Dealt by term once; both the sums per group and those per language need no other order.
    counts = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    whole = counts.select(
        "lang",
        "source",
        "term",
        "count",
        F.sum("count").over(term).alias("lang_count"),
        F.sum("docs").over(term).alias("lang_docs"),
        (F.col("source") == F.min("source").over(term)).alias("leads"),
    )
    return whole.where(F.col("lang_docs") >= min_docs).drop("lang_docs")


def share(count: Column, size: Column) -> Column:
    """``count``'s smoothed share of ``size`` in billionths, from 1; exact for counts of any size."""
    return 1 + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)"), size.cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Distances of all pairs of sources over the terms of one block; each source has a row without a term."""
    block = block.sort_values(["source", "count"], ignore_index=True)
    bitmap = block.groupby(["source", "count"]).ngroup().to_numpy()
    first_rows = np.flatnonzero(np.diff(bitmap, prepend=-1))
    shares, counts = block["share"].to_numpy()[first_rows], block["count"].to_numpy()[first_rows]
    term, terms = pd.factorize(block["term"])
    cells = np.zeros((len(shares), -(-max(1, len(terms)) // 64) * 64), bool)
    cells[bitmap[term >= 0], term[term >= 0]] = True
    # A source's bitmaps follow each other, count 0 first: the terms in none of the others.
    unused = np.flatnonzero(counts == 0)
    cells[unused, : len(terms)] = ~np.logical_or.reduceat(cells, unused)[:, : len(terms)]
    bits = np.packbits(cells, axis=1).view(np.uint64)
    source = np.cumsum(counts == 0) - 1
    values = np.zeros((len(unused), len(unused)), np.int64)
    for i, own in enumerate(bits):
        joint = np.bitwise_count(own & bits).sum(axis=1, dtype=np.int64)
        weighed = joint * ((shares[i] - shares) ** 2 // (shares[i] + shares))
        values[source[i]] += np.add.reduceat(weighed, unused)
    names = block["source"].to_numpy()[first_rows][unused]
    left, right = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": names[left], "item": names[right], "value": values[left, right]})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Per language and source: the distance to each other source, and the terms it uses most beyond the language's share.

    Columns lang, source, part (``pair`` or ``term``), item, value and rank,
    from 1 by falling value, then item. ``docs`` has lang, source and text;
    nulls count as empty text, other columns are ignored, and repeated rows
    count each. Groups without terms are compared like any other; a language
    without terms has distances of 0; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    kept = kept_terms(docs, min_docs).checkpoint()
    sums = kept.groupBy("lang", "source").agg(F.sum("count").alias("said"), F.count_if("leads").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").na.fill(0)
    lang = Window.partitionBy("lang")
    terms = F.sum("terms").over(lang)
    groups = groups.select(
        "lang",
        "source",
        terms.alias("terms"),
        # A language without terms has no shares to take.
        F.greatest(F.col("said") + 2 * terms, F.lit(1)).alias("size"),
        F.greatest(F.sum("said").over(lang) + 2 * terms, F.lit(1)).alias("lang_size"),
    ).checkpoint()
    rows = kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("size")))

    usual = share(F.col("lang_count"), F.col("lang_size"))
    typical = rows.withColumn("usual", usual).where("share > usual")
    typical = typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("share"), F.col("usual")).alias("value"))

    # Terms of like frequency lie in one block, so that few counts occur in it.
    blocks = F.ceil(F.col("terms") / BLOCK)
    place = {"level": F.floor(F.log2("lang_count")).cast("int"), "block": F.pmod(F.xxhash64("term"), blocks)}
    cells = rows.withColumns(place).select("lang", "level", "block", "source", "term", "count", "share")
    places = cells.select("lang", "level", "block").union(groups.select("lang", F.lit(-1), F.lit(0).cast("long"))).distinct()
    unused = places.join(groups, "lang").select(
        "lang", "level", "block", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("count"), share(F.lit(0), F.col("size")).alias("share")
    )
    parts = cells.union(unused).groupBy("lang", "level", "block").applyInPandas(_compare, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= top))
