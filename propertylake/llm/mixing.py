"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's
target over its size. Running totals of these expectations, shifted by one
random offset per source, cross a whole number once for each copy to take. The
totals run from small documents to large ones, so each source's taken size
stays near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propertylake.llm.text import with_added

# One copy is 2 ** COPY_BITS of the whole-number units that expectations are added in.
COPY_BITS = 24
COPY = 1 << COPY_BITS
# Most copies of a document.
MOST = 2
# Most rows, about, that one task puts in order; a source's rows of like size are spread over enough tasks.
ROWS_PER_BIN = 20_000


def source_targets(sizes: DataFrame, share: float) -> DataFrame:
    """``sizes`` (name, size, weight; one row per source) with ``target``.

    The targets add up to ``share`` of all sizes, in proportion to the
    weights. No target exceeds ``MOST`` times its source's size; what is above
    goes to the other sources by weight. The common level, target per weight,
    is the largest over all splits into filled and open sources.
    """
    every = Window.partitionBy()
    fullness = every.orderBy(F.col("most") / F.col("weight"), F.col("name").asc_nulls_last())
    total = share * F.sum("size").over(every)
    filled = F.coalesce(F.sum("most").over(fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sizes.withColumn("most", MOST * F.col("size")).withColumn("level", (total - filled) / open_weight)
    target = F.least(F.col("most").cast("double"), F.max("level").over(every) * F.col("weight"))
    return levels.withColumn("target", target).drop("most", "level")


def mix(docs: DataFrame, size: Column, weights: list[float], share: float, source: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (its source's) and ``copies``; they replace columns of those names.

    Sources in code-point order, null last, take ``weights`` in turn, again
    and again. ``copies`` is how often the mix takes the document: 0 to
    ``MOST``. Reruns agree, since the offset and order come from hashes.
    Sources without any size have a target of 0 and are not taken.
    """
    bins = max(1, -(-docs.count() // ROWS_PER_BIN))
    # A source's text with a mark before it, so that null is a name of its own.
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("null"))
    rows = docs.select(
        F.struct("*").alias("row"),
        name.alias("group"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), *(F.col(f"`{column}`") for column in docs.columns)).alias("draw"),
    ).withColumns({"like": F.floor(4 * F.log2(F.col("size") + 1)), "bin": F.pmod("draw", F.lit(bins))})

    chunks = rows.groupBy("group", "like", "bin").agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    groups = chunks.groupBy("group").agg(F.sum("size").alias("size"))
    name = F.when(F.col("group") != "null", F.col("group"))
    turn = F.row_number().over(Window.partitionBy().orderBy(name.asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    targets = source_targets(groups.select(name.alias("name"), "group", "size", weight.alias("weight")), share)
    expected = F.coalesce(F.floor(F.try_divide("target", "size") * COPY), F.lit(0))
    rates = targets.select("group", "target", F.col("size").alias("source_size"), expected.alias("expected"))

    offset = F.pmod(F.xxhash64(F.lit(seed), "group"), F.lit(COPY))
    earlier = F.sum(F.col("rows") * F.col("expected")).over(Window.partitionBy("group").orderBy("like", "bin"))
    starts = chunks.drop("size").join(rates, "group").withColumn("start", offset + earlier - F.col("rows") * F.col("expected"))

    chunk = ["group", "like", "bin"]
    passed = F.sum("expected").over(Window.partitionBy(*chunk).orderBy("size", "draw").rowsBetween(Window.unboundedPreceding, 0))
    taken = rows.join(starts.drop("rows"), chunk).withColumn("end", F.col("start") + passed)
    copies = F.shiftright("end", COPY_BITS) - F.shiftright(F.col("end") - F.col("expected"), COPY_BITS)
    added = {name: F.col(name) for name in ("size", "source_size", "target")}
    return with_added(taken, "row", {**added, "copies": copies.cast("int")})


def take_copies(mixed: DataFrame, row: str) -> DataFrame:
    """The mix itself: the fields of struct column ``row``, once per copy."""
    return mixed.select(row, F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select(f"{row}.*")
