"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propertylake.session import shared_dir


def _to_least(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Link every ``other`` of a ``node`` to the least node around it."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    linked = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return linked.where("node != other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the least node it is linked to, for every node that is not a root itself.

    ``edges`` has the number columns ``node`` and ``other``. Large-star and
    small-star steps alternate until every node hangs on its root; their
    number grows with the logarithm of the graph. Each round is kept by a
    reliable checkpoint, so a lost executor costs no earlier round.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = edges.where("node != other").distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both.where("other > node"), both).distinct()
        # Small star: each node's lower neighbours, and the node itself, go to the least of them.
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        moved = large.join(least, "node")
        small = moved.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(least.withColumnRenamed("least", "other"))
        edges = small.where("node != other").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            return edges.withColumnRenamed("other", "root")
        seen = state
