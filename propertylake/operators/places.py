"""Where sales lie: the density layer of the price map, and counties that the map cannot place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Web maps are this many pixels wide at zoom 0 and end near this latitude.
TILE = 512
LAST_LATITUDE = 85


def price_density(points: DataFrame, zoom: float = 5.5, radius: float = 50) -> DataFrame:
    """Average prices of ``points`` (avg_value, latitude, longitude) spread over the pixels within ``radius`` of each.

    A pixel's density is the sum over the points near its centre, each fading
    with distance as a bell curve that ends at the radius. Points without a
    place on the map or a price are left out, as are pixels without a point
    nearby. A point reaches a fixed number of pixels, so no pixel looks for points.
    """
    width = TILE * 2**zoom
    latitude = F.radians("latitude")
    x = width * (F.col("longitude") + 180) / 360
    y = width * (1 - F.ln(F.tan(F.pi() / 4 + latitude / 2)) / F.pi()) / 2
    placed = points.where((F.abs("latitude") <= LAST_LATITUDE) & (F.abs("longitude") <= 180) & F.col("avg_value").isNotNull())
    placed = placed.select("avg_value", x.alias("x"), y.alias("y"))

    def reach(centre: str) -> Column:
        return F.explode(F.sequence(*(F.floor(F.col(centre) + edge).cast("int") for edge in (-radius - 1, radius + 1))))

    near = placed.select("*", reach("x").alias("pixel_x")).select("*", reach("y").alias("pixel_y"))
    apart = F.pow(F.col("pixel_x") + 0.5 - F.col("x"), 2) + F.pow(F.col("pixel_y") + 0.5 - F.col("y"), 2)
    on_map = F.col("pixel_x").between(0, int(width) - 1) & F.col("pixel_y").between(0, int(width) - 1)
    weight = F.exp(-4.5 * F.col("apart") / radius**2)
    near = near.withColumn("apart", apart).where(on_map & (F.col("apart") <= radius**2))
    return near.groupBy("pixel_x", "pixel_y").agg(F.sum(F.col("avg_value") * weight).alias("density"))


def _spellings(name: str) -> Column:
    """A name and what is left of it without any one letter; names one edit apart share one of these."""
    letters = F.sequence(F.lit(1), F.length(name))
    shorter = F.transform(letters, lambda i: F.overlay(F.col(name), F.lit(""), i, F.lit(1)))
    return F.explode(F.array_union(F.array(name), shorter))


def suggest_counties(unplaced: DataFrame, coords: DataFrame) -> DataFrame:
    """For each ``county`` of ``unplaced``, the nearest names in ``coords`` at most one edit away, ties all listed.

    Case and spaces at the ends don't count. ``unplaced`` has ``rows`` too.
    """

    def spelled(names: DataFrame, name: str) -> DataFrame:
        return names.withColumn(f"plain_{name}", F.lower(F.trim(name))).withColumn("spelling", _spellings(f"plain_{name}"))

    known = spelled(coords.select(F.col("county").alias("suggestion")).where("suggestion is not null"), "suggestion")
    met = spelled(unplaced.where("county != 'UNKNOWN'"), "county").join(known, "spelling")
    pairs = met.select("county", "suggestion", F.levenshtein("plain_county", "plain_suggestion").alias("distance"), "rows").distinct()
    nearest = F.min("distance").over(Window.partitionBy("county"))
    return pairs.where("distance <= 1").withColumn("nearest", nearest).where("distance = nearest").drop("nearest")
