"""Danger areas: high-risk zones whose danger circles overlap on the map, directly or through others."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.components import connected
from zonewatch.functions.joins import salted_join
from zonewatch.operators.zones import DANGER_RADIUS_M, EARTH_RADIUS_M

#: A cell's sides are cut into so many for a first comparison.
CUTS = 4


def _metres(a: str, b: str) -> Column:
    """Great-circle distance of two places, structs of lat and lon in degrees."""
    lat, lon = ([F.radians(f"{p}.{c}") for p in (a, b)] for c in ("lat", "lon"))
    half = F.sin((lat[1] - lat[0]) / 2) ** 2 + F.cos(lat[0]) * F.cos(lat[1]) * F.sin((lon[1] - lon[0]) / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def danger_areas(zones: DataFrame, radius_m: float = DANGER_RADIUS_M) -> DataFrame:
    """The area of each flagged zone on the map: zone_id, area_id (its lowest zone_id) and zone_count.

    Places are points in space, dealt into cubes so small that all circles in
    one overlap. So only cubes are compared and joined into areas, and a
    crowded place costs no more than its cubes. Two cubes are linked if one
    place for each of their parts shows it; only where none does, all places
    of parts at about the right distance are compared. Zones without a
    latitude or longitude, or with one that is exactly 0, take no part.
    """
    reach = 2 * radius_m
    chord = 2 * math.sin(reach / (2 * EARTH_RADIUS_M))
    side = chord / math.sqrt(3) * (1 - 1e-6)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}

    placed = zones.where("is_high_risk = 1 and latitude != 0 and longitude != 0").select(
        "zone_id", F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("place"),
        F.struct(*[F.floor(F.floor(v / side * CUTS) / CUTS).alias(c) for c, v in space.items()]).alias("cell"),
        F.struct(*[F.floor(v / side * CUTS).alias(c) for c, v in space.items()]).alias("part"),
    )
    parts = placed.groupBy("cell", "part").agg(F.min("place").alias("place"))
    cells = placed.groupBy("cell").agg(F.min("zone_id").alias("first"), F.count("*").alias("n"))

    # Of two cells, the one that comes first looks for the other.
    steps = [s for s in itertools.product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    near = F.array(*[F.struct(*[(F.col(f"cell.{c}") + d).alias(c) for c, d in zip("xyz", s)]) for s in steps])
    pairs = cells.select(F.col("cell").alias("a"), F.explode(near).alias("b")).join(cells.select(F.col("cell").alias("b")), "b")

    def named(table: DataFrame, end: str) -> DataFrame:
        return table.select(*[F.col(c).alias(end if c == "cell" else f"{c}_{end}") for c in ("cell", "part", "place")])

    shown = pairs.join(named(parts, "a"), "a").join(named(parts, "b"), "b").withColumn("metres", _metres("place_a", "place_b"))
    linked = shown.where(F.col("metres") <= reach).select("a", "b").distinct()
    # A part is as wide as a quarter of the reach, from corner to corner.
    unsure = shown.where(F.col("metres") <= reach * (1 + 2.01 / CUTS)).join(linked, ["a", "b"], "left_anti").drop("place_a", "place_b")
    places = placed.select("cell", "part", "place").distinct()
    close = unsure.join(named(places, "a"), ["a", "part_a"]).join(named(places, "b"), ["b", "part_b"])
    edges = linked.union(close.where(_metres("place_a", "place_b") <= reach).select("a", "b"))

    labels = connected(edges).withColumnRenamed("node", "cell")
    labelled = cells.join(labels, "cell", "left").withColumn("label", F.coalesce("label", "cell"))
    areas = labelled.groupBy("label").agg(F.min("first").alias("area_id"), F.sum("n").alias("zone_count"))
    of_cell = labelled.select("cell", "label").join(areas, "label").drop("label")
    return salted_join(placed.select("zone_id", "cell"), of_cell, "cell", F.col("zone_id")).select("zone_id", "area_id", "zone_count")
