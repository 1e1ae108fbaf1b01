"""Zone listings, rankings, map figures and the starter-zone seed.

Readers use the stored score and flag; only the jobs in
:mod:`zonewatch.operators.scores` derive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.functions import scoring
from zonewatch.functions.ordering import prefix_sum_before, with_position
from zonewatch.functions.text import like_pattern_py
from zonewatch.operators.scores import ZONE_COLUMNS

SEED_IF_AT_MOST = 5
EARTH_RADIUS_M = 6_371_000.0
DANGER_RADIUS_M = 600.0


def high_risk_zones(zones: DataFrame) -> DataFrame:
    """Zones whose stored flag is 1, lowest score first (NULL last), then by zone_id."""
    return zones.where(F.col("is_high_risk") == F.lit(1)).orderBy(
        F.col("safety_score").asc_nulls_last(), F.col("zone_id").asc()
    )


def search_zones(zones: DataFrame, keyword: str | None) -> DataFrame:
    """Zones whose upper-cased name matches %KEYWORD% (% and _ wildcards), with the match total.

    A blank keyword matches every zone. The total is a one-row aggregate
    joined back as a broadcast.
    """
    kw = (keyword or "").strip()
    matched = zones
    if kw:
        matched = zones.where(F.upper(F.col("area_name")).like(like_pattern_py(kw)))
    total = matched.agg(F.count(F.lit(1)).alias("total"))
    return (
        matched.crossJoin(F.broadcast(total))
        .select(*ZONE_COLUMNS, "total")
        .orderBy(F.col("area_name").asc(), F.col("zone_id").asc())
    )


def zone_grades(zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """A letter grade for every zone of zones and every zone referred to by a report.

    A referred zone that does not exist gets NULL.
    """
    keys = (
        zones.select("zone_id")
        .unionByName(incidents.select("zone_id").where(F.col("zone_id").isNotNull()))
        .distinct()
    )
    known = zones.select("zone_id", "safety_score", F.lit(True).alias("_known"))
    return keys.join(known, "zone_id", "left").select(
        "zone_id", F.when(F.col("_known"), scoring.grade(F.col("safety_score"))).alias("grade")
    )


def zone_risk_tiers(zones: DataFrame) -> DataFrame:
    """Map tier with marker radius, colour band and badge for every zone."""
    s, f = F.col("safety_score"), F.col("is_high_risk")
    t = scoring.tier(s, f)
    return zones.select(
        "zone_id",
        t.alias("tier"),
        scoring.tier_radius(t).alias("radius"),
        scoring.band(s, f).alias("band"),
        scoring.badge(f).alias("badge"),
    )


def rank_zones(zones: DataFrame) -> DataFrame:
    """Rank by stored score, safest first, NULL as the largest value; ties share a rank.

    The rank of a score is 1 + the number of zones with a score sorting
    before it. That is a prefix sum over the table of distinct scores, which
    is range-partitioned rather than sorted in one task, then joined back.
    """
    per_score = zones.groupBy("safety_score").agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_sum_before(
        per_score, [F.col("safety_score").desc_nulls_first()], F.col("_n"), "_before"
    ).select(F.col("safety_score").alias("_score"), (F.col("_before") + 1).cast("int").alias("safety_rank"))
    return (
        zones.select("zone_id", "area_name", "safety_score")
        .join(ranked, F.col("safety_score").eqNullSafe(F.col("_score")))
        .drop("_score")
        .orderBy("safety_rank", "zone_id")
    )


def list_zones(zones: DataFrame) -> DataFrame:
    """All zones by area name (code point order), then zone_id."""
    return zones.select(*ZONE_COLUMNS).orderBy(F.col("area_name").asc(), F.col("zone_id").asc())


def zones_by_score(zones: DataFrame, safest_first: bool = False, null_as_zero: bool = False) -> DataFrame:
    """All zones by score with their 1-based position.

    Most dangerous first puts NULL last; safest first puts NULL first. With
    ``null_as_zero`` a NULL score sorts as 0.
    """
    sort_score = F.coalesce(F.col("safety_score"), F.lit(0.0)) if null_as_zero else F.col("safety_score")
    keyed = zones.select(*ZONE_COLUMNS).withColumn("_sort", sort_score)
    order = [
        F.col("_sort").desc_nulls_first() if safest_first else F.col("_sort").asc_nulls_last(),
        F.col("zone_id").asc(),
    ]
    return (
        with_position(keyed, order, "position")
        .drop("_sort")
        .orderBy("position")
    )


def zone_score_stats(zones: DataFrame) -> DataFrame:
    """Zone count, flagged count and the mean score (NULL as 0) to one decimal, halves away from zero."""
    return zones.agg(
        F.count(F.lit(1)).alias("zone_count"),
        F.count_if(F.col("is_high_risk") == F.lit(1)).alias("high_risk_count"),
        F.round(F.avg(F.coalesce(F.col("safety_score"), F.lit(0.0))), 1).alias("mean_score"),
    )


def map_tier_counts(zones: DataFrame) -> DataFrame:
    """Placeable zones per tier, and the total of all zones."""
    t = scoring.tier(F.col("safety_score"), F.col("is_high_risk"))
    placed = scoring.placeable(F.col("latitude"), F.col("longitude"))
    return zones.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(placed & (t == F.lit("high"))).alias("high"),
        F.count_if(placed & (t == F.lit("medium"))).alias("medium"),
        F.count_if(placed & (t == F.lit("safe"))).alias("safe"),
    )


def map_bounds(zones: DataFrame) -> DataFrame:
    """Bounding box of placeable zones; no row unless at least two can be placed."""
    placed = zones.where(scoring.placeable(F.col("latitude"), F.col("longitude")))
    return placed.agg(
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lng"),
        F.max("longitude").alias("max_lng"),
        F.count(F.lit(1)).alias("zone_count"),
    ).where(F.col("zone_count") >= 2)


def seed_zones(zones: DataFrame, seed: DataFrame, seed_if_at_most: int = SEED_IF_AT_MOST) -> DataFrame:
    """Zones plus the starter list when the table holds at most ``seed_if_at_most`` rows.

    Seed row k gets zone_id max(existing, else 0) + k. On its own output the
    job adds nothing, since the table then holds more rows.
    """
    state = zones.agg(
        F.count(F.lit(1)).alias("_existing"), F.coalesce(F.max("zone_id"), F.lit(0)).alias("_max")
    )
    added = (
        seed.crossJoin(F.broadcast(state))
        .where(F.col("_existing") <= F.lit(seed_if_at_most))
        .select(
            (F.col("_max") + F.col("seed_order")).cast("bigint").alias("zone_id"),
            "area_name",
            "latitude",
            "longitude",
            "safety_score",
            "is_high_risk",
        )
    )
    return zones.select(*ZONE_COLUMNS).unionByName(added)


def hidden_danger_zones(zones: DataFrame, radius_m: float = DANGER_RADIUS_M) -> DataFrame:
    """Zones that aren't flagged but lie within ``radius_m`` metres of a flagged one, with how many and the nearest.

    Positions are points in space, dealt into cubes as wide as the radius, so
    a zone only meets flagged positions in its own and adjacent cubes. That
    also holds at the poles and across the 180th meridian. Zones without a
    latitude or longitude, or with one that is exactly 0, take no part.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = {c: F.floor(v * F.lit(EARTH_RADIUS_M / radius_m)) for c, v in axes.items()}
    placed = zones.where((F.col("latitude") != 0) & (F.col("longitude") != 0)).withColumns(cubes)
    flagged = F.coalesce(F.col("is_high_risk") == F.lit(1), F.lit(False))
    circles = placed.where(flagged).groupBy("latitude", "longitude", *axes).agg(F.count(F.lit(1)).alias("circles"))
    for axis in axes:
        circles = circles.withColumn(axis, F.explode(F.array(*[F.col(axis) + F.lit(step) for step in (-1, 0, 1)])))
    circles = circles.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    half = F.sin((F.radians("lat") - lat) / 2) ** 2 + F.cos(lat) * F.cos(F.radians("lat")) * F.sin((F.radians("lon") - lon) / 2) ** 2
    distance = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(half)))
    near = placed.where(~flagged).join(circles, list(axes)).withColumn("metres", distance).where(F.col("metres") <= F.lit(radius_m))
    found = near.groupBy("zone_id").agg(F.sum("circles").alias("danger_circles"), F.min("metres").alias("nearest_m"))
    return zones.select("zone_id", "area_name", "safety_score").join(found, "zone_id")


def zone_alert_counts(zones: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts of every zone by severity, and whether they disagree with its stored flag."""
    known = {"low": "LOW", "medium": "MEDIUM", "high": "HIGH", "critical": "CRITICAL"}
    severity = F.col("severity")
    counts = alerts.where(severity.isNotNull()).groupBy("zone_id").agg(
        *[F.count_if(severity == F.lit(v)).alias(k) for k, v in known.items()],
        F.count_if(~severity.isin(*known.values())).alias("other"), F.count(F.lit(1)).alias("total"),
    )
    names = [*known, "other", "total"]
    flagged = F.coalesce(F.col("is_high_risk") == F.lit(1), F.lit(False))
    mismatch = F.when(flagged & (F.col("total") == 0), F.lit("flagged_without_alerts")).when(
        ~flagged & (F.col("total") > 0), F.lit("alerted_not_flagged")
    )
    filled = zones.select("zone_id", "area_name", "is_high_risk").join(counts, "zone_id", "left").fillna(0, names)
    return filled.select("zone_id", "area_name", "is_high_risk", *names, mismatch.alias("mismatch"))
