"""Trip ratings between two zones: stored routes, bulk recommendations, new ratings, staleness.

A trip's rate is the mean of its two zones' scores (a NULL score adds as 0).
A stored rate for the same directed pair wins over a computed one, however
stale. Each job joins zones twice, once per end, after reducing the other
side to what it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions import scoring, text
from zonewatch.functions.joins import salted_join
from zonewatch.functions.ordering import assign_ids
from zonewatch.sources import requests as rq

MEDIUM_BELOW = 60.0
ROUTE_COLUMNS = ["route_id", "start_zone", "end_zone", "safety_rate", "last_calc"]


def _end(zones: DataFrame, prefix: str, *cols: str) -> DataFrame:
    """Zones renamed for one end of a trip: ``<prefix>_zone`` plus ``<prefix>_<col>``."""
    renames = {"area_name": "name", "safety_score": "score", "is_high_risk": "high_risk"}
    return zones.select(
        F.col("zone_id").alias(f"{prefix}_zone"),
        *[F.col(c).alias(f"{prefix}_{renames.get(c, c)}") for c in cols],
    )


def mean_rate(start_score: Column, end_score: Column) -> Column:
    return (F.coalesce(start_score, F.lit(0.0)) + F.coalesce(end_score, F.lit(0.0))) / F.lit(2.0)


def _with_ends(routes: DataFrame, zones: DataFrame, *cols: str) -> DataFrame:
    """Routes whose two zones exist, joined to both ends (busy zones split across tasks)."""
    with_start = salted_join(routes, _end(zones, "start", *cols), "start_zone", F.col("route_id"))
    return salted_join(with_start, _end(zones, "end", *cols), "end_zone", F.col("route_id"))


def list_routes(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Stored routes whose two zones exist, with both ends, safest first."""
    return (
        _with_ends(routes, zones, "area_name", "is_high_risk")
        .select(
            "route_id", "safety_rate", "last_calc", "start_zone", "start_name", "start_high_risk",
            "end_zone", "end_name", "end_high_risk",
        )
        .orderBy(F.col("safety_rate").desc(), F.col("route_id").asc())
    )


def export_route_documents(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """route_id and one JSON document per listed route, nested ends, explicit nulls."""
    listed = list_routes(routes, zones)

    def end(prefix: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_zone").alias("id"),
            F.col(f"{prefix}_name").alias("name"),
            F.col(f"{prefix}_high_risk").alias("is_high_risk"),
        )

    doc = F.struct(
        F.col("route_id"),
        F.col("safety_rate"),
        F.date_format("last_calc", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("last_calc"),
        end("start").alias("start_zone"),
        end("end").alias("end_zone"),
    )
    return listed.select("route_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def recommend_routes(trips: DataFrame, routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Rate every requested trip: the stored directed pair (lowest route_id) or the mean of current scores.

    Outcome is 'stored', 'computed' or 'rejected' (an end NULL; or, with no
    stored pair, start equal to end or a zone missing). Rejected rows carry
    NULL after outcome. warning is set when either end is flagged now.
    """
    stored = routes.groupBy("start_zone", "end_zone").agg(
        F.min_by(F.struct("route_id", "safety_rate"), F.col("route_id")).alias("_best")
    )
    t = trips.select("request_id", "start_zone", "end_zone").join(stored, ["start_zone", "end_zone"], "left")
    # Central zones are the ends of many trips; their rows are split across tasks.
    start = _end(zones, "start", "area_name", "safety_score", "is_high_risk").withColumn("_sk", F.lit(True))
    end = _end(zones, "end", "area_name", "safety_score", "is_high_risk").withColumn("_ek", F.lit(True))
    t = salted_join(t, start, "start_zone", F.col("request_id"), "left")
    t = salted_join(t, end, "end_zone", F.col("request_id"), "left")
    both_known = F.coalesce(F.col("_sk"), F.lit(False)) & F.coalesce(F.col("_ek"), F.lit(False))
    ends_present = F.col("start_zone").isNotNull() & F.col("end_zone").isNotNull()
    outcome = (
        F.when(~ends_present, F.lit("rejected"))
        .when(F.col("_best").isNotNull() & both_known, F.lit("stored"))
        .when((F.col("start_zone") == F.col("end_zone")) | ~both_known, F.lit("rejected"))
        .otherwise(F.lit("computed"))
    )
    t = t.withColumn("outcome", outcome)
    ok = F.col("outcome") != F.lit("rejected")
    rate = F.when(F.col("outcome") == F.lit("stored"), F.col("_best.safety_rate")).otherwise(
        mean_rate(F.col("start_score"), F.col("end_score"))
    )
    warning = scoring.is_flagged(F.col("start_high_risk")) | scoring.is_flagged(F.col("end_high_risk"))
    tier = (
        F.when(warning, F.lit("high")).when(rate < F.lit(MEDIUM_BELOW), F.lit("medium")).otherwise(F.lit("safe"))
    )

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return t.select(
        "request_id",
        "outcome",
        keep(F.col("_best.route_id")).alias("route_id"),
        keep(rate).alias("safety_rate"),
        keep(warning).alias("warning"),
        keep(tier).alias("tier"),
        keep(F.col("start_zone")).alias("start_zone"),
        keep(F.col("start_name")).alias("start_name"),
        keep(F.col("start_score")).alias("start_score"),
        keep(F.col("start_high_risk")).alias("start_high_risk"),
        keep(F.col("end_zone")).alias("end_zone"),
        keep(F.col("end_name")).alias("end_name"),
        keep(F.col("end_score")).alias("end_score"),
        keep(F.col("end_high_risk")).alias("end_high_risk"),
    )


def stale_route_rates(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Stored routes (both zones known) whose rate differs from the mean of the zones' current scores."""
    current = mean_rate(F.col("start_score"), F.col("end_score"))
    return (
        _with_ends(routes, zones, "safety_score")
        .withColumn("current_rate", current)
        .where(F.col("safety_rate") != F.col("current_rate"))
        .select(
            "route_id", "start_zone", "end_zone", F.col("safety_rate").alias("stored_rate"),
            "current_rate", "last_calc",
        )
    )


def calculate_routes(api_requests: DataFrame, zones: DataFrame, routes: DataFrame) -> DataFrame:
    """Rate logged trip calculations; accepted rows are the routes to append.

    Returns one decision per request. The first failing reason is malformed,
    missing_field, invalid_value or not_found. Accepted rows get new
    route_ids in request_id order; earlier routes are never replaced.
    """
    subs = rq.with_raw_fields(rq.submissions(api_requests, "POST", "/api/routes/calculate"), ["start_zone", "end_zone"])
    s_raw, e_raw = rq.raw("start_zone"), rq.raw("end_zone")
    s_id, e_id = rq.value_text(s_raw), rq.value_text(e_raw)
    parsed = subs.select(
        "request_id",
        "received_at",
        "status",
        rq.is_falsy(s_raw).alias("_s_missing"),
        rq.is_falsy(e_raw).alias("_e_missing"),
        text.whole_int(s_id).alias("start_zone"),
        text.whole_int(e_id).alias("end_zone"),
    )
    joined = parsed
    for key, score, known in (("start_zone", "_ss", "_sk"), ("end_zone", "_es", "_ek")):
        ends = zones.select(F.col("zone_id").alias(key), F.col("safety_score").alias(score), F.lit(True).alias(known))
        # Zones that are busy in the stored routes are split across tasks.
        joined = salted_join(joined, ends, key, F.col("request_id"), "left", probe=routes.select(key))
    reason = (
        F.when(F.col("status") != F.lit("ok"), F.lit("malformed"))
        .when(F.col("_s_missing") | F.col("_e_missing"), F.lit("missing_field"))
        .when(F.col("start_zone").isNull() | F.col("end_zone").isNull(), F.lit("invalid_value"))
        .when(F.col("_sk").isNull() | F.col("_ek").isNull(), F.lit("not_found"))
    )
    decided = joined.withColumn("reason", reason)
    accepted = decided.where(F.col("reason").isNull())
    base = routes.agg(F.max("route_id"))
    numbered = assign_ids(accepted, [F.col("request_id").asc()], base, "route_id").select(
        "request_id",
        F.lit("accepted").alias("outcome"),
        F.lit(None).cast("string").alias("reason"),
        "route_id",
        "start_zone",
        "end_zone",
        mean_rate(F.col("_ss"), F.col("_es")).alias("safety_rate"),
        F.col("received_at").alias("last_calc"),
    )
    rejected = decided.where(F.col("reason").isNotNull()).select(
        "request_id",
        F.lit("rejected").alias("outcome"),
        "reason",
        F.lit(None).cast("bigint").alias("route_id"),
        F.lit(None).cast("bigint").alias("start_zone"),
        F.lit(None).cast("bigint").alias("end_zone"),
        F.lit(None).cast("double").alias("safety_rate"),
        F.lit(None).cast("timestamp_ntz").alias("last_calc"),
    )
    return numbered.unionByName(rejected)


def refresh_routes(routes: DataFrame, trips: DataFrame, zones: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The next version of the stored ratings: one row per directed pair, rated by the zones' stored scores.

    Pairs are those in ``routes`` and those asked for in ``trips``, unless a
    trip starts and ends in one zone or a zone is NULL or unknown. A pair
    keeps its lowest route_id; new pairs get the next ones in order of their
    zones. ``change`` is kept, updated or added.
    """
    pair = ["start_zone", "end_zone"]
    stored = routes.groupBy(*pair).agg(
        F.min("route_id").alias("route_id"), F.min_by("safety_rate", "route_id").alias("_before")
    )
    asked = trips.where("start_zone != end_zone").select(*pair).distinct()
    pairs = asked.join(stored, pair, "full")
    for side in ("start", "end"):
        pairs = salted_join(
            pairs.where(F.col(f"{side}_zone").isNotNull()), _end(zones, side, "safety_score"), f"{side}_zone", F.struct(*pair)
        )
    rated = pairs.withColumn("safety_rate", mean_rate(F.col("start_score"), F.col("end_score")))
    known = rated.where(F.col("route_id").isNotNull()).withColumn(
        "change", F.when(F.col("_before") == F.col("safety_rate"), "kept").otherwise("updated")
    )
    added = assign_ids(
        rated.where(F.col("route_id").isNull()).drop("route_id"), [F.col(c).asc() for c in pair], routes.agg(F.max("route_id")), "route_id"
    ).withColumn("change", F.lit("added"))
    return known.unionByName(added, allowMissingColumns=True).select(
        *pair, "route_id", "safety_rate", F.lit(as_of).cast("timestamp_ntz").alias("last_calc"), "change"
    )
