"""Zone scoring: full recount, recount of chosen zones, recount of touched zones.

A zone's score is derived from the number of distinct reports in it:
max(0, 100 - 10n), high risk below 40. Counts are aggregated per zone before
any join, so the shuffle carries one partial count per zone and task, and a
zone holding a large share of all reports costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.functions import scoring
from zonewatch.sources.tables import distinct_reports

ZONE_COLUMNS = ["zone_id", "area_name", "latitude", "longitude", "safety_score", "is_high_risk"]


def report_counts_by_zone(incidents: DataFrame) -> DataFrame:
    """zone_id, n, resolved, pending: distinct reports per non-null zone."""
    reports = distinct_reports(incidents.select("report_id", "zone_id", "status"))
    return (
        reports.where(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status") == F.lit("RESOLVED")).alias("resolved"),
            F.count_if(F.col("status") == F.lit("PENDING")).alias("pending"),
        )
    )


def recalculate_all_scores(zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every zone rescored from all its reports; an empty zone resets to 100 and unflagged.

    Running it twice gives the same zones: the old score is never read.
    """
    counts = report_counts_by_zone(incidents).select("zone_id", "n")
    score = scoring.score_from_count(F.col("n"))
    return (
        zones.select("zone_id", "area_name", "latitude", "longitude")
        .join(counts, "zone_id", "left")
        .select(
            "zone_id",
            "area_name",
            "latitude",
            "longitude",
            score.alias("safety_score"),
            scoring.high_risk_from_score(score).alias("is_high_risk"),
        )
    )


def recalculate_zone_scores(zones: DataFrame, incidents: DataFrame, zone_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rescore the zones named in ``zone_ids`` (one column ``zone_id``).

    Returns (result, next_zones): result has one row per distinct requested
    zone that exists, with its count, new score, flag and message; next_zones
    changes only those zones.
    """
    wanted = zone_ids.select("zone_id").where(F.col("zone_id").isNotNull()).distinct()
    chosen = zones.select("zone_id", "area_name").join(wanted, "zone_id", "left_semi")
    # Count only reports of the requested zones: the semi join runs before the aggregate.
    reports = distinct_reports(incidents.select("report_id", "zone_id").join(wanted, "zone_id", "left_semi"))
    counts = reports.groupBy("zone_id").agg(F.count(F.lit(1)).alias("incident_count"))
    score = scoring.score_from_count(F.col("incident_count"))
    flag = scoring.high_risk_from_score(score)
    result = chosen.join(counts, "zone_id", "left").select(
        "zone_id",
        "area_name",
        F.coalesce(F.col("incident_count"), F.lit(0)).cast("bigint").alias("incident_count"),
        score.alias("new_score"),
        flag.alias("is_high_risk"),
        F.format_string(
            "Safety score recalculated: %d (%s)",
            score.cast("bigint"),
            F.when(flag == 1, F.lit("HIGH RISK")).otherwise(F.lit("Normal")),
        ).alias("message"),
    )
    updates = result.select("zone_id", F.col("new_score").alias("_s"), F.col("is_high_risk").alias("_f"))
    next_zones = zones.join(updates, "zone_id", "left").select(
        "zone_id",
        "area_name",
        "latitude",
        "longitude",
        F.when(F.col("_s").isNotNull(), F.col("_s")).otherwise(F.col("safety_score")).alias("safety_score"),
        F.when(F.col("_s").isNotNull(), F.col("_f")).otherwise(F.col("is_high_risk")).alias("is_high_risk"),
    )
    return result, next_zones


def refresh_touched_scores(zones: DataFrame, incidents: DataFrame, batch: DataFrame) -> DataFrame:
    """Recount only the zones a batch of new reports touched.

    ``incidents`` holds all reports, old and new; ``batch`` the new ones.
    Touched zones get a fresh score and flag from all their reports; every
    other zone keeps its stored values, NULL or seeded ones included.
    """
    touched = batch.select("zone_id").where(F.col("zone_id").isNotNull()).distinct()
    reports = distinct_reports(incidents.select("report_id", "zone_id").join(touched, "zone_id", "left_semi"))
    counts = reports.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
    return scores_from_counts(zones, counts)


def scores_from_counts(zones: DataFrame, counts: DataFrame) -> DataFrame:
    """Zones with a count (zone_id, n) get a fresh score and flag; all others keep stored values."""
    marked = counts.select("zone_id", "n", F.lit(True).alias("_t"))
    fresh = scoring.score_from_count(F.col("n"))
    is_touched = F.coalesce(F.col("_t"), F.lit(False))
    return zones.join(marked, "zone_id", "left").select(
        "zone_id",
        F.when(is_touched, fresh).otherwise(F.col("safety_score")).alias("safety_score"),
        F.when(is_touched, scoring.high_risk_from_score(fresh))
        .otherwise(F.col("is_high_risk"))
        .alias("is_high_risk"),
        is_touched.alias("touched"),
    )


def apply_zone_values(zones: DataFrame, values: DataFrame) -> DataFrame:
    """Next zones table with score and flag taken from ``values`` (zone_id, safety_score, is_high_risk)."""
    v = values.select("zone_id", F.col("safety_score").alias("_s"), F.col("is_high_risk").alias("_f"))
    return zones.drop("safety_score", "is_high_risk").join(v, "zone_id", "left").select(
        "zone_id", "area_name", "latitude", "longitude", F.col("_s").alias("safety_score"), F.col("_f").alias("is_high_risk")
    )


def zone_danger_ranking(zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """Fresh score, flag, report counts by status and grade for every zone, most dangerous first."""
    counts = report_counts_by_zone(incidents)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    score = scoring.score_from_count(n)
    return (
        zones.select("zone_id", "area_name")
        .join(counts, "zone_id", "left")
        .select(
            "zone_id",
            "area_name",
            score.alias("safety_score"),
            scoring.high_risk_from_score(score).alias("is_high_risk"),
            n.alias("total_incidents"),
            F.coalesce(F.col("resolved"), F.lit(0)).cast("bigint").alias("resolved"),
            F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
            scoring.grade(score).alias("grade"),
        )
        .orderBy(F.col("safety_score").asc(), F.col("total_incidents").desc(), F.col("zone_id").asc())
    )


def zone_score_history(zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """How each zone's score fell: a row for each zone and day with reports, from all reports up to that day.

    Reports without a time count as older than any day. Reports are counted by
    zone and day before they meet the zones, so a window holds a zone's days,
    not its reports.
    """
    reports = distinct_reports(incidents.select("report_id", "zone_id", "created_at").where(F.col("zone_id").isNotNull()))
    daily = reports.groupBy("zone_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("new_reports"))
    days = Window.partitionBy("zone_id").orderBy(F.col("day").asc_nulls_first())
    score = scoring.score_from_count(F.col("total_reports"))
    flag = scoring.high_risk_from_score(score)
    history = (
        daily.join(zones.select("zone_id"), "zone_id", "left_semi")
        .withColumn("total_reports", F.sum("new_reports").over(days))
        .where(F.col("day").isNotNull())
        .select("zone_id", "day", "new_reports", "total_reports", score.alias("safety_score"), flag.alias("is_high_risk"))
    )
    before = F.coalesce(F.lag("is_high_risk").over(days), F.lit(0))
    return history.withColumn("turned_high_risk", (F.col("is_high_risk") == 1) & (before == 0))
