"""Report analytics: totals, breakdowns, trends and dashboards.

All counts are of distinct reports. Aggregation happens before any join,
so each shuffle carries partial counts rather than report rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.operators.scores import report_counts_by_zone
from zonewatch.sources.tables import distinct_reports


def _status_is(value: str):
    return F.col("status") == F.lit(value)


def incident_summary(incidents: DataFrame) -> DataFrame:
    """One row: all, resolved, pending, open and anonymous reports; zeros on empty input."""
    reports = distinct_reports(incidents.select("report_id", "status", "is_anon"))
    return reports.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(_status_is("RESOLVED")).alias("resolved_count"),
        F.count_if(_status_is("PENDING")).alias("pending_count"),
        F.count_if(_status_is("OPEN")).alias("open_count"),
        F.count_if(F.col("is_anon") == F.lit(1)).alias("anonymous_count"),
    )


def incidents_by_category(incidents: DataFrame) -> DataFrame:
    """Report counts per stored category value, largest first."""
    reports = distinct_reports(incidents.select("report_id", "category"))
    return (
        reports.groupBy("category")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.col("incident_count").desc(), F.col("category").asc())
    )


def frequent_categories(incidents: DataFrame, more_than: int = 2) -> DataFrame:
    """Categories with strictly more than ``more_than`` distinct reports."""
    reports = distinct_reports(incidents.select("report_id", "category"))
    return (
        reports.groupBy("category")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .where(F.col("incident_count") > F.lit(more_than))
    )


def incidents_by_zone(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Report counts per known zone with stored score and flag; empty zones absent."""
    counts = report_counts_by_zone(incidents).select("zone_id", F.col("n").alias("incident_count"))
    return (
        counts.join(zones.select("zone_id", "area_name", "safety_score", "is_high_risk"), "zone_id")
        .select("zone_id", "area_name", "incident_count", "safety_score", "is_high_risk")
        .orderBy(F.col("incident_count").desc(), F.col("zone_id").asc())
    )


def zone_incident_summary(zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every zone with stored score and flag and its total, resolved and pending counts."""
    counts = report_counts_by_zone(incidents)
    return zones.select("zone_id", "area_name", "safety_score", "is_high_risk").join(
        counts, "zone_id", "left"
    ).select(
        "zone_id",
        "area_name",
        "safety_score",
        "is_high_risk",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_incidents"),
        F.coalesce(F.col("resolved"), F.lit(0)).cast("bigint").alias("resolved"),
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
    )


def incident_trend(incidents: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Daily counts for the ``days`` calendar days ending on ``as_of``'s date, zeros filled.

    Only reports from the first day's midnight up to ``as_of`` are read, so
    the filter reaches the scan; the day spine has exactly ``days`` rows.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    last_day = F.to_date(end)
    first_day = F.date_sub(last_day, days - 1)
    first_ts = dt.datetime.combine(as_of.date() - dt.timedelta(days=days - 1), dt.time())
    window = incidents.select("report_id", "created_at").where(
        (F.col("created_at") >= F.lit(first_ts).cast("timestamp_ntz")) & (F.col("created_at") <= end)
    )
    counts = (
        distinct_reports(window)
        .groupBy(F.to_date("created_at").alias("d"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    spine = incidents.sparkSession.range(1).select(
        F.explode(F.sequence(first_day, last_day)).alias("d")
    )
    return (
        spine.join(F.broadcast(counts), "d", "left")
        .select(
            F.date_format("d", "yyyy-MM-dd").alias("day"),
            F.coalesce(F.col("incident_count"), F.lit(0)).cast("bigint").alias("incident_count"),
        )
        .orderBy("day")
    )


def user_dashboard(users: DataFrame, incidents: DataFrame, placeholder_score: int = 85) -> DataFrame:
    """Every user's profile fields and report counts by status.

    Anonymous reports (NULL user_id) are dropped before grouping, so they
    never form one oversized group. safety_score is a fixed placeholder.
    """
    reports = distinct_reports(incidents.select("report_id", "user_id", "status").where(F.col("user_id").isNotNull()))
    counts = reports.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_status_is("PENDING")).alias("p"),
        F.count_if(_status_is("RESOLVED")).alias("r"),
    )
    return users.select("user_id", "full_name", "email", "phone", "role").join(counts, "user_id", "left").select(
        "user_id",
        "full_name",
        "email",
        "phone",
        "role",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_incidents"),
        F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("pending"),
        F.coalesce(F.col("r"), F.lit(0)).cast("bigint").alias("resolved"),
        F.lit(placeholder_score).cast("int").alias("safety_score"),
    )


def admin_dashboard(users: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row: users, distinct reports, open reports and resolved reports."""
    user_totals = users.agg(F.count(F.lit(1)).alias("total_users"))
    report_totals = distinct_reports(incidents.select("report_id", "status")).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(_status_is("OPEN")).alias("open_incidents"),
        F.count_if(_status_is("RESOLVED")).alias("resolved_incidents"),
    )
    # Both sides are single-row aggregates.
    return user_totals.crossJoin(report_totals)


def above_average_zones(zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """Zones with more reports than all reports divided by distinct reported zones.

    The comparison is exact: n > total / zones is tested as n * zones > total.
    """
    reports = distinct_reports(incidents.select("report_id", "zone_id"))
    # One aggregate serves both sides: the NULL-zone group adds to the total
    # but is not a zone.
    per_zone = reports.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_zone.agg(
        F.sum("n").alias("total"),
        F.count("zone_id").alias("zone_count"),
    )
    above = (
        per_zone.where(F.col("zone_id").isNotNull())
        .crossJoin(F.broadcast(totals))
        .where((F.col("zone_count") > 0) & (F.col("n") * F.col("zone_count") > F.col("total")))
    )
    return zones.select("zone_id", "area_name").join(above.select("zone_id"), "zone_id", "left_semi")


def repeat_reporters(users: DataFrame, incidents: DataFrame, more_than: int = 1) -> DataFrame:
    """Users with strictly more than ``more_than`` distinct reports under their user_id."""
    reports = distinct_reports(incidents.select("report_id", "user_id").where(F.col("user_id").isNotNull()))
    frequent = (
        reports.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > F.lit(more_than))
    )
    return users.select("user_id", "full_name").join(frequent, "user_id", "left_semi")
