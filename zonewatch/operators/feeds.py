"""Report and alert feeds with zone names and masked reporters, plus publishable cards.

The reporter's name needs a join to users only for named reports. Anonymous
reports, most of which have a NULL user_id, are scattered by their own key
in that join, so they do not pile up in the one shuffle partition that NULL
keys hash to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions import ages, text
from zonewatch.functions.joins import left_join_where, salted_join
from zonewatch.sources.tables import distinct_reports

ANONYMOUS = "Anonymous User"
UNKNOWN = "Unknown"

INCIDENT_COLUMNS = [
    "report_id", "user_id", "zone_id", "category", "description", "is_anon", "upvotes", "status", "created_at",
]
ALERT_COLUMNS = ["alert_id", "zone_id", "report_id", "message", "severity", "broadcast"]


def newest_first(ts: str, key: str) -> list[Column]:
    """Newest first with NULL first, then the key ascending."""
    return [F.col(ts).desc_nulls_first(), F.col(key).asc()]


def with_reporter_name(
    reports: DataFrame, users: DataFrame, out: str = "reporter_name", probe: DataFrame | None = None
) -> DataFrame:
    """Add the masked reporter name and drop user_id.

    'Anonymous User' when is_anon = 1; otherwise the user's full_name; else
    'Unknown'. Only rows that can carry a name match a user; the others,
    mostly anonymous reports with a NULL user_id, are scattered by report_id
    in the same single join. The busiest users are split across tasks; they
    are counted on ``probe``, a cheap read of the stored user_id.
    """
    needs_name = F.col("user_id").isNotNull() & ~F.col("is_anon").eqNullSafe(F.lit(1))
    names = users.select(F.col("user_id").alias("_uid"), F.col("full_name").alias("_name"))
    joined = left_join_where(reports, names, "user_id", "_uid", needs_name, F.col("report_id"), probe)
    name = (
        F.when(F.col("is_anon") == F.lit(1), F.lit(ANONYMOUS))
        .otherwise(F.coalesce(F.col("_name"), F.lit(UNKNOWN)))
    )
    return joined.withColumn(out, name).drop("_uid", "_name", "user_id")


def _with_zone(reports: DataFrame, zones: DataFrame, *cols: str, probe: DataFrame | None = None) -> DataFrame:
    """Reports in known zones with zone columns; the busiest zones are split across tasks.

    ``probe`` is a cheap one-column read (the stored zone_id) to count busy
    zones on, so the deduplicated reports are not derived twice.
    """
    return salted_join(reports, zones.select("zone_id", *cols), "zone_id", F.col("report_id"), probe=probe)


def incident_feed(incidents: DataFrame, zones: DataFrame, users: DataFrame) -> DataFrame:
    """Reports in known zones with zone name and score and a masked reporter, newest first."""
    reports = _with_zone(
        distinct_reports(incidents.select(*INCIDENT_COLUMNS)), zones, "area_name", "safety_score",
        probe=incidents.select("zone_id"),
    )
    return with_reporter_name(reports, users, probe=incidents.select("user_id")).select(
        "report_id", "zone_id", "area_name", "safety_score", "category", "description",
        "is_anon", "upvotes", "status", "created_at", "reporter_name",
    ).orderBy(*newest_first("created_at", "report_id"))


def user_incidents(incidents: DataFrame, zones: DataFrame, users: DataFrame) -> DataFrame:
    """Every user's own reports in known zones, by user then newest first.

    reporter_name is a fixed placeholder, as on the user's own page.
    """
    reports = distinct_reports(incidents.select(*INCIDENT_COLUMNS).where(F.col("user_id").isNotNull()))
    owned = salted_join(reports, users.select("user_id"), "user_id", F.col("report_id"), "left_semi", incidents.select("user_id"))
    return (
        _with_zone(owned, zones, "area_name", probe=incidents.select("zone_id"))
        .select(
            "user_id", "report_id", "zone_id", "area_name", "category", "description", "is_anon",
            "upvotes", "status", "created_at", F.lit(UNKNOWN).alias("reporter_name"),
        )
        .orderBy(F.col("user_id").asc(), *newest_first("created_at", "report_id"))
    )


def anonymous_incidents(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Anonymous reports in known zones, with no trace of the reporter."""
    reports = distinct_reports(
        incidents.select("report_id", "zone_id", "category", "description", "is_anon", "upvotes", "status", "created_at")
        .where(F.col("is_anon") == F.lit(1))
    )
    return (
        _with_zone(reports, zones, "area_name", probe=incidents.select("zone_id"))
        .select(
            "report_id", "zone_id", "area_name", "category", "description", "upvotes", "status",
            "created_at", F.lit(ANONYMOUS).alias("reporter_name"),
        )
        .orderBy(*newest_first("created_at", "report_id"))
    )


def named_report_log(incidents: DataFrame, users: DataFrame, zones: DataFrame) -> DataFrame:
    """Named reports whose user and zone both exist, with the reporter's and zone's names."""
    reports = distinct_reports(
        incidents.select("report_id", "user_id", "zone_id", "category", "is_anon", "created_at")
        .where((F.col("is_anon") == F.lit(0)) & F.col("user_id").isNotNull())
    )
    named = salted_join(
        reports, users.select("user_id", "full_name"), "user_id", F.col("report_id"), probe=incidents.select("user_id")
    )
    return _with_zone(named, zones, "area_name", probe=incidents.select("zone_id")).select("report_id", "full_name", "category", "area_name", "created_at")


def alert_feed(alerts: DataFrame, zones: DataFrame) -> DataFrame:
    """Alerts in known zones with the zone's name, newest broadcast first."""
    joined = salted_join(alerts.select(*ALERT_COLUMNS), zones.select("zone_id", "area_name"), "zone_id", F.col("alert_id"))
    return joined.select(*ALERT_COLUMNS, "area_name").orderBy(*newest_first("broadcast", "alert_id"))


def zone_alerts(alerts: DataFrame, zones: DataFrame, zone_ids: list[int]) -> DataFrame:
    """The alert feed restricted to chosen zones; an unknown zone simply gives no rows."""
    return alert_feed(alerts.where(F.col("zone_id").isin(list(zone_ids))), zones)


def feed_cards(
    incidents: DataFrame,
    zones: DataFrame,
    users: DataFrame,
    as_of: dt.datetime,
    category: str | None = None,
) -> DataFrame:
    """Publishable feed cards: optional exact category, 100-code-point preview, label, long age."""
    feed = incident_feed(incidents, zones, users)
    if category is not None:
        feed = feed.where(F.col("category") == F.lit(category))
    now = F.lit(as_of).cast("timestamp_ntz")
    return feed.select(
        "report_id",
        "area_name",
        "category",
        text.first_underscore_to_space(F.col("category")).alias("label"),
        text.preview(F.col("description"), 100, "...").alias("preview"),
        "reporter_name",
        "upvotes",
        "status",
        ages.long_age(F.col("created_at"), now).alias("age"),
        "created_at",
    ).orderBy(*newest_first("created_at", "report_id")).drop("created_at")


def search_cards(page_rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Publishable search cards from search results (with reporter masked).

    Preview is cut to 150 code points plus an ellipsis, then HTML-escaped;
    upvotes default to 0; the age is the short form.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    return page_rows.select(
        "report_id",
        "area_name",
        text.first_underscore_to_space(F.col("category")).alias("label"),
        text.html_escape(text.preview(F.col("description"), 150, "…")).alias("preview"),
        "reporter",
        "status",
        F.coalesce(F.col("upvotes"), F.lit(0)).cast("bigint").alias("upvotes"),
        ages.short_age(F.col("created_at"), now).alias("age"),
    )
