"""Runnable jobs: each reads the tables under one folder and returns its result DataFrame.

Every function here takes ``(spark, root)``, where ``root`` is a folder
holding ``<table>.parquet`` for each table, and applies the operator with its
standard parameters. Jobs whose work includes writing a next table version
or a quarantine write it under ``out`` (by default a fresh folder below the
session's shared checkpoint folder) and return their report lazily.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.operators import access, accounts, analytics, areas, changes, events, feeds, ingest, quality, routes, scores, search, users, zones
from zonewatch.operators.quota import request_quota as quota_job
from zonewatch.session import scratch_location
from zonewatch.sources import requests as rq
from zonewatch.sources.export import write_json_column
from zonewatch.sources.tables import KEYS, STORED_TABLES, Tables, load_tables as load_job, read_table

# Standard parameters of the jobs.
TREND_AS_OF = dt.datetime(2025, 6, 30, 18, 0, 0)
CARDS_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)
REFRESH_CUTOFF = dt.datetime(2025, 6, 1, 0, 0, 0)
CENTRAL_ZONES = list(range(1, 21)) + [-1]
STANDARD_SEARCH = search.SearchRequest(category="theft", zone_id=None, status="bogus", keyword=" road_closed ")
STANDARD_PAGE = search.SearchRequest(category="theft", sort="upvotes", page="2", limit="25")
STANDARD_TOTALS = replace(STANDARD_SEARCH, page="2", limit="25")
ZONE_KEYWORD = "bazar"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _write(df: DataFrame, out: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")


# Analytics -------------------------------------------------------------------------


def incident_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.incident_summary(_t(spark, root).incidents)


def incidents_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.incidents_by_category(_t(spark, root).incidents)


def incidents_by_zone(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.incidents_by_zone(t.incidents, t.zones)


def incident_trend(spark: SparkSession, root: str, as_of: dt.datetime = TREND_AS_OF) -> DataFrame:
    return analytics.incident_trend(_t(spark, root).incidents, as_of)


def zone_incident_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.zone_incident_summary(t.zones, t.incidents)


def frequent_categories(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    return analytics.frequent_categories(_t(spark, root).incidents, more_than)


def user_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.user_dashboard(t.users, t.incidents)


def admin_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.admin_dashboard(t.users, t.incidents)


def above_average_zones(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.above_average_zones(t.zones, t.incidents)


def repeat_reporters(spark: SparkSession, root: str, more_than: int = 1) -> DataFrame:
    t = _t(spark, root)
    return analytics.repeat_reporters(t.users, t.incidents, more_than)


def analytics_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = TREND_AS_OF) -> DataFrame:
    """The administrator's analytics page in one result: one row per figure.

    section is summary, category, zone or trend; item names the figure
    (a count name, category, zone_id or day) and value is the count. Zones
    also have their area_name, safety_score and is_high_risk.
    """
    t = _t(spark, root)
    inc = t.incidents
    summary = analytics.incident_summary(inc)
    summary_rows = summary.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in summary.columns])
        ).alias("kv")
    ).select(F.lit("summary").alias("section"), F.col("kv.item").alias("item"), F.col("kv.value").alias("value"))
    cats = analytics.incidents_by_category(inc).select(
        F.lit("category").alias("section"), F.col("category").alias("item"), F.col("incident_count").alias("value")
    )
    per_zone = analytics.incidents_by_zone(inc, t.zones).select(
        F.lit("zone").alias("section"), F.col("zone_id").cast("string").alias("item"), F.col("incident_count").alias("value"),
        "area_name", "safety_score", "is_high_risk",
    )
    trend = analytics.incident_trend(inc, as_of).select(
        F.lit("trend").alias("section"), F.col("day").alias("item"), F.col("incident_count").alias("value")
    )
    return per_zone.unionByName(summary_rows.unionByName(cats).unionByName(trend), allowMissingColumns=True)


# Scores ----------------------------------------------------------------------------


def recalculate_all_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    result = scores.recalculate_all_scores(t.zones, t.incidents)
    out = out or scratch_location(spark, "recalculate_all_scores")
    _write(result, out, "zones")
    return result


def recalculate_zone_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    reqs = rq.rescoring_requests(t.api_requests)
    result, next_zones = scores.recalculate_zone_scores(t.zones, t.incidents, reqs.where(F.col("zone_id").isNotNull()))
    known = t.zones.select("zone_id").withColumn("_known", F.lit(True))
    rejected = reqs.join(known, "zone_id", "left").where(F.col("_known").isNull()).select(
        "request_id",
        "target",
        F.when(F.col("zone_id").isNull(), F.lit("invalid_value")).otherwise(F.lit("not_found")).alias("reason"),
    )
    out = out or scratch_location(spark, "recalculate_zone_scores")
    _write(next_zones, out, "zones")
    _write(rejected, out, "rejected")
    return result


def refresh_touched_scores(
    spark: SparkSession, root: str, cutoff: dt.datetime = REFRESH_CUTOFF, out: str | None = None
) -> DataFrame:
    t = _t(spark, root)
    batch = t.incidents.where(F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    result = scores.refresh_touched_scores(t.zones, t.incidents, batch)
    out = out or scratch_location(spark, "refresh_touched_scores")
    _write(scores.apply_zone_values(t.zones, result), out, "zones")
    return result


def zone_danger_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scores.zone_danger_ranking(t.zones, t.incidents)


# Zones -----------------------------------------------------------------------------


def high_risk_zones(spark: SparkSession, root: str) -> DataFrame:
    return zones.high_risk_zones(_t(spark, root).zones)


def search_zones(spark: SparkSession, root: str, keyword: str = ZONE_KEYWORD) -> DataFrame:
    return zones.search_zones(_t(spark, root).zones, keyword)


def zone_grades(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return zones.zone_grades(t.zones, t.incidents)


def zone_risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_risk_tiers(_t(spark, root).zones)


def rank_zones(spark: SparkSession, root: str) -> DataFrame:
    return zones.rank_zones(_t(spark, root).zones)


def list_zones(spark: SparkSession, root: str) -> DataFrame:
    return zones.list_zones(_t(spark, root).zones)


def zones_by_score(spark: SparkSession, root: str, safest_first: bool = False, null_as_zero: bool = False) -> DataFrame:
    return zones.zones_by_score(_t(spark, root).zones, safest_first, null_as_zero)


def zone_score_stats(spark: SparkSession, root: str) -> DataFrame:
    return zones.zone_score_stats(_t(spark, root).zones)


def map_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    return zones.map_tier_counts(_t(spark, root).zones)


def map_bounds(spark: SparkSession, root: str) -> DataFrame:
    return zones.map_bounds(_t(spark, root).zones)


def seed_zones(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    result = zones.seed_zones(t.zones, t.zone_seed)
    out = out or scratch_location(spark, "seed_zones")
    _write(result, out, "zones")
    return result


# Feeds and search ------------------------------------------------------------------


def incident_feed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.incident_feed(t.incidents, t.zones, t.users)


def user_incidents(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.user_incidents(t.incidents, t.zones, t.users)


def anonymous_incidents(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.anonymous_incidents(t.incidents, t.zones)


def named_report_log(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.named_report_log(t.incidents, t.users, t.zones)


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feeds.alert_feed(t.alerts, t.zones)


def zone_alerts(spark: SparkSession, root: str, zone_ids: list[int] | None = None) -> DataFrame:
    t = _t(spark, root)
    return feeds.zone_alerts(t.alerts, t.zones, CENTRAL_ZONES if zone_ids is None else zone_ids)


def feed_cards(spark: SparkSession, root: str, category: str | None = None, as_of: dt.datetime = CARDS_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return feeds.feed_cards(t.incidents, t.zones, t.users, as_of, category)


def search_cards(spark: SparkSession, root: str, as_of: dt.datetime = CARDS_AS_OF) -> DataFrame:
    t = _t(spark, root)
    results = search.search_results(t.incidents, t.zones, t.users, search.SearchRequest())
    return feeds.search_cards(results, as_of)


def search_incidents(spark: SparkSession, root: str, request: search.SearchRequest = STANDARD_SEARCH) -> DataFrame:
    return search.search_incidents(_t(spark, root).incidents, request)


def search_page(spark: SparkSession, root: str, request: search.SearchRequest = STANDARD_PAGE) -> DataFrame:
    t = _t(spark, root)
    return search.search_page(t.incidents, t.zones, t.users, request)


def search_totals(spark: SparkSession, root: str, request: search.SearchRequest = STANDARD_TOTALS) -> DataFrame:
    return search.search_totals(_t(spark, root).incidents, request)


def answer_search_log(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return search.answer_search_log(t.api_requests, t.incidents)


# Routes ----------------------------------------------------------------------------


def list_routes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routes.list_routes(t.routes, t.zones)


def recommend_routes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routes.recommend_routes(t.trip_requests, t.routes, t.zones)


def stale_route_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return routes.stale_route_rates(t.routes, t.zones)


def calculate_routes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    decisions = routes.calculate_routes(t.api_requests, t.zones, t.routes)
    return _ingest(spark, decisions, routes.ROUTE_COLUMNS, "routes", out)


def refresh_route_cache(spark: SparkSession, root: str, as_of: dt.datetime = CARDS_AS_OF, out: str | None = None) -> DataFrame:
    """Rate all stored and requested pairs anew; also writes the next version of routes."""
    t = _t(spark, root)
    out = out or scratch_location(spark, "refresh_route_cache")
    _write(routes.refresh_routes(t.routes, t.trip_requests, t.zones, as_of), out, "changes")
    written = spark.read.parquet(f"{out}/changes.parquet")
    _write(written.select(*routes.ROUTE_COLUMNS), out, "routes")
    return written


def export_route_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out or scratch_location(spark, "export_route_json")
    _write(routes.export_route_documents(t.routes, t.zones), out, "documents")
    written = spark.read.parquet(f"{out}/documents.parquet")
    write_json_column(written, "json", f"{out}/routes_json")
    return written


# Users, ingest and changes ------------------------------------------------------------


def user_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return users.user_contacts(t.contacts, t.users)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return users.user_profiles(_t(spark, root).users)


def list_users(spark: SparkSession, root: str) -> DataFrame:
    return users.list_users(_t(spark, root).users)


def login_lookups(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return users.login_lookups(t.api_requests, t.users)


def parse_submissions(spark: SparkSession, root: str) -> DataFrame:
    return rq.parse_submissions(_t(spark, root).api_requests)


def _ingest(spark: SparkSession, decisions: DataFrame, columns: list[str], name: str, out: str | None) -> DataFrame:
    """Write decisions once, then from that copy the rows to append to the table and the quarantine.

    Only accepted rows are written, as ``new_<table>``; the stored table stays as it is.
    """
    out = out or scratch_location(spark, f"ingest_{name}")
    _write(decisions, out, "decisions")
    written = spark.read.parquet(f"{out}/decisions.parquet")
    _write(ingest.accepted_rows(written, columns), out, f"new_{name}")
    _write(ingest.rejected_rows(written), out, "quarantine")
    return written


def ingest_incidents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    decisions = ingest.ingest_incidents(t.api_requests, t.zones, t.incidents)
    out = out or scratch_location(spark, "ingest_incidents")
    written = _ingest(spark, decisions, ingest.INCIDENT_OUT, "incidents", out)
    # Rescore only the zones the accepted reports touched.
    accepted = spark.read.parquet(f"{out}/new_incidents.parquet")
    touched = scores.refresh_touched_scores(t.zones, t.incidents.unionByName(accepted), accepted)
    _write(scores.apply_zone_values(t.zones, touched), out, "zones")
    return written


def ingest_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    decisions = ingest.ingest_alerts(t.api_requests, t.zones, t.incidents, t.alerts)
    return _ingest(spark, decisions, ingest.ALERT_OUT, "alerts", out)


def ingest_contacts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    decisions = ingest.ingest_contacts(t.api_requests, t.users, t.contacts)
    return _ingest(spark, decisions, ingest.CONTACT_OUT, "contacts", out)


def validate_registrations(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_registrations(_t(spark, root).api_requests).drop("received_at")


def register_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    decisions = ingest.register_users(t.api_requests, t.users)
    return _ingest(spark, decisions, ingest.USER_OUT, "users", out)


def apply_upvotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    result, next_incidents, rejected = changes.apply_upvotes(t.incidents, t.api_requests)
    out = out or scratch_location(spark, "apply_upvotes")
    _write(next_incidents, out, "incidents")
    _write(rejected, out, "rejected")
    return result


def apply_role_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    result, next_users, rejected = changes.apply_role_changes(t.users, t.api_requests)
    out = out or scratch_location(spark, "apply_role_changes")
    _write(next_users, out, "users")
    _write(rejected, out, "rejected")
    return result


def delete_contacts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    remaining = changes.delete_contacts(t.contacts, t.api_requests)
    out = out or scratch_location(spark, "delete_contacts")
    _write(remaining, out, "contacts")
    return spark.read.parquet(f"{out}/contacts.parquet")


def erase_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    result, next_users, next_contacts, next_incidents = changes.erase_users(
        t.users, t.contacts, t.incidents, t.api_requests
    )
    out = out or scratch_location(spark, "erase_users")
    # All three next versions come from the same input version; readers
    # switch to the folder only after all three are written.
    _write(next_users, out, "users")
    _write(next_contacts, out, "contacts")
    _write(next_incidents, out, "incidents")
    return result


# Quality ---------------------------------------------------------------------------


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = _t(spark, root)
    return {name: getattr(t, name) for name in STORED_TABLES}


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(_stored(spark, root))


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_orphans(_stored(spark, root))


def duplicate_user_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_user_emails(_t(spark, root).users)


def merge_duplicate_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    result, next_users, next_incidents, next_contacts = accounts.merge_duplicate_accounts(t.users, t.incidents, t.contacts)
    out = out or scratch_location(spark, "merge_duplicate_accounts")
    _write(next_users, out, "users")
    _write(next_incidents, out, "incidents")
    _write(next_contacts, out, "contacts")
    return result


def refused_requests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return access.refused_requests(t.api_requests, t.users)


def incident_events(spark: SparkSession, root: str) -> DataFrame:
    return events.incident_events(_t(spark, root).incidents)


def anon_reports_with_user(spark: SparkSession, root: str) -> DataFrame:
    return quality.anon_reports_with_user(_t(spark, root).incidents)


def load_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return load_job(spark, root, out or scratch_location(spark, "load_tables"))


def load_clean_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the six tables without rows that break a declared rule or lack a parent; returns the refused rows.

    Writes the accepted rows as ``<table>.parquet`` and the refused ones, with
    all their columns and the reason, as ``refused_<table>.parquet``.
    """
    t = _t(spark, root)
    out = out or scratch_location(spark, "load_clean_tables")
    accepted: dict[str, DataFrame] = {}
    refused = []
    for name in STORED_TABLES:  # parents come before their children
        judged = quality.judge_rows(getattr(t, name), name, accepted)
        _write(judged.where("reason is null").drop("reason"), out, name)
        _write(judged.where("reason is not null"), out, f"refused_{name}")
        accepted[name] = read_table(spark, out, name)
        listed = spark.read.parquet(f"{out}/refused_{name}.parquet")
        refused.append(listed.select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("key"), "reason"))
    return reduce(DataFrame.unionByName, refused)


# Request quota ---------------------------------------------------------------------


def request_quota(spark: SparkSession, root: str) -> DataFrame:
    return quota_job(_t(spark, root).api_requests)


def hidden_danger_zones(spark: SparkSession, root: str) -> DataFrame:
    return zones.hidden_danger_zones(_t(spark, root).zones)


def danger_areas(spark: SparkSession, root: str) -> DataFrame:
    return areas.danger_areas(_t(spark, root).zones)


def zone_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return zones.zone_alert_counts(t.zones, t.alerts)


def zone_score_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scores.zone_score_history(t.zones, t.incidents)
