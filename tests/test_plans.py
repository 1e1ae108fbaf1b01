"""Plan checks: built-in expressions only, no cartesian products, no unbounded single-task work."""

from __future__ import annotations

import pytest

from zonewatch.plans import jobs

READ_ONLY = [
    "incident_summary", "incidents_by_category", "incidents_by_zone", "incident_trend", "zone_incident_summary",
    "frequent_categories", "user_dashboard", "admin_dashboard", "above_average_zones", "repeat_reporters",
    "zone_danger_ranking", "high_risk_zones", "search_zones", "zone_grades", "zone_risk_tiers", "rank_zones",
    "list_zones", "zones_by_score", "zone_score_stats", "map_tier_counts", "map_bounds", "incident_feed",
    "user_incidents", "anonymous_incidents", "named_report_log", "alert_feed", "zone_alerts", "feed_cards",
    "search_cards", "search_incidents", "search_page", "search_totals", "answer_search_log", "list_routes",
    "recommend_routes", "stale_route_rates", "user_contacts", "user_profiles", "list_users", "login_lookups",
    "parse_submissions", "validate_registrations", "check_constraints", "find_orphans", "duplicate_user_emails",
    "anon_reports_with_user", "request_quota",
]
# Jobs whose sequential step runs in Python workers, batch-wise.
PANDAS_ALLOWED = {"request_quota"}


def _plan(spark, data_dir, name) -> str:
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_stays_in_the_jvm(spark, data_dir, name):
    plan = _plan(spark, data_dir, name)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in PANDAS_ALLOWED:
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(spark, data_dir, "incident_trend")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "incidents" in line][0]
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in scan
    assert "ReadSchema: struct<report_id:bigint,created_at:timestamp_ntz>" in scan


def test_feed_reads_the_reports_once(spark, data_dir):
    plan = _plan(spark, data_dir, "incident_feed")
    scans = [line for line in plan.splitlines() if "FileScan" in line and "incidents.parquet" in line]
    assert len([s for s in scans if "description" in s]) == 1
    # Finding busy zones and users reads their column alone.
    alone = ("ReadSchema: struct<zone_id:bigint>", "ReadSchema: struct<user_id:bigint>")
    assert all(s.endswith(alone) for s in scans if "description" not in s)


def test_the_search_log_has_no_nested_loops(spark, data_dir):
    # Finding busy keys crosses their counts with one row, the total.
    assert "BroadcastNestedLoopJoin" not in _plan(spark, data_dir, "answer_search_log").replace("BroadcastNestedLoopJoin BuildRight, Cross", "")
