"""Listings, dashboards and whole-table jobs on small rows, with their order."""

from __future__ import annotations

import datetime as dt

from test_worked_cases import T0, by_key, report, request, table, user, zone

from zonewatch.operators import analytics, feeds, quality, routes, scores, search, users, zones
from zonewatch.plans import jobs
from zonewatch.sources.requests import parse_submissions, rescoring_requests
from zonewatch.sources.tables import STORED_TABLES, Tables


def column(df, name):
    return [r[name] for r in df.collect()]


def test_zone_listings(spark):
    zs = table(spark, "zones", [
        zone(1, 45.5, 1, name="b bazar"), zone(2, 10.0, 0, name="Bazar"), zone(3, 5.0, None, name="a"),
        zone(4, None, 1, name="B\\z"), zone(5, 30.0, 1, name="Bazar"),
    ])
    assert column(zones.high_risk_zones(zs), "zone_id") == [5, 1, 4]
    assert column(zones.list_zones(zs), "zone_id") == [4, 2, 5, 3, 1]
    found = zones.search_zones(zs, " BAZ_r ").collect()
    assert [(r["zone_id"], r["total"]) for r in found] == [(2, 3), (5, 3), (1, 3)]
    assert column(zones.search_zones(zs, "\\"), "zone_id") == [4] and zones.search_zones(zs, "  ").count() == 5


def test_user_listings(spark):
    late = (3, " zed", "C@example.com", "", "PUBLIC_USER", T0 + dt.timedelta(days=1))
    us = table(spark, "users", [user(1, "ann"), user(2, email="c@example.com", role="ADMIN"), late])
    cs = table(spark, "contacts", [(9, 1, "A", "01", "Boss"), (8, 1, "B", "02", "Friend"), (7, 42, "C", "03", "Friend")])
    assert column(users.user_contacts(cs, us), "contact_id") == [8, 9]
    cards = by_key(users.user_profiles(us), "user_id")
    assert (cards[3]["phone"], cards[3]["initial"], cards[1]["initial"], cards[1]["role_label"]) == ("N/A", " ", "A", "PUBLIC USER")
    assert column(users.list_users(us), "user_id") == [3, 1, 2] and "phone" not in users.list_users(us).columns
    assert {(r["user_id"], r["group_size"]) for r in quality.duplicate_user_emails(us).collect()} == {(2, 2), (3, 2)}
    # Made-up sign-ins.
    log = [request(1, "POST", "/api/auth/login", '{"email": " C@example.com "}'), request(2, "POST", "/api/auth/login", '{"email": 5}')]
    found = by_key(users.login_lookups(table(spark, "api_requests", log), us), "request_id")
    assert (found[1]["user_id"], found[1]["role"], found[2]["email"], found[2]["user_id"]) == (2, "ADMIN", None, None)


def test_report_counts_and_dashboards(spark):
    us, zs = table(spark, "users", [user(1), user(2)]), table(spark, "zones", [zone(1), zone(2), zone(3)])
    inc = table(spark, "incidents", [
        report(1, 1, uid=1, status="OPEN"), report(1, 1, uid=1, status="OPEN"), report(2, 2, uid=1, cat="theft", status="RESOLVED"),
        report(3, 2, uid=2, anon=1, at=None), report(4, 99, uid=1), report(5, 2, anon=1),
    ])
    assert [tuple(r) for r in analytics.incidents_by_category(inc).collect()] == [("THEFT", 4), ("theft", 1)]
    assert [(r["zone_id"], r["incident_count"]) for r in analytics.incidents_by_zone(inc, zs).collect()] == [(2, 3), (1, 1)]
    per_zone = by_key(analytics.zone_incident_summary(zs, inc), "zone_id")
    assert [(z["total_incidents"], z["resolved"], z["pending"]) for _, z in sorted(per_zone.items())] == [(1, 0, 0), (3, 1, 2), (0, 0, 0)]
    own = by_key(analytics.user_dashboard(us, inc), "user_id")
    assert [(u["total_incidents"], u["pending"], u["resolved"], u["safety_score"]) for _, u in sorted(own.items())] == [(3, 1, 1, 85), (1, 1, 0, 85)]
    assert tuple(analytics.admin_dashboard(us, inc).first()) == (2, 5, 1, 1)
    assert column(analytics.repeat_reporters(us, inc, 1), "user_id") == [1]
    assert [tuple(r) for r in quality.anon_reports_with_user(inc).collect()] == [(3, 2)]
    assert column(feeds.user_incidents(inc, zs, us), "report_id") == [1, 2, 3]
    hidden = feeds.anonymous_incidents(inc, zs)
    assert column(hidden, "report_id") == [3, 5] and not {"user_id", "is_anon"} & set(hidden.columns)


def test_alerts_and_routes(spark):
    zs = table(spark, "zones", [zone(1, 80.0), zone(2, None, 1), zone(3, 20.0)])
    alerts = table(spark, "alerts", [(1, 1, None, "a", "LOW", T0), (2, 3, 5, "b", "HIGH", None), (3, 99, None, "c", "LOW", T0), (4, 1, None, "d", "LOW", T0 + dt.timedelta(1))])
    assert column(feeds.alert_feed(alerts, zs), "alert_id") == [2, 4, 1]
    assert column(feeds.zone_alerts(alerts, zs, [1, -1]), "alert_id") == [4, 1]
    stored = table(spark, "routes", [(1, 1, 2, 40.0, T0), (2, 1, 2, 50.0, T0), (3, 1, 99, 90.0, T0), (4, 3, 3, 50.0, None)])
    assert column(routes.list_routes(stored, zs), "route_id") == [2, 4, 1]
    assert {(r["route_id"], r["current_rate"]) for r in routes.stale_route_rates(stored, zs).collect()} == {(2, 40.0), (4, 20.0)}
    bodies = ['{"start_zone": 1, "end_zone": "3"}', '{"start_zone": "1x", "end_zone": 3}', '{"start_zone": 1, "end_zone": 0}', '{"start_zone": 1, "end_zone": 9}', "{", None]
    log = table(spark, "api_requests", [request(i, "POST", "/api/routes/calculate", b) for i, b in enumerate(bodies, 1)])
    rated = by_key(routes.calculate_routes(log, zs, stored), "request_id")
    assert (rated[1]["route_id"], rated[1]["safety_rate"]) == (5, 50.0)
    assert [rated[i]["reason"] for i in range(2, 7)] == ["invalid_value", "missing_field", "not_found", "malformed", "missing_field"]


def test_refreshed_ratings_are_current_and_stay(spark):
    zs = table(spark, "zones", [zone(1, 80.0), zone(2, None), zone(3, 20.0)])
    stored = table(spark, "routes", [(4, 1, 2, 40.0, T0), (6, 1, 2, 50.0, T0), (7, 1, 99, 90.0, T0), (5, 3, 3, 50.0, None)])
    trips = table(spark, "trip_requests", [(1, T0, 3, 1), (2, T0, 2, 1), (3, T0, 2, 1), (4, T0, 1, 1), (5, T0, None, 1), (6, T0, 1, 2), (7, T0, 1, -1)])
    once = routes.refresh_routes(stored, trips, zs, T0)
    rows = {(r["start_zone"], r["end_zone"]): (r["route_id"], r["safety_rate"], r["change"]) for r in once.collect()}
    assert rows == {(1, 2): (4, 40.0, "kept"), (3, 3): (5, 20.0, "updated"), (2, 1): (8, 40.0, "added"), (3, 1): (9, 50.0, "added")}
    after = table(spark, "routes", once.select(*routes.ROUTE_COLUMNS).collect())
    assert routes.stale_route_rates(after, zs).isEmpty()
    again = {(r["start_zone"], r["end_zone"]): (r["route_id"], r["safety_rate"], r["change"]) for r in routes.refresh_routes(after, trips, zs, T0).collect()}
    assert again == {k: (*v[:2], "kept") for k, v in rows.items()}


def test_only_requested_zones_are_rescored(spark):
    zs, inc = table(spark, "zones", [zone(1), zone(2)]), table(spark, "incidents", [report(i, 1) for i in range(7)])
    log = table(spark, "api_requests", [request(1, "POST", "/api/safety/calculate/1x"), request(2, "POST", "/api/safety/calculate/9")])
    result, after = scores.recalculate_zone_scores(zs, inc, rescoring_requests(log))
    assert [(r["zone_id"], r["new_score"], r["message"]) for r in result.collect()] == [(1, 30.0, "Safety score recalculated: 30 (HIGH RISK)")]
    assert {k: z["safety_score"] for k, z in by_key(after, "zone_id").items()} == {1: 30.0, 2: 50.0}


def test_a_clean_load_refuses_nothing_the_second_time(spark, data_dir, scratch):
    root, out = f"{data_dir}/odd", f"{scratch}/clean"
    refused = jobs.load_clean_tables(spark, root, out)
    assert {r["reason"] for r in refused.select("reason").distinct().collect()} <= {"constraint", "duplicate", "reference"} and not refused.isEmpty()
    before, after = Tables(spark, root), Tables(spark, out)
    for name in STORED_TABLES:
        own = refused.where(f"table_name = '{name}'").count()
        assert getattr(before, name).distinct().count() == getattr(after, name).count() + own
    tables = {name: getattr(after, name) for name in STORED_TABLES}
    assert quality.check_constraints(tables).isEmpty() and quality.find_orphans(tables).isEmpty()
    assert jobs.load_clean_tables(spark, out, f"{scratch}/again").isEmpty()


def test_refusals_cascade(spark):
    us = table(spark, "users", [user(1, role="KING", email="x@example.com"), user(2, email="x@example.com"), user(3, email="x@example.com")])
    accepted = {"zones": table(spark, "zones", [zone(1)])}
    judged = by_key(quality.judge_rows(us, "users", accepted), "user_id")
    assert [judged[i]["reason"] for i in (1, 2, 3)] == ["constraint", None, "duplicate"]
    accepted["users"] = us.where("user_id = 2")
    inc = table(spark, "incidents", [report(1, 1, uid=2), report(2, 1, uid=3), report(3, None), report(4, 9), report(5, 9, cat="?"), report(1, 1, uid=2)])
    rows = quality.judge_rows(inc, "incidents", accepted).collect()
    assert sorted((r["report_id"], r["reason"]) for r in rows if r["reason"]) == [(2, "reference"), (4, "reference"), (5, "constraint")] and len(rows) == 5


def test_logged_keywords_of_every_kind(spark):
    inc = table(spark, "incidents", [report(1, 1, desc="xy\U0001f600 Gate"), report(2, 1, desc=""), report(3, 2, desc=None), report(4, 2, desc="gaze at e")])
    words = {"%25": {1, 2, 4}, "g_%25e": {1, 4}, "y%F0%9F%98%80": {1}, "e": {1, 4}, "gate": {1}, "_": {1, 4}, "gates": set()}
    log = table(spark, "api_requests", [request(i, "GET", f"/api/search/incidents?keyword={w}") for i, w in enumerate(words)])
    found = by_key(search.answer_search_log(log, inc), "request_id")
    assert [found[i]["total_count"] for i in range(len(words))] == [len(w) for w in words.values()]


def test_a_missing_body_has_no_fields(spark):
    log = table(spark, "api_requests", [(1, T0, "192.0.2.1", 1, "POST", "/api/incidents", "application/json", None)])
    assert [(r["status"], r["fields"]) for r in parse_submissions(log).collect()] == [("ok", {})]
