"""Worked cases for events, account merging, access audits, score history, alert counts and the analytics page."""

from __future__ import annotations

import datetime as dt

from test_worked_cases import T0, by_key, report, request, table, user, zone

from zonewatch.operators import access, accounts, events, quality, scores, zones
from zonewatch.plans import jobs
from zonewatch.sources.tables import SCHEMAS


def at(hour: int, minute: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reports_in_close_succession_are_one_event(spark):
    reports = [
        report(1, 1, at=at(10, 0), up=2), report(2, 1, at=at(10, 50), status="RESOLVED"), report(3, 1, at=at(11, 50), status=None, up=None),
        report(4, 1, at=at(12, 51)), report(5, 1, at=at(10, 5), cat="theft"), report(6, 2, at=at(10, 5)), report(6, 2, at=at(10, 5)),
        report(7, None, at=at(10, 0)), report(8, 1, at=None),
        # One event over three midnights.
        *(report(100 + h, 3, at=at(12, 0) + dt.timedelta(hours=h)) for h in range(70)),
    ]
    assert rows(events.incident_events(table(spark, "incidents", reports).repartition(5))) == sorted([
        (1, "THEFT", at(10, 0), at(11, 50), 3, 2, 2), (1, "THEFT", at(12, 51), at(12, 51), 1, 1, 0), (1, "theft", at(10, 5), at(10, 5), 1, 1, 0),
        (2, "THEFT", at(10, 5), at(10, 5), 1, 1, 0), (3, "THEFT", at(12, 0), at(9, 0, 4), 70, 70, 0),
    ], key=str)


def test_merged_accounts_own_everything(spark):
    users = [user(3, email=" Ann@x.com"), user(1, email="ann@X.com\t"), user(2, email="bob@x.com"), user(4, email="  "), user(5, email=" "), user(9, email="ANN@x.com")]
    reports = table(spark, "incidents", [report(1, 1, 3), report(1, 1, 3), report(2, 1, 9), report(3, 1, 2), report(4, 1, None, anon=1), report(5, 1, 1)])
    contacts = table(spark, "contacts", [(1, 3, "Mum", "1", "Family"), (2, 1, "Mum", "1", "Family"), (3, 77, "x", "1", "Friend")])
    result, next_users, next_reports, next_contacts = accounts.merge_duplicate_accounts(table(spark, "users", users), reports, contacts)
    assert rows(result) == [(3, 1, "ann@x.com", 1, 1), (9, 1, "ann@x.com", 1, 0)]
    assert {r["user_id"]: r["email"] for r in next_users.collect()} == {1: "ann@x.com", 2: "bob@x.com", 4: "  ", 5: " "}
    assert rows(next_reports.select("report_id", "user_id")) == [(1, 1), (2, 1), (3, 2), (4, None), (5, 1)]
    assert rows(next_contacts.select("contact_id", "user_id")) == [(1, 1), (2, 1), (3, 77)]
    assert {r["normalized_email"] for r in quality.duplicate_user_emails(next_users).collect()} == {""}
    assert accounts.merge_duplicate_accounts(next_users, next_reports, next_contacts)[0].isEmpty()


def test_requests_beyond_the_callers_rights_are_refused(spark):
    users = table(spark, "users", [user(1), user(2, role="ADMIN"), user(3, role="admin")])
    asked = [
        ("GET", "/api/admin/users", 1, "forbidden"), ("PATCH", "/API/Admin/?x=1", 2, None), ("GET", "/api/administrators", None, None),
        ("GET", "/api/analytics/trend/", 3, "forbidden"), ("GET", "/api/analytics/other", None, None), ("POST", "/api/alerts", None, "unauthenticated"),
        ("GET", "/api/alerts", None, None), ("POST", "/api/safety/calculate/7", 99, "forbidden"), ("POST", "/api/safety/calculate/7/8", None, None),
        ("POST", "/api/incidents/5/upvote", None, "unauthenticated"), ("POST", "/api/incidents", 99, None), ("GET", "/api/incidents", None, None),
        ("DELETE", "/api/emergency/contacts/x", None, "unauthenticated"), ("DELETE", "/api/emergency/contacts", None, None),
    ]
    log = [request(i, method, path, uid=uid) for i, (method, path, uid, _) in enumerate(asked)]
    found = by_key(access.refused_requests(table(spark, "api_requests", log + log[:3]), users), "request_id")
    assert {i: r["reason"] for i, r in found.items()} == {i: a[3] for i, a in enumerate(asked) if a[3]}
    assert (found[0]["role"], found[3]["role"], found[7]["role"]) == ("PUBLIC_USER", "admin", None)


def test_scores_over_time_and_in_order(spark):
    places = table(spark, "zones", [zone(1), zone(2, flag=1), zone(3)])
    reports = table(spark, "incidents", [*(report(i, 1, at=at(9, 0, 1 + i // 4)) for i in range(8)), report(50, 3, at=None), report(51, 3, status="RESOLVED"), report(52, 8)])
    history = scores.zone_score_history(places, reports)
    assert rows(history) == [
        (1, dt.date(2025, 3, 1), 4, 4, 60.0, 0, False), (1, dt.date(2025, 3, 2), 4, 8, 20.0, 1, True), (3, T0.date(), 1, 2, 80.0, 0, False),
    ]
    ranking = [tuple(r)[0:1] + tuple(r)[2:] for r in scores.zone_danger_ranking(places, reports).collect()]
    assert ranking == [(1, 20.0, 1, 8, 0, 8, "D"), (3, 80.0, 0, 2, 1, 1, "A"), (2, 100.0, 0, 0, 0, 0, "A")]


def test_alert_counts_show_where_flags_disagree(spark):
    places = table(spark, "zones", [zone(1), zone(2, flag=1), zone(3, flag=1), zone(4, flag=None)])
    alerts = table(spark, "alerts", [(i, z, None, "m", s, T0) for i, (z, s) in enumerate([(1, "LOW"), (1, "low"), (3, "CRITICAL"), (9, "HIGH")])])
    found = {r["zone_id"]: (r["low"], r["critical"], r["other"], r["total"], r["mismatch"]) for r in zones.zone_alert_counts(places, alerts).collect()}
    assert found == {
        1: (1, 0, 1, 2, "alerted_not_flagged"), 2: (0, 0, 0, 0, "flagged_without_alerts"), 3: (0, 1, 0, 1, None), 4: (0, 0, 0, 0, None),
    }


def test_the_analytics_page_has_every_section(spark, scratch):
    made = {"zones": [zone(1), zone(2)], "incidents": [report(1, 1), report(2, 1, status="OPEN"), report(3, None, cat="OTHER", anon=1)]}
    for name in ("zones", "incidents"):
        spark.createDataFrame(made[name], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    got = {(r["section"], r["item"]): r["value"] for r in jobs.analytics_snapshot(spark, scratch, as_of=T0).collect()}
    assert {k: v for k, v in got.items() if k[0] in ("category", "zone")} == {("category", "THEFT"): 2, ("category", "OTHER"): 1, ("zone", "1"): 2}
    assert [got["summary", f"{k}_count"] for k in ("resolved", "pending", "open", "anonymous")] == [0, 2, 1, 1]
    assert sum(v for (section, _), v in got.items() if section == "trend") == 3
