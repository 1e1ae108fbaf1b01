"""Small worked cases for each threshold and rule, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonewatch.functions import ordering
from zonewatch.operators import analytics, feeds, ingest, quality, routes, scores, search, zones
from zonewatch.sources.requests import parse_submissions
from zonewatch.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def zone(zid, score=50.0, flag=0, lat=23.0, lng=90.0, name=None):
    return (zid, name or f"Zone {zid}", lat, lng, score, flag)


def report(rid, zid, uid=None, anon=0, status="PENDING", cat="THEFT", desc="bag taken", up=0, at=T0):
    return (rid, uid, zid, cat, desc, anon, up, status, at)


def user(uid, name="Ann Lee", email=None, role="PUBLIC_USER"):
    return (uid, name, email or f"u{uid}@example.com", "01700000000", role, T0)


def request(rid, method, path, body=None, uid=1, ctype="application/json", at=T0, ip="192.0.2.1"):
    return (rid, at, ip, uid, method, path, ctype if body is not None else None, body)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


# Scores --------------------------------------------------------------------------


def test_score_steps_and_flag(spark):
    zs = table(spark, "zones", [zone(i, score=None, flag=None) for i in range(1, 7)])
    counts = {1: 0, 2: 1, 3: 6, 4: 7, 5: 10, 6: 11}
    reps, rid = [], 0
    for zid, n in counts.items():
        for _ in range(n):
            rid += 1
            reps.append(report(rid, zid))
    reps.append(report(1, 2))  # a copy of report 1 counts once
    out = by_key(scores.recalculate_all_scores(zs, table(spark, "incidents", reps)), "zone_id")
    assert [out[i]["safety_score"] for i in range(1, 7)] == [100.0, 90.0, 40.0, 30.0, 0.0, 0.0]
    assert [out[i]["is_high_risk"] for i in range(1, 7)] == [0, 0, 0, 1, 1, 1]


def test_recount_is_idempotent(spark, data_dir):
    from zonewatch.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.001")
    once = scores.recalculate_all_scores(t.zones, t.incidents)
    twice = scores.recalculate_all_scores(once, t.incidents)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_first_report_lifts_a_seeded_zone(spark):
    zs = table(spark, "zones", [zone(1, 30.0, 1), zone(2, 45.5, 1), zone(3, None, None)])
    inc = table(spark, "incidents", [report(1, 1)])
    out = by_key(scores.refresh_touched_scores(zs, inc, inc), "zone_id")
    assert (out[1]["safety_score"], out[1]["is_high_risk"], out[1]["touched"]) == (90.0, 0, True)
    assert (out[2]["safety_score"], out[2]["is_high_risk"], out[2]["touched"]) == (45.5, 1, False)
    assert (out[3]["safety_score"], out[3]["is_high_risk"]) == (None, None)


def test_grades(spark):
    zs = table(spark, "zones", [zone(1, 80.0), zone(2, 79.9), zone(3, 60.0), zone(4, 40.0), zone(5, 39.9), zone(6, None)])
    inc = table(spark, "incidents", [report(1, 99)])
    out = by_key(zones.zone_grades(zs, inc), "zone_id")
    assert [out[i]["grade"] for i in (1, 2, 3, 4, 5, 6, 99)] == ["A", "B", "B", "C", "D", "D", None]


def test_tiers_and_bands(spark):
    zs = table(spark, "zones", [zone(1, 35.0, 0), zone(2, 65.0, 0), zone(3, None, 0), zone(4, 90.0, 1), zone(5, 80.0, None)])
    out = by_key(zones.zone_risk_tiers(zs), "zone_id")
    assert [out[i]["tier"] for i in range(1, 6)] == ["medium", "safe", "medium", "high", "safe"]
    assert [out[i]["band"] for i in range(1, 6)] == ["red", "amber", "red", "red", "green"]
    assert [out[i]["radius"] for i in range(1, 6)] == [500, 450, 500, 600, 450]
    assert out[4]["badge"] == "HIGH RISK" and out[5]["badge"] == "SAFE"


def test_rank_ties_share_and_gap(spark):
    zs = table(spark, "zones", [zone(1, None), zone(2, 90.0), zone(3, 90.0), zone(4, 80.0), zone(5, None)])
    out = by_key(zones.rank_zones(zs), "zone_id")
    assert [out[i]["safety_rank"] for i in range(1, 6)] == [1, 3, 3, 5, 1]


def test_rank_matches_window_rank_across_many_ranges(spark):
    from pyspark.sql import Window

    rows = [zone(i, None if i % 17 == 0 else float((i * 7919) % 23)) for i in range(1, 400)]
    zs = table(spark, "zones", rows).repartition(5)
    ours = {r["zone_id"]: r["safety_rank"] for r in zones.rank_zones(zs).collect()}
    w = Window.orderBy(F.col("safety_score").desc_nulls_first())
    brute = {r["zone_id"]: r["rk"] for r in zs.select("zone_id", F.rank().over(w).alias("rk")).collect()}
    assert ours == brute


def test_score_stats_and_map(spark):
    zs = table(spark, "zones", [zone(1, 100.0, 0), zone(2, None, 1, lat=0.0)])
    stats = zones.zone_score_stats(zs).collect()[0]
    assert (stats["zone_count"], stats["high_risk_count"], stats["mean_score"]) == (2, 1, 50.0)
    counts = zones.map_tier_counts(zs).collect()[0]
    assert (counts["total"], counts["high"], counts["medium"], counts["safe"]) == (2, 0, 0, 1)
    assert zones.map_bounds(zs).count() == 0
    assert zones.zone_score_stats(zs.limit(0)).collect()[0]["mean_score"] is None


def test_seed_only_when_nearly_empty(spark, data_dir):
    from zonewatch.sources.tables import Tables

    seed = Tables(spark, f"{data_dir}/sf0.001").zone_seed
    few = table(spark, "zones", [zone(3), zone(9)])
    once = zones.seed_zones(few, seed)
    assert once.count() == 22
    assert sorted(r["zone_id"] for r in once.collect())[-1] == 9 + 20
    assert zones.seed_zones(once, seed).count() == 22


# Analytics ----------------------------------------------------------------------


def test_trend_has_seven_zero_days_without_reports(spark):
    inc = table(spark, "incidents", [report(1, 1, at=dt.datetime(2025, 6, 23, 23, 59))])
    rows = analytics.incident_trend(inc, dt.datetime(2025, 6, 30, 18, 0)).collect()
    assert [r["day"] for r in rows] == [f"2025-06-{d}" for d in range(24, 31)]
    assert [r["incident_count"] for r in rows] == [0] * 7
    inc2 = table(spark, "incidents", [report(1, 1, at=dt.datetime(2025, 6, 24, 0, 0)), report(2, 1, at=dt.datetime(2025, 6, 30, 18, 0, 1))])
    rows2 = analytics.incident_trend(inc2, dt.datetime(2025, 6, 30, 18, 0)).collect()
    assert [r["incident_count"] for r in rows2] == [1, 0, 0, 0, 0, 0, 0]


def test_frequent_categories_threshold(spark):
    inc = table(spark, "incidents", [report(1, 1, cat="THEFT"), report(2, 1, cat="THEFT"), report(3, 1, cat="OTHER"), report(4, 1, cat="OTHER"), report(5, 1, cat="OTHER")])
    assert [r["category"] for r in analytics.frequent_categories(inc).collect()] == ["OTHER"]


def test_summary_zeros_on_empty(spark):
    inc = table(spark, "incidents", [])
    row = analytics.incident_summary(inc).collect()[0]
    assert tuple(row) == (0, 0, 0, 0, 0)


def test_above_average_exact_fraction(spark):
    zs = table(spark, "zones", [zone(1), zone(2), zone(3), zone(4)])
    reps = [report(i, 1) for i in range(1, 4)] + [report(i, 2) for i in range(4, 6)]
    inc = table(spark, "incidents", reps)
    assert [r["zone_id"] for r in analytics.above_average_zones(zs, inc).collect()] == [1]
    inc2 = table(spark, "incidents", reps + [report(6, None)])
    assert analytics.above_average_zones(zs, inc2).count() == 0


# Feeds, search and pages ---------------------------------------------------------


def test_feed_masks_anonymous_and_unknown(spark):
    zs = table(spark, "zones", [zone(1)])
    us = table(spark, "users", [user(5, "Rina Das")])
    inc = table(spark, "incidents", [
        report(1, 1, uid=5, anon=1), report(2, 1, uid=5, anon=0), report(3, 1, uid=77), report(4, 1, uid=None, anon=None),
        report(5, 1, uid=5, anon=None), report(6, None, uid=5),
    ])
    out = by_key(feeds.incident_feed(inc, zs, us), "report_id")
    assert {k: v["reporter_name"] for k, v in out.items()} == {
        1: "Anonymous User", 2: "Rina Das", 3: "Unknown", 4: "Unknown", 5: "Rina Das",
    }
    assert "user_id" not in feeds.incident_feed(inc, zs, us).columns


def test_feed_ages_long_form(spark):
    as_of = dt.datetime(2025, 7, 1)
    zs = table(spark, "zones", [zone(1)])
    us = table(spark, "users", [])
    ages = [60, 61, 3600, 86400]
    inc = table(spark, "incidents", [report(i, 1, at=as_of - dt.timedelta(seconds=s)) for i, s in enumerate(ages, 1)])
    out = by_key(feeds.feed_cards(inc, zs, us, as_of), "report_id")
    assert [out[i]["age"] for i in range(1, 5)] == ["60 seconds ago", "1 minutes ago", "60 minutes ago", "24 hours ago"]


def test_search_cards_short_ages_and_escaping(spark):
    as_of = dt.datetime(2025, 7, 1)
    zs = table(spark, "zones", [zone(1)])
    us = table(spark, "users", [])
    ages = [59, 60, 3600, 86400]
    rows = [report(i, 1, at=as_of - dt.timedelta(seconds=s), up=None, desc="a<b & c>" + "x" * 200) for i, s in enumerate(ages, 1)]
    results = search.search_results(table(spark, "incidents", rows), zs, us, search.SearchRequest())
    out = by_key(feeds.search_cards(results, as_of), "report_id")
    assert [out[i]["age"] for i in range(1, 5)] == ["just now", "1m ago", "1h ago", "1d ago"]
    assert out[1]["preview"].startswith("a&lt;b &amp; c&gt;") and out[1]["preview"].endswith("…")
    assert out[1]["upvotes"] == 0


def test_search_filters_and_keyword_wildcards(spark):
    inc = table(spark, "incidents", [
        report(1, 1, cat="THEFT", desc="near AXB gate"), report(2, 1, cat="theft", desc="axb"),
        report(3, 2, cat="THEFT", desc="a\\b here"), report(4, 2, cat="OTHER", desc="a_b"),
    ])

    def ids(**kw):
        return sorted(r["report_id"] for r in search.search_incidents(inc, search.SearchRequest(**kw)).collect())

    assert ids(category="theft") == [1, 3]
    assert ids(category="bogus") == [1, 2, 3, 4]
    assert ids(keyword=" a_b ") == [1, 2, 3, 4]  # _ matches the backslash too
    assert ids(keyword="a\\b") == [3]
    assert ids(zone_id="2x") == [3, 4]
    assert ids(zone_id="x2") == [1, 2, 3, 4]


@pytest.mark.parametrize("limit,expected", [("0", 10), ("-5", 1), ("500", 100), ("x", 10), (None, 10)])
def test_limit_normalisation(limit, expected):
    assert search.SearchRequest(limit=limit).page_and_limit()[1] == expected


def test_pages_are_disjoint_and_cover(spark):
    zs = table(spark, "zones", [zone(1)])
    us = table(spark, "users", [])
    rows = [report(i, 1 if i != 21 else None, up=i % 4, at=T0 + dt.timedelta(minutes=i % 5)) for i in range(1, 22)]
    inc = table(spark, "incidents", rows)
    totals = search.search_totals(inc, search.SearchRequest(limit="10")).collect()[0]
    assert (totals["total_count"], totals["total_pages"]) == (21, 3)
    seen = []
    for page in ("1", "2", "3"):
        got = search.search_page(inc, zs, us, search.SearchRequest(sort="upvotes", page=page, limit="10")).collect()
        seen += [(r["position"], r["report_id"]) for r in got]
    assert [p for p, _ in seen] == list(range(1, 21))
    assert len({rid for _, rid in seen}) == 20


@pytest.mark.parametrize("sort", ["upvotes", "oldest", "latest"])
def test_deep_pages_equal_slices_of_all_results(spark, monkeypatch, sort):
    us = table(spark, "users", [])
    votes, times = (None, -(2**63), 2**63 - 1, 0, 5), (None, T0, T0 + dt.timedelta(microseconds=1), T0 + dt.timedelta(days=900))
    rows = [report(i, 1, up=votes[i % 5], at=times[i % 4]) for i in range(1, 60)]
    inc = table(spark, "incidents", rows)
    top = search.search_page(inc, table(spark, "zones", [zone(1)]), us, search.SearchRequest(sort=sort, limit="100")).collect()
    time = "created_at desc nulls first"
    order = {"upvotes": f"upvotes desc nulls first, {time}", "oldest": "created_at asc nulls last"}.get(sort, time)
    want = [r[0] for r in inc.selectExpr("report_id", f"row_number() over (order by {order}, report_id) n").orderBy("n").collect()]
    assert [r["report_id"] for r in top] == want and [r["position"] for r in top] == list(range(1, 60))
    monkeypatch.setattr(ordering, "SKIPPED_IN_SORT", 2)
    monkeypatch.setattr(ordering, "COUNT_BITS", 4)
    for page in (2, 5, 9, 40):
        req = search.SearchRequest(sort=sort, page=str(page), limit="7")
        assert search.search_page(inc, table(spark, "zones", [zone(1)]), us, req).collect() == top[7 * page - 7 : 7 * page]


def test_answer_search_log_matches_single_searches(spark):
    inc = table(spark, "incidents", [
        report(1, 1, cat="THEFT", desc="near AXB gate", status="OPEN"), report(2, 1, cat="theft", desc="axb"),
        report(3, 2, cat="THEFT", desc="a\\b here"), report(4, None, cat="OTHER", desc="a_b"),
    ])
    paths = [
        "/api/search/incidents?category=theft", "/api/search/incidents?keyword=a_b&limit=1",
        "/api/search/incidents?keyword=a%5Cb", "/api/search/incidents?zone_id=2x&category=bogus",
        "/api/search/incidents", "/api/search/incidents?status=open&keyword=+axb+&page=0",
    ]
    log = table(spark, "api_requests", [request(i, "GET", p) for i, p in enumerate(paths, 1)])
    out = by_key(search.answer_search_log(log, inc), "request_id")
    assert [out[i]["total_count"] for i in range(1, 7)] == [2, 4, 1, 1, 4, 1]
    assert out[2]["total_pages"] == 4 and out[6]["page"] == 1


# Routes --------------------------------------------------------------------------


def test_recommend_stored_computed_rejected(spark):
    zs = table(spark, "zones", [zone(1, 45.5, 1), zone(2, 78.0, 0), zone(3, None, 0)])
    rts = table(spark, "routes", [(7, 1, 2, 61.75, T0), (9, 1, 2, 10.0, T0)])
    trips = table(spark, "trip_requests", [(1, T0, 1, 2), (2, T0, 2, 1), (3, T0, 1, 1), (4, T0, 2, 99), (5, T0, None, 2), (6, T0, 2, 3)])
    out = by_key(routes.recommend_routes(trips, rts, zs), "request_id")
    assert (out[1]["outcome"], out[1]["route_id"], out[1]["safety_rate"], out[1]["warning"]) == ("stored", 7, 61.75, True)
    assert (out[2]["outcome"], out[2]["route_id"], out[2]["safety_rate"], out[2]["tier"]) == ("computed", None, 61.75, "high")
    assert [out[i]["outcome"] for i in (3, 4, 5)] == ["rejected"] * 3
    assert out[3]["safety_rate"] is None
    assert (out[6]["safety_rate"], out[6]["tier"]) == (39.0, "medium")


# Ingest and changes ---------------------------------------------------------------


def test_parse_submissions_keeps_types_and_last_duplicate(spark):
    # Request bodies below are made up for the test.
    rows = [
        request(1, "POST", "/api/incidents", '{"zone_id": 12, "z": "12", "b": true, "zone_id": 13}'),
        request(2, "POST", "/api/incidents", '{"a": 1} trailing'),
        request(3, "POST", "/api/incidents", "zone_id=12x&description=a+b%21&zone_id=14", ctype="application/x-www-form-urlencoded"),
        request(4, "PUT", "/api/admin/users/5/role", '{"role": "' + "x" * 10300 + '"}'),
        request(5, "POST", "/api/incidents/42/upvote", None),
        request(6, "POST", "/api/incidents", "[1, 2]"),
        request(7, "POST", "/api/incidents", "hello", ctype="text/plain"),
    ]
    out = by_key(parse_submissions(table(spark, "api_requests", rows)), "request_id")
    assert out[1]["status"] == "ok" and out[1]["fields"] == {"zone_id": "13", "z": '"12"', "b": "true"}
    assert out[2]["status"] == "malformed" and out[2]["fields"] is None
    assert out[3]["fields"] == {"zone_id": '"14"', "description": '"a b!"'}
    assert out[4]["status"] == "too_large" and out[4]["endpoint"] == "/api/admin/users/{id}/role"
    assert out[5]["endpoint"] == "/api/incidents/{id}/upvote" and out[5]["fields"] == {}
    assert out[6]["status"] == "malformed"
    assert out[7]["status"] == "ok" and out[7]["fields"] == {}


def test_ingest_incidents_reasons_and_anonymity(spark):
    zs = table(spark, "zones", [zone(1), zone(2)])
    inc = table(spark, "incidents", [report(50, 1)])
    bodies = {
        1: '{"zone_id": 1, "category": "THEFT", "description": "a", "is_anon": 1}',
        2: '{"zone_id": 1, "category": "THEFT", "description": "a", "is_anon": true}',
        3: '{"zone_id": 1, "category": "THEFT", "description": "a", "is_anon": "1"}',
        4: '{"zone_id": 1, "category": "THEFT", "description": "a", "is_anon": "true"}',
        5: '{"zone_id": 1, "category": "THEFT", "description": "a", "is_anon": 2}',
        6: '{"zone_id": 1, "category": "theft", "description": "a"}',
        7: '{"zone_id": 1, "category": "THEFT", "description": ""}',
        8: '{"zone_id": 9, "category": "THEFT", "description": "a"}',
        9: '{"zone_id": "2x", "category": "THEFT", "description": "   "}',
        10: '{"zone_id": "x2", "category": "THEFT", "description": "a"}',
        11: '{"zone_id": 1, "category": "THEFT", "description": "' + "d" * 1001 + '"}',
        12: '{"zone_id": 0, "category": "THEFT", "description": "a"}',
    }
    log = [request(i, "POST", "/api/incidents", b, uid=3) for i, b in bodies.items()]
    log += [request(13, "POST", "/api/incidents", bodies[1], uid=None), request(14, "POST", "/api/incidents", "{oops", uid=3)]
    out = by_key(ingest.ingest_incidents(table(spark, "api_requests", log), zs, inc), "request_id")
    accepted = {k for k, v in out.items() if v["outcome"] == "accepted"}
    assert accepted == {1, 2, 3, 4, 5, 9}
    assert [out[i]["is_anon"] for i in (1, 2, 3, 4, 5)] == [1, 1, 1, 0, 0]
    assert [out[i]["user_id"] for i in (1, 2, 3, 4, 5)] == [None, None, None, 3, 3]
    assert [out[i]["report_id"] for i in (1, 2, 3, 4, 5, 9)] == [51, 52, 53, 54, 55, 56]
    assert out[9]["zone_id"] == 2
    reasons = {i: out[i]["reason"] for i in (6, 7, 8, 10, 11, 12, 13, 14)}
    assert reasons == {
        6: "invalid_value", 7: "missing_field", 8: "not_found", 10: "invalid_value", 11: "too_long",
        12: "missing_field", 13: "unauthenticated", 14: "malformed",
    }
    assert out[6]["report_id"] is None and out[6]["category"] is None


def test_register_first_of_equal_emails_wins(spark):
    # Sign-up forms below are made up for the test.
    us = table(spark, "users", [user(1, email="taken@example.com")])
    form = '{{"full_name": " Ann ", "email": "{e}", "phone": "0170 000 000", "role": "PUBLIC_USER"}}'
    log = [
        request(1, "POST", "/api/auth/register", form.format(e="A@example.com")),
        request(2, "POST", "/api/auth/register", form.format(e="a@example.com")),
        request(3, "POST", "/api/auth/register", form.format(e="TAKEN@example.com")),
        request(4, "POST", "/api/auth/register", form.format(e="not-an-email")),
    ]
    out = by_key(ingest.register_users(table(spark, "api_requests", log), us), "request_id")
    assert (out[1]["outcome"], out[1]["email"], out[1]["full_name"], out[1]["user_id"]) == ("accepted", "a@example.com", "Ann", 2)
    assert [out[i]["reason"] for i in (2, 3, 4)] == ["duplicate", "duplicate", "invalid"]
    forms = by_key(ingest.validate_registrations(table(spark, "api_requests", log)), "request_id")
    assert forms[4]["errors"] == {"email": "invalid"} and forms[1]["valid"]


# Quality -------------------------------------------------------------------------


def test_constraints_and_orphans(spark):
    inc = table(spark, "incidents", [
        report(1, 1, status=None), report(2, 1, status="DONE"), report(3, None), report(4, 99), report(4, 99),
    ])
    tables = {
        "users": table(spark, "users", [user(1), user(2, email="u1@example.com")]),
        "zones": table(spark, "zones", [zone(1)]),
        "incidents": inc,
        "contacts": table(spark, "contacts", []),
        "alerts": table(spark, "alerts", []),
        "routes": table(spark, "routes", []),
    }
    breaches = {tuple(r) for r in quality.check_constraints(tables).collect()}
    assert breaches == {
        ("incidents", "2", "check:status"), ("incidents", "4", "primary_key"),
        ("users", "1", "unique_email"), ("users", "2", "unique_email"),
    }
    orphans = {tuple(r) for r in quality.find_orphans(tables).collect()}
    assert orphans == {("incidents", 4, "zone_id", 99)}


def test_load_collapses_only_exact_copies_and_rejects_wrong_types(spark, scratch):
    from pyspark.errors import AnalysisException, PySparkException

    from zonewatch.sources.tables import STORED_TABLES, load_tables

    src = f"{scratch}/src"
    rows = {
        "zones": [zone(1), zone(1), zone(1, score=10.0)],
        "users": [user(1), user(1)],
        "incidents": [report(1, 1), report(1, 1), report(2, 1)],
        "contacts": [(1, 1, "A", "0170", "Family")],
        "alerts": [],
        "routes": [(1, 1, 1, 50.0, T0)],
    }
    for name in STORED_TABLES:
        table(spark, name, rows[name]).write.parquet(f"{src}/{name}.parquet")
    report_rows = {r["table_name"]: r for r in load_tables(spark, src, f"{scratch}/out").collect()}
    assert (report_rows["zones"]["input_rows"], report_rows["zones"]["output_rows"], report_rows["zones"]["distinct_keys"]) == (3, 2, 1)
    assert (report_rows["incidents"]["input_rows"], report_rows["incidents"]["output_rows"]) == (3, 2)
    again = {r["table_name"]: r for r in load_tables(spark, f"{scratch}/out", f"{scratch}/out2").collect()}
    assert all(r["input_rows"] == r["output_rows"] for r in again.values())

    bad = f"{scratch}/bad"
    for name in STORED_TABLES:
        table(spark, name, rows[name]).write.parquet(f"{bad}/{name}.parquet")
    spark.createDataFrame([("x", "Zone", "north", 1.0, 2.0, 0)], "zone_id string, area_name string, latitude string, longitude double, safety_score double, is_high_risk int").write.mode("overwrite").parquet(f"{bad}/zones.parquet")
    with pytest.raises((AnalysisException, PySparkException, Exception)):
        load_tables(spark, bad, f"{scratch}/out3").collect()


def test_route_documents_round_trip(spark, data_dir, scratch):
    import json

    from zonewatch.plans import jobs

    root = f"{data_dir}/odd"
    docs = jobs.export_route_json(spark, root, out=scratch)
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/routes_json").collect()]
    listed = {r["route_id"]: r for r in routes.list_routes(spark.read.parquet(f"{root}/routes.parquet"), spark.read.parquet(f"{root}/zones.parquet")).collect()}
    assert len(lines) == len(listed) == docs.count()
    for doc in lines:
        row = listed[doc["route_id"]]
        assert set(doc) == {"route_id", "safety_rate", "last_calc", "start_zone", "end_zone"}
        assert doc["start_zone"] == {"id": row["start_zone"], "name": row["start_name"], "is_high_risk": row["start_high_risk"]}
        assert doc["safety_rate"] == row["safety_rate"]
        if row["last_calc"] is None:
            assert doc["last_calc"] is None
        else:
            assert doc["last_calc"] == row["last_calc"].strftime("%Y-%m-%dT%H:%M:%S.%f")


def test_json_documents_keep_nulls(spark, scratch):
    import json

    from zonewatch.sources.export import write_json_documents

    df = spark.createDataFrame([(1, None, (2, None))], "id long, name string, inner struct<a:long,b:string>")
    write_json_documents(df, f"{scratch}/docs")
    doc = json.loads(spark.read.text(f"{scratch}/docs").collect()[0]["value"])
    assert doc == {"id": 1, "name": None, "inner": {"a": 2, "b": None}}
