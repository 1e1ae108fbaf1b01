"""Request bodies, search parameters, declared columns, appended rows and streams over tables stored as folders."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from zonewatch.operators.search import SearchRequest, logged_searches
from zonewatch.plans import jobs, streams
from zonewatch.sources import requests as rq
from zonewatch.sources.tables import SCHEMAS, STORED_TABLES, Tables, load_tables

# Made-up request bodies, most of them broken on purpose.
BODIES = {
    '{"a":1}': "ok",
    ' {"a":{"b":[1]}} ': "ok",
    "{}": "ok",
    '{"a":1}{"b":2}': "malformed",
    '{"a":1},{"b":2}': "malformed",
    '{"a":1} x}': "malformed",
    '{"a":1}] x': "malformed",
    "{'a':1}": "malformed",
    '{"a":NaN}': "malformed",
    '[{"a":1}]': "malformed",
    '{"a":': "malformed",
    "null": "malformed",
    "": "malformed",
}


def test_a_json_body_is_exactly_one_object(spark):
    rows = spark.createDataFrame([(b, "application/json") for b in BODIES], "body string, content_type string")
    got = {r["body"]: r for r in rq.with_fields(rows).collect()}
    assert {b: got[b]["status"] for b in BODIES} == BODIES
    assert got['{"a":1}']["fields"] == {"a": "1"}


def _log(spark, *paths: str):
    rows = [(i, "GET", f"/api/search/incidents{p}") for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, "request_id long, method string, path string")


def test_search_parameters_keep_question_marks_and_bound_large_numbers(spark):
    log = _log(spark, "?category=theft&keyword=what?", "?page=3000000000&zone_id=99999999999999999999", "")
    got = [r.asDict() for r in logged_searches(log).orderBy("request_id").collect()]
    assert (got[0]["f_category"], got[0]["f_keyword"]) == ("THEFT", "what?")
    assert got[1]["page"] == 2**31 - 1 and got[1]["f_zone"] == 2**63 - 1
    assert got[2]["page"] == 1 and got[2]["f_zone"] is None


def test_a_search_for_an_impossible_zone_or_page_is_answered(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert jobs.search_incidents(spark, root, SearchRequest(zone_id="9" * 20)).count() == 0
    assert jobs.search_totals(spark, root, SearchRequest(page="3000000000")).first()["page"] == 2**31 - 1


def test_loading_a_table_without_a_declared_column_fails(spark, data_dir, scratch):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    for name in STORED_TABLES:
        table = getattr(tables, name)
        (table.drop("role") if name == "users" else table).write.parquet(f"{scratch}/in/{name}.parquet")
    with pytest.raises(ValueError, match="users lacks the columns role"):
        load_tables(spark, f"{scratch}/in", f"{scratch}/out")


def test_ingest_writes_only_accepted_rows(spark, data_dir, scratch):
    decisions = jobs.ingest_incidents(spark, f"{data_dir}/sf0.001", out=scratch)
    accepted = decisions.where(F.col("outcome") == "accepted").count()
    assert 0 < accepted == spark.read.parquet(f"{scratch}/new_incidents.parquet").count()
    assert not os.path.exists(f"{scratch}/incidents.parquet")


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    tables = Tables(spark, root)
    for name in SCHEMAS:
        getattr(tables, name).repartition(3).write.parquet(f"{scratch}/in/{name}.parquet")
    folder = f"{scratch}/in"

    def rows(df, *columns):
        return Counter(tuple(r) for r in df.select(*columns).collect())

    scores = streams.stream_zone_scores(spark, folder, out=f"{scratch}/scores")
    assert rows(scores, "zone_id", "safety_score") == rows(streams.stream_zone_scores(spark, root), "zone_id", "safety_score")
    assert {"safety_score", "is_high_risk"} <= set(spark.read.parquet(f"{scratch}/scores/counts").columns)
    alerts = streams.stream_alert_feed(spark, folder)
    assert rows(alerts, "alert_id") == rows(jobs.alert_feed(spark, root), "alert_id")
    quota = streams.stream_request_quota(spark, folder)
    assert quota.count() == jobs.request_quota(spark, root).count() > 0
    decided = streams.stream_ingest_incidents(spark, folder, out=f"{scratch}/ingest")
    accepted = decided.where(F.col("outcome") == "accepted").count()
    appended, refused = (spark.read.parquet(f"{scratch}/ingest/{n}") for n in ("incidents", "quarantine"))
    assert appended.count() == accepted > 0 and refused.count() == decided.count() - accepted


def test_hidden_danger_zones_equal_all_pairs(spark):
    from math import asin, cos, radians, sin, sqrt

    from zonewatch.operators.zones import hidden_danger_zones

    spots = [(23.7 + i % 40 * 0.002, 90.4 + i // 40 * 0.003, i % 5 == 0) for i in range(400)]
    spots += [(10.0, 179.999, True), (10.0, -179.999, False), (89.9999, 5.0, True), (89.9999, -170.0, False), (0.0, 90.4, True), (0.0, 90.4, False)]
    rows = [(i, f"z{i}", lat, lon, 50.0, int(flag) if flag or i % 2 else None) for i, (lat, lon, flag) in enumerate(spots)]
    zones = spark.createDataFrame(rows, SCHEMAS["zones"])

    def metres(a, b):
        (p, q), (r, s) = ((radians(x[0]), radians(x[1])) for x in (a, b))
        return 2 * 6_371_000 * asin(sqrt(sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2))

    want = {}
    for i, spot in enumerate(spots):
        near = [d for d in (metres(spot, o) for o in spots if o[2] and o[0]) if d <= 600]
        if near and spot[0] and not spot[2]:
            want[i] = (len(near), pytest.approx(min(near), abs=1e-6))
    got = {r["zone_id"]: (r["danger_circles"], r["nearest_m"]) for r in hidden_danger_zones(zones).collect()}
    assert len(got) > 100 and got == want
