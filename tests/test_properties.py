"""Properties: results do not depend on partitioning, and every submission is decided once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from zonewatch.operators import ingest, routes, zones
from zonewatch.operators.quota import request_quota
from zonewatch.sources import requests as rq
from zonewatch.sources.tables import Tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_results_do_not_depend_on_partition_count(spark, data_dir, partitions):
    t = Tables(spark, f"{data_dir}/odd")
    jobs = {
        "positions": lambda: zones.zones_by_score(t.zones, safest_first=True, null_as_zero=True),
        "ranks": lambda: zones.rank_zones(t.zones),
        "ids": lambda: ingest.ingest_incidents(t.api_requests, t.zones, t.incidents),
        "quota": lambda: request_quota(t.api_requests),
        "routes": lambda: routes.calculate_routes(t.api_requests, t.zones, t.routes),
    }
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        baseline = {name: _rows(job()) for name, job in jobs.items()}
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        for name, job in jobs.items():
            assert _rows(job()) == baseline[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize(
    "decide,path",
    [
        (lambda t: ingest.ingest_incidents(t.api_requests, t.zones, t.incidents), "/api/incidents"),
        (lambda t: ingest.ingest_alerts(t.api_requests, t.zones, t.incidents, t.alerts), "/api/alerts"),
        (lambda t: ingest.ingest_contacts(t.api_requests, t.users, t.contacts), "/api/emergency/contacts"),
        (lambda t: ingest.register_users(t.api_requests, t.users), "/api/auth/register"),
    ],
)
def test_every_submission_is_decided_once(spark, data_dir, decide, path):
    t = Tables(spark, f"{data_dir}/odd")
    decisions = decide(t)
    submitted = rq.requests_to(t.api_requests, "POST", path)
    if path == "/api/auth/register":
        submitted = rq.with_fields(submitted).where(F.col("status") == "ok")
    assert decisions.count() == decisions.select("request_id").distinct().count() == submitted.count()
    accepted = decisions.where(F.col("outcome") == "accepted")
    key = decisions.columns[3]
    assert accepted.where(F.col(key).isNull()).count() == 0
    assert decisions.where(F.col("outcome") == "rejected").where(F.col(key).isNotNull()).count() == 0
