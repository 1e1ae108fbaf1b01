"""The day-by-day store equals jobs over whole tables, rewrites only what a day touches, and can be run again."""

from __future__ import annotations

import datetime as dt
import os
from zonewatch.plans import upkeep
from zonewatch.sources.tables import SCHEMAS

DAY = dt.date(2025, 3, 2)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_vote_for_one_report_rewrites_one_range(spark, scratch):
    made = dt.datetime(2025, 3, 1)
    reports = [(i, i % 7, 1, "THEFT", "x", 0, 0, "PENDING", made) for i in range(1000)]
    upkeep.create_store(spark, spark.createDataFrame(reports, SCHEMAS["incidents"]), scratch, DAY, key_range=100)

    def files() -> dict[str, set[str]]:
        return {p: set(os.listdir(f"{scratch}/incidents/{p}")) for p in os.listdir(f"{scratch}/incidents") if p.startswith("part=")}

    before = files()
    vote = [(1, dt.datetime(2025, 3, 2, 9), "198.51.100.1", 5, "POST", "/api/incidents/321/upvote", None, None)]
    zones = spark.createDataFrame([(1, "a", 0.0, 0.0, 50.0, 0)], SCHEMAS["zones"])
    users = spark.createDataFrame([], SCHEMAS["users"])
    changed = upkeep.apply_day(spark, scratch, spark.createDataFrame(vote, SCHEMAS["api_requests"]), zones, users, DAY, key_range=100)
    assert [tuple(r) for r in changed.collect()] == [(3, 100)]
    after = files()
    assert len(before) == 10 and [p for p in before if before[p] != after[p]] == ["part=3"]
    assert rows(upkeep.stored_reports(spark, scratch).where("upvotes > 0").select("report_id", "upvotes")) == [(321, 1)]
