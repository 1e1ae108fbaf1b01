"""The nightly cycle applies its steps in order and leaves consistent tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonewatch.operators import quality
from zonewatch.plans.cycle import daily_batch_cycle, latest_day
from zonewatch.sources.tables import Tables


def test_cycle_steps_are_consistent(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    day = latest_day(t.api_requests)
    report = {(r["step"], r["output"]): r["rows"] for r in daily_batch_cycle(spark, root, day=day, out=scratch).collect()}

    def read(step, name, output):
        return spark.read.parquet(f"{scratch}/{step}_{name}/{output}")

    decisions = read(1, "ingest", "incident_decisions")
    accepted = decisions.where(F.col("outcome") == "accepted").count()
    assert report[(1, "incidents_added")] == accepted
    after = Tables(spark, f"{scratch}/tables")
    final = after.incidents
    before = t.incidents.select("report_id").distinct().count()
    assert final.select("report_id").distinct().count() == before + accepted

    users = after.users
    registered = read(1, "ingest", "users_added")
    erased = t.users.unionByName(registered).select("user_id").join(users.select("user_id"), "user_id", "left_anti")
    for child in (after.contacts, final):
        assert child.join(erased, "user_id", "left_semi").count() == 0
    tables = {
        "users": users, "zones": after.zones, "incidents": final,
        "contacts": after.contacts, "alerts": after.alerts, "routes": after.routes,
    }
    orphans = quality.find_orphans(tables).where(F.col("child_table") == "contacts")
    assert orphans.join(erased.select(F.col("user_id").alias("fk_value")), "fk_value", "left_semi").count() == 0

    feed = read(4, "feeds", "incident_feed")
    assert feed.where((F.col("is_anon") == 1) & (F.col("reporter_name") != "Anonymous User")).count() == 0
    assert report[(4, "incident_summary")] == 1

    # The next night starts from what this one left.
    night = {
        (r["step"], r["output"]): r["rows"]
        for r in daily_batch_cycle(spark, f"{scratch}/tables", day, f"{scratch}/next", log_root=root).collect()
    }
    assert night[(1, "incidents_added")] == accepted
    again = Tables(spark, f"{scratch}/next/tables")
    assert again.incidents.select("report_id").distinct().count() == before + 2 * accepted
    assert again.alerts.count() == after.alerts.count() + night[(1, "alerts_added")]
    assert night[(1, "users_added")] <= report[(1, "users_added")]
