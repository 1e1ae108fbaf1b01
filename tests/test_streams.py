"""Streams end equal to their batch jobs across several micro-batches and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from zonewatch.operators import feeds, ingest, scores
from zonewatch.plans import streams
from zonewatch.sources.tables import Tables
from zonewatch.streaming import zone_scores


def split_into_files(df, folder: str, name: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files named ``<name>-<k>.parquet``, keeping the rows' file order."""
    n = df.count()
    step = -(-n // parts)
    ordered = df.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
        "_k", F.floor((F.row_number().over(Window.orderBy("_pos")) - 1) / F.lit(step))
    )
    paths = []
    for k in range(parts):
        staging = f"{folder}/_staging_{name}_{k}"
        ordered.where(F.col("_k") == k).orderBy("_pos").drop("_pos", "_k").coalesce(1).write.parquet(staging)
        part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
        target = f"{folder}/{name}-{k:03d}.parquet"
        os.rename(f"{staging}/{part}", target)
        os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(target)
    return paths


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_zone_scores_over_batches_and_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    source = f"{scratch}/source"
    os.makedirs(source)
    files = split_into_files(t.incidents, source, "incidents", 4)
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    os.rename(files[-1], f"{hidden}/last.parquet")
    out = f"{scratch}/out"
    first = streams.stream_zone_scores(spark, root, out=out, source=source, max_files_per_trigger=1)
    first.collect()
    # Restart with one more file: resumes from the checkpoint, no double counting.
    os.rename(f"{hidden}/last.parquet", files[-1])
    final = streams.stream_zone_scores(spark, root, out=out, source=source, max_files_per_trigger=1)
    batch = scores.refresh_touched_scores(t.zones, t.incidents, t.incidents)
    assert _sorted(final) == _sorted(batch)
    assert spark.read.parquet(f"{out}/counts").select("batch_id").distinct().count() == 4
    # The ids seen so far came back from the changes that RocksDB had checkpointed.
    assert any(name.endswith(".changelog") for _, _, names in os.walk(f"{out}/checkpoint/state") for name in names)


def test_replayed_batch_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    counts = f"{scratch}/counts"
    src = zone_scores.zone_count_updates(t.incidents)
    for _ in range(2):
        src.write.mode("overwrite").parquet(f"{counts}/batch_id=0")
    assert _sorted(zone_scores.current_scores(spark, t.zones, counts)) == _sorted(
        scores.refresh_touched_scores(t.zones, t.incidents, t.incidents)
    )


def test_alert_feed_and_daily_counts_over_batches(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    source = f"{scratch}/source"
    os.makedirs(source)
    split_into_files(t.alerts, source, "alerts", 3)
    split_into_files(t.incidents, source, "incidents", 3)
    feed = streams.stream_alert_feed(spark, root, out=f"{scratch}/a", source=source, max_files_per_trigger=1)
    assert _sorted(feed) == _sorted(feeds.alert_feed(t.alerts, t.zones))
    daily = streams.stream_daily_counts(spark, root, out=f"{scratch}/d", source=source, max_files_per_trigger=1)
    reports = t.incidents.where(F.col("created_at").isNotNull()).dropDuplicates(["report_id"])
    want = reports.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("incident_count"))
    got = {r["day"]: r["incident_count"] for r in daily.collect()}
    exact = {r["day"]: r["incident_count"] for r in want.collect()}
    # No report in these files is later than the bound, so the counts are exact.
    assert got == exact


def test_streamed_ingest_numbers_without_gaps(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    source = f"{scratch}/source"
    os.makedirs(source)
    split_into_files(t.api_requests, source, "api_requests", 3)
    got = streams.stream_ingest_incidents(spark, root, out=f"{scratch}/i", source=source, max_files_per_trigger=1)
    want = ingest.ingest_incidents(t.api_requests, t.zones, t.incidents)
    cols = [c for c in want.columns if c != "report_id"]
    assert _sorted(got.select(*cols)) == _sorted(want.select(*cols))
    ids = sorted(r["report_id"] for r in got.where(F.col("report_id").isNotNull()).collect())
    base = t.incidents.agg(F.max("report_id")).collect()[0][0]
    assert ids == list(range(base + 1, base + 1 + len(ids)))


@pytest.mark.parametrize("parts", [2, 5])
def test_request_quota_stream_over_batches_and_restart(spark, data_dir, scratch, parts):
    from zonewatch.operators.quota import request_quota

    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    source = f"{scratch}/source"
    os.makedirs(source)
    files = split_into_files(t.api_requests, source, "api_requests", parts)
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    os.rename(files[-1], f"{hidden}/last.parquet")
    out = f"{scratch}/q"
    streams.stream_request_quota(spark, root, out=out, source=source, max_files_per_trigger=1).collect()
    os.rename(f"{hidden}/last.parquet", files[-1])
    final = streams.stream_request_quota(spark, root, out=out, source=source, max_files_per_trigger=1)
    assert _sorted(final) == _sorted(request_quota(t.api_requests))
    # Every decision was appended once; only the last minutes' requests still wait.
    decided = spark.read.parquet(f"{out}/places").where("decided")
    assert 0.9 * final.count() < decided.count() == decided.select("request_id").distinct().count()


def _write_one(spark, df, folder, name, arrival: int):
    """Write one file whose modification time (``arrival`` seconds) fixes the stream's reading order."""
    staging = f"{folder}/_staging_{name}"
    df.coalesce(1).write.parquet(staging)
    part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
    target = f"{folder}/{name}.parquet"
    os.rename(f"{staging}/{part}", target)
    os.utime(target, (1_700_000_000 + arrival, 1_700_000_000 + arrival))


def test_daily_counts_drop_only_reports_past_the_bound(spark, scratch):
    import datetime as dt

    from zonewatch.sources.tables import SCHEMAS

    def rep(rid, day):
        return (rid, None, 1, "THEFT", "x", 0, 0, "PENDING", dt.datetime(2025, 3, day, 12))

    source = f"{scratch}/source"
    os.makedirs(source)
    files = [
        [rep(1, 20), rep(2, 20), rep(2, 20)],
        [rep(6, 21)],
        # Day 5 arrives sixteen days behind the latest report seen: past a 7-day
        # bound. Day 16 is five days behind: within it.
        [rep(3, 5), rep(4, 16), rep(5, 21)],
    ]
    for k, rows in enumerate(files):
        _write_one(spark, spark.createDataFrame(rows, SCHEMAS["incidents"]), source, f"incidents-{k:03d}", k)
    got = streams.stream_daily_counts(spark, scratch, out=f"{scratch}/d", source=source, max_files_per_trigger=1)
    counts = {r["day"].day: r["incident_count"] for r in got.collect()}
    # Spark drops late rows against the previous micro-batch's watermark, so
    # the bound is in force from the third file on.
    assert counts == {20: 2, 16: 1, 21: 2}


def test_late_request_joins_the_open_window(spark, scratch):
    import datetime as dt

    from zonewatch.sources.tables import SCHEMAS

    def req(rid, minute, ip="198.51.100.4"):
        return (rid, dt.datetime(2025, 1, 1, 10, 0) + dt.timedelta(minutes=minute), ip, None, "POST", "/api/auth/login", None, None)

    source = f"{scratch}/source"
    os.makedirs(source)
    _write_one(spark, spark.createDataFrame([req(1, 0), req(2, 40), req(3, 41)], SCHEMAS["api_requests"]), source, "api_requests-000", 1)
    # Request 4 is 30 minutes behind the latest time seen, 10:41: decided on arrival. The requests of 10:40 and
    # 10:41 still wait then, so the open window is that of 10:00.
    _write_one(spark, spark.createDataFrame([req(4, 11), req(5, 70)], SCHEMAS["api_requests"]), source, "api_requests-001", 2)
    got = streams.stream_request_quota(spark, scratch, out=f"{scratch}/q", source=source, max_files_per_trigger=1)
    out = {r["request_id"]: (r["window_start"].minute, r["position"]) for r in got.collect()}
    assert out == {1: (0, 1), 2: (40, 1), 3: (40, 2), 4: (0, 2), 5: (10, 1)}
