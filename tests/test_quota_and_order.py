"""Request quota against a sequential brute force; global positions against a single-task window."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from zonewatch.functions.ordering import assign_ids, with_position
from zonewatch.operators.quota import request_quota
from zonewatch.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1, 0, 10)


def log(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["api_requests"])


def auth(rid, at, ip="198.51.100.9", path="/api/auth/login"):
    return (rid, at, ip, None, "POST", path, None, None)


def brute_quota(rows, window=dt.timedelta(minutes=15), limit=20):
    """One pass per address in (time, id) order, as the rule reads."""
    out = {}
    by_ip = {}
    for rid, at, ip, *_ in rows:
        by_ip.setdefault(ip, []).append((at, rid))
    for ip, reqs in by_ip.items():
        start, pos = None, 0
        for at, rid in sorted(set(reqs)):
            if start is None or at >= start + window:
                start, pos = at, 0
            pos += 1
            out[rid] = (ip, start, pos, pos > limit)
    return out


def test_worked_example(spark):
    rows = [auth(i + 1, T0 + dt.timedelta(seconds=30 * i)) for i in range(21)]
    rows.append(auth(22, dt.datetime(2025, 1, 1, 0, 25)))
    out = {r["request_id"]: r for r in request_quota(log(spark, rows)).collect()}
    assert [rid for rid, r in out.items() if r["limited"]] == [21]
    assert out[22]["window_start"] == dt.datetime(2025, 1, 1, 0, 25) and out[22]["position"] == 1


def test_matches_brute_force_with_a_hot_address(spark):
    rng = random.Random(7)
    rows, rid = [], 0
    base = dt.datetime(2025, 2, 1)
    # One address sends most requests, in bursts that cross chunk boundaries.
    for ip, n, spread in [("203.0.113.7", 1500, 6 * 3600), ("192.0.2.5", 200, 3 * 3600), ("192.0.2.6", 3, 60)]:
        for _ in range(n):
            rid += 1
            rows.append(auth(rid, base + dt.timedelta(seconds=rng.randrange(spread)), ip=ip))
    rows += [auth(rid + 1, base, ip="192.0.2.7"), auth(rid + 2, base, ip="192.0.2.7")]
    rows.append(rows[10])  # a request logged twice
    rows.append((rid + 3, base, "192.0.2.5", None, "GET", "/api/zones", None, None))
    want = brute_quota([r for r in rows if r[5].startswith("/api/auth/")])
    for chunk in (dt.timedelta(minutes=15), dt.timedelta(minutes=40), dt.timedelta(hours=1), dt.timedelta(days=1)):
        got = {
            r["request_id"]: (r["ip"], r["window_start"], r["position"], r["limited"])
            for r in request_quota(log(spark, rows), chunk=chunk).collect()
        }
        assert got == want, chunk


def test_positions_match_a_single_task_window(spark):
    rows = [(i, (i * 37) % 11, None if i % 13 == 0 else (i * 7) % 5) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "id long, a long, b long").repartition(7)
    order = [F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("id").asc()]
    ours = {r["id"]: r["position"] for r in with_position(df, order, partitions=5).collect()}
    brute = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert ours == brute


def test_new_ids_continue_without_gaps(spark):
    batch = spark.createDataFrame([(i,) for i in (40, 3, 17, 99, 5)], "request_id long").repartition(3)
    base = spark.createDataFrame([(120,)], "m long")
    got = {r["request_id"]: r["new_id"] for r in assign_ids(batch, [F.col("request_id")], base, "new_id").collect()}
    assert got == {3: 121, 5: 122, 17: 123, 40: 124, 99: 125}
    empty_base = spark.createDataFrame([(None,)], "m long")
    got2 = sorted(r["new_id"] for r in assign_ids(batch, [F.col("request_id")], empty_base, "new_id").collect())
    assert got2 == [1, 2, 3, 4, 5]


def test_salted_join_equals_a_plain_join_on_skewed_keys(spark):
    from zonewatch.functions.joins import hot_keys, salted_join

    # One key holds a third of the rows; one fact key has no dimension row.
    fact_rows = [(i, 7 if i % 3 == 0 else (i % 50) + 100, f"r{i}") for i in range(1, 900)] + [(2000, None, "x")]
    fact = spark.createDataFrame(fact_rows, "id long, k long, v string")
    dim = spark.createDataFrame([(7, "hot")] + [(k, f"z{k}") for k in range(100, 149)], "k long, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = fact.join(dim, "k", how)
        plain = Counter(tuple(r) for r in expected.collect())
        salted = Counter(tuple(r) for r in salted_join(fact, dim, "k", F.col("id"), how).select(*expected.columns).collect())
        assert plain == salted, how
    assert {r["k"]: r["_parts"] for r in hot_keys(fact, "k").collect()}[7] > 8


def test_a_hot_zone_is_split_when_the_dimension_is_too_large_to_broadcast(spark):
    from zonewatch.functions.joins import salted_join

    fact = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"))
    dim = spark.range(3000).select(F.col("id").alias("k"), F.lit("zone").alias("name"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    settings = {threshold: "-1", "spark.sql.adaptive.enabled": "false"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = salted_join(fact, dim, "k", F.col("id")).withColumn("task", F.spark_partition_id())
        tasks = joined.where("k = 7").groupBy("task").count().collect()
    finally:
        spark.conf.set(threshold, before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in tasks) == 1001 and len(tasks) > 4
