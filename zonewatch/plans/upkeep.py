"""Reports, zone counts and user totals kept up day by day, without reading or writing what a day leaves alone.

A store is a folder with

- ``incidents``: the reports in ranges of ``RANGE`` keys, a partition each. A
  day rewrites only the ranges that hold a new report, a vote or an erased
  author. ``added_on`` and ``voted_on`` say which day a row came with and last
  got votes from.
- ``zone_counts`` and ``user_totals``: running totals. Each day adds a folder
  with the new totals of the zones and users it changed; the latest counts.

Old reports are never counted again: scores and dashboards come from the
totals. Applying the latest day once more changes nothing, so a job that broke
off is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.functions.joins import distinct_few, join_few
from zonewatch.operators import changes, ingest, scores
from zonewatch.session import materialize, scratch_location
from zonewatch.sources.tables import SCHEMAS, Tables

#: Report ids in one partition of the stored reports.
RANGE = 1 << 20
_REPORTS = f"{SCHEMAS['incidents']}, added_on date, voted_on date, part long"
_COUNTS = {"zone_counts": ("zone_id", ["total"]), "user_totals": ("user_id", ["total", "pending", "resolved"])}


def _totals(reports: DataFrame, key: str) -> DataFrame:
    """total, pending and resolved reports of each zone or user."""
    statuses = [F.count_if(F.col("status") == F.lit(s)).alias(s.lower()) for s in ("PENDING", "RESOLVED")]
    return reports.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("total"), *statuses)


def _write_reports(rows: DataFrame, store: str, key_range: int) -> None:
    """Replace the ranges that ``rows`` lie in."""
    dealt = rows.withColumn("part", F.floor(F.col("report_id") / key_range)).repartition("part")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{store}/incidents")


def create_store(spark: SparkSession, incidents: DataFrame, store: str, before: dt.date, key_range: int = RANGE) -> None:
    """Start a store from all reports so far; ``before`` is the first day that will be applied."""
    eve = before - dt.timedelta(days=1)
    reports = distinct_few(incidents, "report_id").withColumns({"added_on": F.lit(eve), "voted_on": F.lit(None).cast("date")})
    _write_reports(reports, store, key_range)
    for name, (key, columns) in _COUNTS.items():
        _totals(stored_reports(spark, store), key).select(key, *columns).write.mode("overwrite").parquet(f"{store}/{name}/day={eve}")


def stored_reports(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_REPORTS).parquet(f"{store}/incidents")


def current_totals(spark: SparkSession, store: str, name: str, until: Column | None = None) -> DataFrame:
    """The latest totals of each zone (``zone_counts``) or user (``user_totals``)."""
    key, columns = _COUNTS[name]
    shape = ", ".join([f"{key} long", *(f"{c} long" for c in columns), "day date"])
    written = spark.read.schema(shape).parquet(f"{store}/{name}")
    if until is not None:
        written = written.where(until)
    return written.groupBy(key).agg(F.max_by(F.struct(*columns), "day").alias("_last")).select(key, "_last.*")


def apply_day(spark: SparkSession, store: str, log: DataFrame, zones: DataFrame, users: DataFrame, day: dt.date, key_range: int = RANGE) -> DataFrame:
    """Apply one day's log of new reports, votes and account erasures; returns the ranges it rewrote and their rows.

    ``day`` must not lie before a day already applied.
    """
    old = stored_reports(spark, store).where(F.col("added_on") < F.lit(day))
    decisions = ingest.ingest_incidents(log, zones, old)
    new = materialize(ingest.accepted_rows(decisions, ingest.INCIDENT_OUT), "new reports")

    # Totals as of the day before, plus what is new; only changed zones and users are written.
    for name, (key, columns) in _COUNTS.items():
        added = _totals(new, key)
        before = current_totals(spark, store, name, F.col("day") < F.lit(day)).withColumnsRenamed({c: f"_{c}" for c in columns})
        sums = [(F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c) for c in columns]
        added.join(before, key, "left").select(key, *sums).write.mode("overwrite").parquet(f"{store}/{name}/day={day}")

    votes = materialize(changes.votes_per_report(log), "votes")
    erased = materialize(changes.erasure_requests(log).join(users.select("user_id"), "user_id", "left_semi").distinct(), "erased users")
    part = F.floor(F.col("report_id") / key_range).alias("part")
    authored = old.select("part", "user_id").where(F.col("user_id").isNotNull()).join(erased, "user_id", "left_semi")
    touched = new.select(part).union(votes.select(part)).union(authored.select("part")).distinct()
    parts = [r.part for r in touched.collect()]  # at most one for each range of the store

    fresh = new.withColumns({"added_on": F.lit(day), "voted_on": F.lit(None).cast("date")})
    rows = old.where(F.col("part").isin(parts)).drop("part").unionByName(fresh)
    rows = join_few(rows, votes, "report_id")
    judged = join_few(rows, erased.withColumn("_erased", F.lit(True)), "user_id", spread=F.col("report_id"))
    # Votes of a day that was applied before are in the counter already.
    votes_due = F.col("votes").isNotNull() & (F.col("voted_on").isNull() | (F.col("voted_on") < F.lit(day)))
    changed = judged.withColumns({
        "upvotes": F.when(votes_due, F.col("upvotes") + F.col("votes")).otherwise(F.col("upvotes")),
        "voted_on": F.when(votes_due, F.lit(day)).otherwise(F.col("voted_on")),
        "user_id": F.when(F.col("_erased").isNull(), F.col("user_id")),
    }).drop("votes", "_erased")
    # The new rows are complete in the shared folder before any range is replaced.
    complete = scratch_location(spark, "changed_ranges")
    changed.write.parquet(complete)
    changed = spark.read.schema(changed.schema).parquet(complete)
    _write_reports(changed, store, key_range)
    return changed.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))


def refreshed_scores(spark: SparkSession, store: str, zones: DataFrame, day: dt.date) -> DataFrame:
    """Zones with a fresh score and flag where the day brought reports; all others keep their stored values."""
    touched = spark.read.parquet(f"{store}/zone_counts/day={day}").select("zone_id", F.col("total").alias("n"))
    return scores.scores_from_counts(zones, touched)


def dashboards(spark: SparkSession, store: str, users: DataFrame) -> DataFrame:
    """Every user's number of reports, in all and by status."""
    totals = current_totals(spark, store, "user_totals")
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("total", "pending", "resolved")]
    return users.select("user_id", "full_name").join(totals, "user_id", "left").select("user_id", "full_name", *counts)


def daily_report_upkeep(spark: SparkSession, root: str, days: int = 2, store: str | None = None, key_range: int = RANGE) -> DataFrame:
    """Apply the log's last days, one after another, to a store of all reports; returns the zones' scores after them."""
    t = Tables(spark, root)
    store = store or scratch_location(spark, "report_store")
    last = t.api_requests.agg(F.max(F.to_date("received_at"))).first()[0]
    wanted = [last - dt.timedelta(days=k) for k in reversed(range(days))]
    create_store(spark, t.incidents, store, wanted[0], key_range)
    zones = t.zones
    for day in wanted:
        apply_day(spark, store, t.api_requests.where(F.to_date("received_at") == F.lit(day)), zones, t.users, day, key_range)
        zones = materialize(scores.apply_zone_values(zones, refreshed_scores(spark, store, zones, day)), "zones")
    return zones.select("zone_id", "safety_score", "is_high_risk")
