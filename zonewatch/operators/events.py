"""Reports that belong to one event: the same kind, in the same zone, in close succession."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.operators.quota import micros_since_epoch
from zonewatch.sources.tables import distinct_reports

#: Reports are first grouped within stretches of this length, so that a busy zone is shared by many tasks.
STRETCH = dt.timedelta(days=1)


def incident_events(incidents: DataFrame, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """One row per event; a report joins the event of the one before it if it came at most ``gap`` later.

    Reports without a zone or time are left out. Each stretch of time is
    grouped by itself. What is left of a zone, an event or more for each
    stretch, is then joined where events meet.
    """
    gap_us, stretch_us = (int(d / dt.timedelta(microseconds=1)) for d in (gap, max(gap, STRETCH)))
    reports = distinct_reports(
        incidents.select("report_id", "zone_id", "category", "created_at", "status", "upvotes")
        .where(F.col("zone_id").isNotNull() & F.col("created_at").isNotNull())
    )
    single = reports.select(
        "zone_id", "category", F.col("created_at").alias("started_at"), F.col("created_at").alias("ended_at"),
        F.lit(1).alias("report_count"), (~F.col("status").eqNullSafe(F.lit("RESOLVED"))).cast("int").alias("unresolved"),
        F.coalesce("upvotes", F.lit(0)).alias("upvotes"), F.floor(micros_since_epoch(F.col("created_at")) / stretch_us).alias("stretch"),
    )
    kind = ["zone_id", "category"]
    return _joined(_joined(single, [*kind, "stretch"], gap_us), kind, gap_us).select(
        *kind, "started_at", "ended_at", "report_count", "unresolved", "upvotes"
    )


def _joined(events: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Join events of one key that follow each other within the gap."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    pause = micros_since_epoch(F.col("started_at")) - micros_since_epoch(F.lag("ended_at").over(order))
    numbered = events.withColumn("_new", (pause > gap_us).cast("int")).withColumn("_event", F.sum(F.coalesce("_new", F.lit(1))).over(order))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("report_count", "unresolved", "upvotes")]
    return numbered.groupBy(*keys, "_event").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *sums)
