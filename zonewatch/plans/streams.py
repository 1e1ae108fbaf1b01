"""Runnable streaming jobs: read a table as a stream, run to the end of what is available, return the result.

Each job takes ``(spark, root)`` like the batch jobs. The streamed table is
read from ``source`` (by default ``root``) as files named ``<table>*.parquet``,
so new files dropped there are picked up by the next run; the fixed tables
are read from ``root``. Checkpoints and sinks live under ``out``, by default
a fresh folder below the session's shared checkpoint folder. Running again
with the same ``out`` resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zonewatch.session import scratch_location
from zonewatch.sources.tables import Tables
from zonewatch.streaming import alert_feed, daily_counts, ingest, request_quota, zone_scores
from zonewatch.streaming.sources import run_available, stream_table


def stream_zone_scores(
    spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Zone scores kept current as reports arrive; ends equal to a recount of the touched zones."""
    out = out or scratch_location(spark, "stream_zone_scores")
    stream = stream_table(spark, source or root, "incidents", max_files_per_trigger=max_files_per_trigger)
    run_available(zone_scores.start(stream, f"{out}/counts", f"{out}/checkpoint"))
    return zone_scores.current_scores(spark, Tables(spark, root).zones, f"{out}/counts")


def stream_alert_feed(
    spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving alerts published once each with their zone name."""
    out = out or scratch_location(spark, "stream_alert_feed")
    stream = stream_table(spark, source or root, "alerts", max_files_per_trigger=max_files_per_trigger)
    run_available(alert_feed.start(stream, Tables(spark, root).zones, f"{out}/feed", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/feed")


def stream_daily_counts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "7 days",
) -> DataFrame:
    """Daily distinct-report counts kept as reports arrive, within a lateness bound."""
    out = out or scratch_location(spark, "stream_daily_counts")
    stream = stream_table(spark, source or root, "incidents", max_files_per_trigger=max_files_per_trigger)
    run_available(daily_counts.start(stream, f"{out}/counts", f"{out}/checkpoint", lateness))
    return daily_counts.current_counts(spark, f"{out}/counts")


def stream_ingest_incidents(
    spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Incident submissions decided as they arrive in the request log."""
    out = out or scratch_location(spark, "stream_ingest_incidents")
    t = Tables(spark, root)
    stream = stream_table(spark, source or root, "api_requests", max_files_per_trigger=max_files_per_trigger)
    run_available(ingest.start(spark, stream, t.zones, t.incidents, out, f"{out}/checkpoint"))
    return ingest.decisions(spark, out)


def stream_request_quota(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: dt.timedelta = dt.timedelta(minutes=5),
) -> DataFrame:
    """The sign-in and sign-up quota kept over the request log read as a stream."""
    out = out or scratch_location(spark, "stream_request_quota")
    stream = stream_table(spark, source or root, "api_requests", max_files_per_trigger=max_files_per_trigger)
    run_available(request_quota.start(spark, stream, out, f"{out}/checkpoint", lateness))
    return request_quota.result(spark, out)
