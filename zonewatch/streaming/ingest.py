"""Validate incident submissions as they arrive in the request log and append accepted reports.

Submissions are deduplicated on request_id across the whole stream, so a
request logged twice is decided once. Every micro-batch is decided by the
batch rules; accepted rows are numbered after the last id handed out by the
batches before it. That last id is kept in a small ledger keyed by batch id,
so a replayed batch numbers its rows exactly as before: ids run on from the
existing maximum with no gap or repeat across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.operators import ingest
from zonewatch.sources import requests as rq
from zonewatch.streaming.sources import rocksdb_state


def incident_submissions(api_requests: DataFrame) -> DataFrame:
    """Streaming incident submissions with parse status and field map, each request_id once."""
    subs = api_requests.where(
        (F.col("method") == F.lit("POST")) & (rq.path_only(F.col("path")) == F.lit("/api/incidents"))
    ).dropDuplicates(["request_id"])
    return rq.with_fields(subs)


def start(
    spark: SparkSession,
    api_requests: DataFrame,
    zones: DataFrame,
    incidents: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
):
    """Start continuous ingest.

    Each batch writes its decisions, the accepted reports to append to the
    incidents, and the rejected requests, to ``batch_id=<id>`` under
    ``decisions``, ``incidents`` and ``quarantine`` in ``out_dir``.
    """
    ledger = f"{out_dir}/ledger"
    # The ledger opens with the largest existing report id.
    incidents.agg(F.coalesce(F.max("report_id"), F.lit(0)).cast("bigint").alias("last_id")).write.mode(
        "overwrite"
    ).parquet(f"{ledger}/batch_id=-1")
    decided = ingest.validate_incident_submissions(incident_submissions(api_requests), zones, incidents)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each output is a folder of its own for the batch, so a replayed batch replaces what it wrote.
        def write(rows: DataFrame, name: str) -> DataFrame:
            target = f"{out_dir}/{name}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(target)
            return spark.read.parquet(target)

        validated = write(batch, "validated")
        base = spark.read.parquet(f"{ledger}/batch_id={batch_id - 1}").select("last_id")
        written = write(
            ingest.number_decisions(validated, "report_id", base, ingest.INCIDENT_OUT, ingest.INCIDENT_TYPES), "decisions"
        )
        write(ingest.accepted_rows(written, ingest.INCIDENT_OUT), "incidents")
        write(ingest.rejected_rows(written), "quarantine")
        last = written.agg(F.max("report_id").alias("m")).crossJoin(base).select(
            F.coalesce(F.col("m"), F.col("last_id")).cast("bigint").alias("last_id")
        )
        write(last, "ledger")

    # Every request id seen is kept, so that a request logged twice is decided once.
    with rocksdb_state(spark):
        return (
            decided.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start()
        )


def decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/decisions").drop("batch_id")
