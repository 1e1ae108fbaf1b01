"""Keep zone scores current as reports arrive.

Counts are all-time: a late report always counts, and a report delivered
twice counts once (the stream deduplicates on report_id). Each micro-batch
writes the absolute count, score and flag of every zone it changed under its own batch id,
overwriting that batch's folder, so a replayed batch changes nothing; the
current value of a zone is the one from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.functions import scoring
from zonewatch.operators.scores import scores_from_counts
from zonewatch.streaming.sources import rocksdb_state


def zone_count_updates(incidents: DataFrame) -> DataFrame:
    """Streaming distinct-report counts per zone (update mode)."""
    return (
        incidents.select("report_id", "zone_id")
        .where(F.col("zone_id").isNotNull())
        .dropDuplicates(["report_id"])
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start(incidents: DataFrame, counts_dir: str, checkpoint_dir: str):
    """Start the upkeep query; absolute counts land in ``counts_dir/batch_id=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        score = scoring.score_from_count(F.col("n"))
        batch.select(
            "zone_id", "n", score.alias("safety_score"), scoring.high_risk_from_score(score).alias("is_high_risk")
        ).write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    # Every report id seen is kept, so that a repeated report never counts again.
    with rocksdb_state(incidents.sparkSession):
        return (
            zone_count_updates(incidents)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start()
        )


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The latest absolute count of every zone the stream has seen."""
    written = spark.read.parquet(counts_dir)
    return written.groupBy("zone_id").agg(F.max_by("n", "batch_id").alias("n"))


def current_scores(spark: SparkSession, zones: DataFrame, counts_dir: str) -> DataFrame:
    """zone_id, safety_score, is_high_risk and touched for every zone of ``zones``."""
    return scores_from_counts(zones, current_counts(spark, counts_dir))
