"""Daily report counts kept as reports arrive, with a lateness bound.

created_at carries no time zone; it is turned into the instant it names in
UTC, so one-day windows are UTC calendar days whatever the session's zone.
Copies of a report share report_id and created_at, so deduplicating on both
under the watermark counts each report once while letting old state go.
Reports later than the bound behind the latest time seen may be dropped:
Spark filters late rows against the watermark of the previous micro-batch,
so a late row is dropped from the micro-batch after the bound has moved past
it and may still count before that. Either way a day's count lies between
the exact count less its late reports and the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _as_utc_instant(ntz):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))


def daily_count_updates(incidents: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Streaming per-day distinct-report counts (update mode), day as a DATE."""
    events = (
        incidents.select("report_id", "created_at")
        .where(F.col("created_at").isNotNull())
        .withColumn("ts", _as_utc_instant(F.col("created_at")))
        .withWatermark("ts", lateness)
        .dropDuplicates(["report_id", "ts"])
    )
    counts = events.groupBy(F.window("ts", "1 day")).agg(F.count(F.lit(1)).alias("incident_count"))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("window.start")) / F.lit(MICROS_PER_DAY)).cast("int"))
    return counts.select(day.alias("day"), "incident_count")


def start(incidents: DataFrame, counts_dir: str, checkpoint_dir: str, lateness: str = "7 days"):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    return (
        daily_count_updates(incidents, lateness)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    written = spark.read.parquet(counts_dir)
    return written.groupBy("day").agg(F.max_by("incident_count", "batch_id").alias("incident_count"))
