"""Publish arriving alerts with their zone name, once each.

A stream-static inner join with zones drops alerts of unknown zones; the
file sink with a checkpoint commits each micro-batch exactly once, so a
restart never publishes an alert twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonewatch.operators.feeds import ALERT_COLUMNS


def published(alerts: DataFrame, zones: DataFrame) -> DataFrame:
    return alerts.select(*ALERT_COLUMNS).join(zones.select("zone_id", "area_name"), "zone_id").select(
        *ALERT_COLUMNS, "area_name"
    )


def start(alerts: DataFrame, zones: DataFrame, out_dir: str, checkpoint_dir: str):
    return (
        published(alerts, zones)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
        .trigger(availableNow=True)
        .start()
    )
