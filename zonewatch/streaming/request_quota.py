"""The sign-in and sign-up quota kept over the request log read as a stream.

Each address has its open window and its waiting requests in Spark's own
keyed state. The watermark is the latest received_at seen, over all addresses,
less the lateness. A request waits until the watermark has passed it, and is
then decided in (received_at, request_id) order; a timer does that for
addresses that send nothing more. A request that is already behind the
watermark when it arrives is decided on arrival and joins the open window,
whatever its own time. The watermark moves between micro-batches, since the
rows of one have no order of arrival.

Decisions are appended, one for each request. For the requests that still
wait when the stream stops, each batch also notes the place they would get if
nothing else came; the result has those for requests not yet decided.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from zonewatch.operators.quota import LIMIT, WINDOW, from_micros, micros_since_epoch
from zonewatch.streaming.sources import rocksdb_state

# The processor runs in Python workers; shipping it by value means executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PLACED = "request_id long, ip string, start_us long, position long, decided boolean"


def auth_stream(api_requests: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Streaming sign-in and sign-up requests, each request_id once, with t in microseconds."""
    once = (
        api_requests.where(F.col("path").startswith("/api/auth/")).select("request_id", "ip", "received_at")
        .dropDuplicates(["request_id"])
    )
    # The watermark stands after the deduplication and on a column that is then dropped, for Spark discards
    # late rows wherever it sees that column, and here they count.
    marked = once.withColumn("seen", F.col("received_at").cast("timestamp")).withWatermark(
        "seen", f"{int(lateness / dt.timedelta(milliseconds=1))} milliseconds"
    )
    return marked.select("request_id", "ip", micros_since_epoch(F.col("received_at")).alias("t"))


def place(times: np.ndarray, start: int, count: int, window_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Window start and position of requests at sorted ``times``, after an open window (start -1: none) with ``count`` requests."""
    starts, positions, at = np.empty(len(times), np.int64), np.empty(len(times), np.int64), 0
    while at < len(times):
        if start == -1 or times[at] >= start + window_us:
            start, count = int(times[at]), 0
        to = int(np.searchsorted(times, start + window_us))
        starts[at:to] = start
        positions[at:to] = count + np.arange(1, to - at + 1)
        count, at = count + to - at, to
    return starts, positions


class QuotaProcessor(StatefulProcessor):
    """Places one address's requests; see the module for the rules."""

    def __init__(self, window_us: int) -> None:
        self.window_us = window_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The open window (start -1: none yet), how many requests it has, and when the timer for waiting ones is due (or -1).
        self.open = handle.getValueState("open", "start_us long, n long, timer_ms long")
        self.waiting = handle.getListState("waiting", "t long, request_id long")

    def _rows(self, ip: str, ids: np.ndarray, starts: np.ndarray, positions: np.ndarray, decided: bool) -> pd.DataFrame:
        return pd.DataFrame({"request_id": ids, "ip": ip, "start_us": starts, "position": positions, "decided": decided})

    def _advance(self, ip: str, arrived: pd.DataFrame | None, watermark_ms: int) -> Iterator[pd.DataFrame]:
        watermark = watermark_ms * 1000
        start, count, timer = before = self.open.get() or (-1, 0, -1)
        held = list(self.waiting.get()) if timer >= 0 else []
        waiting = pd.DataFrame(held, columns=["t", "request_id"]).astype("int64")
        late = None
        if arrived is not None:
            behind = arrived["t"] < watermark
            late = arrived[behind].sort_values(["t", "request_id"])
            waiting = pd.concat([waiting, arrived.loc[~behind, ["t", "request_id"]]])
        waiting = waiting.sort_values(["t", "request_id"])
        times, ids = waiting["t"].to_numpy(), waiting["request_id"].to_numpy()
        ripe = int(np.searchsorted(times, watermark))
        if ripe:
            starts, positions = place(times[:ripe], start, count, self.window_us)
            start, count = int(starts[-1]), int(positions[-1])
            yield self._rows(ip, ids[:ripe], starts, positions, True)
        if late is not None and len(late):
            start = int(late["t"].iloc[0]) if start == -1 else start
            places = count + np.arange(1, len(late) + 1)
            count = int(places[-1])
            yield self._rows(ip, late["request_id"].to_numpy(), np.full(len(late), start), places, True)
        times, ids = times[ripe:], ids[ripe:]
        due = int(times[0]) // 1000 + 1 if len(times) else -1
        if due != timer:
            if timer >= 0 and arrived is not None:
                self.handle.deleteTimer(timer)
            if due >= 0:
                self.handle.registerTimer(due)
        if len(times) and (ripe or arrived is not None):
            self.waiting.put(list(zip(times.tolist(), ids.tolist())))
        elif held and not len(times):
            self.waiting.clear()
        if (start, count, due) != tuple(before):
            self.open.update((start, count, due))
        if len(times) and arrived is not None:
            yield self._rows(ip, ids, *place(times, start, count, self.window_us), False)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self._advance(key[0], pd.concat(list(rows)), timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(key[0], None, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def start(
    spark: SparkSession,
    api_requests: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: dt.timedelta = dt.timedelta(minutes=5),
    window: dt.timedelta = WINDOW,
):
    """Start the query; a replayed batch replaces what it wrote under ``places``."""
    placed = auth_stream(api_requests, lateness).groupBy("ip").transformWithStateInPandas(
        QuotaProcessor(int(window / dt.timedelta(microseconds=1))), outputStructType=_PLACED, outputMode="Append", timeMode="EventTime"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/places/batch_id={batch_id}")

    with rocksdb_state(spark):
        return (
            placed.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write_batch).trigger(availableNow=True).start()
        )


def result(spark: SparkSession, out_dir: str, limit: int = LIMIT) -> DataFrame:
    """A row for each request: its decision, or else its latest place among the waiting."""
    places = spark.read.schema(f"{_PLACED}, batch_id long").parquet(f"{out_dir}/places")
    latest = F.max_by(F.struct("ip", "start_us", "position"), F.struct("decided", "batch_id")).alias("place")
    return places.groupBy("request_id").agg(latest).select(
        "request_id",
        "place.ip",
        from_micros(F.col("place.start_us")).alias("window_start"),
        F.col("place.position").alias("position"),
        (F.col("place.position") > F.lit(limit)).alias("limited"),
    )
