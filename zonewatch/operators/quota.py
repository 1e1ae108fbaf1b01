"""Sign-in and sign-up quota over the request log: 20 requests per address per 15-minute window.

A window opens at an address's first request; a request at or after
window start + 15 minutes opens the next one; every other request joins the
open window, and its 1-based place there is its position. Requests past the
limit are flagged but still count.

Each window's start depends on the one before, so the chain is sequential
per address, and one address may send a large share of all requests. The
job therefore never gives one task a whole address:

1. Each address's timeline is cut into fixed chunks (an hour by default,
   at least one window long). Per (address, chunk) the few possible
   outcomes are summarised: the first window opened in a chunk is the first
   request at or after the incoming window's end, and that end lies within
   the chunk's first window length, so only the requests there are
   candidates. Chains from different candidates converge, so consecutive
   candidates with the same outcome collapse into one summary row.
2. Per address, the summaries (a few rows per chunk) are folded in time
   order into the incoming window of every chunk.
3. Per (address, chunk), requests get their window start and position.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.sources.tables import distinct_requests

# The per-group functions below run in Python workers; shipping them by
# value means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPOCH = dt.datetime(1970, 1, 1)
WINDOW = dt.timedelta(minutes=15)
LIMIT = 20
CHUNK = dt.timedelta(hours=1)

_SUMMARY_SCHEMA = "ip string, chunk long, t_hi long, s_out long, n_out long, m long"
_INCOMING_SCHEMA = "ip string, chunk long, s_in long, n_in long"
_RESULT_SCHEMA = "request_id long, ip string, start_us long, position long"


def _micros(td: dt.timedelta) -> int:
    return int(td / dt.timedelta(microseconds=1))


def _whole_groups(batches, keys: list[str]):
    """Regroup a partition's Arrow batches so no (address, chunk) group is split between them.

    Rows arrive sorted by ``keys``; the last group of each batch is held
    back and joined to the next batch. Memory stays within one batch plus
    the largest group.
    """
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf.iloc[-1]
        tail = np.ones(len(pdf), dtype=bool)
        for k in keys:
            tail &= (pdf[k] == last[k]).to_numpy()
        first_tail = int(np.argmax(tail))
        carry = pdf.iloc[first_tail:].reset_index(drop=True)
        if first_tail:
            yield pdf.iloc[:first_tail].reset_index(drop=True)
    if carry is not None and not carry.empty:
        yield carry


class _Groups:
    """Vectorised view of consecutive (address, chunk) groups of time-sorted requests."""

    def __init__(self, pdf: pd.DataFrame, window_us: int, chunk_us: int):
        self.t = pdf["t"].to_numpy(dtype=np.int64)
        n = len(self.t)
        ip = pdf["ip"].to_numpy()
        chunk = pdf["chunk"].to_numpy(dtype=np.int64)
        new = np.ones(n, dtype=bool)
        new[1:] = (ip[1:] != ip[:-1]) | (chunk[1:] != chunk[:-1])
        self.group = np.cumsum(new) - 1
        self.starts = np.nonzero(new)[0]
        self.ends = np.r_[self.starts[1:], n]
        self.start_of = self.starts[self.group]
        self.end_of = self.ends[self.group]
        self.chunk_start = chunk[self.starts] * chunk_us
        # Group-major keys: searching key + window never leaves the group,
        # and lands on the group's end when no later request qualifies.
        stride = 1 << int(chunk_us + window_us).bit_length()
        self.key = self.group.astype(np.int64) * stride + (self.t - self.chunk_start[self.group])
        self.stride = stride
        self.next = np.searchsorted(self.key, self.key + window_us, side="left")
        self.steps = chunk_us // window_us + 2

    def follow(self, at: np.ndarray) -> np.ndarray:
        """Index of the last window start reached from each start in ``at``."""
        end = at.copy()
        for _ in range(self.steps):
            step = self.next[end]
            end = np.where(step < self.end_of[end], step, end)
        return end


def _summaries(window_us: int, chunk_us: int):
    def summarize(batches):
        for pdf in _whole_groups(batches, ["ip", "chunk"]):
            g = _Groups(pdf, window_us, chunk_us)
            # Candidates: requests within the first window of their chunk,
            # plus the first one after it.
            limit = np.searchsorted(g.key, np.arange(len(g.starts)) * g.stride + window_us, side="left")
            last_candidate = np.minimum(limit, g.ends - 1)
            idx = np.arange(len(g.t))
            cand = idx[idx <= last_candidate[g.group]]
            end = g.follow(cand)
            # Collapse runs of candidates of one group that end alike.
            keep = np.r_[(end[1:] != end[:-1]) | (g.group[cand][1:] != g.group[cand][:-1]), True]
            kept, kept_end = cand[keep], end[keep]
            yield pd.DataFrame(
                {
                    "ip": pdf["ip"].to_numpy()[kept],
                    "chunk": pdf["chunk"].to_numpy()[kept],
                    "t_hi": g.t[kept],
                    "s_out": g.t[kept_end],
                    "n_out": g.end_of[kept] - kept_end,
                    "m": g.end_of[kept] - g.start_of[kept],
                }
            )

    return summarize


def _fold(window_us: int):
    def fold(batches):
        """Walk each address's chunks in order, turning summaries into incoming windows.

        The incoming window of a chunk is the outgoing window of the chunk
        before: the outcome of the first summary row whose last candidate is
        at or after the incoming window's end, or, when none is, the same
        window grown by all of the chunk's requests.
        """
        cur_ip, cur_chunk = None, None
        s_in, n_in, m_cur, chosen = None, 0, 0, None
        started = False
        for pdf in batches:
            out_ip, out_chunk, out_s, out_n = [], [], [], []
            for ip, chunk, t_hi, s_out, n_out, m in zip(
                pdf["ip"], pdf["chunk"].tolist(), pdf["t_hi"].tolist(), pdf["s_out"].tolist(),
                pdf["n_out"].tolist(), pdf["m"].tolist(),
            ):
                if not started or ip != cur_ip:
                    started, cur_ip, cur_chunk = True, ip, None
                    s_next, n_next = None, 0
                elif chunk != cur_chunk:
                    s_next, n_next = chosen if chosen is not None else (s_in, n_in + m_cur)
                if chunk != cur_chunk:
                    cur_chunk, s_in, n_in, m_cur, chosen = chunk, s_next, n_next, m, None
                    out_ip.append(ip)
                    out_chunk.append(chunk)
                    out_s.append(s_in)
                    out_n.append(n_in)
                if chosen is None and (s_in is None or t_hi >= s_in + window_us):
                    chosen = (s_out, n_out)
            yield pd.DataFrame(
                {"ip": out_ip, "chunk": out_chunk, "s_in": pd.array(out_s, dtype="Int64"), "n_in": out_n}
            )

    return fold


def _assign(window_us: int, chunk_us: int):
    def assign(batches):
        for pdf in _whole_groups(batches, ["ip", "chunk"]):
            state = pdf["kind"].to_numpy() == 0
            heads = pdf[state]
            reqs = pdf[~state].reset_index(drop=True)
            if reqs.empty:
                continue
            g = _Groups(reqs, window_us, chunk_us)
            keys = reqs.iloc[g.starts][["ip", "chunk"]].reset_index(drop=True)
            aligned = keys.merge(heads[["ip", "chunk", "s_in", "n_in"]], on=["ip", "chunk"], how="left")
            s_in = aligned["s_in"].astype("Float64").to_numpy(dtype="float64", na_value=np.nan)
            n_in = aligned["n_in"].fillna(0).to_numpy(dtype=np.int64)
            has_in = ~np.isnan(s_in)
            rel_end = np.where(has_in, np.nan_to_num(s_in).astype(np.int64) + window_us - g.chunk_start, -1)
            first = np.searchsorted(g.key, np.arange(len(g.starts)) * g.stride + np.maximum(rel_end, 0), side="left")
            first = np.where(has_in, first, g.starts)
            is_start = np.zeros(len(g.t), dtype=bool)
            cur = first.copy()
            live = cur < g.ends
            for _ in range(g.steps):
                if not live.any():
                    break
                is_start[cur[live]] = True
                cur = np.where(live, g.next[np.minimum(cur, len(g.t) - 1)], cur)
                live = live & (cur < g.ends)
            idx = np.arange(len(g.t))
            last_start = np.maximum.accumulate(np.where(is_start, idx, -1))
            inherited = last_start < g.start_of
            grp = g.group
            start = np.where(inherited, np.nan_to_num(s_in).astype(np.int64)[grp], g.t[np.maximum(last_start, 0)])
            position = np.where(inherited, n_in[grp] + idx - g.start_of + 1, idx - last_start + 1)
            yield pd.DataFrame(
                {"request_id": reqs["request_id"].to_numpy(), "ip": reqs["ip"].to_numpy(), "start_us": start, "position": position}
            )

    return assign


def auth_requests(api_requests: DataFrame) -> DataFrame:
    """Distinct sign-in and sign-up requests (paths under /api/auth/)."""
    return distinct_requests(
        api_requests.where(F.col("path").startswith("/api/auth/")).select("request_id", "ip", "received_at")
    )


def place(reqs: DataFrame, window: dt.timedelta = WINDOW, chunk: dt.timedelta = CHUNK) -> DataFrame:
    """Window start and position of requests (request_id, ip, t in microseconds), per address.

    Returns request_id, ip, start_us and position. Requests are taken in
    order of (t, request_id) within each address.
    """
    if chunk < window:
        raise ValueError("chunk must be at least one window long")
    window_us, chunk_us = _micros(window), _micros(chunk)
    reqs = reqs.withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_us)).cast("bigint"))
    by_group = ["ip", "chunk"]
    summaries = (
        reqs.repartition(*by_group)
        .sortWithinPartitions(*by_group, "t", "request_id")
        .mapInPandas(_summaries(window_us, chunk_us), _SUMMARY_SCHEMA)
    )
    incoming = (
        summaries.repartition("ip")
        .sortWithinPartitions("ip", "chunk", "t_hi")
        .mapInPandas(_fold(window_us), _INCOMING_SCHEMA)
    )
    # Each group's incoming window travels as a leading row of the group.
    heads = incoming.select(
        "ip", "chunk", F.lit(None).cast("long").alias("t"), F.lit(None).cast("long").alias("request_id"),
        "s_in", "n_in", F.lit(0).alias("kind"),
    )
    rows = reqs.select(
        "ip", "chunk", "t", "request_id", F.lit(None).cast("long").alias("s_in"),
        F.lit(None).cast("long").alias("n_in"), F.lit(1).alias("kind"),
    )
    return (
        heads.unionByName(rows)
        .repartition(*by_group)
        .sortWithinPartitions(*by_group, "kind", "t", "request_id")
        .mapInPandas(_assign(window_us, chunk_us), _RESULT_SCHEMA)
    )


def micros_since_epoch(ts) -> "F.Column":
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def from_micros(us) -> "F.Column":
    return F.timestamp_add("MICROSECOND", us, F.lit(EPOCH).cast("timestamp_ntz"))


def request_quota(
    api_requests: DataFrame,
    window: dt.timedelta = WINDOW,
    limit: int = LIMIT,
    chunk: dt.timedelta = CHUNK,
) -> DataFrame:
    """request_id, ip, window_start, position and limited for every sign-in and sign-up request."""
    reqs = auth_requests(api_requests).select("request_id", "ip", micros_since_epoch(F.col("received_at")).alias("t"))
    return place(reqs, window, chunk).select(
        "request_id",
        "ip",
        from_micros(F.col("start_us")).alias("window_start"),
        "position",
        (F.col("position") > F.lit(limit)).alias("limited"),
    )
