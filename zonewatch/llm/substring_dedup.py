"""Removal of passages that an earlier document already has.

Every suffix of every document, at word level, belongs into one generalised
suffix tree. A passage repeats if its suffixes meet in an internal node at
least as deep as the passage is long. The tree is never built as a whole:

- Suffixes are split by prefixes into groups that fit in memory, a subtree for
  each. A suffix is keyed by the least-hashed run of ``PREFIX_WORDS`` words in
  its window. Neighbouring suffixes mostly share that run, so they travel as
  one row, and equal windows always meet.
- Prefixes that too many documents share are found first. Their suffixes are
  keyed by the longest prefix that matters, the whole window. Such a group is
  a single node, of which only the smallest doc_id is needed; that is
  aggregated before the shuffle.
- In a subtree, suffixes are sorted by the fingerprint of their path down to
  the window's depth. Equal ones lie under the same deep internal node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.arrays import (
    Text, Words, find_words, gather_ranges, hash_ranges, join_words, mix, slices, sliding_min, window_hashes,
)

PREFIX_WORDS = 12
#: Suffixes that are sorted at once, unless one group has more.
SORTED_AT_ONCE = 1 << 20
#: Bytes of a suffix's path fingerprint. Suffixes are compared under their common prefix only.
PATH_BYTES = 6


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word that lies in a run of ``window`` words which also begins in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and text (the kept words joined by one
    space) for every row. Words are runs without ASCII white space. Runs are
    judged on the input. NULL and empty texts have no words; texts shorter
    than the window stay whole. Repeated rows all get the same result. Rows
    without doc_id stay whole and remove nothing elsewhere. doc_id is an
    integer.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    marks = _find(texts, window).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "flags")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in slices(batches):
            words = find_words(text)
            covered = np.zeros(len(words.starts) + window + 1, np.int32)
            for first, own in zip(words.bounds[:-1].tolist(), batch.column("marks").to_pylist()):
                for mark in own or ():
                    begins = first + mark["start"] + np.flatnonzero(np.unpackbits(np.frombuffer(mark["flags"], np.uint8)))
                    covered[begins] += 1
                    covered[begins + window] -= 1
            keep = np.cumsum(covered)[: len(words.starts)] == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
            n = np.diff(words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(kept)), pa.array(join_words(text, words, keep), pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return texts.join(marks, ["doc_id", "version"], "left").select("doc_id", "text", "marks").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def _find(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows that also begin in an earlier document: doc_id, version, start (in words), flags (a bit a window)."""
    prefixes = texts.mapInArrow(lambda b: _prefixes(b, window), "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A prefix is too common if it fills a quarter of a task. At most four for each task can be.
    total = prefixes.agg(F.sum("n")).first()[0] or 0
    common = np.sort(np.array([r.prefix for r in prefixes.where(F.col("n") > max(1000, total / (4 * parts))).select("prefix").collect()], np.int64)).view(np.uint64)
    shape = "prefix long, doc_id long, version long, start int, paths binary"
    found = (
        texts.mapInArrow(lambda b: _suffixes(b, window, common, False), shape)
        .repartition("prefix").sortWithinPartitions("prefix")
        .mapInArrow(_subtrees, "doc_id long, version long, start int, flags binary")
    )
    if not len(common):
        return found
    nodes = texts.mapInArrow(lambda b: _suffixes(b, window, common, True), shape)
    first = nodes.groupBy("prefix").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return found.union(
        nodes.join(first, "prefix").where("doc_id > first").select("doc_id", "version", "start", F.lit(b"\x80").alias("flags"))
    )


def _windows(text: Text, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, the first word of each window, and its prefix."""
    words = find_words(text)
    hashes = hash_ranges(text.data, words.starts, words.ends)
    short = min(PREFIX_WORDS, window)
    sizes = np.maximum(np.diff(words.bounds) - window + 1, 0)
    at = gather_ranges(words.bounds[:-1], sizes)
    if not len(at):
        return words, hashes, at, hashes[:0]
    return words, hashes, at, sliding_min(window_hashes(hashes, short), window - short + 1)[at]


def _runs(words: Words, at: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring windows with one prefix begin, and the document of each."""
    new = np.ones(len(at), bool)
    document = np.searchsorted(words.bounds, at, "right") - 1
    new[1:] = (prefix[1:] != prefix[:-1]) | (document[1:] != document[:-1])
    begins = np.flatnonzero(new)
    return begins, document[begins]


def _prefixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for _, text in slices(batches):
        words, _, at, prefix = _windows(text, window)
        begins, _ = _runs(words, at, prefix)
        found, n = np.unique(prefix[begins], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["prefix", "n"])


def _suffixes(batches: Iterator[pa.RecordBatch], window: int, common: np.ndarray, whole: bool) -> Iterator[pa.RecordBatch]:
    """Rows of neighbouring suffixes with one prefix, or, if ``whole``, a row for each suffix with a common prefix."""
    for batch, text in slices(batches):
        words, hashes, at, prefix = _windows(text, window)
        if not len(at):
            continue
        paths = window_hashes(hashes, window)[at]
        if whole:
            begins = np.flatnonzero(np.isin(prefix, common))
            document, sizes, prefix = np.searchsorted(words.bounds, at[begins], "right") - 1, np.zeros(len(begins), np.int64), paths
        else:
            begins, document = _runs(words, at, prefix)
            sizes = np.diff(np.append(begins, len(at)))
            own = ~np.isin(prefix[begins], common)
            begins, document, sizes = begins[own], document[own], sizes[own]
        ids = batch.column("doc_id").take(pa.array(document))
        raw = paths.view(np.uint8).reshape(-1, 8)[:, 8 - PATH_BYTES :].tobytes()
        rows = pa.RecordBatch.from_arrays(
            [
                pa.array(prefix[begins].view(np.int64)), ids, batch.column("version").take(pa.array(document)),
                pa.array((at[begins] - words.bounds[document]).astype(np.int32)),
                pa.array([raw[PATH_BYTES * a : PATH_BYTES * (a + n)] for a, n in zip(begins.tolist(), sizes.tolist())], pa.binary()),
            ],
            ["prefix", "doc_id", "version", "start", "paths"],
        )
        yield rows.filter(ids.is_valid()) if ids.null_count else rows


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole groups, a bounded number at once."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        prefix = batch.column("prefix").to_numpy()
        last = int(np.searchsorted(prefix, prefix[-1])) if len(prefix) else 0
        if last or waiting and waiting[-1].column("prefix")[-1].as_py() != prefix[0]:
            waiting.append(batch.slice(0, last))
            if sum(map(_suffix_count, waiting)) >= SORTED_AT_ONCE:
                yield from _deep_nodes(waiting)
                waiting = []
            batch = batch.slice(last)
        waiting.append(batch)
    yield from _deep_nodes(waiting)


def _suffix_count(rows: pa.RecordBatch) -> int:
    return rows.column("paths").nbytes // PATH_BYTES


def _deep_nodes(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of whole groups, the suffixes under a node that a suffix of an earlier document shares."""
    rows = pa.Table.from_batches([b for b in batches if len(b)]).combine_chunks() if any(map(len, batches)) else None
    if rows is None:
        return
    prefix, ids = rows["prefix"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
    joined = b"".join(rows["paths"].to_pylist())
    sizes = np.array([len(p) // PATH_BYTES for p in rows["paths"].to_pylist()])
    wide = np.zeros((len(joined) // PATH_BYTES, 8), np.uint8)
    wide[:, 8 - PATH_BYTES :] = np.frombuffer(joined, np.uint8).reshape(-1, PATH_BYTES)
    path = wide.view("<u8").ravel() ^ np.repeat(mix(prefix), sizes)
    document = np.repeat(ids, sizes)
    order = np.lexsort((document, path))
    path, sorted_ids = path[order], document[order]
    new = np.ones(len(path), bool)
    new[1:] = path[1:] != path[:-1]
    least = sorted_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    flags = np.zeros(len(path), np.uint8)
    flags[order] = sorted_ids > least
    ends = np.cumsum(sizes)
    some = np.flatnonzero(np.add.reduceat(flags, ends - sizes, dtype=np.int64)) if len(flags) else sizes[:0]
    yield pa.RecordBatch.from_arrays(
        [
            *(rows[c].combine_chunks().take(pa.array(some)) for c in ("doc_id", "version", "start")),
            pa.array([np.packbits(flags[ends[i] - sizes[i] : ends[i]]).tobytes() for i in some.tolist()], pa.binary()),
        ],
        ["doc_id", "version", "start", "flags"],
    )
