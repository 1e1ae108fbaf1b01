"""Packing of documents into token sequences that all mix the sources alike.

Every source has a queue of its documents' tokens. A deficit round-robin
serves the queues: each sequence takes from each queue its share of the
sequence's length, and what a queue is owed in fractions of a token is carried
to the next sequence. As the shares are those of the whole corpus, all queues
end together, and only the last sequence is not full.

The queues are the leaves of a balanced tree, and each of its nodes splits the
tokens it is given between its two halves. So the round-robin's state after any
number of sequences follows from the splits on the way to a queue (``served``),
whose number is the logarithm of that of the sources. No task has to run
through earlier sequences: a document's pieces follow from its place in its
queue. The places come from the token totals of each task's part of a queue.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.llm.arrays import LOWER, RangeTable, Text, find_words, gather_ranges, hash_ranges, slices
from zonewatch.llm.storage import stored

#: Queues, on average, whose part of the tree is built at once.
QUEUES_AT_ONCE = 1 << 14
#: Pieces that are returned at once.
PIECES_AT_ONCE = 1 << 16
#: Token ids that a worker's cache holds before it begins anew.
CACHED_IDS = 1 << 23

# Kinds of bytes: 0 white space, 1 ASCII letters, 2 other ASCII, 3 apostrophes and all else.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[:128] = 2
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[ord("'")] = 3
for _a in ("a", "A"):
    _KINDS[ord(_a) : ord(_a) + 26] = 1


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut and pack all documents into sequences of ``length`` tokens.

    A document is its token ids followed by ``end_id``; NULL and empty texts
    are the end id alone. Returns one row per piece: doc_id, start (the
    document's tokens before it), length, ids_crc32 (of its ids as
    little-endian unsigned 32-bit numbers), doc_tokens, source, sequence_id
    and offset in the sequence. Documents without a source share the queue of
    the empty name. Repeated rows are packed once each; an empty table gives
    no pieces. The tokenizer must split text at white space and between ASCII
    letters and ASCII signs, and lower its case.
    """
    model = Path(tokenizer_path).read_text()
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = Encoder.of(model), {}, TaskContext.get().partitionId()
        for batch, text in slices(batches):
            ids = encoder.encode(text, end_id)
            places = []
            for own, n in zip(batch.column("source").to_pylist(), map(len, ids)):
                places.append(before.get(own, 0))
                before[own] = places[-1] + n // 4
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "source")), pa.array([part] * len(ids), pa.int64()), pa.array(places, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "part", "before", "ids"],
            )

    encoded = stored(columns.mapInArrow(encode, f"doc_id {kind}, source string, part long, before long, ids binary"), "tokens")
    return _cut(encoded, length, kind)


def _cut(encoded: DataFrame, length: int, kind: str) -> DataFrame:
    # One row for each source and task that encoded.
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(encoded.groupBy("source", "part").agg(F.sum(F.length("ids") / 4).cast("long").alias("n")), "queue-sizes")
    queues, total = _queues(sizes.groupBy("source").agg(F.sum("n").alias("n")))
    begins = sizes.select("source", "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("first"))
    # Stored, so that its size is known: with few sources it is broadcast, and the tokens stay where they are.
    begins = stored(begins.join(queues, "source"), "queue-places")
    placed = encoded.join(begins, ["source", "part"]).select(
        "doc_id", "source", "splits", (F.col("first") + F.col("before")).alias("at"), "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            names = batch.column("source").to_pylist()

            def returned() -> pa.RecordBatch:
                i, *rest = zip(*rows)
                rows.clear()
                return pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(i)), *(pa.array(x, pa.int64()) for x in rest), pa.array([names[k] for k in i], pa.string())],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"],
                )

            for i, (splits, at, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("splits", "at", "ids")))):
                n = len(ids) // 4
                for start, size, sequence, offset in pieces(splits, at, n, length, total):
                    rows.append((i, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]), n, sequence, offset))
                    if len(rows) == PIECES_AT_ONCE:
                        yield returned()
            if rows:
                yield returned()

    return placed.mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
    )


def _queues(sources: DataFrame) -> tuple[DataFrame, int]:
    """The splits on the way to each source's queue, and the tokens of all queues.

    Sources are grouped by hash. The tree's top, over the groups, is built
    from their totals, and what is below it in each group on its own.
    """
    groups = max(1, -(-sources.count() // QUEUES_AT_ONCE))
    grouped = stored(
        sources.groupBy(F.pmod(F.xxhash64("source"), F.lit(groups)).alias("group"))
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("queues")), "queues",
    )
    totals = {r["group"]: r["n"] for r in grouped.select("group", "n").collect()}
    numbers, ends = {group: i for i, group in enumerate(totals)}, [0, *accumulate(totals.values())]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, queues in zip(batch.column("group").to_pylist(), batch.column("queues").to_pylist()):
                top, own = splits_to(numbers[group], ends), [0, *accumulate(q["n"] for q in queues)]
                found = [top + splits_to(i, own) for i in range(len(queues))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([q["source"] for q in queues], pa.string()), pa.array(found, pa.list_(pa.list_(pa.int64())))], ["source", "splits"]
                )

    return grouped.select("group", "queues").mapInArrow(split, "source string, splits array<array<long>>"), ends[-1]


def splits_to(queue: int, ends: list[int]) -> list[list[int]]:
    """The splits on the way from all queues to one, by halves of their number.

    ``ends`` are 0 and the running totals of the queues' sizes. A split is the
    part, from and to, that the way follows, and the size of the whole.
    """
    low, high, found = 0, len(ends) - 1, []
    while high - low > 1:
        middle = (low + high) // 2
        first, whole = ends[middle] - ends[low], ends[high] - ends[low]
        if queue < middle:
            high = middle
            found.append([0, first, whole])
        else:
            low = middle
            found.append([first, whole, whole])
    return found


def served(splits: list[list[int]], total: int) -> tuple[int, int]:
    """Of the first ``total`` tokens of the output, those of earlier queues and those of this one.

    Each split gives its first half the nearest number of tokens below its
    share, and the second half the rest. Neither ever shrinks as ``total``
    grows, so a queue is served in order, and is never off its share by more
    than the number of splits.
    """
    before = 0
    for begin, end, whole in splits:
        low = total * begin // whole
        before += low
        total = total * end // whole - low
    return before, total


def needed(splits: list[list[int]], n: int) -> int:
    """The least number of tokens of the output for which ``n`` of this queue are served; ``n`` is 1 at least."""
    for begin, end, whole in reversed(splits):
        n = (n - 1) * whole // (whole - begin) + 1 if begin else -(-n * whole // end)
    return n


def pieces(splits: list[list[int]], at: int, n: int, length: int, total: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut ``n`` tokens from place ``at`` of a queue: yields (start, size, sequence, offset in the sequence)."""
    done = 0
    while done < n:
        sequence = (needed(splits, at + done + 1) - 1) // length
        low, first = served(splits, sequence * length)
        next_low, end = served(splits, min((sequence + 1) * length, total))
        size = min(n - done, end - at - done)
        yield done, size, sequence, next_low - low + at + done - first
        done += size


class Encoder:
    """Token ids of whole texts, with the ids of recent words kept."""

    _own: dict[int, "Encoder"] = {}

    @classmethod
    def of(cls, model: str) -> "Encoder":
        """This worker's encoder for a tokenizer, kept from task to task."""
        return cls._own.setdefault(hash(model), cls(model)) if hash(model) not in cls._own else cls._own[hash(model)]

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.table, self.ids, self.used = RangeTable(), np.zeros(CACHED_IDS, "<u4"), 0

    def encode(self, text: Text, end_id: int) -> list[bytes]:
        """Each document's ids and the end id, as little-endian unsigned 32-bit numbers."""
        data, bounds = text
        raw = data.tobytes()
        kinds = _KINDS[data]
        breaks = np.zeros(len(data), np.uint8)
        breaks[1:] = (kinds[1:] + kinds[:-1] == 3) & (kinds[1:] != 3) & (kinds[:-1] != 3)
        lower = LOWER[data]
        found = find_words(Text(lower, bounds), breaks)
        starts, ends, firsts = found
        whole = {}
        if any(s in raw for s in self.special):  # a special token's text may hold several words
            for d, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                if any(s in raw[a:b] for s in self.special):
                    whole[d] = np.array(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids, "<u4")
        keys = hash_ranges(lower, starts, ends)
        at, missing = self.table.find(keys)
        if missing.size:
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            own = missing[first]
            words = [raw[a:b].decode() for a, b in zip(starts[own].tolist(), ends[own].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            if self.used + sizes.sum() > len(self.ids):
                if self.used:
                    self._clear()
                    return self.encode(text, end_id)
                self.ids = np.zeros(int(sizes.sum()), "<u4")
            places = self.used + np.cumsum(sizes) - sizes
            self.ids[self.used : self.used + sizes.sum()] = np.fromiter((i for e in ids for i in e), "<u4", int(sizes.sum()))
            self.used += int(sizes.sum())
            fresh = places << 32 | sizes  # a column's texts have less than 2**31 bytes, so both fit
            at[missing] = fresh[back]
            self.table.put(new, fresh)
        sizes = at & 0xFFFFFFFF
        total = np.concatenate([[0], np.cumsum(sizes)])
        everything = self.ids[gather_ranges(at >> 32, sizes)]
        end = np.array([end_id], "<u4").tobytes()
        edges = total[firsts].tolist()
        return [(whole[d] if d in whole else everything[a:b]).tobytes() + end for d, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
