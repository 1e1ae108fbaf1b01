"""Which of very many given pieces of text each row of a table holds.

Every position of every text could begin a piece. None of them becomes a row
by itself: a fixed-size bitmap with a bit for each given piece's hash tells,
within the batch of texts, which positions are worth a row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shipped by value, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bits of the bitmap: a megabyte, however many pieces there are.
BITS = 23
_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _signs(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts, all their code points one after another, and where each text ends."""
    values = ["" if t is None else t for t in texts.to_pylist()]
    signs = np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    return values, signs, np.cumsum([len(v) for v in values], dtype=np.int64)


def _hashes(signs: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, the hash of the piece that begins at each position; its upper BITS bits are the piece's bit."""
    total = np.zeros(len(signs), np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        total = total[: len(signs) - size + 1] * _BASE + signs[size - 1 :] + np.uint64(1)
        if size in sizes:
            yield size, (total ^ (total >> np.uint64(31))) * _SPREAD


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _packed_bitmap(pieces: DataFrame, sizes: list[int]) -> np.ndarray:
    """The bitmap of the given pieces, eight bits to a byte."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(1 << BITS, bool)
        for batch in batches:
            _, signs, ends = _signs(batch.column("piece"))
            starts = np.concatenate([[0], ends[:-1]])
            for size, hashes in _hashes(signs, sizes):
                bitmap[_bit(hashes[starts[(ends - starts == size) & (starts < len(hashes))]])] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bitmap).tobytes()], pa.binary())], ["bitmap"])

    # A bitmap from each of at most eight tasks.
    parts = [np.frombuffer(r.bitmap, np.uint8) for r in pieces.select("piece").coalesce(8).mapInArrow(mark, "bitmap binary").collect()]
    return np.bitwise_or.reduce(parts) if parts else np.zeros(1 << (BITS - 3), np.uint8)


def _found(signs: np.ndarray, ends: np.ndarray, sizes: list[int], bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size: the places in their texts where a given piece may begin, the texts' rows, and the pieces' hashes."""
    starts = np.concatenate([[0], ends[:-1]])
    for size, hashes in _hashes(signs, sizes):
        at = np.flatnonzero(bitmap[_bit(hashes)])
        row = np.searchsorted(ends, at, "right")
        inside = at + size <= ends[row]
        at, row = at[inside], row[inside]
        yield size, at - starts[row], row, hashes[at]


def held_pieces(rows: DataFrame, text: str, pieces: DataFrame, sizes: list[int], keep_text: bool = False) -> DataFrame:
    """``rows`` once for each distinct given piece that its ``text`` holds, in a new column ``piece``.

    ``pieces`` has the column piece, with as many signs as one of ``sizes``
    says; the empty piece is held by every text. A few pieces may appear that
    were not given, so join the result to the given ones. NULL texts hold
    nothing. ``keep_text`` says whether the text stays in the rows.
    """

    packed = _packed_bitmap(pieces, sizes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.unpackbits(packed).astype(bool)
        for batch in batches:
            values, signs, ends = _signs(batch.column(text))
            found_rows, found = [], []
            for size, at, row, _ in _found(signs, ends, sizes, bitmap):
                held = {(r, values[r][a : a + size]) for r, a in zip(row.tolist(), at.tolist())}
                found_rows += [r for r, _ in held]
                found += [piece for _, piece in held]
            if 0 in sizes:
                found_rows += range(len(values))
                found += [""] * len(values)
            kept = batch.select(names).take(pa.array(found_rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.string())], [*names, "piece"])

    fields = [f for f in rows.schema if keep_text or f.name != text]
    names = [f.name for f in fields]
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return rows.where(F.col(text).isNotNull()).mapInArrow(find, f"{shape}, piece string")


def count_pieces(rows: DataFrame, text: str, pieces: DataFrame, sizes: list[int], by: list[str]) -> DataFrame:
    """How many ``rows`` hold each given piece in their ``text``, for each combination of the columns ``by``.

    Returns ``by``, piece and n. Equal to counting what ``held_pieces`` returns,
    but rows are counted within their batch, so a piece that many texts hold
    makes few rows. Pieces of a batch are told apart by 64-bit hashes.
    """
    packed = _packed_bitmap(pieces, sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.unpackbits(packed).astype(bool)
        for batch in batches:
            values, signs, ends = _signs(batch.column(text))
            group = np.zeros(len(values), np.uint64)  # a number for each combination in this batch
            for name in by:
                codes = batch.column(name).dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
                group = np.unique(group * np.uint64(len(values) + 1) + codes.astype(np.uint64), return_inverse=True)[1].astype(np.uint64)
            held_by, held, n = [], [], []
            for size, at, row, hashes in _found(signs, ends, sizes, bitmap):
                # Once for each text, then once for each combination.
                once = np.unique((hashes ^ (row.astype(np.uint64) * _BASE)) * _SPREAD, return_index=True)[1]
                at, row, hashes = at[once], row[once], hashes[once]
                _, first, counts = np.unique((hashes ^ (group[row] * _BASE)) * _SPREAD, return_index=True, return_counts=True)
                held_by += row[first].tolist()
                held += [values[r][a : a + size] for r, a in zip(row[first].tolist(), at[first].tolist())]
                n += counts.tolist()
            if 0 in sizes:
                _, first, counts = np.unique(group, return_index=True, return_counts=True)
                held_by, held, n = held_by + first.tolist(), held + [""] * len(first), n + counts.tolist()
            kept = batch.select(by).take(pa.array(held_by, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(held, pa.string()), pa.array(n, pa.int64())], [*by, "piece", "n"])

    shape = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.select(*by).schema)
    counted = rows.where(F.col(text).isNotNull()).select(text, *by).mapInArrow(count, f"{shape}piece string, n long")
    return counted.groupBy(*by, "piece").agg(F.sum("n").alias("n"))
