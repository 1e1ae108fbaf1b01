"""Word positions, word hashes and shingles of whole text columns, computed on Arrow buffers.

A Python loop over words would cost more than everything else these
operators do. The functions here treat a slice of a text column as one byte
array and find, hash and join the words of all its documents at once. Words
are runs of bytes other than space, tab, newline, vertical tab, form feed and
carriage return, so they never split a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporary arrays take about thirty times as much.
SLICE_BYTES = 1 << 20

IS_WORD = np.ones(256, np.uint8)
IS_WORD[[9, 10, 11, 12, 13, 32]] = 0
#: Bytes with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_ODD_1, _ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Text(NamedTuple):
    """The UTF-8 bytes of some documents, one after another, and where each begins (last entry: the end)."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words, and the index of each document's first word (last entry: the number of words)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Text]]:
    """Cut batches into runs of rows with about SLICE_BYTES of text; NULL texts count as empty."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
        wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        if not len(texts):
            continue
        bounds = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), Text(everything[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
            at = to


def text_of(values: list[bytes]) -> Text:
    return Text(np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)]))


def find_words(text: Text, breaks: np.ndarray | None = None) -> Words:
    """The words of each document. ``breaks`` marks bytes at which a new word begins although no space precedes them."""
    data, bounds = text
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= inside[:-1] ^ 1
    if breaks is not None:
        begins |= breaks & inside
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = inside[firsts]
    ends = np.zeros(len(data) + 1, np.uint8)
    ends[1:] = inside
    ends[:-1] &= (inside ^ 1) | begins
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _ODD_1
    h = (h ^ (h >> np.uint64(29))) * _ODD_2
    return h ^ (h >> np.uint64(32))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time; never 0."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) * _ODD_2 ^ (eight[starts] & _MASKS[np.minimum(left, 8)]))
    at, rest = starts + 8, np.flatnonzero(left > 8)
    while rest.size:
        more = left[rest] - 8
        left[rest] = more
        h[rest] = mix(h[rest] * _ODD_1 ^ (eight[at[rest]] & _MASKS[np.minimum(more, 8)]))
        at[rest] += 8
        rest = rest[more > 8]
    return h | np.uint64(1)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each document, the sorted distinct hashes of its runs of ``size`` words.

    A document with fewer words has one shingle, the whole sequence; one without words has none.
    """
    runs = window_hashes(hashes, size)
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - first >= size:
            own = np.sort(runs[first : end - size + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif end > first:
            yield window_hashes(hashes[first:end], end - first)
        else:
            yield hashes[:0]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, at every word that begins one."""
    if len(hashes) < size or not size:
        return hashes[:0]
    count, done, length, block = len(hashes) - size + 1, 0, 1, hashes
    total = np.zeros(count, np.uint64)
    while length <= size:  # a run is put together from runs whose lengths are powers of two
        factor = np.uint64(pow(int(_ODD_1), length, 1 << 64))
        if size & length:
            total = total * factor + block[done : done + count]
            done += length
        if 2 * length <= size:
            block = block[:-length] * factor + block[length:]
        length *= 2
    return mix(total ^ np.uint64(size))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` consecutive values."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - (size - length)], values[size - length :]) if size > length else values


def join_words(text: Text, words: Words, keep: np.ndarray) -> list[bytes]:
    """Each document's kept words, joined by one space."""
    chosen = np.flatnonzero(keep)
    lengths = words.ends[chosen] - words.starts[chosen] + 1
    joined = np.append(text.data, np.uint8(32))[gather_ranges(words.starts[chosen], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    joined[ends[1:] - 1] = 32
    raw, edges = joined.tobytes(), ends[np.searchsorted(chosen, words.bounds)].tolist()
    return [raw[a : max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:])]


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class RangeTable:
    """A direct-mapped table from a range's hash to a number; a newer entry displaces an older one in its place."""

    def __init__(self, bits: int = 20) -> None:
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int64)
        self.shift = np.uint64(64 - bits)

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        at = hashes >> self.shift
        self.keys[at], self.values[at] = hashes, values

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each hash, and the indices of those that the table lacks."""
        at = hashes >> self.shift
        return self.values[at], np.flatnonzero(self.keys[at] != hashes)
