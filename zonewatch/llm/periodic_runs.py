"""Passages that repeat themselves: maximal periodic runs of words, and texts without the repeats.

A generator stuck in a loop, or a page that prints one block again and again,
leaves a stretch of words in which every word equals the one ``period`` words
earlier. The shift could be any number up to a quarter of the text, so trying
them all would take quadratic time. String synchronising sets propose the
few that matter:

- At each scale t = 8, 16, 32, ... some positions are selected: those where the
  least-hashed piece of t words, among the t + 1 pieces that begin here or up
  to t words later, is the first or the last. Whether a position is selected
  depends on the next 2t words alone, so equal passages have equal selections,
  and every t words hold a selected position.
- Two neighbouring selected positions with the same next 2t words propose their
  distance as a period. In a run with a period from t to 2t - 1 this finds the
  shortest period. The words themselves then show how far the run reaches.
- In highly periodic text all positions tie and repeat sooner than the scale.
  Those periods come from smaller scales, and the ones under 8 words from
  comparing the text with itself, shifted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonewatch.llm.arrays import find_words, gather_ranges, hash_ranges, join_words, mix, slices, sliding_min

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Periods below this are found by comparing the text with itself. A power of two.
SMALL = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


def find_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every row's whole text, and the text with each run cut to its first period.

    Returns doc_id, n_words, runs (start, length and period in words, by start
    and then period) and text (the words that are left, joined by one space).
    Words are runs without ASCII white space. A run has at least 6 words and 4
    times its shortest period, and no neighbouring word continues it. Runs may
    overlap; a word is dropped if any run has it after its first period. NULL
    and empty texts have no words. Repeated rows all get the same result; rows
    without doc_id are treated as any other. A text is handled within one task,
    with memory in proportion to its length.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in slices(batches):
            words = find_words(text)
            start, length, period = runs(hash_ranges(text.data, words.starts, words.ends), words.bounds)
            edges = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            first = np.searchsorted(start, words.bounds)
            own = start - np.repeat(words.bounds[:-1], np.diff(first))
            found = pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], fields=list(run))
            left = join_words(text, words, np.cumsum(edges)[:-1] == 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), found), pa.array(left, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "text"],
            )

    shape = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(cut, shape)


def runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and then period.

    ``words`` has the hashes of the words of some documents, one after
    another; ``bounds`` says where each document begins (last entry: the end).
    """
    found = [_shifted(words, bounds, period) for period in range(1, SMALL)]
    found += _proposed(words, bounds)
    start, length, period = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A run also has the multiples of its shortest period.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _long_enough(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs from stretches in which each word equals the one ``period`` later."""
    length = end - start + period
    keep = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    return start[keep], length[keep], period[keep]


def _shifted(words: np.ndarray, bounds: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs with one small period."""
    same = np.zeros(len(words) + 2, np.int8)
    if len(words) > period:
        same[1 : len(words) - period + 1] = words[period:] == words[:-period]
        across = (bounds[1:-1, None] - np.arange(period)).ravel()  # the pairs that reach into the next document
        same[across[across > 0]] = 0
    edges = np.diff(same)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return _long_enough(start, end, np.full(len(start), period))


def _proposed(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs with periods from SMALL on, one scale after another."""
    scale, names = 1, words
    firsts, sizes = bounds[:-1], np.diff(bounds)
    while True:
        # Documents too short for a run at this scale are left out from here on.
        long = sizes >= LEAST_TIMES * max(scale, SMALL)
        if not long.any():
            return
        if not long.all():
            at = gather_ranges((np.cumsum(sizes) - sizes)[long], sizes[long])
            names, words, firsts, sizes = names[at], words[at], firsts[long], sizes[long]
        if scale >= SMALL:
            start, end, period = _repeats(words, names, sizes, scale)
            start, length, period = _long_enough(start, end, period)
            ends = np.cumsum(sizes)
            document = np.searchsorted(ends, start, "right")
            yield start - (ends - sizes)[document] + firsts[document], length, period
        # A piece of twice the length is named after its halves. Pieces that leave their document are never used.
        names = mix(names * _ODD ^ np.concatenate([names[scale:], names[:scale]]))
        scale *= 2


def _repeats(words: np.ndarray, names: np.ndarray, sizes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches [start, end) whose words recur after a period between the scale and its double."""
    least = sliding_min(names, scale + 1)
    chosen = np.flatnonzero((least == names[: len(least)]) | (least == names[scale:]))
    ends = np.cumsum(sizes)
    document = np.searchsorted(ends, chosen, "right")
    inside = chosen + 2 * scale <= ends[document]
    chosen, document = chosen[inside], document[inside]
    context = mix(names[chosen] * _ODD ^ names[chosen + scale])
    order = np.argsort(context, kind="stable")
    chosen, document, context = chosen[order], document[order], context[order]
    period = np.diff(chosen)
    good = (context[1:] == context[:-1]) & (document[1:] == document[:-1]) & (period >= scale) & (period < 2 * scale)
    start, period, document = chosen[:-1][good], period[good], document[:-1][good]
    if not len(start):
        return start, start, period
    # Proposals that overlap and agree are one stretch.
    order = np.lexsort((start, period))
    start, period, document = start[order], period[order], document[order]
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > start[:-1] + 2 * scale) | (document[1:] != document[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)
    end, start, period, document = start[last] + 2 * scale, start[new], period[new], document[new]
    end = end + _agreeing(words, end, period, ends[document] - period - end, 1)
    return start - _agreeing(words, start - 1, period, start - (ends - sizes)[document], -1), end, period


def _agreeing(words: np.ndarray, at: np.ndarray, period: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, up to ``most``, equal those ``period`` later; ``step`` is 1 or -1."""
    count, active, size = np.zeros(len(at), np.int64), np.flatnonzero(most > 0), 8
    while active.size:
        n = np.minimum(most[active] - count[active], size)
        begins = np.cumsum(n) - n
        ahead = gather_ranges(np.zeros_like(n), n)
        place = np.repeat(at[active] + step * count[active], n) + step * ahead
        differs = words[place] != words[place + np.repeat(period[active], n)]
        good = np.minimum(np.minimum.reduceat(np.where(differs, ahead, size), begins), n)
        count[active] += good
        active = active[(good == size) & (count[active] < most[active])]
        size *= 2
    return count
