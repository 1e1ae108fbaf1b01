"""Token counts of documents without a shuffle of their pre-tokens.

A pre-token is a stretch of text that the tokenizer encodes independently of
its neighbours: for a sentencepiece model whose pieces hold a space only at
their beginning, the text between two spaces. Most of a corpus consists of few
distinct pre-tokens, so their lengths are looked up, not computed:

1. Every task counts its pre-tokens and reports its most frequent ones. Their
   encoded lengths form a compact hash table that is broadcast. Its size is
   fixed, whatever the corpus.
2. Pre-tokens that the table lacks are encoded once per worker and kept in a
   cache there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.arrays import RangeTable, Text, hash_ranges, slices

#: Pre-tokens in the broadcast table, and the most that one task reports towards it.
TABLE_ENTRIES, ENTRIES_PER_TASK = 1 << 16, 1 << 13
#: How a sentencepiece model writes a space.
MARK = "\u2581".encode()


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) for every row.

    Counts equal the library's for the whole text, without begin or end
    tokens. NULL and empty texts have 0 tokens. Repeated rows each get a row;
    an empty table gives an empty result.
    """
    model = Path(model_path).read_bytes()
    encoder = _encoder(model)
    if any("\u2581" in encoder.id_to_piece(i).lstrip("\u2581") for i in range(encoder.get_piece_size())):
        raise ValueError("the model has pieces that continue across a space")
    texts = docs.select("doc_id", "text")
    frequent = (
        texts.select("text")
        .mapInArrow(_frequent, "piece binary, n long")
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "piece")
        .limit(TABLE_ENTRIES)
    )
    pieces = [bytes(r.piece) for r in frequent.collect()]
    hashes, lengths = _hashes(pieces), _lengths(encoder, pieces)
    shared = docs.sparkSession.sparkContext.broadcast((model, hashes, lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hashes, lengths = shared.value
        table, encoder = _table(model, hashes.tobytes(), lengths.tobytes()), _encoder(model)
        for batch, text in slices(batches):
            starts, ends, firsts = pre_tokens(text)
            keys = hash_ranges(text.data, starts, ends)
            n, missing = table.find(keys)
            if missing.size:
                new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
                data = text.data.tobytes()
                own = missing[first]
                found = _lengths(encoder, [data[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())])
                n[missing] = found[back]
                table.put(new, found)
            total = np.concatenate([[0], np.cumsum(n)])
            tokens = total[firsts[1:]] - total[firsts[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(text.bounds)), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def pre_tokens(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of pre-tokens without the one space before each, and each document's first (last entry: their number).

    Further spaces stay at the beginning of a range. A document's first range
    has no space before it, for the model puts one there.
    """
    data, bounds = text
    cut = data == 32
    cut[1:] &= data[:-1] != 32
    if MARK in data.tobytes():  # the model's own sign for a space also continues a run of spaces
        cut[3:] &= ~((data[:-3] == MARK[0]) & (data[1:-2] == MARK[1]) & (data[2:-1] == MARK[2]))
    filled = bounds[:-1] < bounds[1:]
    firsts = bounds[:-1][filled]
    after = np.flatnonzero(cut)
    after = after[~np.isin(after, firsts, assume_unique=True)]
    starts = np.sort(np.concatenate([firsts, after + 1]), kind="stable")
    cuts = np.sort(np.concatenate([firsts, after]), kind="stable")
    ends = np.append(cuts[1:], len(data)) if len(cuts) else cuts
    return starts, ends, np.searchsorted(cuts, bounds)


def _hashes(pieces: list[bytes]) -> np.ndarray:
    ends = np.cumsum([0, *map(len, pieces)])
    return hash_ranges(np.frombuffer(b"".join(pieces), np.uint8), ends[:-1], ends[1:])


def _lengths(encoder, pieces: list[bytes]) -> np.ndarray:
    """Tokens of each pre-token. An empty one is the single space at the end of a text: one token."""
    encoded = encoder.encode([p.decode() for p in pieces], num_threads=1)
    return np.array([len(e) for e in encoded], np.int64) + np.array([not p for p in pieces], np.int64)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pre-tokens that this task's texts hold most often, with their counts."""
    found: Counter[bytes] = Counter()
    for _, text in slices(batches):
        starts, ends, _ = pre_tokens(text)
        _, first, n = np.unique(hash_ranges(text.data, starts, ends), return_index=True, return_counts=True)
        common = np.flatnonzero(n > max(1, len(starts) >> 17))
        data, at = text.data.tobytes(), first[common]
        for a, b, k in zip(starts[at].tolist(), ends[at].tolist(), n[common].tolist()):
            found[data[a:b]] += k
        if len(found) > 16 * ENTRIES_PER_TASK:
            found = Counter(dict(found.most_common(8 * ENTRIES_PER_TASK)))
    top = found.most_common(ENTRIES_PER_TASK)
    yield pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
    )


@cache
def _encoder(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


@cache
def _table(model: bytes, hashes: bytes, lengths: bytes) -> RangeTable:
    """This worker's cache, which begins with the broadcast entries."""
    table = RangeTable(21)
    table.put(np.frombuffer(hashes, np.uint64), np.frombuffer(lengths, np.int64))
    return table
