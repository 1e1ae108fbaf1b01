"""Fingerprints of documents that tell how alike two texts are.

A fingerprint is a bottom-k sketch: the k smallest hashes of the text's
distinct word shingles. Sketches of a document's parts merge into that of the
whole. Two of them estimate the resemblance (Jaccard similarity) of their
texts, how far one contains the other, and each one's number of distinct
shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.arrays import find_words, hash_ranges, shingles, slices, text_of

#: Hashes in a sketch; the standard error of a resemblance is at most 0.5 / sqrt(SIZE).
SIZE = 128
WORDS = 5


def sketch(texts: list[bytes], size: int = SIZE, words: int = WORDS) -> list[np.ndarray]:
    """The bottom-k sketch of each text."""
    text = text_of(texts)
    found = find_words(text)
    return [s[:size] for s in shingles(hash_ranges(text.data, found.starts, found.ends), found.bounds, words)]


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:size]


def distinct(a: np.ndarray, size: int = SIZE) -> float:
    """About how many distinct shingles a text has; exact below the sketch's size."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / float(a[size - 1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """About which part of both texts' shingles they share; 1 for two texts without words."""
    both = merge(a, b, size)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """About which part of the first text's shingles the second has; 1 if the first has none."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct(merge(a, b, size), size) / distinct(a, size))


def as_text(a: np.ndarray) -> str:
    return a.astype(">u8").tobytes().hex()


def from_text(value: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(value), ">u8").astype(np.uint64)


def edit(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``, or all of that."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _reached(bounds: list[float], value: Column) -> Column:
    """How many of the sorted bounds a value has reached, found by a look at every step-th bound and then at one step."""
    if not bounds:
        return F.lit(0)
    step = max(1, int(len(bounds) ** 0.5))

    def count(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda n, b: n + (b <= value).cast("int"))

    steps = count(F.lit(bounds[::step]))
    return F.when(value.isNull(), None).when(steps > 0, (steps - 1) * step + count(F.slice(F.lit(bounds), (steps - 1) * step + 1, step))).otherwise(0)


def compare_with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each text and an edited copy of it, which ends as the next document begins.

    The next document is that with the next smaller doc_id; after the last one
    comes the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (resemblance of the text to
    its edited copy and to the next text), n_shingles and contained (how far
    the edited copy contains the text). NULL counts as the empty text; a NULL
    doc_id comes last. A table of one row is its own successor.

    Ranges of doc_id are dealt to tasks, and each gets a copy of the row that
    follows its last one, so a text is shuffled once.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text")
    bounds = sorted(set(rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.25 / parts))) if parts > 1 else []
    # Ranges are numbered in descending order of doc_id.
    part = F.coalesce(len(bounds) - _reached(bounds, F.col("doc_id")), F.lit(len(bounds))).cast("int")
    numbered = rows.withColumn("part", part)
    # One row for each range: its number and its first doc_id, which the range before needs as well.
    heads = numbered.groupBy("part").agg(F.max("doc_id").alias("head")).orderBy("part").collect()
    needed = [(own.part, own.head, before.part) for before, own in zip([*heads[-1:], *heads[:-1]], heads)]
    also = F.broadcast(spark.createDataFrame(needed, f"own int, head {kind}, before int"))
    both = F.array_compact(F.array(
        F.struct("part", F.lit(0).alias("halo")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(1).alias("halo"))),
    ))
    dealt = (
        numbered.join(also, (F.col("part") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("head")), "left")
        .select("doc_id", "text", F.explode(both).alias("at"))
        .select("doc_id", "text", "at.*")
        .repartition("part")
        .sortWithinPartitions("part", "halo", F.col("doc_id").desc_nulls_last())
    )
    return dealt.mapInArrow(
        _with_next,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, n_shingles double, contained double",
    )


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: list[tuple] = []  # the row whose successor has not come yet: part, halo, doc_id, text, sketch
    for batch, text in slices(batches):
        raw = text.data.tobytes()
        texts = [raw[a:b] for a, b in zip(text.bounds[:-1].tolist(), text.bounds[1:].tolist())]
        own = zip(*(batch.column(c).to_pylist() for c in ("part", "halo", "doc_id")), texts, sketch(texts))
        rows = [*kept, *own]
        kept = rows[-1:]
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
        edited = [edit(a[3].decode(), b[3].decode()).encode() for a, b in pairs]
        sketches = sketch(edited)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([a[2] for a, _ in pairs], batch.schema.field("doc_id").type),
                pa.array([len(a[3].decode()) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(e).hexdigest() for e in edited], pa.string()),
                pa.array([as_text(a[4]) for a, _ in pairs], pa.string()),
                pa.array([as_text(s) for s in sketches], pa.string()),
                pa.array([resemblance(a[4], s) for (a, _), s in zip(pairs, sketches)], pa.float64()),
                pa.array([resemblance(a[4], b[4]) for a, b in pairs], pa.float64()),
                pa.array([distinct(a[4]) for a, _ in pairs], pa.float64()),
                pa.array([containment(a[4], s) for (a, _), s in zip(pairs, sketches)], pa.float64()),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_shingles", "contained"],
        )
