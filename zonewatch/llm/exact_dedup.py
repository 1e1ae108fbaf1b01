"""Exact deduplication by fingerprints that combine, checked by comparing the texts.

A text's fingerprint is a polynomial of its bytes, modulo two primes. The
fingerprints of two chunks combine into that of both: shift the first by the
second's length and add. So a text of any length is read in chunks, and stored
fingerprints of a document's parts can be combined without the parts.

Only texts whose fingerprint and length occur again are shuffled. They are
compared with the first of their group chunk by chunk, so equal fingerprints of
different texts do no harm. A large group is dealt over many tasks; what
remains of each is compared once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.joins import join_few
from zonewatch.llm.arrays import IS_WORD, Text, slices
from zonewatch.llm.storage import stored

PRIMES, BASES = (2147483647, 2147483629), (1103515245, 747796405)
CHUNK = 1 << 16
#: Rows of one group that a single task compares.
ROWS_PER_TASK = 10_000


def _powers(base: int, prime: int) -> np.ndarray:
    out = np.ones(CHUNK, np.uint64)
    size = 1
    while size < CHUNK:  # the upper half is the lower half shifted
        out[size : 2 * size] = out[:size] * np.uint64(pow(base, size, prime)) % np.uint64(prime)
        size *= 2
    return out[::-1].copy()


POWERS = [_powers(b, p) for b, p in zip(BASES, PRIMES)]


def combine(first: tuple[int, int], second: tuple[int, int], second_length: int) -> tuple[int, int]:
    """The fingerprint of two byte strings after one another, from theirs."""
    a, b = (
        (x * pow(base, second_length, prime) + y) % prime for x, y, base, prime in zip(first, second, BASES, PRIMES)
    )
    return a, b


def fingerprint(data: np.ndarray) -> tuple[int, int]:
    """The fingerprint of a byte array, chunk by chunk."""
    found = (0, 0)
    for at in range(0, len(data), CHUNK):
        chunk = data[at : at + CHUNK].astype(np.uint64)
        # Each product is below 2**39, so a chunk's sum stays below 2**55.
        own = [int((chunk * powers[CHUNK - len(chunk) :]).sum()) % prime for powers, prime in zip(POWERS, PRIMES)]
        found = combine(found, (own[0], own[1]), len(chunk))
    return found


def normalise(text: Text) -> Text:
    """Each run of white space becomes one space."""
    data, bounds = text
    inside = IS_WORD[data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    keep[bounds[:-1][bounds[:-1] < bounds[1:]]] = 1
    size = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])
    return Text(np.where(inside, data, np.uint8(32))[keep.view(bool)], size[bounds])


def find_duplicates(docs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Group the rows whose texts are equal up to the kind and amount of white space.

    Returns one row per input row: doc_id, keep_id (the smallest doc_id of its
    group), group_size, kept and text_sha256 (of the normalised text). NULL
    counts as the empty text; all empty texts are one group. Exactly one row of
    each group is kept, one with keep_id. A row without doc_id is kept only if
    no row of its group has one.
    """
    return _group(_numbered(docs.select("doc_id", "text")), rows_per_task).drop("row")


def drop_duplicates(docs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows that ``find_duplicates`` keeps, with all their columns."""
    rows = _numbered(docs)
    dropped = stored(_group(rows, rows_per_task).where("not kept").select("row"), "dropped")
    return join_few(rows, dropped, "row", "left_anti").select("document.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows, each with a number that stays the same, as doc_id may be missing or repeated."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")


def _group(rows: DataFrame, rows_per_task: int) -> DataFrame:
    texts = rows.select("row", "document.doc_id", "document.text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    marks = stored(texts.mapInArrow(_marks, f"row long, doc_id {kind}, mark long, size long, text_sha256 string"), "marks")
    again = (
        marks.groupBy("mark", "size").agg(F.count("*").alias("n")).where("n > 1")
        .withColumn("parts", F.ceil(F.col("n") / rows_per_task))
    )
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("row"), "parts")).otherwise(0).alias("part")
    candidates = marks.join(again, ["mark", "size"]).select("row", "mark", "size", "parts", part)
    first = stored(_compare(texts.join(candidates, "row"), kind, "mark", "size", "part"), "firsts")
    large = candidates.where("parts > 1").join(first.where("row = first_row").select("row"), "row", "left_semi")
    second = _compare(texts.join(large, "row"), kind, "mark", "size").select(
        F.col("row").alias("first_row"), F.struct(F.col("first_row").alias("row"), F.col("first_id").alias("doc_id")).alias("keep")
    )
    keeps = first.join(second, "first_row", "left").select(
        "row", F.coalesce("keep", F.struct(F.col("first_row").alias("row"), F.col("first_id").alias("doc_id"))).alias("keep")
    )
    found = marks.join(keeps, "row", "left").select(
        "row", "doc_id", "text_sha256", F.coalesce("keep", F.struct("row", "doc_id")).alias("keep")
    ).select("row", "doc_id", "text_sha256", F.col("keep.row").alias("keep_row"), F.col("keep.doc_id").alias("keep_id"))
    sizes = found.groupBy("keep_row").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "keep_row").select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, text in slices(batches):
        data, bounds = normalise(text)
        each = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        prints = [fingerprint(x) for x in each]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("doc_id"),
                pa.array([a << 32 | b for a, b in prints], pa.int64()),
                pa.array(np.diff(bounds)),
                pa.array([hashlib.sha256(x).hexdigest() for x in each], pa.string()),
            ],
            ["row", "doc_id", "mark", "size", "text_sha256"],
        )


def _compare(rows: DataFrame, kind: str, *keys: str) -> DataFrame:
    """Compare the texts of each group as they stream by in order of doc_id; returns the first equal row and its id for each."""
    order: list[Column] = [F.col(k) for k in keys]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, firsts = None, []
        for batch, text in slices(batches):
            data, bounds = normalise(text)
            names, found = zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id"))), []
            own = zip(*(batch.column(k).to_pylist() for k in keys))
            for name, key, a, b in zip(names, own, bounds[:-1].tolist(), bounds[1:].tolist()):
                if key != group:
                    group, firsts = key, []
                this = data[a:b]
                same = next((x for x in firsts if _equal(x[1], this)), None)
                if same is None:  # a copy, as the slice's memory is not kept
                    firsts.append(same := (name, this.copy()))
                found.append(same[0])
            first_rows, first_ids = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(first_rows, pa.int64()), pa.array(first_ids, batch.schema.field("doc_id").type)],
                ["row", "first_row", "first_id"],
            )

    dealt = rows.select("row", "doc_id", "text", *keys).repartition(*order).sortWithinPartitions(*order, F.asc_nulls_last("doc_id"), "row")
    return dealt.mapInArrow(compare, f"row long, first_row long, first_id {kind}")


def _equal(a: np.ndarray, b: np.ndarray) -> bool:
    return len(a) == len(b) and all(np.array_equal(a[i : i + CHUNK], b[i : i + CHUNK]) for i in range(0, len(a), CHUNK))
