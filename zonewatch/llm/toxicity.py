"""Toxicity scores from the character n-grams of words.

Insults are spelled in many ways. So a word isn't looked up as a whole: it is
the average of the vectors of its character n-grams, and a misspelling never
seen before shares most of them with the word it comes from. The average over
a document's words goes into a linear softmax. Vectors and softmax are trained
jointly, by gradient descent.

A word counts by the square root of how often the document has it, so that
text that repeats itself isn't judged by one word. Very short texts are
averaged with some neutral words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.arrays import Text, gather_ranges, hash_ranges, slices
from zonewatch.llm.storage import stored

#: Labelled rows to learn from, about; of a larger table, so many are chosen by doc_id.
TRAINING_ROWS = 16_000
#: Lengths of n-grams, with a sign for either end of the word; vectors, which n-grams share by their hash; and their width.
LEAST_SIGNS, MOST_SIGNS, VECTORS, WIDTH = 3, 6, 1 << 16, 8
#: Neutral words that every text is averaged with.
NEUTRAL = 20
BATCH, PASSES, LEAST_STEPS, STEP, GAIN = 64, 6, 1200, 1.0, 100.0

# Signs in lower case where that is one sign; ASCII other than letters and digits separates words and is 0.
_SIGN = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(1 << 16))], np.uint32)
_SIGN[[i for i in range(128) if not chr(i).isalnum()]] = 0


class Bags(NamedTuple):
    """Distinct words of some documents: the n-grams of each word, and which documents have it how often."""

    grams: np.ndarray
    word: np.ndarray
    document: np.ndarray
    document_word: np.ndarray
    weight: np.ndarray


def word_bags(text: Text) -> Bags:
    data, bounds = text
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]))
    signs = np.zeros(len(points) + len(bounds) + 1, np.uint32)  # with a gap before each document
    places = np.arange(len(points)) + document + 1
    signs[places] = np.where(points < len(_SIGN), _SIGN[np.minimum(points, len(_SIGN) - 1)], points)
    edges = np.diff((signs > 0).astype(np.int8))
    starts, ends = np.flatnonzero(edges > 0) + 1, np.flatnonzero(edges < 0) + 1
    if not len(starts):
        return Bags(*(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0))
    owner = document[np.searchsorted(places, starts)]
    _, first, word = np.unique(hash_ranges(signs.view(np.uint8), 4 * starts, 4 * ends), return_index=True, return_inverse=True)
    pairs, times = np.unique(owner * len(first) + word, return_counts=True)
    # N-grams of the distinct words, each with one gap on either side.
    sizes = ends[first] - starts[first] + 2
    spelled = signs[gather_ranges(starts[first] - 1, sizes)]
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(spelled))
    of_word = np.repeat(np.arange(len(first)), sizes)
    grams, words, rolling = [], [], spelled * np.uint32(0x9E3779B1)
    for size in range(2, MOST_SIGNS + 1):
        rolling = rolling[: len(spelled) - size + 1] * np.uint32(0x85EBCA6B) + spelled[size - 1 :] * np.uint32(0xC2B2AE35)
        rolling ^= rolling >> np.uint32(15)
        if size >= LEAST_SIGNS:
            whole = left[: len(rolling)] >= size
            grams.append((rolling[whole] * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.int64))
            words.append(of_word[: len(rolling)][whole])
    return Bags(np.concatenate(grams), np.concatenate(words), pairs // len(first), pairs % len(first), np.sqrt(times))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Learn from averaged documents (n-grams and their shares); returns what each n-gram adds to the logit, then the bias.

    The softmax is linear, so the logit of an average is the average of the
    n-grams' own logits, and no more than these are needed later.
    """
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.01, (VECTORS, WIDTH)).astype(np.float32)
    softmax, bias = random.normal(0, 0.5, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    trained = [vectors, softmax, bias]
    slopes, powers = [np.zeros_like(p) for p in trained], [0.0] * 3
    steps = max(LEAST_STEPS, PASSES * len(bags) // BATCH)
    order = np.concatenate([random.permutation(len(bags)) for _ in range(steps * BATCH // len(bags) + 1)])
    for step in range(steps):
        chosen = order[step * BATCH : (step + 1) * BATCH]
        shares = np.zeros((len(chosen), VECTORS), np.float32)
        for row, i in zip(shares, chosen):
            row[bags[i][0]] = bags[i][1]
        shares *= GAIN
        average = shares @ vectors
        value = average @ softmax + bias
        chance = np.exp(value - value.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - np.eye(2, dtype=np.float32)[labels[chosen]]) / len(chosen)
        # Steps of one length for each table: n-grams that many documents share then learn faster than rare ones.
        for k, (table, slope, own) in enumerate(zip(trained, slopes, (shares.T @ (error @ softmax.T), average.T @ error, error.sum(0)))):
            slope *= 0.9
            slope += 0.1 * own
            powers[k] = 0.99 * powers[k] + 0.01 * float((own**2).sum())
            rate = STEP * (1 - step / steps) / (1 - 0.9 ** (step + 1))
            table -= np.float32(rate / (np.sqrt(powers[k] / (1 - 0.99 ** (step + 1))) + 1e-6)) * slope
    return np.append(GAIN * vectors @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0])


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every row's whole text: doc_id, score (from 0 to 1) and predicted (1 if the score is at least 0.5).

    ``labels`` has doc_id and label (0 or 1) for some rows; NULL labels are
    not learned from. About ``training_rows`` of them train the model, within
    one task. NULL texts count as empty and are scored as well. Equal texts get
    equal scores. Without any label, every score is next to 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, training_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 20)) < int(share * (1 << 20)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in slices(batches):
            bags, n = word_bags(text), len(text.bounds) - 1
            order = np.argsort(bags.word, kind="stable")
            grams, sizes = bags.grams[order], np.bincount(bags.word)
            own = sizes[bags.document_word]
            place = gather_ranges((np.cumsum(sizes) - sizes)[bags.document_word], own)
            cells, at = np.unique(np.repeat(bags.document, own) * VECTORS + grams[place], return_inverse=True)
            total = np.bincount(bags.document, bags.weight, n) + NEUTRAL
            value = np.bincount(at, np.repeat(bags.weight / own, own), len(cells)) / total[cells // VECTORS]
            edges = np.searchsorted(cells, VECTORS * np.arange(n + 1)).tolist()
            cells, value = (cells % VECTORS).astype(np.uint16), value.astype(np.float32)
            rows = [[a[i:j].tobytes() for i, j in zip(edges, edges[1:])] for a in (cells, value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *(pa.array(r, pa.binary()) for r in rows)], ["doc_id", "label", "grams", "shares"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, marks = [], []
        for batch in batches:
            bags += [(np.frombuffer(g, np.uint16), np.frombuffer(s, np.float32)) for g, s in zip(*(batch.column(c).to_pylist() for c in ("grams", "shares")))]
            marks += batch.column("label").to_pylist()
        if bags:
            yield pa.RecordBatch.from_arrays([pa.array([train(bags, np.array(marks)).astype(np.float32).tobytes()], pa.binary())], ["model"])

    # The chosen labels are bounded by training_rows, and so is what the one training task reads.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(describe, f"doc_id {kind}, label int, grams binary, shares binary")
    found = stored(sample, "toxicity").coalesce(1).sortWithinPartitions("doc_id").select("label", "grams", "shares").mapInArrow(learn, "model binary").first()
    model = np.frombuffer(found.model, np.float32) if found else np.append(np.zeros(VECTORS), -np.inf)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in slices(batches):
            bags, n = word_bags(text), len(text.bounds) - 1
            word = np.bincount(bags.word, model[bags.grams]) / np.maximum(np.bincount(bags.word), 1)
            value = np.bincount(bags.document, bags.weight * word[bags.document_word], n) / (np.bincount(bags.document, bags.weight, n) + NEUTRAL)
            chance = 1 / (1 + np.exp(-np.clip(value + model[-1], -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
