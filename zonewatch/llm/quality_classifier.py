"""Quality scores from document statistics.

A document is described by a few dozen statistics of its characters and words.
Random Fourier features turn them into a vector whose dot products approximate
a Gaussian kernel, so that a linear model on the vector is a kernel model. Its
ridge regression needs only sums over rows: each partition sums its own part
of the normal equations, and their solution is the model. Isotonic regression,
on rows that the model was not fitted on, turns its values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.arrays import Text, find_words, hash_ranges, slices, window_hashes
from zonewatch.llm.storage import stored

#: Labelled rows to learn from, at most; a larger table is sampled by doc_id.
TRAINING_ROWS = 200_000
FOURIER, WIDTH, RIDGE = 384, 4.0, 1e-3
#: Partitions of the training rows; each sends its part of the normal equations to the driver.
TRAINING_PARTS = 8

# Kinds of bytes that are counted: each sign by itself, then letters, digits, white space and bytes beyond ASCII.
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KIND = np.full(256, len(_SIGNS), np.int64)
for _i, _c in enumerate(_SIGNS):
    _KIND[_c] = _i
_KIND[65:91], _KIND[97:123], _KIND[48:58] = len(_SIGNS) + 1, len(_SIGNS) + 2, len(_SIGNS) + 3
_KIND[10], _KIND[[9, 11, 12, 13, 32]], _KIND[128:] = len(_SIGNS) + 4, len(_SIGNS) + 5, len(_SIGNS) + 6
_KINDS = len(_SIGNS) + 7


def statistics(text: Text) -> np.ndarray:
    """A row of statistics for each document."""
    data, bounds = text
    n = len(bounds) - 1
    size = np.diff(bounds)
    document = np.repeat(np.arange(n), size)
    kinds = np.bincount(document * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS)
    words = find_words(text)
    hashes, length = hash_ranges(data, words.starts, words.ends), words.ends - words.starts
    count = np.diff(words.bounds)
    owner = np.repeat(np.arange(n), count)

    def distinct(values: np.ndarray, own: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, own))
        values, own = values[order], own[order]
        new = np.ones(len(own), bool)
        new[1:] = (values[1:] != values[:-1]) | (own[1:] != own[:-1])
        return np.bincount(own[new], minlength=n)

    pairs = window_hashes(hashes, 3)
    inside = owner[: len(pairs)] == owner[len(owner) - len(pairs) :]
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    capital = np.bincount(owner[_KIND[data[words.starts]] == len(_SIGNS) + 1], minlength=n)
    signs = np.bincount(owner[_KIND[data[np.maximum(words.ends - 1, 0)]] < len(_SIGNS)], minlength=n)
    letters, per_word = np.maximum(size, 1)[:, None], np.maximum(count, 1)
    triples = np.bincount(owner[: len(pairs)][inside], minlength=n)
    mean = np.bincount(owner, length, n) / per_word
    return np.column_stack([
        np.sqrt(kinds / letters), np.log1p(size), np.log1p(count), mean,
        np.sqrt(np.maximum(np.bincount(owner, length.astype(float) ** 2, n) / per_word - mean**2, 0)),
        distinct(hashes, owner) / per_word, distinct(pairs[inside], owner[: len(pairs)][inside]) / np.maximum(triples, 1),
        again / per_word, capital / per_word, signs / per_word,
    ])


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


class Model:
    """Maps statistics to a score; ``centre`` and ``scale`` standardise them."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, seed: int = 7) -> None:
        self.centre, self.scale = centre, scale
        random = np.random.default_rng(seed)
        self.waves = random.normal(size=(len(centre), FOURIER)) / WIDTH
        self.phases = random.uniform(0, 2 * np.pi, FOURIER)
        self.weights = np.zeros(FOURIER + len(centre) + 1)
        self.raw, self.score = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def features(self, rows: np.ndarray) -> np.ndarray:
        rows = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.column_stack([np.sqrt(2 / FOURIER) * np.cos(rows @ self.waves + self.phases), rows / 10, np.ones(len(rows))])

    def value(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.value(rows), self.raw, self.score)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to y over sorted x, as (mean x, value) of each step."""
    steps: list[list[float]] = []  # weight, sum of x, sum of y
    for a, b, w in zip(x.tolist(), y.tolist(), weight.tolist()):
        steps.append([w, w * a, w * b])
        while len(steps) > 1 and steps[-2][2] * steps[-1][0] >= steps[-1][2] * steps[-2][0]:
            last = steps.pop()
            steps[-1] = [p + q for p, q in zip(steps[-1], last)]
    table = np.array(steps)
    return table[:, 1] / table[:, 0], table[:, 2] / table[:, 0]


def fit(rows: DataFrame) -> Model:
    """Fit a model to rows of doc_id, statistics and label (0 or 1); a fifth of them, by doc_id, calibrate it."""
    total = rows.count()
    share = min(1.0, TRAINING_ROWS / max(total, 1))
    by_id = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 20)) / (1 << 20)
    rows = rows.where(by_id < share).select("statistics", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates"))
    rows = stored(rows.coalesce(TRAINING_PARTS), "training")

    def sums(of, which: str) -> np.ndarray | None:
        """``of``(vectors, labels), summed in each partition and then over all."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                if len(batch):
                    own = of(_vectors(batch.column("statistics")), batch.column("label").to_numpy().astype(float))
                    found = own if found is None else found + own
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["sums"])

        parts = [np.frombuffer(r.sums, np.float64) for r in rows.where(which).mapInArrow(add, "sums binary").collect()]
        return np.sum(parts, axis=0) if parts else None

    moments = sums(lambda x, _: np.stack([np.full(x.shape[1], len(x)), x.sum(0), (x**2).sum(0)]), "true")
    if moments is None:
        return Model(np.zeros(_KINDS + 9), np.ones(_KINDS + 9))
    n, first, second = moments.reshape(3, -1)
    centre = first / n
    model = Model(centre, np.sqrt(np.maximum(second / n - centre**2, 0)) + 1e-3)
    width = len(model.weights)

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.column_stack([z.T @ z, z.T @ y])

    found = sums(equations, "not calibrates")
    if found is None:
        return model
    found = found.reshape(width, width + 1)
    model.weights = np.linalg.solve(found[:, :-1] + RIDGE * n[0] / width * np.eye(width), found[:, -1])
    edges = np.linspace(-1, 2, 601)

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.searchsorted(edges, model.value(x))
        return np.stack([np.bincount(at, w, len(edges) + 1) for w in (None, y)])

    held = sums(histogram, "calibrates")
    if held is not None:
        count, good = held.reshape(2, -1)
        some = np.flatnonzero(count)
        x = np.append(edges, edges[-1])[some]
        raw, score = isotonic(x, good[some] / count[some], count[some])
        # Beyond the first and last step the score goes on towards 0 and 1, so that different values differ.
        model.raw = np.concatenate([[min(-2.0, raw[0] - 1)], raw, [max(3.0, raw[-1] + 1)]])
        model.score = np.concatenate([[0.0], score * 0.998 + 0.001, [1.0]])
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row's whole text: doc_id, score (from 0 to 1) and predicted (1 if the score is at least 0.5).

    ``labels`` has doc_id and label (0 or 1) for some rows; NULL labels are
    not learned from. NULL texts count as empty and are scored as well. Equal
    texts get equal scores. Without any label, the score is no more than 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in slices(batches):
            rows = [row.tobytes() for row in statistics(text)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "statistics"])

    described = stored(docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, statistics binary"), "statistics")
    known = labels.where("label is not null").select("doc_id", "label").dropDuplicates(["doc_id"])
    model = fit(described.join(known, "doc_id"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = np.clip(model.predict(_vectors(batch.column("statistics"))), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
                )

    return described.mapInArrow(predict, f"doc_id {kind}, score double, predicted int")
