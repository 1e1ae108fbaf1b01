"""Periodic runs against a brute-force search for every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from zonewatch.llm.periodic_runs import find_runs, runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, found by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts() -> list[list[str]]:
    """Texts over few words, with nested and neighbouring repeats of many periods."""
    rng = random.Random(5)
    texts: list[list[str]] = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 5000, list("ab") * 3, list("aab") * 4 + ["a", "a"], list("abababacababab") * 9]
    thue = "a"
    while len(thue) < 3000:
        thue += thue.translate(str.maketrans("ab", "ba"))
    texts.append(list(thue))
    for _ in range(400):
        text: list[str] = []
        while len(text) < rng.choice([10, 60, 400, 1500]):
            block = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 8, 15, 16, 17, 31, 64, 100]))]
            if rng.random() < 0.3:
                block = block[:1] * len(block) + block[:3]
            text += (block * rng.choice([1, 2, 4, 5, 9]))[: rng.choice([9999, 9999, 37])]
        texts.append(text)
    return texts


def test_runs_equal_a_search_for_every_period():
    texts = made_up_texts()
    names = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    values = np.random.default_rng(3).integers(1, 1 << 62, len(names)).astype(np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    start, length, period = runs(values[[names[w] for t in texts for w in t]], bounds)
    got: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for s, n, p in zip(start.tolist(), length.tolist(), period.tolist()):
        i = int(np.searchsorted(bounds, s, "right")) - 1
        got[i].append((s - int(bounds[i]), n, p))
    assert got == [all_runs(t) for t in texts]


@pytest.mark.parametrize("parts", [1, 5])
def test_texts_lose_all_but_the_first_period(spark, parts):
    texts = [None, "", " \n", "x" * 50_000, *(" \t ".join(t) + "\n" for t in made_up_texts()[:60])]
    rows = [(None if i == 7 else i // 2 * 2, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(parts)
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        found = all_runs(words)
        gone = {i for s, n, p in found for i in range(s + p, s + n)}
        want.append((doc_id or -1, len(words), found, " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(r["doc_id"] or -1, r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in find_runs(docs).collect()]
    assert sorted(got) == sorted(want)
    assert find_runs(docs.limit(0)).count() == 0
