"""Toxicity scores on held-out spellings, and word bags against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from zonewatch.llm import toxicity
from zonewatch.llm.arrays import text_of


def made_up_documents(seed: int, insults: list[str], count: int) -> list[tuple[str, int]]:
    """Random words; every other text also has a few of the insults."""
    rng, rows = random.Random(seed), []
    parts = "ka lo mi ru te sa no pe di vo".split()
    for i in range(count):
        words = ["".join(rng.choices(parts, k=rng.choice([1, 2, 3]))) for _ in range(rng.choice([20, 60, 200]))]
        if i % 2:
            for _ in range(2 + len(words) // 20):
                words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((" ".join(words), i % 2))
    return rows


def test_unseen_misspellings_are_found(spark):
    known = made_up_documents(1, ["blockhead", "Blockhead!", "nincompoop", "numbskull"], 600)
    unseen = made_up_documents(2, ["blockheed", "blokhead", "BLOCKHEADS", "nincompooop", "nincompop", "numbskul"], 200)
    odd = [(None, None), ("", None), (" \n!? ", None), ("x" * 40_000, None), ("\U0001f600 İ\x00é", None), (unseen[1][0], None)]
    rows = [(i, t, y, 0.5) for i, (t, y) in enumerate([*known, *unseen, *odd])]
    table = spark.createDataFrame([*rows, (None, "no id", 1, 0.5)], "doc_id long, text string, label int, score double")
    labels = table.where(F.col("doc_id") < len(known)).select("doc_id", "label")
    labels = labels.union(labels.limit(5)).union(spark.createDataFrame([(700, None), (10**6, 1)], "doc_id long, label int"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(table, labels).collect()}
    assert len(got) == len(rows) + 1 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got.values())
    assert np.mean([got[i]["predicted"] == y for i, _, y, _ in rows[600:800]]) > 0.95
    assert got[800]["score"] == got[801]["score"] == got[802]["score"] < 0.5 and got[805]["score"] == got[601]["score"]


def test_without_labels_or_documents(spark):
    table = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = table.select("doc_id", F.lit(None).cast("int").alias("label"))
    assert all(r["score"] < 1e-9 for r in toxicity.score_toxicity(table, none).collect())
    assert toxicity.score_toxicity(table.limit(0), none.withColumn("label", F.lit(1))).count() == 0


def test_bags_hold_distinct_words_of_each_document():
    texts = ["", "Ab ab,AB éx", "ab", "?", "éx É-x 1a"]
    bags = toxicity.word_bags(text_of([t.encode() for t in texts]))
    words = [Counter(re.findall(r"[^\W_]+", t.lower())) for t in texts]
    got = [sorted(np.round(bags.weight[bags.document == i] ** 2).astype(int).tolist()) for i in range(len(texts))]
    assert got == [sorted(w.values()) for w in words]
    # A word of n letters has n + 3 - k n-grams of k signs, its two ends included.
    sizes = sorted(np.bincount(bags.word).tolist())
    assert sizes == sorted(sum(max(0, len(w) + 3 - k) for k in range(3, 7)) for w in set().union(*words))
