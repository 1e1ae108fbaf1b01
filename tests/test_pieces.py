"""Given pieces of text found in a table, against a plain search."""

from __future__ import annotations

import random
from collections import Counter

from zonewatch.operators.pieces import count_pieces, held_pieces


def test_every_given_piece_is_found_once(spark):
    rng = random.Random(4)
    # Made-up texts over few signs, with empty, NULL and non-Latin ones.
    texts = [None, "", "É\U0001f600", *("".join(rng.choices("ab É\U0001f600", k=rng.choice([1, 5, 40, 300]))) for _ in range(200))]
    pieces = {"", "a", "É\U0001f600", "absent", *("".join(rng.choices("ab É\U0001f600", k=rng.choice([2, 3, 6]))) for _ in range(60))}
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    given = spark.createDataFrame([(p,) for p in pieces], "piece string")
    found = held_pieces(rows, "text", given, sorted({len(p) for p in pieces}))
    assert found.columns == ["id", "piece"]
    got = [tuple(r) for r in found.collect() if r["piece"] in pieces]
    assert sorted(got) == sorted((i, p) for i, t in enumerate(texts) if t is not None for p in pieces if p in t)

    # Counted within each batch: far fewer rows than texts that hold a piece, which count the same.
    kinds = [None if i % 5 == 0 else i % 3 for i in range(len(texts))]
    kinded = spark.createDataFrame([(t, k, "x") for t, k in zip(texts, kinds)], "text string, kind int, other string")
    counted = count_pieces(kinded, "text", given, sorted({len(p) for p in pieces}), ["kind", "other"]).collect()
    want = Counter((kinds[i], "x", p) for i, p in got)
    assert {(r.kind, r.other, r.piece): r.n for r in counted if r.piece in pieces} == want
