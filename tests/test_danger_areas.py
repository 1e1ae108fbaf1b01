"""Danger areas against comparing all pairs of zones."""

from __future__ import annotations

import random
from math import asin, cos, radians, sin, sqrt

import pytest

from zonewatch.functions.components import connected
from zonewatch.operators.areas import danger_areas
from zonewatch.sources.tables import SCHEMAS


def metres(a, b) -> float:
    (p, q), (r, s) = ((radians(x[0]), radians(x[1])) for x in (a, b))
    return 2 * 6_371_000 * asin(min(1, sqrt(sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2)))


def merged(nodes, linked) -> dict:
    """The least node of each node's component."""
    least, left = {}, set(nodes)
    while left:
        first = min(left)
        left.remove(first)
        found = [first]
        for node in found:
            more = {o for o in left if linked(node, o)}
            left -= more
            found += more
        least |= dict.fromkeys(found, first)
    return least


def test_areas_equal_all_pairs(spark):
    rng = random.Random(3)
    # Scattered places, a crowded spot, a long chain, both sides of the 180th meridian, a pole, and zones without a place.
    spots = [(23.7 + rng.random() * 0.3, 90.4 + rng.random() * 0.3) for _ in range(350)]
    spots += [(24.5 + rng.random() * 0.002, 90.4) for _ in range(60)] + [(24.5, 90.4)] * 3 + [(30 + 0.0105 * i, 20.0) for i in range(60)]
    spots += [(10.0, 179.996), (10.0, -179.996), (89.999, 5.0), (89.999, -170.0), (0.0, 90.4), (None, 90.4), (23.8, None)]
    rng.shuffle(spots)
    rows = [(i, f"z{i}", lat, lon, 50.0, [1, 1, 1, 1, 0, None][i % 6]) for i, (lat, lon) in enumerate(spots)]
    taking_part = [r[0] for r in rows if r[5] == 1 and r[2] and r[3]]
    least = merged(taking_part, lambda a, b: metres(spots[a], spots[b]) <= 1200)
    sizes = list(least.values())
    want = {i: (a, sizes.count(a)) for i, a in least.items()}
    got = danger_areas(spark.createDataFrame(rows, SCHEMAS["zones"])).collect()
    assert len(got) == len(want) and {r["zone_id"]: (r["area_id"], r["zone_count"]) for r in got} == want


def test_no_zones_have_no_areas(spark):
    assert danger_areas(spark.createDataFrame([], SCHEMAS["zones"])).isEmpty()


@pytest.mark.parametrize("n", [0, 200])
def test_components_of_random_edges(spark, n):
    rng = random.Random(n)
    edges = {(rng.randrange(300), rng.randrange(300)) for _ in range(n)}
    labels = {r["node"]: r["label"] for r in connected(spark.createDataFrame(list(edges), "a long, b long")).collect()}
    least = merged({x for a, b in edges if a != b for x in (a, b)}, lambda a, b: (a, b) in edges or (b, a) in edges)
    assert labels.keys() == least.keys()
    assert len({(labels[i], least[i]) for i in labels}) == len(set(labels.values())) == len(set(least.values()))
