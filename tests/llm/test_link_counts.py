"""Counted links against comparing all pairs of random sets."""

from __future__ import annotations

import numpy as np
import pytest

from zonewatch.llm.link_counts import count_links


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
@pytest.mark.parametrize("edits", [0, 3, 12, 40])
def test_counts_equal_all_pairs(percent, edits):
    rng = np.random.default_rng(edits)
    base = rng.integers(0, 1 << 60, 60)
    found = {tuple(sorted({*rng.permutation(base)[rng.integers(0, edits + 1) :].tolist(), *rng.integers(0, 30, rng.integers(0, edits + 1)).tolist()})) for _ in range(150)}
    sets, copies = [np.array(s, np.uint64) for s in found if s], rng.integers(1, 5, 150)
    copies = copies[: len(sets)]
    want = [
        sum(c for t, c in zip(sets, copies) if 100 * np.intersect1d(s, t).size >= percent * np.union1d(s, t).size) for s in sets
    ]
    assert count_links(sets, copies, percent).tolist() == want
