"""How many sets each set of a group is linked to, without comparing all pairs.

Alike sets are told by where they differ from a common core, the elements that
over half of them hold. Two sets x and y share

    |x and core| + |y and core| - |core| + |differences that both have|

elements. Without the last term, being linked is a matter of two numbers that
add up, so sorting counts all such links at once. Only sets with a difference
in common are then looked at in pairs, through lists of who has it.
"""

from __future__ import annotations

import numpy as np

from zonewatch.llm.arrays import gather_ranges


def count_links(sets: list[np.ndarray], copies: np.ndarray, percent: int) -> np.ndarray:
    """For each of some distinct sets, the copies of all sets that are at least ``percent`` hundredths alike, itself included."""
    n = len(sets)
    if n == 1:
        return copies.copy()
    sizes = np.array(list(map(len, sets)))
    elements, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    core = 2 * held > n
    width = np.count_nonzero(core)
    in_core = core[place]
    has = np.zeros((n, width), bool)  # at most twice as many entries as the sets have elements
    has[owner[in_core], (np.cumsum(core) - 1)[place[in_core]]] = True
    lacks_by, lacks = np.nonzero(~has)
    extra = ~in_core & (held[place] > 1)
    by = np.concatenate([lacks_by, owner[extra]])
    difference = np.concatenate([np.flatnonzero(core)[lacks], place[extra]])

    # x and y are linked if score(x) + score(y) + step * (differences that both have) >= least.
    step = 100 + percent
    score, least = step * has.sum(1) - percent * sizes, step * width
    order = np.argsort(score)
    from_here = np.append(np.cumsum(copies[order][::-1])[::-1], 0)
    links = from_here[np.searchsorted(score[order], least - score)]
    links += np.where(2 * score >= least, 0, copies)  # itself

    holders = by[np.argsort(difference, kind="stable")]
    ends = np.cumsum(np.bincount(difference, minlength=len(elements)))
    lengths = np.diff(ends, prepend=0)
    own = difference[np.argsort(by, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(by, minlength=n))])
    for x in range(n):
        mine = own[bounds[x] : bounds[x + 1]]
        others, common = np.unique(holders[gather_ranges(ends[mine] - lengths[mine], lengths[mine])], return_counts=True)
        sums = score[others] + score[x]
        more = (sums < least) & (sums + step * common >= least) & (others != x)
        links[x] += copies[others[more]].sum()
    return links
