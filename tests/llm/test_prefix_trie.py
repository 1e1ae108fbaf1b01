"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonewatch.llm.prefix_trie import build_trie, find_close


def plain_trie(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(turns[c]) == len(node))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def test_parentheses_meet_their_partners():
    rng, signs, depth = random.Random(1), [1], 1
    while depth:
        signs.append(rng.choice([1, -1]) if len(signs) < 5000 else -1)
        depth += signs[-1]
    stack, want = [], {}
    for i, s in enumerate(signs):
        if s > 0:
            stack.append(i)
        else:
            want[stack.pop()] = i
    opens = np.flatnonzero(np.array(signs) > 0)
    assert find_close(np.cumsum(signs), opens).tolist() == [want[i] for i in opens.tolist()]


@pytest.mark.parametrize(("shard", "parts"), [(1, 3), (7, 8), (40, 1), (1 << 18, 8)])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, shard, parts):
    rng = random.Random(shard)
    # Made-up chat turns: few different ones, so that openings and whole conversations repeat; one is very long.
    said = [("user", "hi"), ("user", ""), ("assistant", "hello é\U0001f600"), ("", "hi"), ("assistant", "a" * 3000)]
    turns = {7 * i: [rng.choice(said[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(300)}
    turns |= {9000 + i: said[:3] for i in range(90)} | {5: said[:1] * 700}
    rows = [(c, None if i == 0 else i, r or None, t or None, 1) for c, own in turns.items() for i, (r, t) in enumerate(own)]
    rows += [(None, 0, "user", "in no conversation", 1)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        assert sorted(map(tuple, build_trie(table, ids, shard).collect()), key=str) == plain_trie(turns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_repeated_turns_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 0, "user", "x"), (1, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    assert build_trie(table).agg(F.max("depth"), F.count("*")).first() == (2, 3)
    assert build_trie(table.limit(0)).count() == 0
