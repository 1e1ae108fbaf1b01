"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Conversations are sorted by
their turns, so that each shard holds a stretch of the trie:

- A shard writes its stretch as balanced parentheses: one opens where a node
  begins and closes after its subtree. The depth at each place is the excess of
  open ones. A tree of least excesses over blocks of 1, 2, 4, ... places finds
  the closing parenthesis of every node at once. Between the two lie the node's
  subtree and its conversations: ranks count them and the "()" pairs, which are
  leaves, and differences of cumulative sums give what the subtree saves.
- Only nodes on a shard's first and last path, its spines, can go on in other
  shards. They are merged by a digest of their turns. In preorder, a spine
  node's subtree is again one stretch, of whole paths but for the first, so
  that cumulative sums over the paths complete its figures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.llm.arrays import gather_ranges
from zonewatch.llm.storage import stored

#: Turns of a shard, unless one conversation has more.
SHARD_TURNS = 1 << 18
_DIGEST = 16
_NODE = (
    "shard long, node long, parent long, spine boolean, first_path long, last_path long, digest binary, parent_digest binary, depth long, "
    "conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, chars long, ends string"
)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
_NO_ENDS = hashlib.sha256().hexdigest()


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each node of the trie over turns (conv_id, turn, role, text).

    Returns

    - conv_id: the smallest conversation that begins with the node's turns
    - depth: how many turns these are; the root has none
    - parent_conv_id: conv_id of the node with one turn less (root: NULL)
    - n_convs: conversations that begin with these turns
    - n_children, n_leaves: nodes with one turn more, and childless nodes in the subtree
    - saved_chars: characters that are stored once instead of once in each conversation, over the subtree
    - ends_sha256: SHA-256 of the ids of the conversations that end here, ascending, joined by commas

    A conversation's turns are ordered by ``turn``, NULL first, then by role
    and by a digest of the text. NULL roles and texts count as empty; a
    repeated row is a repeated turn. Rows without conv_id belong to no
    conversation. ``conversations`` may name further ids (conv_id), which have
    no turns and end at the root. Without any conversation there is no node.
    One conversation's digests, 16 bytes a turn, must fit into a task; texts
    are only hashed.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).substr(1, 2 * _DIGEST)
    turn = F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"), F.length(text).alias("chars"))
    hashed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        none = F.lit(None).cast(hashed.schema["turn"].dataType)
        hashed = hashed.union(conversations.select(F.col("conv_id").cast("long"), none))
    paths = (
        hashed.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("path"),
            F.transform("turns", lambda t: t["chars"].cast("long")).alias("chars"),
        )
    )
    # The id is part of the order, so that many equal conversations are split as well.
    sharded = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(sharded.mapInArrow(lambda b: _shards(b, shard_turns), _NODE), "trie")
    spines = nodes.where("spine")
    merged = _merge(spines)
    # An inner node's parent is looked up by shard, for very many nodes may share one parent.
    parents = spines.select("shard", F.col("node").alias("parent"), "digest").join(merged.select("digest", F.col("conv_id").alias("outer")), "digest")
    inner = nodes.where("not spine").withColumnRenamed("ends", "ends_sha256")
    below = inner.where("parent_conv_id is null").join(parents.drop("digest"), ["shard", "parent"]).withColumn("parent_conv_id", F.col("outer"))
    return merged.select(_RESULT).union(inner.where("parent_conv_id is not null").select(_RESULT)).union(below.select(_RESULT))


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted conversations into shards and encode each."""
    number, waiting, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        sizes = 1 + pc.binary_length(batch.column("path")).to_numpy() // _DIGEST
        at = 0
        while at < len(batch):
            to = at + max(not waiting, int(np.searchsorted(np.cumsum(sizes[at:]), most - turns, "right")))
            if to > at:
                waiting.append(batch.slice(at, to - at))
                turns += int(sizes[at:to].sum())
            if to < len(batch):
                yield from _encode(waiting, number)
                number, waiting, turns = number + 1, [], 0
            at = to
    if waiting:
        yield from _encode(waiting, number)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each open parenthesis the place of the one that closes it: the next place with less excess."""
    least, below = [excess], excess[opens]
    while len(least[-1]) > 1:
        level = least[-1] if len(least[-1]) % 2 == 0 else np.append(least[-1], excess.max())
        least.append(np.minimum(level[::2], level[1::2]))
    block, height, climbing = opens.copy(), np.zeros(len(opens), np.int64), np.arange(len(opens))
    for h, mins in enumerate(least):  # up to a block whose right neighbour holds the place
        at = block[climbing]
        right = np.minimum(at + 1, len(mins) - 1)
        found = (at % 2 == 0) & (right > at) & (mins[right] < below[climbing])
        block[climbing[found]] += 1
        height[climbing[found]] = h
        climbing = climbing[~found]
        block[climbing] //= 2
    for h in range(len(least) - 1, 0, -1):  # and down to the first such place in it
        here = np.flatnonzero(height == h)
        block[here] *= 2
        block[here] += least[h - 1][block[here]] >= below[here]
        height[here] = h - 1
    return block


def _encode(batches: list[pa.RecordBatch], shard: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard of sorted conversations, with figures that are final except on the spines."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    raw = rows["path"].to_pylist()
    ids, chars = rows["conv_id"].to_numpy(), rows["chars"].combine_chunks().flatten().to_numpy()
    turn = np.frombuffer(b"".join(raw), "<u8").reshape(-1, 2)
    depth = np.array([len(p) // _DIGEST for p in raw])
    starts, m = np.cumsum(depth) - depth, len(ids)

    # Turns that each conversation shares with the one before.
    shared = np.zeros(m, np.int64)
    both = np.minimum(depth[1:], depth[:-1])
    some = np.flatnonzero(both)
    if some.size:
        n = both[some]
        step = gather_ranges(np.zeros_like(n), n)
        differs = (turn[np.repeat(starts[some], n) + step] != turn[np.repeat(starts[some + 1], n) + step]).any(axis=1)
        shared[some + 1] = np.minimum.reduceat(np.where(differs, step, np.repeat(n, n)), np.cumsum(n) - n)

    # Parentheses: the root opens, each conversation closes what it doesn't share and opens its own turns, and all close.
    opened = depth - shared
    closed = np.concatenate([[0], depth[:-1] - shared[1:]])
    counts = np.concatenate([[1], np.column_stack([closed, opened]).ravel(), [depth[-1] + 1]])
    signs = np.repeat(np.concatenate([[1], np.tile([-1, 1], m), [-1]]), counts)
    places, ends = np.flatnonzero(signs > 0), 1 + np.cumsum(closed + opened)
    close = find_close(np.cumsum(signs), places)
    size = (close - places + 1) // 2

    owner = np.repeat(np.arange(m), opened)
    level = np.concatenate([[0], gather_ranges(shared, opened) + 1])
    length = np.concatenate([[0], chars[starts[owner] + level[1:] - 1]])
    first, last = np.searchsorted(ends, places, "right"), np.searchsorted(ends, close, "right")
    n_convs = last - first
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([first, last]).ravel())[::2]
    # A node's parent is the last node before it that is one turn shorter.
    total = len(places)
    by_level = np.argsort(level, kind="stable")
    node = np.arange(total)
    parent = by_level[np.searchsorted(level[by_level] * total + by_level, (level - 1) * total + node) - 1]
    parent[0] = -1

    spine = (first == 0) | (last == m)
    inner_leaf = (signs[places + 1] < 0) & ~spine
    within = [np.concatenate([[0], np.cumsum(v)]) for v in (inner_leaf, np.where(spine, 0, (n_convs - 1) * length))]
    n_leaves, saved = (c[node + size] - c[node] for c in within)
    # A spine node keeps what hangs on it directly, not what hangs on deeper spine nodes.
    deeper = np.flatnonzero(spine)[1:]
    whole = n_leaves.copy(), saved.copy()
    for own, full in zip((n_leaves, saved), whole):
        np.subtract.at(own, parent[deeper], full[deeper])
    digests: list[bytes | None] = [None] * total
    for path, on in ((raw[0], first == 0), (raw[-1], last == m)):
        state = hashlib.sha256()
        for k in np.flatnonzero(on).tolist():
            if level[k]:
                state.update(path[_DIGEST * (level[k] - 1) : _DIGEST * level[k]])
            digests[k] = state.digest()[:_DIGEST]

    stop = np.searchsorted(ends, places + 1, "right")
    begin = np.searchsorted(ends, places + 1)
    ended = [_NO_ENDS] * total
    for k in node[spine].tolist():
        ended[k] = ""
    names = ids.astype(str)
    for k in np.flatnonzero(stop > begin).tolist():
        text = ",".join(names[begin[k] : stop[k]])
        ended[k] = text if spine[k] else hashlib.sha256(text.encode()).hexdigest()
    hangs = spine[parent]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(total, shard)), pa.array(node), pa.array(parent), pa.array(spine),
            pa.array(2 * shard + (first > 0)), pa.array(2 * shard + (last == m)),
            pa.array(digests, pa.binary()), pa.array([digests[p] if p >= 0 else None for p in parent.tolist()], pa.binary()), pa.array(level),
            pa.array(smallest), pa.array(smallest[parent], mask=hangs), pa.array(n_convs),
            pa.array(np.bincount(parent[~spine], minlength=total)), pa.array(n_leaves), pa.array(saved), pa.array(length), pa.array(ended, pa.string()),
        ],
        [field.split()[0] for field in _NODE.split(", ")],
    )


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's parts of its list of ended conversations, in order, without holding the list."""
    current, state = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["digest", "ends_sha256"])

    for batch in batches:
        for digest, ends in zip(batch.column("digest"), batch.column("ends")):
            if digest.as_py() != current:
                if current is not None:
                    yield done()
                current, state = digest.as_py(), hashlib.sha256()
            else:
                state.update(b",")
            state.update(ends.as_py().encode())
    if current is not None:
        yield done()


def _merge(spines: DataFrame) -> DataFrame:
    """Spine nodes with their whole figures, one row for each."""
    parts = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    same = [F.max(c).alias(c) for c in ("depth", "chars", "parent_digest")]
    merged = spines.groupBy("digest").agg(*parts, *same, F.min("conv_id").alias("conv_id"), F.min("first_path").alias("first_path"), F.max("last_path").alias("last_path"))
    children = merged.groupBy(F.col("parent_digest").alias("digest")).agg(F.count(F.lit(1)).alias("more"))
    count = F.col("n_children") + F.coalesce("more", F.lit(0))
    merged = stored(
        merged.join(children, "digest", "left").withColumn("n_children", count)
        .withColumn("n_leaves", F.col("n_leaves") + (count == 0).cast("long"))
        .withColumn("saved_chars", F.col("saved_chars") + (F.col("n_convs") - 1) * F.col("chars")).drop("more", "chars"),
        "spines",
    )
    # What the nodes up to each path have: summed in each partition's paths, then over the partitions before.
    sums = ("n_leaves", "saved_chars")
    paths = (
        merged.select(F.col("first_path").alias("path"), *sums).union(spines.select("last_path", F.lit(0), F.lit(0)))
        .groupBy("path").agg(*(F.sum(c).alias(c) for c in sums)).withColumn("partition", F.shiftright("path", 33))
    )
    so_far = Window.partitionBy("partition").orderBy("path")
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = paths.groupBy("partition").agg(*(F.sum(c).alias(c) for c in sums)).select(
        "partition", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"before_{c}") for c in sums)
    )
    upto = stored(
        paths.select("path", "partition", *(F.sum(c).over(so_far).alias(f"upto_{c}") for c in sums), *(F.col(c).alias(f"on_{c}") for c in sums))
        .join(offsets, "partition").select("path", *(F.col(f"on_{c}") for c in sums), *((F.col(f"upto_{c}") + F.col(f"before_{c}")).alias(f"upto_{c}") for c in sums)),
        "paths",
    )
    starts = upto.select(F.col("path").alias("first_path"), *((F.col(f"upto_{c}") - F.col(f"on_{c}")).alias(f"from_{c}") for c in sums))
    stops = upto.select(F.col("path").alias("last_path"), *(f"upto_{c}" for c in sums))
    above = Window.partitionBy("first_path").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        spines.where("ends != ''").select("digest", "first_path", "ends").repartition("digest").sortWithinPartitions("digest", "first_path")
        .mapInArrow(_hash_ends, "digest binary, ends_sha256 string")
    )
    names = merged.select(F.col("digest").alias("parent_digest"), F.col("conv_id").alias("parent_conv_id"))
    return (
        merged.withColumns({f"above_{c}": F.coalesce(F.sum(c).over(above), F.lit(0)) for c in sums})
        .join(starts, "first_path").join(stops, "last_path")
        .withColumns({c: F.col(f"upto_{c}") - F.col(f"from_{c}") - F.col(f"above_{c}") for c in sums})
        .join(names, "parent_digest", "left").join(ends, "digest", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    )
