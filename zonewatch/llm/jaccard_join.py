"""Exact join of documents whose word shingles are alike, as a metric-space join.

The Jaccard distance (one minus the similarity) is a metric, so documents near
each other lie at like distances from any third one. The join divides the
space into regions until each fits in memory:

1. A first division needs no distances. Two linked sets differ in few
   shingles, so if the shingles are dealt into more parts than that, the sets
   have an equal part. Documents with no equal part are never linked. Those
   that have one, directly or through others, form a region.
2. A region that is still too large is split among pivots. Each document goes
   to the nearest pivot's region. By the triangle inequality, a document at
   distance d from its own pivot can only be linked into the region of a pivot
   at distance up to d plus twice the linking distance, and is copied there.
   Regions that are too large again are split again. A region whose documents
   are all linked to one pivot is done. One in which copies would outnumber
   the documents is joined in pairs of blocks instead.
3. In a region, links are followed from document to document. Only sets of a
   fitting size, at a fitting distance from the region's first document, are
   intersected, and a document that was reached is not compared again.

So no list of pairs is made, however large a group of copies is, and no link
between different texts is lost. If links are counted, a document's are counted
where it is at home: in the region of its nearest pivot, which holds all that it
can be linked to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.joins import join_few
from zonewatch.llm.arrays import LOWER, Text, find_words, gather_ranges, hash_ranges, mix, shingles, slices
from zonewatch.llm.components import components
from zonewatch.llm.link_counts import count_links
from zonewatch.llm.storage import stored

#: Shingles in a region that one task joins; 8 bytes each.
REGION_SHINGLES = 8_000_000
PIVOTS = 8
#: How often a region is split among pivots; what is too large even then is joined in pairs of blocks.
SPLITS = 4
#: Part keys that a task holds before it sends them.
KEYS_AT_ONCE = 1 << 20
#: Part keys are most of what is shuffled, so a key travels as its upper 5 bytes and a set's name as its lower 6.
#: Where two keys become equal by that, sets share a region for nothing.
KEY_BYTES, NAME_BYTES = 5, 6
_NAME = (1 << (8 * NAME_BYTES)) - 1
_SEED = np.uint64(0xA24BAED4963EE407)


#: A document in a region: whether its links are counted there, and its block, if blocks are joined in pairs.
_ROW = "region long, doc_id long, copies long, home boolean, block long, shingles binary"


def link_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, region_shingles: int = REGION_SHINGLES, count: bool = False
) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Words are lower-cased (A-Z) runs without ASCII white space. A document's
    set holds its distinct shingles of ``words`` words; if it has fewer words,
    their whole sequence. Two documents are linked if their sets' similarity
    is at least ``percent`` hundredths. Returns doc_id, n_shingles and
    component_id (the smallest doc_id of the group) for every row. NULL and
    empty texts have no shingles and are linked with nothing. Repeated rows
    get equal results; a row without doc_id can be linked only by an equal
    set. doc_id is an integer; ``percent`` is from 50 to 100.

    With ``count``, n_links is the number of other rows that a row is itself
    linked to, equal ones included. In a very large group this takes longer
    than finding the group.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(texts.mapInArrow(lambda b: _set_ids(b, words), "doc_id long, n_shingles long, a long, b long"), "sets")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meetings = (
        texts.mapInArrow(lambda b: _part_keys(b, words, percent, parts), "bucket int, keys binary")
        .repartition("bucket").mapInArrow(_meetings, "a long, b long")
    )
    regions = components(meetings)
    first = sets.where("n_shingles > 0").groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    members = first.join(regions, F.col("a").bitwiseAND(F.lit(_NAME)) == F.col("node")).select(
        F.col("first_id").alias("doc_id"), F.col("component").alias("region"), "copies"
    )
    # Most texts meet no other, and stay where they are.
    rows = join_few(texts, stored(members, "members"), "doc_id", "inner").select("doc_id", "text", "region", "copies")
    rows = rows.mapInArrow(lambda b: _sets(b, words), _ROW)
    rows = stored(rows, "regions")
    links, split = _join_regions(rows, percent, region_shingles, count)
    if split:
        links = stored(links, "links")
        found = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
        least = found.groupBy("component").agg(F.min("node").alias("root"))
        linked = found.join(least, "component").select(F.col("node").alias("doc_id"), "root")
        links = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")).join(linked, "doc_id", "left")
    roots = first.join(links.distinct().withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    n_links = [(F.coalesce("n_links", "copies", F.lit(1)) - 1).alias("n_links")] if count else []
    return sets.join(roots, ["a", "b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id"), *n_links
    )


def _document_sets(text: Text, words: int) -> Iterator[np.ndarray]:
    text = Text(LOWER[text.data], text.bounds)
    found = find_words(text)
    return shingles(hash_ranges(text.data, found.starts, found.ends), found.bounds, words)


def _set_id(own: np.ndarray) -> tuple[int, int]:
    return int(mix(own).sum()), int(mix(own ^ _SEED).sum())


def _set_ids(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch, text in slices(batches):
        found = [(len(own), *_set_id(own)) for own in _document_sets(text, words)]
        n, a, b = (np.array(x, np.uint64).view(np.int64) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n, a, b))], ["doc_id", "n_shingles", "a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch, text in slices(batches):
        own = pa.array([s.tobytes() for s in _document_sets(text, words)], pa.binary())
        home, block = pa.array(np.ones(len(own), bool)), pa.array(np.zeros(len(own), np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("region", "doc_id", "copies")), home, block, own],
            ["region", "doc_id", "copies", "home", "block", "shingles"],
        )


def size_class(size: int) -> int:
    """Sizes are classed by halves of powers of two: 1, 2, 3, 4-5, 6-7, 8-11, 12-15, ..."""
    bits = size.bit_length()
    return 2 * bits + (size >> (bits - 2) & 1 if bits > 1 else 0)


def part_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set; linked sets have at least one in common.

    Linked sets x and y differ in at most (100 - percent) / percent times the
    smaller one's size. In each class of sizes that y may have, x is dealt
    into a quarter more parts than that for the class's largest size. So some
    part is equal even if parts with few shingles, which unlike sets also
    share, are left out. If a set has too many of those, it keeps them.
    """
    found, n = [], len(own)
    for kind in range(size_class(n), size_class(n * 100 // percent) + 1):
        bits, half = kind >> 1, kind & 1
        largest = (1 << bits) - 1 if half or bits == 1 else (3 << (bits - 2)) - 1
        count = 5 * ((100 - percent) * largest // percent) // 4 + 1
        part = (own >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        begins = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sizes = np.diff(np.append(begins, n))
        keys = np.add.reduceat(mix(own ^ _SEED), begins) + part[begins] * _SEED
        equal = count - (100 - percent) * n // percent  # parts that a linked set shares, at least
        least = next((k for k in (3, 2, 1) if equal > count - np.count_nonzero(sizes >= k)), 0)
        if least:
            keys = keys[sizes >= least]
        else:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), part[begins], True)
            keys = np.concatenate([keys, empty * _SEED])
        found.append(mix(keys ^ mix(np.array([kind], np.uint64))))
    return np.concatenate(found)


def _packed(pairs: np.ndarray) -> np.ndarray:
    """Rows of key and name as rows of bytes."""
    each = np.ascontiguousarray(pairs, "<u8").view(np.uint8)
    return np.hstack([each[:, 8 - KEY_BYTES : 8], each[:, 8 : 8 + NAME_BYTES]])


def _unpacked(data: bytes, bucket: int) -> np.ndarray:
    """Keys and names again; the bucket, which also comes from the key, takes the place of its lower bytes."""
    each = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES + NAME_BYTES)
    pairs = np.zeros((len(each), 16), np.uint8)
    pairs[:, 8 - KEY_BYTES : 8], pairs[:, 8 : 8 + NAME_BYTES] = each[:, :KEY_BYTES], each[:, KEY_BYTES:]
    pairs = pairs.view("<u8")
    pairs[:, 0] += np.uint64(bucket)
    return pairs


def _part_keys(batches: Iterator[pa.RecordBatch], words: int, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Pairs of part key and set, dealt into buckets; a set that comes again in this task is sent once."""
    seen: set[int] = set()
    keys: list[np.ndarray] = []
    owners: list[int] = []

    def send() -> Iterator[pa.RecordBatch]:
        if keys:
            pairs = np.column_stack([np.concatenate(keys), np.repeat(np.array(owners, np.uint64), list(map(len, keys)))])
            bucket = pairs[:, 0] % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            pairs, bucket = pairs[order], bucket[order]
            own, begins = np.unique(bucket, return_index=True)
            data = [p.tobytes() for p in np.split(_packed(pairs), begins[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(data, pa.binary())], ["bucket", "keys"])
            keys.clear()
            owners.clear()

    waiting = 0
    for _, text in slices(batches):
        for own in _document_sets(text, words):
            if len(own) and (name := _set_id(own)[0]) not in seen:
                seen.add(name)
                keys.append(part_keys(own, percent))
                owners.append(name)
                waiting += len(keys[-1])
        if waiting >= KEYS_AT_ONCE:
            yield from send()
            waiting = 0
    yield from send()


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that chain together all sets with an equal part."""
    found = [
        _unpacked(data, bucket) for batch in batches
        for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("keys").to_pylist())
    ]
    pairs = np.concatenate([np.zeros((0, 2), np.uint64), *found])
    del found
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    key, owner = pairs[order, 0], pairs[order, 1]
    meet = np.flatnonzero((key[1:] == key[:-1]) & (owner[1:] != owner[:-1]))
    found = np.unique(np.column_stack([owner[meet], owner[meet + 1]]), axis=0).view(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])


def _join_regions(rows: DataFrame, percent: int, most: int, count: bool) -> tuple[DataFrame, bool]:
    """Links (doc_id, root, n_links) found in all regions, and whether regions were split, so that links must be put together."""
    links, level = [], 0
    while True:
        sizes = stored(rows.groupBy("region").agg(F.sum(F.length("shingles") / 8).alias("size")).where(F.col("size") > most), "large-regions")
        if sizes.isEmpty():
            break
        links.append(_search(rows.join(sizes, "region", "left_anti"), percent, count))
        # A few documents of each region, the least by as many hashes, are its pivots.
        large, member = rows.join(sizes, "region"), F.struct("doc_id", "shingles")
        pivots = large.groupBy("region").agg(
            F.array(*[F.min_by(member, F.xxhash64("doc_id", F.lit(f"{level} {k}"))) for k in range(PIVOTS)]).alias("pivots")
        )
        shape = f"{_ROW}, size double, targets array<long>, root long"
        near = stored(large.join(pivots, "region").mapInArrow(lambda b: _divide(b, percent), shape), "divided")
        links.append(near.where("root is not null").select("doc_id", "root", F.lit(0).cast("long").alias("n_links")))
        weight = F.length("shingles")
        found = near.groupBy("region").agg(
            (F.lit(level >= SPLITS) | (F.sum(F.size("targets") * weight) > 2 * F.sum(weight))).alias("dense"),
            ((F.count("root") == F.count("*")) & (F.min("root") == F.max("root"))).alias("done"),
        )
        # In a region that is done only links are left to count.
        near = near.join(found if count else found.where("not done"), "region")
        divided = near.where("not dense").select("*", F.posexplode("targets").alias("place", "target")).select(
            F.col("target").alias("region"), "doc_id", "copies", (F.col("home") & (F.col("place") == 0)).alias("home"), "block", "shingles"
        )
        blocks = F.ceil(F.col("size") * 3 / most)
        paired = near.where("dense").withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
        )
        name = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
        links.append(_search(paired.select(name.alias("region"), "doc_id", "copies", "home", F.col("own").alias("block"), "shingles"), percent, count))
        rows, level = stored(divided, "regions"), level + 1
    links.append(_search(rows, percent, count))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found, level > 0


def _intersections(own: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements each of the sets in ``flat`` shares with ``own``, which is sorted."""
    at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
    total = np.concatenate([[0], np.cumsum(own[at] == flat)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _divide(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Name the region of each document's nearest pivot, then those where it may have a link, and a pivot linked to it."""
    reach = 2 * (100 - percent) / 100 + 1e-9
    kept = ["region", "doc_id", "copies", "home", "block", "shingles", "size"]
    for batch in batches:
        targets, roots = [], []
        for region, data, pivots in zip(*(batch.column(c).to_pylist() for c in ("region", "shingles", "pivots"))):
            own, pivots = np.frombuffer(data, np.uint64), {p["doc_id"]: np.frombuffer(p["shingles"], np.uint64) for p in pivots}
            names, sizes = np.array(list(pivots), np.int64), np.array(list(map(len, pivots.values())))
            shared = _intersections(own, np.concatenate(list(pivots.values())), sizes)
            union = len(own) + sizes - shared
            distance = 1 - shared / union
            linked = names[100 * shared >= percent * union]
            roots.append(int(linked[0]) if len(linked) else None)
            order = np.argsort(distance, kind="stable")
            close = names[order[distance[order] <= distance.min() + reach]].view(np.uint64)
            targets.append(mix(close ^ mix(np.array([region]).view(np.uint64))).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(targets, pa.list_(pa.int64())), pa.array(roots, pa.int64())],
            [*kept, "targets", "root"],
        )


def _search(rows: DataFrame, percent: int, count: bool) -> DataFrame:
    """The smallest doc_id that each document is linked to within its region, and, to ``count``, its links found there."""
    shape = "doc_id long, root long, n_links long"

    def joined(region: list[tuple]) -> pa.RecordBatch:
        ids, copies, home, blocks, data = zip(*region) if region else [()] * 5
        sets = [np.frombuffer(d, np.uint64) for d in data]
        roots = follow_links(list(ids), sets, percent)
        n_links = _region_links(sets, np.array(roots), np.array(copies, np.int64), np.array(blocks), percent) * np.array(home, bool) if count else [0] * len(ids)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, roots, n_links)], ["doc_id", "root", "n_links"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, members = None, []
        for batch in batches:
            found = []
            for own, *member in zip(*(batch.column(c).to_pylist() for c in ("region", "doc_id", "copies", "home", "block", "shingles"))):
                if own != region:
                    found.append(joined(members))
                    region, members = own, []
                members.append(member)
            yield from pa.Table.from_batches(found).combine_chunks().to_batches() if found else ()
        yield joined(members)

    return rows.repartition("region").sortWithinPartitions("region", "doc_id").mapInArrow(search, shape)


def _region_links(sets: list[np.ndarray], roots: np.ndarray, copies: np.ndarray, blocks: np.ndarray, percent: int) -> np.ndarray:
    """Links of each document in a region. Where two blocks meet, those within a block are left out, as it also meets itself."""
    links = np.zeros(len(sets), np.int64)
    order = np.argsort(roots, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1) if len(sets) else ():
        links[group] = count_links([sets[i] for i in group], copies[group], percent)
    if len(sets) and blocks.min() < blocks.max():
        for block in np.unique(blocks):
            own = np.flatnonzero(blocks == block)
            links[own] -= _region_links([sets[i] for i in own], roots[own], copies[own], blocks[own], percent)
    return links


def follow_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[int]:
    """For each document, the smallest id that links lead to."""
    if len(ids) < 2:
        return list(ids)
    sizes = np.array(list(map(len, sets)))
    flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    shared = _intersections(sets[0], flat, sizes)
    from_first = 1 - shared / (sizes + sizes[0] - shared)
    roots, open_ = np.arange(len(ids)), np.ones(len(ids), bool)
    reach = (100 - percent) / 100 + 1e-9
    for first in range(len(ids)):
        if not open_[first]:
            continue
        open_[first], queue = False, [first]
        while queue:
            i = queue.pop()
            near = np.flatnonzero(
                open_ & (np.abs(from_first - from_first[i]) <= reach)
                & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            )
            if len(near):
                n = sizes[near]
                shared = _intersections(sets[i], flat[gather_ranges(starts[near], n)], n)
                linked = near[100 * shared >= percent * (n + sizes[i] - shared)]
                open_[linked], roots[linked] = False, first
                queue += linked.tolist()
    least = np.full(len(ids), np.iinfo(np.int64).max)
    own = np.array(ids, np.int64)
    np.minimum.at(least, roots, own)
    return least[roots].tolist()
