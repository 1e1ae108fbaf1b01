"""Positions in a global order without funnelling the table through one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. These
helpers instead range-partition the rows on the ordering, number or sum
within each range, and add the totals of all earlier ranges. The per-range
totals table has one row per range, a bounded size, so it is broadcast.
The range assignment is written once, so every row keeps one range however
often it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.session import materialize

_PART = "_range_part"
_LOCAL = "_range_local"
_OFFSET = "_range_offset"
#: Rows before a slice that its top-k also sorts; further ones are counted and skipped.
SKIPPED_IN_SORT = 10_000
#: Groups of key values that one count of rows tells apart, as a power of two.
COUNT_BITS = 12


def _ranges(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Rows tagged with the number of their range, materialised once.

    Range bounds come from sampling, and a second evaluation may sample
    other bounds. The numbering within ranges and the per-range totals must
    agree on every row's range, so the tagged rows are checkpointed to the
    shared folder and both read that one copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(max(1, n), *order).withColumn(_PART, F.spark_partition_id())
    return materialize(tagged, "ranges")


def prefix_sum_before(
    df: DataFrame,
    order: list[Column],
    weight: Column | None = None,
    out: str = "before",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (default 1) over all rows strictly before each row.

    ``order`` must be a total order (unique per row) for the result to be
    deterministic. Range bounds come from sampling; each range is summed
    with a window partitioned by its range number, so no task holds more
    than one range.
    """
    w = weight if weight is not None else F.lit(1)
    ranged = _ranges(df, order, partitions).withColumn("_w", w.cast("bigint"))
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(_LOCAL, F.coalesce(F.sum("_w").over(within), F.lit(0)))
    totals = ranged.groupBy(_PART).agg(F.sum("_w").alias("_total"))
    # One row per range: a bounded table, so the running sum over it and the
    # broadcast back are cheap at any data size.
    offsets = totals.select(
        _PART,
        F.coalesce(
            F.sum("_total").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(out, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint"))
        .drop(_PART, _LOCAL, _OFFSET, "_w")
    )


def with_position(
    df: DataFrame, order: list[Column], out: str = "position", partitions: int | None = None
) -> DataFrame:
    """1-based position of each row in a total order."""
    return prefix_sum_before(df, order, None, "_before", partitions).withColumn(
        out, F.col("_before") + F.lit(1)
    ).drop("_before")


def descending(value: Column) -> list[Column]:
    """Whole-number sort keys that put a column's largest value first, and NULL before it."""
    return [value.isNotNull().cast("int"), F.coalesce(F.bitwise_not(value), F.lit(0))]


def ascending(value: Column) -> list[Column]:
    """Whole-number sort keys that put a column's smallest value first, and NULL last."""
    return [value.isNull().cast("int"), F.coalesce(value, F.lit(0))]


def slice_of_order(df: DataFrame, order: list[Column], first: int, count: int, out: str = "position") -> DataFrame:
    """Rows ``first`` + 1 to ``first`` + ``count`` of an order, with their 1-based position.

    ``order`` holds whole numbers, ascending and never NULL, that together
    differ for every row. ``count`` is small. Rows are counted by groups of key
    values to find one that lies at most ``SKIPPED_IN_SORT`` rows before the
    slice. Only rows from there on take part in the top-k, so no task sorts or
    holds the rows before it, and none sorts the table.
    """
    keys = [f"_order_{i}" for i in range(len(order))]
    keyed = df.withColumns({k: c.cast("long") for k, c in zip(keys, order)})
    start, before = _slice_start(keyed, keys, first)
    if start is None:
        count = 0
    elif start:
        own = F.struct(*keys[: len(start)])
        keyed = keyed.where((F.col(keys[0]) >= start[0]) & (own >= F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(keys, start)])))
    rows = keyed.orderBy(*keys).offset(first - before).limit(count)
    return rows.withColumn(out, (F.row_number().over(Window.orderBy(*keys)) + F.lit(first)).cast("bigint")).drop(*keys)


def _slice_start(keyed: DataFrame, keys: list[str], first: int) -> tuple[list[int] | None, int]:
    """Least values of the leading keys from which to sort (None: no row is left), and how many rows lie before them."""
    start: list[int] = []
    before = 0
    if first <= SKIPPED_IN_SORT:
        return start, before
    rows = materialize(keyed.select(*keys), "sort keys")
    if first >= rows.count():
        return None, first
    for key in keys:
        low, high = rows.agg(F.min(key), F.max(key)).first()
        while low < high and first - before > SKIPPED_IN_SORT:
            bits = max(0, (high - low).bit_length() - COUNT_BITS)
            groups = rows.where(F.col(key).between(low, high)).groupBy(F.shiftright(key, bits).alias("group")).count()
            for group, n in sorted(groups.collect()):  # at most 2 ** COUNT_BITS + 1
                if before + n > first:
                    break
                before += n
            low, high = max(low, group << bits), min(high, ((group + 1) << bits) - 1)
        start.append(low)
        if first - before <= SKIPPED_IN_SORT:
            break
        rows = rows.where(F.col(key) == low)
    return start, before


def assign_ids(
    batch: DataFrame,
    order: list[Column],
    base: DataFrame,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Give rows new keys base+1, base+2, ... in ``order``.

    ``base`` is a one-row, one-column DataFrame holding the largest existing
    key (NULL counts as 0); it is cross-joined as a broadcast of one row.
    """
    numbered = with_position(batch, order, "_pos", partitions)
    base1 = base.select(F.coalesce(F.col(base.columns[0]), F.lit(0)).cast("bigint").alias("_base"))
    return (
        numbered.crossJoin(F.broadcast(base1))
        .withColumn(out, F.col("_base") + F.col("_pos"))
        .drop("_base", "_pos")
    )
