"""Join helpers that keep heavy, NULL or excluded keys from piling into one task, and rows without a match from being shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_where(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, when: Column, spread: Column,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join ``left[left_key] = right[right_key]`` only for rows where ``when`` holds, splitting the heaviest keys.

    Other rows, for example reports without a user, match nothing and are
    dealt evenly by ``spread``, a unique column such as the row's own key.
    ``probe`` is a cheap read of ``left_key`` to count heavy keys on.
    """
    keyed = left.withColumn("_jkey", F.when(when, F.col(left_key)))
    named = None if probe is None else probe.select(F.col(left_key).alias("_jkey"))
    return salted_join(keyed, right.withColumn("_jkey", F.col(right_key)), "_jkey", spread, "left", named).drop("_jkey")


def _scattered(key: Column, spread: Column) -> Column:
    """A part for rows without a key, which match nothing and would else share a task; no other row has a negative one."""
    return F.when(key.isNull(), (-1 - F.pmod(F.xxhash64(spread), F.lit(1 << 20))).cast("int"))


def left_join_known(left: DataFrame, right: DataFrame, key: str, spread: Column) -> DataFrame:
    """Left join on ``key`` with rows that lack it dealt evenly by ``spread``; for keys of which none is heavy."""
    dealt = left.withColumn("_part", F.coalesce(_scattered(F.col(key), spread), F.lit(0)))
    return dealt.join(right.withColumn("_part", F.lit(0)), [key, "_part"], "left").drop("_part")


def hot_keys(probe: DataFrame, key: str) -> DataFrame:
    """Keys that hold more than their share of a quarter task's rows, and into how many parts to split them.

    At most four keys for each shuffle partition can hold that much, so the
    result can be broadcast whatever the data size. Counting reads one column
    and combines before the shuffle.
    """
    quarters = 4 * int(probe.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = probe.select(key).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    share = F.col("_rows") * F.lit(quarters) / F.col("_total")
    return counts.crossJoin(F.broadcast(total)).where(share > 1).select(key, F.ceil(share).cast("int").alias("_parts"))


def salted_join(
    fact: DataFrame, dim: DataFrame, key: str, spread: Column, how: str = "inner", probe: DataFrame | None = None
) -> DataFrame:
    """Join a large table to a dimension on ``key``, splitting the heaviest keys.

    One key may hold a large share of the fact rows, and a shuffle join would
    send all of them to one task. So a heavy key's fact rows are dealt into
    parts by ``spread`` (a unique column of the fact, such as its own key),
    and its dimension rows are repeated for each part. Other keys have one
    part. Every fact row still meets each dimension row of its key exactly
    once, so inner, left, semi and anti joins keep their results. Whether the
    dimension is broadcast is left to the planner. ``probe`` (by default the
    fact) is what heavy keys are counted on.
    """
    hot = F.broadcast(hot_keys(probe if probe is not None else fact, key))
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    part = F.coalesce(_scattered(F.col(key), spread), F.pmod(F.xxhash64(spread), parts).cast("int"))
    dealt = fact.join(hot, key, "left").withColumn("_part", part).drop("_parts")
    repeated = dim.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(repeated, [key, "_part"], how).drop("_part")


#: Bits that tell which keys a table may hold: 8 MB, however large the table is, in pages of the size Spark's bitmaps have.
_BITS, _PAGE = 1 << 26, 1 << 15


def _judged(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_may``: whether ``few`` may hold their key, by a bitmap of its keys' hashes, which is broadcast."""
    bit = F.pmod(F.xxhash64(F.col(key)), F.lit(_BITS))
    marks = (
        few.where(F.col(key).isNotNull()).select(bit.alias("_bit"))
        .groupBy(F.shiftright("_bit", 15).alias("_page")).agg(F.bitmap_construct_agg(F.col("_bit") % _PAGE).alias("_marks"))
    )
    place = (bit % _PAGE).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_marks"), F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    may = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    paged = rows.withColumn("_page", F.shiftright(bit, 15)).join(F.broadcast(marks), "_page", "left")
    return paged.select(*rows.columns, may.alias("_may"))


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str = "left", spread: Column | None = None) -> DataFrame:
    """Join wide rows to a table that holds few of their keys, without shuffling the rows that have no match.

    Only rows that may have a match are joined; the others pass as they are,
    or are left out where ``how`` is inner or left_semi. ``few`` and ``rows``
    are read twice, so neither should be costly to compute. With ``spread``,
    heavy keys are split as in ``salted_join``.
    """
    judged = _judged(rows, few, key)
    near = judged.where("_may").drop("_may")
    near = near.join(few, key, how) if spread is None else salted_join(near, few, key, spread, how)
    if how in ("inner", "left_semi"):
        return near
    return near.unionByName(judged.where("not _may").drop("_may"), allowMissingColumns=True)


def distinct_few(rows: DataFrame, key: str) -> DataFrame:
    """The distinct rows of a table in which few keys repeat: only rows that may share their key are shuffled and compared."""
    repeated = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    judged = _judged(rows, repeated, key).withColumn("_may", F.col("_may") | F.col(key).isNull())
    return judged.where("_may").drop("_may").distinct().unionByName(judged.where("not _may").drop("_may"))
