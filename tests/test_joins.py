"""Joins of skewed tables: equal to plain joins, with heavy and missing keys spread over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonewatch.functions.joins import distinct_few, join_few, left_join_known, left_join_where, salted_join


@pytest.fixture()
def skewed(spark):
    """Half of the rows have key 7, a third have none, and the rest have keys of their own."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 3 != 0, F.lit(None)).otherwise(F.col("id") + 100)
    return spark.range(6000).select(F.col("id").alias("row"), key.cast("long").alias("key"))


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_joins_equal_plain_ones(spark, skewed):
    dim = spark.range(3000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    named = dim.withColumnRenamed("key", "of")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert rows(salted_join(skewed, dim, "key", F.col("row"), how)) == rows(skewed.join(dim, "key", how))
    assert rows(left_join_known(skewed, dim, "key", F.col("row"))) == rows(skewed.join(dim, "key", "left"))
    even = F.col("row") % 4 == 0
    want = skewed.join(named, (F.col("key") == F.col("of")) & even, "left")
    for probe in (None, skewed.select("key")):
        assert rows(left_join_where(skewed, named, "key", "of", even, F.col("row"), probe)) == rows(want)


def test_no_task_gets_a_heavy_or_missing_key_alone(spark, skewed):
    dim = spark.range(3000).select(F.col("id").alias("key"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(skewed, dim, "key", F.col("row"), "left")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(sizes) == 8 and max(sizes) < 6000 / 4


def test_rows_without_a_match_are_not_shuffled(spark, scratch):
    wide = spark.range(6000).select(
        F.when(F.col("id") % 50 != 0, F.col("id") % 2000).alias("key"), F.sha2(F.col("id").cast("string"), 512).alias("text")
    )
    few = spark.range(1990, 2040).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    few = few.union(few.where("key = 1995")).union(spark.sql("select cast(null as bigint), 1L"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert rows(join_few(wide, few, "key", how)) == rows(wide.join(few, "key", how))
    assert rows(join_few(wide, few.limit(0), "key", "left_anti")) == rows(wide)

    spark.range(0, 6000, 1, 4).select(F.col("id").alias("key"), F.spark_partition_id().alias("home")).write.parquet(f"{scratch}/wide")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = join_few(spark.read.parquet(f"{scratch}/wide"), few, "key", "left").where("value is null")
        places = kept.select("home", F.spark_partition_id()).distinct().groupBy("home").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [r[1] for r in places] == [1] * 4


def test_only_rows_with_repeated_keys_are_compared(spark):
    table = spark.range(100).select(F.when(F.col("id") > 3, F.col("id") % 90).alias("key"), (F.col("id") % 90 % 7).alias("value"))
    table = table.union(spark.createDataFrame([(50, -1), (None, 1)], table.schema))  # a key with another value, and a copy without key
    assert rows(distinct_few(table, "key")) == rows(table.distinct())
