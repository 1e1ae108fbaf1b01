"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """Label the nodes of the edges (a, b) so that connected nodes share a label; returns node, label.

    In each turn every node joins the neighbour, or itself, of least random
    rank, and edges within a joined node vanish. Their number falls by a
    constant factor a turn, so long chains take few turns.
    """
    edges = materialize(edges.where("a != b").select("a", "b").distinct(), "edges")
    labels, turn = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), 0
    while not edges.isEmpty():

        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy("a").agg(F.min(ranked("b")).alias("least")).select(
            F.col("a").alias("label"), F.least("least", ranked("a"))["node"].alias("to")
        )
        joined = materialize(joined, "joined nodes")
        labels = materialize(labels.join(joined, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        for end in "ab":
            edges = edges.join(joined.withColumnRenamed("label", end), end).drop(end).withColumnRenamed("to", end)
        edges = materialize(edges.where("a != b").select("a", "b").distinct(), "edges")
        turn += 1
    return labels
