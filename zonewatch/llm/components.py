"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the edges (a, b) so that connected nodes share a label; returns node, component.

    Each round, every node joins the neighbour, or itself, that has the least
    random rank, and the graph shrinks to the nodes that were joined. A node
    with many neighbours costs no more than others, for ranks are compared
    before the shuffle.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    labels, turn = None, 0
    while not edges.isEmpty():

        def ranked(column: str) -> Column:
            return F.struct(F.xxhash64(column, F.lit(turn)).alias("rank"), F.col(column).alias("node"))

        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(
            both.groupBy("a").agg(F.min(ranked("b")).alias("least"))
            .select(F.col("a").alias("node"), F.least("least", ranked("a"))["node"].alias("component")),
            "moves",
        )
        to_a, to_b = (moves.select(F.col("node").alias(c), F.col("component").alias(f"to_{c}")) for c in "ab")
        edges = stored(
            edges.join(to_a, "a").join(to_b, "b").where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
            "edges",
        )
        if labels is None:
            labels = moves
        else:
            onward = moves.select(F.col("node").alias("component"), F.col("component").alias("to"))
            labels = labels.join(onward, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        turn += 1
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
