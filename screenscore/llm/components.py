"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node of the edges (``a``, ``b``); the component is named after one of its nodes.

    Each round every node joins the first node, in a fresh random order, of those up to two
    edges away, and the edges are redrawn between the joined nodes.  A hub and all its
    neighbours meet in one round, and rounds grow with the logarithm of the graph's size.
    """
    left = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    moves = []
    while left.head(1):
        ends = left.union(left.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(moves))).alias("order"), F.col(c).alias("node"))
        nearest = ends.groupBy("a").agg(F.min(order("b")).alias("other")).select(
            F.col("a").alias("b"), F.least("other", order("a")).alias("first"))
        moved = stored(ends.join(nearest, "b").groupBy("a").agg(F.min("first")["node"].alias("to")), "moves")
        moves.append(moved)
        redrawn = left.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b").where("to_a <> to_b")
        left = stored(redrawn.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for moved in moves[1:]:
        found = (found.join(moved, F.col("component") == F.col("a"), "left")
                 .select("node", F.coalesce("to", "component").alias("component")))
    return stored(found, "components")
