"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemart.llm.rows import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` edges over longs -> ``(node, root)`` for every node with an edge; ``root`` is the
    smallest node of its component.

    Alternates two steps until every tree is a star: each node hands its larger neighbours to its
    smallest neighbour, then each node hands its smaller neighbours to the smallest of them. The
    edge count never grows and the number of rounds is logarithmic in practice. Edges and minima
    stay distributed; only a flag reaches the driver. Loops and repeated edges are harmless.
    """
    # Held as (child, parent) with child > parent.
    tree = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("child"),
                                               F.least("a", "b").alias("parent")).distinct())
    while True:
        parents = tree.select(F.col("parent").alias("child")).distinct()
        grandparents = tree.join(parents, "child", "left_semi").limit(1)
        several = tree.groupBy("child").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1)
        if not grandparents.select("child").union(several.select("child")).take(1):
            return tree.select(F.col("child").alias("node"), F.col("parent").alias("root")).union(
                tree.select("parent", "parent").distinct())
        tree = stored(_small_star(_large_star(tree)))


def _large_star(tree: DataFrame) -> DataFrame:
    both = tree.union(tree.select("parent", "child")).toDF("node", "neighbour")
    lowest = (both.groupBy("node").agg(F.min("neighbour").alias("lowest"))
              .select("node", F.least("lowest", "node").alias("lowest")))
    return (both.where("neighbour > node").join(lowest, "node")
            .select(F.col("neighbour").alias("child"), F.col("lowest").alias("parent")).distinct())


def _small_star(tree: DataFrame) -> DataFrame:
    lowest = tree.groupBy("child").agg(F.min("parent").alias("lowest"))
    moved = tree.join(lowest, "child").where("parent <> lowest").select(
        F.col("parent").alias("child"), F.col("lowest").alias("parent"))
    return moved.union(lowest.select("child", "lowest")).distinct()
