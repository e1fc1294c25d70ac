"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.session import store


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: the larger ones, or (small) the smaller ones and itself."""
    around = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    linked = around.join(least, "a")
    if small:
        pairs = linked.select(F.explode(F.array(F.struct("b", "root"), F.struct(F.col("a").alias("b"), "root"))).alias("e")).select("e.*")
    else:
        pairs = linked.where("b > a").select("b", "root")
    return pairs.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node it is connected with) for every node of `edges` (two columns of one type that can be ordered).

    Each round is stored in the shared folder. A node with many edges is no single task's work: its smallest neighbour comes
    from partial minima, and the join back to its edges can be split. Self-loops and repeated edges do no harm; nodes without
    an edge to another are not listed, and an empty graph gives an empty table.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = store(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "edges")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = seen
        edges = store(_star(_star(edges, small=False), small=True), "edges")
