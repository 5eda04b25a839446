"""Connected components of a graph given by its edges, as Spark joins.

Every round replaces each node's edges by edges to the smallest node it knows
of, first among its larger and then among its smaller neighbours.  The graph
ends as stars around the smallest node of each component, after a number of
rounds that grows with the logarithm of the component's size.  Each round is
written to the shared folder, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import materialize


def hang(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Edges (node, other) with `node` replaced by the smallest neighbour that `least` has for it."""
    moved = edges.join(least, "node").select(F.greatest("other", "least").alias("node"), F.least("other", "least").alias("other"))
    return moved.where(F.col("node") != F.col("other"))


def star_round(edges: DataFrame) -> DataFrame:
    """One round over edges (node, other) with node > other."""
    both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    large = hang(both.where(F.col("other") > F.col("node")), least)
    large = large.unionAll(least.where(F.col("node") > F.col("least")).select("node", F.col("least").alias("other"))).distinct()
    smallest = large.groupBy("node").agg(F.min("other").alias("least"))
    small = hang(large, smallest)
    return small.unionAll(smallest.select("node", F.col("least").alias("other"))).distinct()


def components(edges: DataFrame, job: str) -> DataFrame:
    """(node, root) for every node of `edges` (a, b) but the roots; a root is the smallest node of its component."""
    current = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    current = materialize(current.where(F.col("node") != F.col("other")).distinct(), job)
    state = None
    while True:
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if seen == state or not seen[0]:
            return current.select("node", F.col("other").alias("root"))
        state = seen
        current = materialize(star_round(current), job)
