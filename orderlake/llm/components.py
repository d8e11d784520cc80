"""Connected components by alternating large-star and small-star steps.

Each step links every node's neighbours to the smallest node nearby. A node's minimum is an
aggregation that combines before the shuffle, joined back to its edges, so a node with very
many neighbours is never gathered in one place. Every round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.llm.corpus import staged


def _linked(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node among it and its neighbours."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionAll(least.select("u", F.col("least").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node of ``edges`` (u, v).

    Nodes without an edge to another node don't appear.
    """
    def state(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = staged(_linked(edges.select("u", "v")), "edges")
    before = state(edges)
    while before[0]:
        edges = staged(_linked(_small_star(_linked(_large_star(edges)))), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    # Every node now points at its component's least node, which points at itself.
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionAll(edges.select("v", "v").distinct().toDF("node", "component")))
