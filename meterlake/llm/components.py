"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never grows, and long chains shrink geometrically. A node's neighbours are only
aggregated to their minimum, which is joined back with a broadcast or salted join, so the edges of
a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.staging import Staged, stage


def component_roots(links: DataFrame) -> Staged:
    """Map each non-root ``id`` in edges ``a``, ``b`` to ``root``, its component's minimum id."""
    endpoints = F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")
    edges = stage(links.filter("a != b").select(*endpoints))
    while edges.size and not _is_star_forest(edges.rows):
        edges = stage(_small_star(_large_star(edges.rows, edges.size), edges.size))
    return edges


def _large_star(edges: DataFrame, max_rows: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy("id").agg(F.min("root")).toDF("root", "lowest")
    joined = Staged(min_neighbours, max_rows).join_to(edges, "root", "left")
    return joined.select("id", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, max_rows: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("id").agg(F.min("root").alias("lowest"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("id")).otherwise(
        F.col("root")
    )
    joined = Staged(min_neighbours, max_rows).join_to(edges, "id")
    return joined.select(child, "lowest").toDF("id", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    nodes = edges.selectExpr("stack(2, id, true, root, false) AS (node, hangs)")
    non_leaf_child = F.bool_or("hangs") & (F.count("*") > 1)
    return (
        nodes.groupBy("node")
        .agg(non_leaf_child.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
