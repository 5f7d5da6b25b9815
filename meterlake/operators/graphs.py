"""Iterative graph algorithms on an edge list with bigint ``src`` and ``dst`` and a ``weight``.

Each pass materializes its state to shared scratch storage. This truncates lineage, so query plans
stay small and only the current pass is recomputed after an executor failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.session import materialize

_HOPS_PER_PASS = 4
_STEPS_PER_PASS = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, normalized to sum to 1.

    With probability ``damping`` the random walk follows an edge in proportion to its weight.
    Otherwise, and always from a dangling node, it teleports to a random node. Teleports go through
    a virtual node with a null ID, so each power iteration is one join and one sum. Iteration stops
    once the relative L1 change in scores is within ``tolerance``.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    out_degrees = (
        edges.selectExpr("stack(2, src, double(weight), dst, 0d) AS (node, outflow)")
        .groupBy(F.col("node").alias("src"))
        .agg(F.sum("outflow").alias("outflow"))
    )
    nodes, node_count = _store(out_degrees, F.count("*"))
    edge_probability = F.coalesce(
        damping * F.try_divide("weight", "outflow"), F.lit(0.0)
    )
    # Zero-probability self-loops carry each node's previous score for the convergence check.
    transitions = materialize(
        edges.join(nodes, "src")
        .select("src", "dst", edge_probability.alias("chance"))
        .union(nodes.selectExpr("src", "NULL", f"if(outflow > 0, 1 - {damping}d, 1)"))
        .union(nodes.selectExpr("NULL", "src", f"1d / {max(node_count, 1)}"))
        .union(nodes.selectExpr("src", "src", "0d"))
    )
    scores = nodes.selectExpr("src AS node", "1d AS score")
    delta = 1.0
    previous_score = F.when(F.col("src") == F.col("dst"), F.col("score"))
    while delta > tolerance:
        for _ in range(_STEPS_PER_PASS):
            scores = (
                transitions.join(scores, F.col("src").eqNullSafe(F.col("node")))
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.expr("sum(chance * score) AS score"),
                    F.max(previous_score).alias("before"),
                )
            )
        scores, delta = _store(scores, F.expr("sum(abs(score - before)) / sum(score)"))
    scores = scores.dropna(subset=["node"])
    total = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (F.col("score") / total).alias("score"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` and minimum ``hops`` for each reachable pair of distinct nodes.

    Weights must be non-negative. Each pass extends only the paths improved by the previous pass.
    """
    next_edges = edges.selectExpr("src AS dst", "dst AS next", "weight")
    paths = edges.filter("src != dst").selectExpr(
        "src", "dst", "weight AS cost", "1 AS hops", "true AS improved"
    )
    improved_count = 1
    while improved_count:
        extended_paths = (
            paths.filter("improved")
            .join(next_edges, "dst")
            .filter("src != next")
            .selectExpr(
                "src", "next AS dst", "cost + weight AS cost", "hops + 1 AS hops"
            )
        )
        known_paths = paths.selectExpr(
            "src", "dst", "cost", "hops", "cost AS known_cost"
        )
        merged = (
            known_paths.unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(
                F.min("cost").alias("cost"),
                F.min("hops").alias("hops"),
                (~F.min("cost").eqNullSafe(F.min("known_cost"))).alias("improved"),
            )
        )
        paths, improved_count = _store(merged, F.count_if("improved"))
    return paths.drop("improved")


def connected_components(graph: DataFrame) -> DataFrame:
    """Label each ``node`` with the lowest node ID in its ``component``. Edges must be symmetric."""
    loops = graph.selectExpr("src", "src AS dst").distinct()
    edges = materialize(
        graph.select("src", "dst").union(loops).withColumnRenamed("src", "node")
    )
    labels = edges.selectExpr("node", "node AS component").distinct()
    changed_count = 1
    while changed_count:
        for _ in range(_HOPS_PER_PASS):
            previous_label = F.when(F.col("node") == F.col("dst"), F.col("component"))
            labels = (
                edges.join(labels, "node")
                .groupBy("dst")
                .agg(
                    F.min("component").alias("component"),
                    F.min(previous_label).alias("before"),
                )
                .withColumnRenamed("dst", "node")
            )
        labels, changed_count = _store(
            labels, F.count_if(F.col("component") != F.col("before"))
        )
    return labels.drop("before")


def _store(state: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize ``state`` and compute the aggregate ``metric`` in the same job."""
    observation = Observation()
    materialized = materialize(state.observe(observation, metric.alias("progress")))
    return materialized, observation.get["progress"] or 0
