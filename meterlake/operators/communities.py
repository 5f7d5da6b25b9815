"""Louvain community detection (Blondel et al., 2008), implemented with joins and aggregations.

In each iteration, every node finds the neighbouring community with the highest modularity gain.
Simultaneous moves can cancel each other's gains, so only a hash-sampled fraction of nodes moves. An
iteration that fails to improve modularity is discarded and retried with half the fraction. The node
with the highest gain always moves, which ensures progress as the fraction approaches zero. Each
community is then contracted to one node, and the process repeats until no communities merge.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.operators.graphs import connected_components
from meterlake.session import materialize

_INITIAL_MOVE_FRACTION = 0.6
# A level has converged when the total modularity gain of all candidate moves is below this.
_MIN_GAIN = 2e-3
_EPSILON = 1e-12


class _CommunityAssignment(NamedTuple):
    """Each node's community and best move, with the overall modularity and total candidate gain."""

    nodes: DataFrame
    modularity: float
    open_gain: float
    best_mover: int


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a connected ``community``, labelled by its lowest node ID.

    ``edges`` has bigint ``src``, ``dst`` and ``weight``, and lists each edge in both directions.
    It is read several times and should be materialized. The result is deterministic.
    """
    graph, members = edges, _singletons(edges)
    total_weight = edges.agg(F.sum("weight")).first()[0]
    while total_weight and (
        level := _run_local_moves(graph, _singletons(graph), total_weight)
    ):
        graph = materialize(_aggregate_graph(graph, level))
        parents = level.selectExpr("node AS community", "community AS parent")
        members = members.join(parents, "community").selectExpr(
            "node", "parent AS community"
        )
    if total_weight:
        # Refine on the original graph: nodes merged early may now fit another community better.
        members = _run_local_moves(edges, members, total_weight) or members

    # Moving a node can disconnect its old community. Splitting it can only increase modularity.
    # Inter-community edges become self-loops so that no node is dropped from the graph.
    internal_edges = _join_node_attributes(edges, materialize(members)).selectExpr(
        "src", "if(src_community = dst_community, dst, src) AS dst"
    )
    return connected_components(internal_edges).withColumnRenamed(
        "component", "community"
    )


def modularity(edges: DataFrame, members: DataFrame) -> float:
    """Compute the weighted modularity of a community assignment at resolution 1."""
    communities = (
        _aggregate_graph(edges, members)
        .groupBy("src")
        .agg(
            F.expr("sum(weight) AS degree"),
            F.expr("sum(if(src = dst, weight, 0)) AS inside"),
        )
    )
    modularity_expr = (
        "sum(inside) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2)"
    )
    return communities.selectExpr(modularity_expr).first()[0]


def _singletons(graph: DataFrame) -> DataFrame:
    return graph.selectExpr("src AS node", "src AS community").distinct()


def _join_node_attributes(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of ``nodes`` to both endpoints of each edge, as ``src_*`` and ``dst_*``."""
    attributes = [name for name in nodes.columns if name != "node"]
    for end in ("src", "dst"):
        renamed = nodes.selectExpr(
            f"node AS {end}", *(f"{a} AS {end}_{a}" for a in attributes)
        )
        graph = graph.join(renamed, end)
    return graph


def _aggregate_graph(graph: DataFrame, members: DataFrame) -> DataFrame:
    return (
        _join_node_attributes(graph, members)
        .groupBy(
            F.col("src_community").alias("src"), F.col("dst_community").alias("dst")
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _run_local_moves(
    graph: DataFrame, members: DataFrame, weight: int
) -> DataFrame | None:
    """Move nodes between communities until convergence. Return None if already converged."""
    degrees = graph.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    initial = best = _evaluate_moves(
        graph, materialize(members.join(degrees, "node")), weight
    )
    move_fraction = _INITIAL_MOVE_FRACTION
    for step in count():
        if best.open_gain < _MIN_GAIN:
            return None if best is initial else best.nodes.select("node", "community")
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(step)), 2**40) < move_fraction * 2**40
        )
        moving = (F.col("gain") > 0) & (is_sampled | (F.col("node") == best.best_mover))
        community = (
            F.when(moving, F.col("target"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        candidate = _evaluate_moves(
            graph, best.nodes.select("node", "degree", community), weight
        )
        if candidate.modularity > best.modularity + _EPSILON:
            best = candidate
            move_fraction = min(1.5 * move_fraction, 1.0)
        else:
            move_fraction /= 2


def _evaluate_moves(
    graph: DataFrame, nodes: DataFrame, weight: int
) -> _CommunityAssignment:
    """Find each node's best ``target`` and its ``gain``, given its ``degree`` and ``community``."""
    volumes = nodes.groupBy(F.col("community").alias("target")).agg(
        F.sum("degree").alias("load")
    )
    # A zero-weight row keeps each node's current community a candidate, even with no edge to it.
    candidates = (
        graph.join(nodes.selectExpr("node AS dst", "community AS target"), "dst")
        .selectExpr(
            "src AS node", "target", "weight", "if(src = dst, weight, 0) AS loop"
        )
        .union(nodes.selectExpr("node", "community", "0", "0"))
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("pull"), F.sum("loop").alias("loop"))
        .join(volumes, "target")
        .join(nodes, "node")
    )
    is_current = F.col("target") == F.col("community")
    share = F.col("degree") / weight
    volume_without_node = F.col("load") - F.when(is_current, F.col("degree")).otherwise(
        0
    )
    score = 2 * (F.col("pull") - F.col("loop") - volume_without_node * share) / weight
    best_moves = candidates.groupBy("node", "degree", "community").agg(
        F.max_by("target", F.struct(score, -F.col("target"))).alias("target"),
        (F.max(score) - F.max(F.when(is_current, score))).alias("gain"),
        F.max(
            F.when(is_current, (F.col("pull") - F.col("load") * share) / weight)
        ).alias("part"),
    )
    observation = Observation()
    metrics = {
        "modularity": F.sum("part"),
        "open_gain": F.sum("gain"),
        "best_mover": F.max_by("node", F.struct("gain", "node")),
    }
    result = materialize(
        best_moves.observe(observation, *(v.alias(k) for k, v in metrics.items()))
    )
    return _CommunityAssignment(result, **observation.get)
