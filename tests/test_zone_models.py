"""Compare the zone graph and clustering models with brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from meterlake.models import zones
from meterlake.operators.communities import find_communities, modularity
from meterlake.operators.graphs import connected_components, page_rank
from meterlake.sources.snapshot import Snapshot
from tests.rows import PICKUP, create_df, gold_trip, values


def create_route_trips_df(spark, routes):
    """Create a trips DataFrame from (origin, destination, count, fare) tuples."""
    rows = [
        gold_trip(PICKUP, a, b, fare)
        for a, b, count, fare in routes
        for _ in range(count)
    ]
    return create_df(spark, "taxi_trips", rows)


def random_routes(
    seed: int, zone_count: int, route_count: int, counts: list[int]
) -> list[tuple]:
    rng = random.Random(seed)
    zone_pairs = rng.sample(
        list(itertools.product(range(zone_count), repeat=2)), route_count
    )
    return [
        (a, b, rng.choice(counts), rng.choice([0.0, 1.5, 4.0, 30.0]))
        for a, b in zone_pairs
    ]


def trip_matrix(routes, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    for origin, destination, count, _ in routes:
        matrix[origin, destination] += count
    return matrix


def enumerate_set_partitions(size: int, labels: tuple = ()):
    """Yield every set partition of ``size`` elements as an array of group labels."""
    if len(labels) == size:
        yield np.array(labels)
        return
    for label in range(max(labels, default=-1) + 2):
        yield from enumerate_set_partitions(size, (*labels, label))


def create_bidirectional_edges(spark, edges):
    rows = [(a, b, weight) for x, y, weight in edges for a, b in ((x, y), (y, x))]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["src", "dst", "weight"])
    ).checkpoint()


def stationary_distribution(routes, size: int, damping: float) -> np.ndarray:
    counts = trip_matrix(routes, size)
    out_weights = counts.sum(axis=1, keepdims=True)
    transition_probs = (
        damping * counts / np.maximum(out_weights, 1) + (1 - damping) / size
    )
    return np.linalg.matrix_power(
        np.where(out_weights > 0, transition_probs, 1 / size), 4096
    )[0]


def test_flow_rank_matches_stationary_distribution(spark):
    sink_route = (0, 8, 2, 1.0)
    source_route = (9, 1, 1, 1.0)
    routes = [*random_routes(1, 8, 30, [1, 2, 9]), sink_route, source_route]
    scores = dict(
        values(zones.flow_rank(create_route_trips_df(spark, routes)), "zona", "score")
    )
    assert scores == pytest.approx(
        dict(enumerate(stationary_distribution(routes, 10, 0.85))), rel=1e-9
    )


def test_page_rank_converges_with_edges_in_multiple_partitions(spark):
    routes = random_routes(1, 12, 40, [1, 2, 9])
    edges_df = spark.createDataFrame(
        pd.DataFrame(routes, columns=["src", "dst", "weight", "fare"])
    )
    ranks_df = page_rank(edges_df.repartition(5))
    expected = dict(enumerate(stationary_distribution(routes, 12, 0.85)))
    assert dict(values(ranks_df, "node", "score")) == pytest.approx(expected, rel=1e-9)


def test_cheapest_paths_match_floyd_warshall(spark):
    chain = [(zone, zone + 1, 20, 1.0) for zone in range(8, 14)] + [(8, 14, 20, 99.0)]
    routes = random_routes(2, 9, 26, [19, 20, 21]) + chain
    fares = {(a, b): fare for a, b, count, fare in routes if a != b and count >= 20}
    cost, hops = np.full((2, 15, 15), np.inf)
    for edge, fare in fares.items():
        cost[edge], hops[edge] = fare, 1
    for matrix, via in itertools.product((cost, hops), range(15)):
        np.minimum(matrix, matrix[:, [via]] + matrix[[via], :], out=matrix)

    df = zones.cheapest_fare_paths(create_route_trips_df(spark, routes))
    reachable = [
        pair for pair in itertools.permutations(range(15), 2) if hops[pair] < np.inf
    ]
    assert values(df, *df.columns) == [
        (*p, cost[p], fares.get(p), hops[p]) for p in reachable
    ]


@pytest.mark.parametrize("seed", [3, 4])
def test_service_areas_have_near_optimal_modularity(spark, seed):
    ring = [(zone, (zone + 1) % 8, 1, 1.0) for zone in range(8)]
    routes = [*random_routes(seed, 8, 12, [1, 3, 8]), *ring]
    adj = trip_matrix(routes, 8) + trip_matrix(routes, 8).T
    np.fill_diagonal(adj, 0)
    modularity_matrix = (adj - np.outer(adj.sum(0), adj.sum(0)) / adj.sum()) / adj.sum()

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    isolated_self_loop = (8, 8, 5, 1.0)
    df = zones.service_areas(
        create_route_trips_df(spark, [*routes, isolated_self_loop])
    )
    zone_ids, weights, labels = map(
        np.array, zip(*values(df, "zona", "n_viajes", "community"))
    )
    assert list(zone_ids) == list(range(8)) and list(weights) == list(adj.sum(0))
    assert all(label == zone_ids[labels == label].min() for label in labels)
    assert (
        compute_modularity(labels)
        >= max(map(compute_modularity, enumerate_set_partitions(8))) - 0.05
    )


def test_find_communities_approaches_planted_partition_modularity(spark):
    rng = random.Random(5)
    pairs = itertools.combinations(range(60), 2)
    edges_df = create_bidirectional_edges(
        spark,
        [
            (a, b, 1)
            for a, b in pairs
            if rng.random() < (0.7 if a % 4 == b % 4 else 0.03)
        ],
    )
    ground_truth_df = spark.range(60).selectExpr("id AS node", "id % 4 AS community")
    communities_df = find_communities(edges_df)
    assert (
        modularity(edges_df, communities_df)
        >= modularity(edges_df, ground_truth_df) - 0.05
    )


def test_connected_components_handles_long_chains(spark):
    edges_df = create_bidirectional_edges(spark, [(n, n + 2, 1) for n in range(20)])
    actual = values(connected_components(edges_df), "node", "component")
    assert actual == [(n, n % 2) for n in range(22)]


def create_hourly_trips_df(spark, hours_by_zone):
    midnight = PICKUP.replace(hour=0)
    rows = [
        gold_trip(midnight + timedelta(hours=hour), zone)
        for zone, hours in hours_by_zone.items()
        for hour in hours
    ]
    return create_df(spark, "taxi_trips", rows)


def test_demand_clusters_are_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(6)
    hours_by_zone = {
        zone: rng.choices(range(zone, zone + 6), k=20 + zone) for zone in range(8)
    }
    profiles = np.array(
        [np.bincount(h, minlength=24) / len(h) for h in hours_by_zone.values()]
    )

    def compute_inertia(labels):
        return sum(
            profiles[labels == g].var(0).sum() * (labels == g).sum()
            for g in set(labels)
        )

    trips_df = create_hourly_trips_df(spark, {**hours_by_zone, 99: [3] * 19})
    actual = values(zones.demand_clusters(trips_df), "zona", "cluster_id")
    assert actual == values(
        zones.demand_clusters(trips_df.repartition(7)), "zona", "cluster_id"
    )
    labels = np.array([label for _, label in actual])
    assert len(actual) == 8 and len(set(labels)) == 4
    assert compute_inertia(labels) <= 1.25 * min(
        compute_inertia(g) for g in enumerate_set_partitions(8) if len(set(g)) == 4
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    trips_df = create_hourly_trips_df(
        spark, {1: [8] * 20, 2: [9] * 20, 3: [8] * 30, 4: [9] * 21, 5: [8] * 22}
    )
    assert values(zones.demand_clusters(trips_df), "cluster_id") == [1, 1, 1, 2, 2]


@pytest.mark.parametrize(
    "model",
    [
        zones.flow_rank,
        zones.cheapest_fare_paths,
        zones.service_areas,
        zones.demand_clusters,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_folder, model):
    assert model(Snapshot(spark, empty_folder).read("taxi_trips")).isEmpty()
