"""Graph analysis and clustering of taxi zones, run on trips pre-aggregated in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.communities import find_communities
from meterlake.operators.graphs import page_rank, shortest_paths
from meterlake.operators.kmeans import k_means
from meterlake.reports.demand import HOURS, zone_hour_counts, zones_by_hour
from meterlake.reports.fares import MIN_ROUTE_TRIPS, route_fares
from meterlake.session import materialize


def flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count."""
    return page_rank(_flows(trips), damping).withColumnRenamed("node", "zona")


def cheapest_fare_paths(
    trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Find the cheapest paths between zones by mean fare, over routes that meet ``min_trips``."""
    routes = route_fares(trips, min_trips).filter("origen != destino")
    edges = materialize(
        routes.selectExpr(
            "origen AS src", "destino AS dst", "tarifa_promedio AS weight"
        )
    )
    return (
        shortest_paths(edges)
        .join(edges, ["src", "dst"], "left")
        .selectExpr(
            "src AS origen",
            "dst AS destino",
            "cost AS cheapest_fare",
            "weight AS direct_fare",
            "hops AS fewest_legs",
        )
    )


def service_areas(trips: DataFrame) -> DataFrame:
    """Group zones into connected communities of the undirected trip graph."""
    edges = materialize(
        _flows(trips)
        .filter("src != dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (one, other)", "weight")
        .groupBy(F.col("one").alias("src"), F.col("other").alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("n_viajes")
    )
    return degrees.join(find_communities(edges), "node").withColumnRenamed(
        "node", "zona"
    )


def demand_clusters(trips: DataFrame, count: int = 4, min_trips: int = 20) -> DataFrame:
    """Cluster zones by hourly pickup distribution, labelling each cluster by its lowest zone ID."""
    hourly_shares = ", ".join(f"h{hour:02d} / n_viajes" for hour in HOURS)
    profiles = (
        zones_by_hour(zone_hour_counts(trips))
        .filter(F.col("n_viajes") >= min_trips)
        .selectExpr("zona AS id", "n_viajes", f"array({hourly_shares}) AS point")
    )
    assignments = k_means(materialize(profiles), count)
    cluster_ids = assignments.groupBy("cluster").agg(F.min("id").alias("cluster_id"))
    labelled = assignments.join(F.broadcast(cluster_ids), "cluster")
    return labelled.selectExpr("id AS zona", "n_viajes", "cluster_id")


def _flows(trips: DataFrame) -> DataFrame:
    endpoints = F.col("pu_location_id").alias("src"), F.col("do_location_id").alias(
        "dst"
    )
    return trips.groupBy(*endpoints).agg(F.count("*").alias("weight"))
