"""A persisted fare summary per route, updated incrementally without rescanning earlier trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.cleaning.trips import clean_trips
from meterlake.functions.times import in_month
from meterlake.reports.fares import ROUTE, with_route
from meterlake.sources.lake import VIEWS, Lake
from meterlake.sources.trip_files import TripDelivery
from meterlake.sources.upserts import KeyedTable

# Sums are stored rather than means, because sums can be merged.
_SCHEMA = (
    "origen bigint, destino bigint, n_viajes bigint, n_new bigint,"
    " fare_sum double, distance_sum double"
)


class RouteTotals:
    """Per-route aggregates over a ``baseline`` of loaded trips and any months merged since."""

    def __init__(self, lake: Lake, baseline: DataFrame):
        self._table = KeyedTable(
            lake.spark, lake.path(VIEWS, "route_totals"), _SCHEMA, ROUTE
        )
        self._baseline = baseline
        self._table.add("baseline", _aggregate_by_route(baseline, new=False))

    def merge_month(self, delivery: TripDelivery) -> None:
        """Merge the month's valid trips that are not in the baseline. Idempotent per month."""
        if self._table.has(delivery.periodo):
            return
        raw_trips = delivery.read(self._table.spark).withColumn(
            "periodo", F.lit(delivery.periodo)
        )
        existing_trips = self._baseline.filter(
            in_month("pickup_datetime", delivery.periodo)
        )
        new_trips = clean_trips(raw_trips).join(existing_trips, "trip_key", "left_anti")
        self._table.add(delivery.periodo, _aggregate_by_route(new_trips, new=True))

    def read(self) -> DataFrame:
        """Return the total and merged trip counts, mean fare and mean distance for each route."""
        return self._table.read().select(
            *ROUTE,
            "n_viajes",
            "n_new",
            (F.col("fare_sum") / F.col("n_viajes")).alias("tarifa_promedio"),
            (F.col("distance_sum") / F.col("n_viajes")).alias("distancia_promedio"),
        )


def _aggregate_by_route(trips: DataFrame, new: bool) -> DataFrame:
    return (
        with_route(trips)
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("n_viajes"),
            F.count_if(F.lit(new)).alias("n_new"),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("trip_distance").alias("distance_sum"),
        )
    )
