"""Zone graph analytics and ML model queries. Forecasts are returned alongside actual values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.models import anomalies, forecasts, zones
from meterlake.models.trip_estimates import TripEstimator
from meterlake.sources.snapshot import Snapshot

_HOLDOUT_START_DATE = date(2025, 12, 1)


def _read_trips(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read("taxi_trips")


def _predict_holdout(
    trips: DataFrame, first_day: date, label_col: str, pred_col: str
) -> DataFrame:
    is_holdout = F.col("pickup_datetime") >= F.lit(first_day).cast("timestamp_ntz")
    model = TripEstimator.fit(trips.filter(~is_holdout), label_col)
    return model.predict(trips.filter(is_holdout), pred_col).select(
        "trip_key", label_col, pred_col
    )


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones by the share of time a random walk on the trip graph spends in each."""
    return zones.flow_rank(_read_trips(spark, folder))


def cheapest_fare_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lowest-fare path between each pair of zones over frequently used routes."""
    return zones.cheapest_fare_paths(_read_trips(spark, folder))


def zone_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group the city's zones into service areas."""
    return zones.service_areas(_read_trips(spark, folder))


def zone_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster zones into four groups with similar daily demand profiles."""
    return zones.demand_clusters(_read_trips(spark, folder))


def fare_model(
    spark: SparkSession, folder: str, first_day: date = _HOLDOUT_START_DATE
) -> DataFrame:
    """Predict fares for trips on or after ``first_day``, training on earlier trips."""
    return _predict_holdout(
        _read_trips(spark, folder), first_day, "fare_amount", "predicted_fare"
    )


def trip_duration_model(
    spark: SparkSession, folder: str, first_day: date = _HOLDOUT_START_DATE
) -> DataFrame:
    """Predict durations for trips on or after ``first_day``, training on earlier trips."""
    return _predict_holdout(
        _read_trips(spark, folder), first_day, "trip_duration_min", "predicted_min"
    )


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return an anomaly score and reason for every loaded trip."""
    return anomalies.anomaly_scores(_read_trips(spark, folder))


def zone_demand_forecast(
    spark: SparkSession,
    folder: str,
    learn_from: date = date(2025, 9, 1),
    first_day: date = date(2025, 12, 15),
) -> DataFrame:
    """Forecast two weeks of hourly pickups per zone."""
    return forecasts.forecast_demand(
        _read_trips(spark, folder), learn_from, first_day, days=14
    )


def price_forecast(
    spark: SparkSession, folder: str, first_day: date = date(2026, 3, 17)
) -> DataFrame:
    """Forecast one week of daily prices for each regularly traded component."""
    prices = Snapshot(spark, folder).read("component_prices")
    return forecasts.forecast_prices(prices, first_day, days=7)
