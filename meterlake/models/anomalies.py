"""Anomaly scoring for loaded trips, to detect outliers that rule-based validation misses."""

from __future__ import annotations

import sys
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.models.trip_estimates import ZONES, TripEstimator
from meterlake.operators.joins import salted_join
from meterlake.session import run_concurrently

_MIN_ROUTE_TRIPS = 5
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745
# Lower bound on the scale, so deviations of a few percent are not flagged in low-variance data.
_MIN_SCALE = 0.05
# Cap for infinite z-scores, small enough that the norm of four capped values is still finite.
_INFINITE_Z = sys.float_info.max / 4


def anomaly_scores(trips: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Score each trip by how far its fare, duration, distance and tip are from expected values.

    Fare and duration are compared with model estimates, distance with the route median, and the
    tip-to-fare ratio with the range from 0 to its 99th percentile. Each deviation is reported as
    a robust z-score (``fare_z`` and so on), and ``score`` is their Euclidean norm.
    ``main_reason`` names the largest, and ``is_anomaly`` flags scores above ``threshold``.
    """
    tasks = (
        partial(TripEstimator.fit, trips, col)
        for col in ("fare_amount", "trip_duration_min")
    )
    fare_model, duration_model = run_concurrently(trips.sparkSession, tasks)
    median_distance = F.percentile_approx("trip_distance", 0.5)
    routes = (
        trips.groupBy(*ZONES)
        .agg(
            F.when(F.count("*") >= _MIN_ROUTE_TRIPS, median_distance).alias(
                "usual_distance"
            )
        )
        .join(fare_model.routes, list(ZONES), "left")
        .join(duration_model.routes, list(ZONES), "left")
    )
    estimates = salted_join(trips, routes, ZONES, spread_by="trip_key").withColumns(
        {
            "expected_fare": fare_model.estimate(),
            "expected_duration_min": duration_model.estimate(),
        }
    )
    deviations = {
        "fare": F.log1p("fare_amount") - F.log1p("expected_fare"),
        "duration": F.log1p("trip_duration_min") - F.log1p("expected_duration_min"),
        "distance": F.log1p("trip_distance") - F.log1p("usual_distance"),
    }
    tip_share = F.col("tip_amount") / (F.col("fare_amount") + 1)
    stats = (
        estimates.agg(
            F.percentile_approx(tip_share, 0.99).alias("tip_share"),
            *(
                F.percentile_approx(F.abs(value), 0.5).alias(name)
                for name, value in deviations.items()
            ),
        )
        .fillna(0)
        .first()
    )

    z_scores = {
        name: _z(value, stats[name] / _MAD_PER_SIGMA)
        for name, value in deviations.items()
    }
    clipped_tip_share = F.least(
        F.greatest(tip_share, F.lit(0.0)), F.lit(stats["tip_share"])
    )
    z_scores["tip"] = _z(tip_share - clipped_tip_share, 0.0)
    scored = estimates.select(
        "trip_key",
        "fare_amount",
        "expected_fare",
        "trip_duration_min",
        "expected_duration_min",
        "trip_distance",
        "usual_distance",
        "tip_amount",
        *(z.alias(f"{name}_z") for name, z in z_scores.items()),
    )
    abs_z = [
        F.struct(F.abs(f"{n}_z").alias("size"), F.lit(n).alias("name"))
        for n in z_scores
    ]
    score = reduce(F.hypot, (F.col(f"{name}_z") for name in z_scores))
    return scored.withColumns(
        {
            "score": score,
            "main_reason": F.greatest(*abs_z)["name"],
            "is_anomaly": score > threshold,
        }
    )


def _z(deviation: Column, scale: float) -> Column:
    """Convert a deviation to a finite z-score, or 0 if the deviation is null."""
    z = F.coalesce(deviation / max(scale, _MIN_SCALE), F.lit(0.0))
    return F.greatest(F.least(z, F.lit(_INFINITE_Z)), F.lit(-_INFINITE_Z))
