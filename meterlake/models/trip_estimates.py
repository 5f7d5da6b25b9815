"""Fare and duration estimation from features available at pickup time.

The model is additive on a log scale, with three terms: a distance curve, an hour-of-day effect for
weekdays and weekends, and a per-route offset. Each term is fitted to the median residuals of the
previous terms, which makes the model robust to extreme fares and durations. Fitting takes three
aggregations over the trips, regardless of data size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import finite_exp, is_finite
from meterlake.operators.joins import salted_join
from meterlake.session import checkpoint

ZONES = ("pu_location_id", "do_location_id")

_ACCURACY = 1_000
# Distance bands are 5% wide, so fewer than 15,000 bands cover all finite doubles.
_BANDS_PER_LOG_UNIT = 20
# Shrinkage priors: an effect gets 50% weight at this trip count.
_HOUR_PRIOR_TRIPS = 2
_ROUTE_PRIOR_TRIPS = 20
_MIN_FLAT_RATE_TRIPS = 8
_HOUR_SLOTS = 48


@dataclass(frozen=True)
class _DistanceCurve:
    coefficients: tuple[float, ...] = (0.0,)
    fitted_range: tuple[float, float] = (0.0, 0.0)
    plausible_up_to: float = 0.0
    typical_value: float = 0.0

    def applies(self) -> Column:
        """Check that the recorded distance is positive and within the outlier threshold."""
        return (F.col("trip_distance") > 0) & (_log_distance() <= self.plausible_up_to)

    def value(self) -> Column:
        low, high = map(F.lit, self.fitted_range)
        x = F.least(F.greatest(_log_distance(), low), high)
        return sum(
            coefficient * x**power
            for power, coefficient in enumerate(self.coefficients)
        )


@dataclass(frozen=True)
class TripEstimator:
    """A fitted model for one positive-valued target column of the Gold trips table."""

    target: str
    curve: _DistanceCurve
    hour_effects: list[float]
    routes: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, target: str) -> TripEstimator:
        """Fit the model on trips where ``target`` is finite and positive."""
        valid = trips.filter(is_finite(target) & (F.col(target) > 0)).withColumn(
            "y", F.log(target)
        )
        curve = _fit_curve(valid)
        inliers = valid.filter(curve.applies()).withColumn(
            "residual", F.col("y") - curve.value()
        )
        hour_effects = _fit_hours(inliers)
        adjusted_residual = F.col("residual") - F.lit(hour_effects)[_hour_slot()]
        routes = _fit_routes(
            inliers.withColumn("residual", adjusted_residual), f"{target}_route"
        )
        return cls(target, curve, hour_effects, checkpoint(routes))

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add the estimate as ``output_col``. The estimate is always finite and positive."""
        joined = salted_join(
            trips, self.routes, ZONES, spread_by="trip_key", how="left"
        )
        return joined.select(*trips.columns, self.estimate().alias(output_col))

    def estimate(self) -> Column:
        """Build the estimate expression for trips already joined to ``routes``.

        Falls back to the route median for flat-rate routes and implausible distances, or to the
        overall median if the route has none.
        """
        route = F.col(f"{self.target}_route")
        is_metered = self.curve.applies() & ~route["flat"].eqNullSafe(True)
        hour_effect = F.lit(self.hour_effects)[_hour_slot()]
        curve_estimate = (
            self.curve.value() + hour_effect + F.coalesce(route["offset"], F.lit(0.0))
        )
        route_estimate = F.coalesce(route["level"], F.lit(self.curve.typical_value))
        return finite_exp(F.when(is_metered, curve_estimate).otherwise(route_estimate))


def _log_distance() -> Column:
    return F.log1p("trip_distance")


def _hour_slot() -> Column:
    return F.expr("hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)")


def _median(col: Column | str) -> Column:
    return F.percentile_approx(col, 0.5, _ACCURACY)


def _fit_curve(trips: DataFrame) -> _DistanceCurve:
    bands = (
        trips.filter(is_finite("trip_distance") & (F.col("trip_distance") > 0))
        .groupBy(F.floor(_log_distance() * _BANDS_PER_LOG_UNIT))
        .agg(_median(_log_distance()), _median("y"), F.count("*"))
        .collect()
    )
    if not bands:
        return _DistanceCurve()
    _, x, y, counts = np.array(sorted(bands)).T

    # Drop distances far above the upper quartile: they are meter faults and would bias the fit.
    q1, q3 = np.quantile(x, [0.25, 0.75], weights=counts, method="inverted_cdf")
    upper_fence = q3 + 3 * max(q3 - q1, 1.0)
    x, y, counts = x[x <= upper_fence], y[x <= upper_fence], counts[x <= upper_fence]
    coefficients = np.polynomial.polynomial.polyfit(
        x, y, min(2, len(x) - 1), w=np.sqrt(counts)
    )
    return _DistanceCurve(
        coefficients=tuple(coefficients.tolist()),
        fitted_range=(float(x[0]), float(x[-1])),
        plausible_up_to=float(upper_fence),
        typical_value=float(np.quantile(y, 0.5, weights=counts, method="inverted_cdf")),
    )


def _fit_hours(trips: DataFrame) -> list[float]:
    effect = _median("residual") * F.count("*") / (F.count("*") + _HOUR_PRIOR_TRIPS)
    effects = dict(trips.groupBy(_hour_slot()).agg(effect).collect())
    return [effects.get(slot, 0.0) for slot in range(_HOUR_SLOTS)]


def _fit_routes(trips: DataFrame, output_col: str) -> DataFrame:
    count = F.count("*")
    level, residual = (
        F.percentile_approx(col, [0.25, 0.5, 0.75], _ACCURACY)
        for col in ("y", "residual")
    )
    # A route is flat-rate if using distance worsens the fit: residual IQR > 2 * log-target IQR.
    flat = (count >= _MIN_FLAT_RATE_TRIPS) & (
        2 * (level[2] - level[0]) < residual[2] - residual[0]
    )
    route_stats = F.struct(
        level[1].alias("level"),
        (residual[1] * count / (count + _ROUTE_PRIOR_TRIPS)).alias("offset"),
        flat.alias("flat"),
    )
    return trips.groupBy(*ZONES).agg(route_stats.alias(output_col))
