"""Taxi demand and component price forecasts, joined to actuals for comparison."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import finite_exp
from meterlake.operators.medians import exact_median
from meterlake.reports.price_series import filter_positive_prices
from meterlake.session import checkpoint

_DAYS, _HOURS, _WORKDAYS = 7, 24, 5
# Shrinkage prior: a deviation from the coarser estimate gets 50% weight at this expected count.
_PRIOR_TRIPS = 30

# A daily price about a factor of two or more from its rolling median is treated as a source error.
_RECENT_DAYS = 7
_MAX_LOG_JUMP = 0.7
_DAILY_DECAY = 0.4
# Shrinkage prior: the drift gets 50% weight with this many days of history.
_DRIFT_PRIOR_DAYS = 60


def forecast_demand(
    trips: DataFrame, train_start: date, first_day: date, days: int
) -> DataFrame:
    """Forecast hourly pickups per zone for ``days`` from ``first_day``, trained on earlier trips.

    Each zone's mean rate is scaled by citywide weekly seasonality, then by the zone's own hourly
    profile for workdays and weekends. Sparse counts are shrunk towards the coarser estimate.
    """
    if train_start >= first_day:
        raise ValueError("There must be at least one day to learn from.")
    training_days = (first_day - train_start).days
    weekday_counts = Counter(
        (train_start + timedelta(n)).weekday() for n in range(training_days)
    )
    exposure = np.repeat([float(weekday_counts[day]) for day in range(_DAYS)], _HOURS)

    slot = F.col("slot")
    by_zone = Window.partitionBy("zona")
    counts = checkpoint(
        _pickups(trips, train_start, first_day)
        .groupBy("zona", _hour_of_week("pickup_datetime").alias("slot"))
        .count()
    )
    seasonal = _weekly_seasonality(counts, exposure)
    slot_rates = (
        counts.groupBy("zona")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "counts"
            )
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_DAYS * _HOURS - 1))))
        .withColumn("seen", F.coalesce(F.col("counts")[slot], F.lit(0)))
        .withColumn(
            "rate",
            F.sum("seen").over(by_zone)
            * _lookup_by_slot(seasonal / (seasonal @ exposure)),
        )
    )
    profile_window = Window.partitionBy(
        "zona", slot >= _WORKDAYS * _HOURS, slot % _HOURS
    )
    expected = F.sum(F.col("rate") * _lookup_by_slot(exposure)).over(profile_window)
    zone_factor = (F.sum("seen").over(profile_window) + _PRIOR_TRIPS) / (
        expected + _PRIOR_TRIPS
    )

    end = first_day + timedelta(days)
    hour_offset = F.pmod(slot - first_day.weekday() * _HOURS, _DAYS * _HOURS)
    hours_ahead = hour_offset + F.col("week") * _DAYS * _HOURS
    predicted = (
        slot_rates.withColumn("predicted_viajes", F.col("rate") * zone_factor)
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(days // _DAYS))))
        .withColumn(
            "hour_start", F.timestamp_add("HOUR", hours_ahead, _midnight(first_day))
        )
        .filter(F.col("hour_start") < _midnight(end))
    )
    hour_start = F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz")
    actual = (
        _pickups(trips, first_day, end)
        .groupBy("zona", hour_start.alias("hour_start"))
        .count()
    )
    return predicted.join(actual, ["zona", "hour_start"], "left").select(
        "zona",
        "hour_start",
        F.coalesce("count", F.lit(0)).alias("n_viajes"),
        "predicted_viajes",
    )


def forecast_prices(
    prices: DataFrame, first_day: date, days: int, min_events: int = 20
) -> DataFrame:
    """Forecast daily component prices for ``days`` from ``first_day``, trained on earlier events.

    Components with fewer than ``min_events`` training events are excluded. Prices are modelled as
    a random walk: the forecast starts from the recent price level and extrapolates a damped
    drift. The actual price is the exact daily median.
    """
    events = filter_positive_prices(prices).withColumn(
        "event_date", F.to_date("event_timestamp")
    )
    ts = F.col("event_timestamp")
    last_day = first_day + timedelta(days - 1)
    trends = _price_trends(events.filter(ts < first_day)).filter(
        F.col("n_events") >= min_events
    )

    days_ahead = F.datediff("event_date", "last_traded")
    predicted = finite_exp(
        F.col("level") + F.col("drift") * F.least(days_ahead, F.lit(2 * days))
    )
    actual = exact_median(
        events.filter((ts >= first_day) & (ts < last_day + timedelta(1))),
        ["component_id", "event_date"],
        "price",
    )
    return (
        trends.withColumn(
            "event_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .join(actual, ["component_id", "event_date"], "left")
        .select(
            "component_id",
            "event_date",
            F.col("median").alias("actual_price"),
            predicted.alias("predicted_price"),
        )
    )


def _midnight(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def _hour_of_week(timestamp_col: str) -> Column:
    return F.weekday(timestamp_col) * _HOURS + F.hour(timestamp_col)


def _lookup_by_slot(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<double>")[F.col("slot")]


def _pickups(trips: DataFrame, start: date, end: date) -> DataFrame:
    pickup_ts = F.col("pickup_datetime")
    trips_in_range = trips.filter(
        (pickup_ts >= _midnight(start)) & (pickup_ts < _midnight(end))
    )
    return trips_in_range.select(F.col("pu_location_id").alias("zona"), pickup_ts)


def _weekly_seasonality(counts: DataFrame, exposure: np.ndarray) -> np.ndarray:
    """Return the citywide seasonal demand factor for each of the 168 hours of the week."""
    totals = dict(counts.groupBy("slot").sum("count").collect())
    actual = np.array([totals.get(slot, 0) for slot in range(len(exposure))]).reshape(
        _DAYS, _HOURS
    )
    baseline = (exposure * actual.sum() / exposure.sum()).reshape(_DAYS, _HOURS)
    factors = np.ones_like(baseline)

    def update_factors(days: slice, axis: int | tuple) -> None:
        expected = (baseline * factors)[days].sum(axis, keepdims=True)
        observed = actual[days].sum(axis, keepdims=True)
        factors[days] *= (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)

    # Fit from coarse to fine: day of week, workday hour, weekend hour, then hour of week.
    update_factors(slice(None), axis=1)
    update_factors(slice(None, _WORKDAYS), axis=0)
    update_factors(slice(_WORKDAYS, None), axis=0)
    update_factors(slice(None), axis=())
    return factors.ravel()


def _price_trends(events: DataFrame) -> DataFrame:
    """Estimate the recent ``level`` and daily ``drift`` of each component's log price."""
    # Skew is not a concern for these windows: each component has at most one row per day.
    by_component = Window.partitionBy("component_id")
    rolling_window = by_component.orderBy("event_date").rowsBetween(
        -_RECENT_DAYS, _RECENT_DAYS
    )
    median = F.median("log_price").over(by_component)
    daily_prices = (
        events.groupBy("component_id", "event_date")
        .agg(
            F.log(F.percentile_approx("price", 0.5)).alias("log_price"),
            F.count("*").alias("n"),
        )
        .withColumn("n_events", F.sum("n").over(by_component))
        .withColumn(
            "nearby", F.percentile_approx("log_price", 0.5).over(rolling_window)
        )
        .withColumn(
            "sound", F.abs(F.col("log_price") - F.col("nearby")) < _MAX_LOG_JUMP
        )
        # If all of a component's days are outliers, keep them and impute its median price.
        .withColumn("erratic", ~F.bool_or("sound").over(by_component))
        .withColumn(
            "log_price", F.when(F.col("erratic"), median).otherwise(F.col("log_price"))
        )
        .filter("sound OR erratic")
        .withColumn("last_traded", F.max("event_date").over(by_component))
    )
    age_days = F.datediff("last_traded", "event_date")
    weight = F.sqrt("n") * F.pow(_DAILY_DECAY, age_days)
    slope = F.coalesce(F.regr_slope("log_price", -age_days), F.lit(0.0))
    return daily_prices.groupBy("component_id", "n_events", "last_traded").agg(
        (F.sum(weight * F.col("log_price")) / F.sum(weight)).alias("level"),
        (slope * F.max(age_days) / (F.max(age_days) + _DRIFT_PRIOR_DAYS)).alias(
            "drift"
        ),
    )
