"""Tests for the trained models on held-out data."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from meterlake.models.anomalies import anomaly_scores
from meterlake.models.trip_estimates import TripEstimator
from meterlake.plans import estimates
from tests import awkward
from tests.comparison import assert_same_table
from tests.rows import INF, PICKUP, create_df, gold_trip, values, write_snapshot

PREDICTION_COLUMNS = {
    estimates.fare_model: "predicted_fare",
    estimates.trip_duration_model: "predicted_min",
    estimates.zone_demand_forecast: "predicted_viajes",
    estimates.price_forecast: "predicted_price",
}


def make_baseline_trips() -> list[dict]:
    """Generate metered trips on four routes and flat-rate trips from zone 5."""
    rng = random.Random(8)
    trips = []
    for index in range(500):
        origin = 1 + index % 5
        distance = 2 * origin * rng.uniform(0.8, 1.2)
        fare = 40.0 if origin == 5 else 3 + 2.5 * distance
        minutes = 4 * distance * rng.uniform(0.85, 1.15)
        pickup = PICKUP + timedelta(minutes=37 * index)
        overrides = {
            "trip_distance": distance,
            "tip_amount": rng.choice([0, 0.2]) * fare,
        }
        trips.append(gold_trip(pickup, origin, 9, fare, minutes, **overrides))
    return trips


@pytest.mark.parametrize("snapshot", ["thin_folder", "sample_folder"])
@pytest.mark.parametrize(
    ("model", "target", "allowed"),
    [
        (estimates.fare_model, "fare_amount", 0.35),
        (estimates.trip_duration_model, "trip_duration_min", 0.6),
    ],
)
def test_trip_estimates_beat_median_baseline(
    spark, request, snapshot, model, target, allowed
):
    folder = request.getfixturevalue(snapshot)
    trips = pd.read_parquet(f"{folder}/taxi_trips.parquet")
    train_mask = trips.pickup_datetime < "2025-12-01"
    scored = model(spark, folder).toArrow().to_pandas()

    assert sorted(scored.trip_key) == sorted(trips.trip_key[~train_mask])
    error = (scored[target] - scored[PREDICTION_COLUMNS[model]]).abs().median()
    assert (
        error
        <= allowed
        * (scored[target] - trips[target][train_mask].median()).abs().median()
    )


def test_demand_forecast_beats_zone_mean_baseline(spark, sample_folder):
    trips = pd.read_parquet(f"{sample_folder}/taxi_trips.parquet")
    train_trips = trips[
        trips.pickup_datetime.between("2025-09-01", "2025-12-15", inclusive="left")
    ]
    zone_means = train_trips.pu_location_id.value_counts() / 2_520
    actual = trips.groupby(
        ["pu_location_id", trips.pickup_datetime.dt.floor("h")]
    ).size()
    forecast = (
        estimates.zone_demand_forecast(spark, sample_folder).toArrow().to_pandas()
    )

    forecast_index = pd.MultiIndex.from_frame(forecast[["zona", "hour_start"]])
    hours = pd.date_range("2025-12-15", periods=336, freq="h")
    assert sorted(forecast_index) == sorted(
        pd.MultiIndex.from_product([zone_means.index, hours])
    )
    assert list(forecast.n_viajes) == list(actual.reindex(forecast_index, fill_value=0))
    error = np.linalg.norm(forecast.n_viajes - forecast.predicted_viajes)
    assert error < np.linalg.norm(forecast.n_viajes - forecast.zona.map(zone_means))


def test_price_forecast_beats_component_median_baseline(spark, sample_folder):
    prices = pd.read_parquet(f"{sample_folder}/component_prices.parquet").query(
        "0 < price < inf"
    )
    train_prices = (
        prices[prices.event_timestamp < "2026-03-17"].groupby("component_id").price
    )
    daily_medians = prices.groupby(
        ["component_id", prices.event_timestamp.dt.date]
    ).price.median()
    forecast = estimates.price_forecast(spark, sample_folder).toArrow().to_pandas()

    assert len(forecast) == 7 * (train_prices.size() >= 20).sum()
    forecast_index = pd.MultiIndex.from_frame(forecast[["component_id", "event_date"]])
    np.testing.assert_allclose(
        forecast.actual_price, daily_medians.reindex(forecast_index)
    )

    def median_relative_error(predicted):
        return (predicted / forecast.actual_price - 1).abs().median()

    baseline = forecast.component_id.map(train_prices.median())
    assert median_relative_error(
        forecast.predicted_price
    ) <= 0.8 * median_relative_error(baseline)


@pytest.fixture(scope="module")
def other_future_folder(tmp_path_factory) -> str:
    """Write the edge-case snapshot with altered targets after each model's training cutoff."""
    tables = awkward.tables()
    for trip in tables["taxi_trips"]:
        if trip["pickup_datetime"].isoformat() >= "2025-12-01":
            trip.update(fare_amount=777.0, trip_duration_min=777.0)
    for event in tables["component_prices"]:
        if event["event_timestamp"].isoformat() >= "2026-03-17":
            event.update(price=777.0)
    return write_snapshot(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize("model", PREDICTION_COLUMNS)
def test_predictions_are_finite_and_do_not_leak_future_data(
    spark, awkward_folder, other_future_folder, empty_folder, model
):
    predicted = model(spark, awkward_folder).select(PREDICTION_COLUMNS[model]).toArrow()
    assert predicted.num_rows and all(
        0 < value < INF for value in predicted[0].to_pylist()
    )
    assert_same_table(
        model(spark, other_future_folder).select(PREDICTION_COLUMNS[model]), predicted
    )
    assert model(spark, empty_folder).isEmpty()


def test_predicts_fares_for_flat_rates_unseen_routes_and_invalid_distances(spark):
    model = TripEstimator.fit(
        create_df(spark, "taxi_trips", make_baseline_trips()), "fare_amount"
    )
    cases = [
        (5, 8.0, 40.0),
        (5, 12.0, 40.0),
        (77, 5.0, 15.5),
        (2, 0.0, 13.0),
        (2, 9e4, 13.0),
    ]
    trips = [
        gold_trip(
            origin=origin, destination=9, trip_distance=distance, trip_key=str(index)
        )
        for index, (origin, distance, _) in enumerate(cases)
    ]
    quotes = values(
        model.predict(create_df(spark, "taxi_trips", trips), "quote"),
        "trip_key",
        "quote",
    )
    assert [quote for _, quote in quotes] == pytest.approx(
        [fare for *_, fare in cases], rel=0.1
    )


def test_flags_each_type_of_trip_anomaly(spark):
    defaults = {
        "origin": 2,
        "destination": 9,
        "fare": 13.0,
        "minutes": 16.0,
        "trip_distance": 4.0,
    }
    cases = {
        "fare": {"fare": INF},
        "duration": {"minutes": 2_000.0},
        "distance": {"trip_distance": 50_000.0},
        "tip": {"tip_amount": 90.0},
    }
    anomalies = [
        gold_trip(**defaults | overrides, trip_key=reason)
        for reason, overrides in cases.items()
    ]
    scores_df = anomaly_scores(
        create_df(spark, "taxi_trips", make_baseline_trips() + anomalies)
    )

    flagged = values(scores_df.filter("is_anomaly"), "trip_key", "main_reason")
    assert flagged == [(reason, reason) for reason in sorted(cases)]
    assert sum(0 <= score < INF for score in values(scores_df, "score")) == 504
