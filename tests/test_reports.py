"""Test reports on small datasets against manually calculated results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from meterlake.models.forecasts import forecast_prices
from meterlake.plans import message_cleaning, run_reports, trip_cleaning
from tests.rows import (
    NOON,
    audit_row,
    bid,
    create_df,
    gold_price,
    md5,
    message,
    raw_trip,
    values,
    write_snapshot,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, **tables) -> list[tuple]:
        rows = query(spark, write_snapshot(tmp_path, **tables)).toArrow().to_pylist()
        return [tuple(row.values()) for row in rows]

    return run_report


def at(hours: float):
    return NOON + timedelta(hours=hours)


def make_sales_rows(column: str, **amounts_by_product: list) -> list[dict]:
    return [
        gold_price(product, at(n), 1.0, component_name=None, **{column: amount})
        for product, amounts in amounts_by_product.items()
        for n, amount in enumerate(amounts)
    ]


def test_outages_are_detected_per_run_type(report):
    statuses = ["ERROR", "ERROR", "EXITOSO", "EXITOSO", "ERROR"]
    runs = [
        audit_row(
            n, "stream", status, fecha_ejecucion=at(n), registros_leidos=n or None
        )
        for n, status in enumerate(statuses)
    ]
    runs += [audit_row(9, "batch", "EXITOSO", fecha_ejecucion=at(0.5))]
    runs += [audit_row(8, "batch", "ERROR", fecha_ejecucion=at(0.5))]
    assert sorted(report(run_reports.run_outages, control_ejecucion=runs)) == [
        (0, "streaming", at(0), at(1), at(2), 2, 1),
        (4, "streaming", at(4), at(4), None, 1, 4),
        (8, "batch", at(0.5), at(0.5), at(0.5), 1, 0),
    ]


def test_reversal_matches_first_valid_trip_with_opposite_fare(report):
    trips = [
        raw_trip(1, fare_amount=-14.5),
        raw_trip(2, trip_distance=-1.0),
        raw_trip(3),
        raw_trip(4),
        raw_trip(5, fare_amount=-14.0),
        raw_trip(6, fare_amount=-14.5, vendorid=None),
    ]
    assert sorted(report(trip_cleaning.trip_reversals, raw_trips=trips)) == [
        (1, "2026-01", -14.5, 3),
        (5, "2026-01", -14.0, None),
        (6, "2026-01", -14.5, None),
    ]


def test_duplicate_event_is_loaded_from_earliest_message(report):
    existing_event = gold_price(
        "A", NOON, 5.0, event_key=md5("A", "2026-03-28T10:00:00Z", 5.0)
    )
    messages = [
        message(1, [bid("B"), bid("C")], at(1)),
        message(2, [bid("A"), [bid("B"), bid("B")], {}], at(0)),
        message(3, []),
    ]
    query = message_cleaning.message_load_counters
    actual = report(query, raw_messages=messages, component_prices=[existing_event])
    assert sorted(actual) == [(1, 2, 0, 0, 1, 1), (2, 4, 1, 1, 1, 1)]


def test_forecast_includes_component_with_volatile_price(spark):
    events = [
        gold_price("A", at(-24 * day), (100.0, 10.0)[day % 2]) for day in range(1, 22)
    ]
    forecast_df = forecast_prices(
        create_df(spark, "component_prices", events), NOON.date(), 7
    )
    assert values(forecast_df, "predicted_price") == pytest.approx([10.0] * 7)
