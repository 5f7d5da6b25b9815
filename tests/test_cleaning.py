"""Tests for the cleaning rules. All rows and payloads are synthetic."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timedelta

import pytest

from meterlake.cleaning.envelopes import parse_lines, raw_payload_text, to_bronze_lines
from meterlake.cleaning.prices import PayloadRules, clean_lines
from meterlake.reports.message_quality import get_recent_messages
from meterlake.reports.trip_quality import get_rejected_trips
from tests.rows import (
    INF,
    NAN,
    NOON,
    PICKUP,
    bid,
    bronze_line,
    envelope,
    create_df,
    md5,
    message,
    raw_trip,
    values,
)

TRIP_REJECTION_CASES = [
    ({}, None),
    ({"pickup": datetime(2025, 12, 31, 23, 59, 59)}, "month"),
    ({"pickup": datetime(2025, 1, 5)}, "month"),
    ({"pickup": None, "fare_amount": -1.0}, "month"),
    ({"pickup": datetime(2026, 1, 31, 23, 59, 59)}, None),
    ({"trip_distance": NAN}, "distance"),
    ({"trip_distance": None, "vendorid": None}, "distance"),
    ({"fare_amount": -0.01}, "fare"),
    ({"fare_amount": NAN}, "fare"),
    ({"fare_amount": INF}, None),
    ({"trip_distance": 0.0, "fare_amount": 0.0, "tip_amount": -1.0}, None),
    ({"passenger_count": -0.5}, "passengers"),
    ({"passenger_count": 2.0**31}, "passengers"),
    ({"passenger_count": NAN}, None),
    ({"tpep_dropoff_datetime": PICKUP}, "times"),
    ({"tpep_dropoff_datetime": None}, "times"),
    ({"dolocationid": None}, "zone"),
    ({"vendorid": None}, "vendor"),
]

# Maps each payload to the expected values for a subset of its cleaned columns.
PAYLOAD_CASES = {
    '{"id": 0, "precio": 0}': {
        "component_id": "0",
        "component_name": "0",
        "price": 0.0,
    },
    '{"id": "", "sku": "S1", "precio": null, "monto": 90}': {
        "component_id": "S1",
        "price": 90.0,
    },
    '{"importe": 1, "price": 2, "name": "n", "id": "i"}': {
        "component_id": "i",
        "price": 2.0,
    },
    '{"id": 7.0, "price": true}': {"component_id": "7.0", "price": 1.0},
    '{"id": {"b": 1, "a": [2]}, "price": 1}': {"component_id": '{"b":1,"a":[2]}'},
    '{"id": "A", "id": "B", "price": 1}': {"component_id": "B", "currency": "CLP"},
    '{"id": "A", "price": "5", "currency": null, "moneda": "USD"}': {"currency": None},
    '{"id": "A", "price": 5, "producto": 0, "nombre": "0"}': {"component_name": "0"},
    '{"id": "A", "price": 5, "forma_pago": [], "payment_method": ""}': {
        "forma_pago": ""
    },
    '{"id": "A", "price": 5, "cliente": false}': {"cliente": None},
    '{"id": "A", "price": 5, "cantidad": -2.5, "monto": "nan"}': {
        "cantidad": -2,
        "monto": None,
    },
    '{"id": "A", "price": 5, "cantidad": "3.7"}': {"cantidad": None, "motivo": None},
    '{"id": "A", "price": "NaN"}': {
        "price": None,
        "event_key": md5("A", NOON.isoformat(), "nan"),
    },
    '{"id": 7, "price": 19e6, "fecreg": 0, "date": "2026-03-28"}': {
        "event_key": md5("7|2026-03-28|19000000.0")
    },
    "{}": {"motivo": "missing_field"},
    '{"ID": "A", "price": 5, "data": {"id": "A"}}': {"motivo": "missing_field"},
    '{"id": "A", "precio": "n/a", "price": 5}': {"motivo": "bad_price"},
    '{"id": "A", "price": "true"}': {"motivo": "bad_price"},
    '{"id": "A", "price": -1, "date": "soon"}': {"motivo": "negative_price"},
    '{"id": "A", "price": 1, "date": 1774500000}': {
        "motivo": "bad_time",
        "event_key": None,
    },
    '{"id": "A", "price": 1, "cantidad": 2147483648}': {"motivo": "too_large"},
    json.dumps(bid("🔌" * 60)): {"motivo": None},
    json.dumps(bid("🔌" * 61)): {"motivo": "too_large"},
}


@pytest.fixture(scope="module")
def cleaned_payloads(spark):
    lines = [
        bronze_line(n, envelope(payload)) for n, payload in enumerate(PAYLOAD_CASES)
    ]
    rows = (
        clean_lines(create_df(spark, "bronze_lines", lines))
        .orderBy("line_id")
        .collect()
    )
    return dict(zip(PAYLOAD_CASES, rows))


@pytest.mark.parametrize("payload", PAYLOAD_CASES, ids=lambda payload: payload[:60])
def test_cleaned_payload_has_expected_values(cleaned_payloads, payload):
    expected = PAYLOAD_CASES[payload]
    assert {name: cleaned_payloads[payload][name] for name in expected} == expected


def test_field_names_and_currency_can_be_configured(spark):
    rules = PayloadRules(
        price=("tarifa", "price.final", "it's"), default_currency="EUR"
    )
    payloads = [
        {"id": 1, "price.final": True},
        {"id": 2, "it's": 2.5},
        {"id": 3, "price": 9},
    ]
    lines_df = create_df(
        spark, "bronze_lines", [bronze_line(0, envelope(p)) for p in payloads]
    )
    assert values(
        clean_lines(lines_df, rules), "component_id", "price", "currency", "motivo"
    ) == [
        ("1", 1.0, "EUR", None),
        ("2", 2.5, "EUR", None),
        ("3", None, "EUR", "missing_field"),
    ]


def test_trip_rejection_reason_is_first_failed_rule(spark):
    trips = [
        raw_trip(n, **overrides)
        for n, (overrides, _) in enumerate(TRIP_REJECTION_CASES)
    ]
    expected = [
        (n, reason) for n, (_, reason) in enumerate(TRIP_REJECTION_CASES) if reason
    ]
    assert (
        values(
            get_rejected_trips(create_df(spark, "raw_trips", trips)), "row_id", "motivo"
        )
        == expected
    )


def test_bronze_preserves_raw_payload(spark):
    raw_payload = (
        '{"z": 7.0,\r\n "a": "line\\nbreak", "z": 1e400, "payload": {"payload": 1}}'
    )
    lines_df = to_bronze_lines(
        create_df(spark, "raw_messages", [message(5, f"[[{raw_payload}]]")])
    )
    parsed_df = parse_lines(lines_df).withColumn("sent", raw_payload_text())
    assert values(
        parsed_df, "dt", "hour", "message_id", "event_no", "received_at", "sent"
    ) == [("2026-03-28", "12", 5, 1, NOON, raw_payload.replace("\r\n", "  "))]


def generate_corrupted_lines(count: int) -> list[str]:
    """Generate envelopes with up to two characters randomly inserted, deleted or replaced."""
    rng = random.Random(9)
    payload = {"id": 'a"\\é', "price": -1.5e3, "tags": [True, None, {"n": 0}]}
    lines = []
    for _ in range(count):
        text = envelope(payload, "2026-03-28")[:-1] + ', "skipped": ["x", 10]}'
        for _ in range(rng.choice([1, 2])):
            index = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"{}[]\",:\\ 0.e-\t/'u"])
            text = text[:index] + inserted + text[index + rng.randrange(2) :]
        lines.append(text)
    return lines


def test_recent_messages_skips_many_newer_invalid_messages(spark):
    bodies = ["1", "null", "{}", "[]", *["{bad"] * 50]
    rows = [
        message(n, body, NOON + timedelta(seconds=n)) for n, body in enumerate(bodies)
    ]
    recent_df = get_recent_messages(create_df(spark, "raw_messages", rows), count=3)
    assert values(recent_df, "row_no", "body") == [(1, "null"), (2, "{}"), (3, "[]")]
