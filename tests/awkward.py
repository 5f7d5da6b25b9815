"""A small snapshot covering edge-case values, ties and hot keys.

All data is synthetic, including the deliberately malformed lines and message bodies.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from tests.rows import (
    INF,
    NAN,
    NOON,
    PICKUP,
    RUN_TIME,
    audit_row,
    bid,
    bronze_line,
    envelope,
    gold_price,
    gold_trip,
    md5,
    message,
    raw_trip,
)

# JSON literals covering every representation that the cleaning rules distinguish.
_MIXED_JSON_VALUES = """null "" 0 0.0 -0.0 false true [] {} "0" "false" "[]" "null" 7 7.0 "7" 1.50 -2.5 1e3
    [1,"a"] {"z":1.0,"a":[]} "Ñandú" "🔌" "true" "1.0E7" 12500000.5
    123456789012345678901234567890""".split()
_NUMBERS = """5 5.0 "5" "5.0" 3.7 "3.7" "007" "7." ".5" "1e3" "1_990" "1__9" "_1" "12,5" "120f"
    "0x1p3" "+45" "-1" -0.01 "NaN" "-nan" "inf" "-Infinity" 1e400 19000000 0.0004 2.5e-5 1e16
    2147483647 2147483648 -2147483648.5 -2147483649 "99999999999" "."
""".split() + [
    '" 12 "',
    '"\\t3\\n"',
    '" "',
]
_TIMES = [
    json.dumps(text)
    for text in (
        "2026-03-28",
        "2026-03-28 10:00:00",
        "2026-03-28T10:00:00Z",
        "2026-03-28T10:00:00+00:00",
        "2026-03-28T07:00:00.25-03:00",
        "2026-03-29T09:00:00+23:00",
        "2026-03-27T23:59:59.999999Z",
        "1969-12-31 23:59:59.5",
        "2026-02-30",
        "2026-03-28T24:00:00",
        "2026-03-28T10:00",
        "2026-03-28T10:00:00.1234567",
        "2026-03-28Z",
        "2026-03-28\n",
        " 2026-03-28",
        "28/03/2026",
    )
] + ["1774500000"]
_LONG_TEXTS = [json.dumps("🔌" * size) for size in (10, 11, 50, 51, 60, 61, 200, 201)]
_FIELDS = {
    ("id_producto", "id", "producto", "name", "sku", "componente", "ID"): _LONG_TEXTS,
    ("precio", "price", "monto", "importe", "cantidad", "tarifa"): _NUMBERS,
    ("fecreg", "timestamp", "date"): _TIMES,
    (
        "currency",
        "moneda",
        "forma_pago",
        "payment_method",
        "cliente",
        "customer",
    ): _LONG_TEXTS,
    ("a.b", "", "payload", "seal"): [
        '"}]{\\"\\\\"',
        '{"a":{"b":{"c":{"d":{"e":[{}]}}}}}',
    ],
}
_INVALID_BODIES = [
    None,
    "",
    " \n",
    "{bad",
    "{'id': 1}",
    '{"id": 1,}',
    '[{"id": 1}',
    '{"id": 1, "price": 2} trailing',
    '{"id": 1, "price": 2},7]',
    "{}{}",
    "NaN",
    "42",
    " null ",
    '"[{}]"',
]
_EDGE_CASE_LINES = [
    "",
    " \t",
    " ",
    "[]",
    "7",
    envelope(bid("A"))[:-1],
    envelope(bid("A")) + "}",
    envelope(bid("A")) + envelope(bid("B")),
    f"[{envelope(bid('A'))}]",
    envelope({"id": "A", "tarifa": 3, "cliente": "one"}),
    envelope({"id": "A", "tarifa": 3, "cliente": "two"}),
    envelope('{"id": "A", "price": tru, "cantidad": 1}'),
    envelope('{"id": "A", "price": NaN}'),
    envelope("{'id': 'A', 'price': 1}"),
    envelope(bid("A")).replace('"e"', '"e", "extra": [1,]'),
    envelope(bid("A")).replace(
        '"e"', '"e", "seal": [], "event_no": {}, "message_id": "x"'
    ),
    envelope("[]"),
    envelope("null"),
    envelope('"{}"'),
    envelope(bid("A"), "yesterday"),
    envelope(bid("A")).replace('"e"', "5"),
    envelope(bid("A")).replace('"e"', "null"),
]


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for each table, keyed by table name."""
    rng = random.Random(7)
    prices = _generate_gold_prices(rng)
    processed_paths = [
        f"dt=2026-03-28/hour={hour:02d}/events.jsonl" for hour in (1, 1, 3, 23)
    ]
    return {
        "raw_trips": _generate_raw_trips(rng),
        "taxi_trips": _generate_gold_trips(rng),
        "raw_messages": _generate_messages(rng),
        "bronze_lines": _generate_bronze_lines(rng),
        "processed_files": [{"file_path": path} for path in processed_paths],
        "component_prices": prices,
        "component_prices_old": [{**row, "currency": "OLD"} for row in prices[:9]]
        + [gold_price("old", NOON, None)],
        "control_ejecucion": _generate_audit_rows(rng),
    }


def _generate_payload(rng: random.Random) -> str:
    if rng.random() < 1 / 3:
        return json.dumps(bid("hot", cliente=f"customer {rng.randrange(99)}"))
    fields = [("id", f'"{rng.choice("ABC")}"'), ("price", "5")][
        : rng.choice([0, 2, 2, 2])
    ]
    for _ in range(rng.randrange(4)):
        field_names, field_values = rng.choice(list(_FIELDS.items()))
        fields.append(
            (
                rng.choice(field_names),
                rng.choice(rng.choice([field_values, _MIXED_JSON_VALUES])),
            )
        )
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"


def _generate_messages(rng: random.Random) -> list[dict]:
    templates = ["{0}", " \r\n[{0},\n{1}]\t", '[[{0},7],null,[[],"{{}}"],[[{1}]],{0}]']
    bodies = [
        rng.choice(templates).format(_generate_payload(rng), _generate_payload(rng))
        for _ in range(500)
    ]
    bodies += [
        *_INVALID_BODIES,
        "[]",
        "[1,[2]]",
        "{}",
        "[" * 200 + _generate_payload(rng) + "]" * 200,
    ]
    bodies += [json.dumps([bid("A", -1), {}, {}, bid("A", "x"), {}], indent=1)]
    rng.shuffle(bodies)
    offsets = [
        timedelta(hours=h, microseconds=m)
        for h in (0, 12, 24, 36)
        for m in (-1, 0, 120000)
    ]
    rows = [
        message(i, body, NOON + rng.choice(offsets)) for i, body in enumerate(bodies)
    ]
    return [*rows, message(-1, "[]", NOON + timedelta(days=9))]


def _generate_bronze_lines(rng: random.Random) -> list[dict]:
    arrival_times = [
        "2026-03-28",
        "2026-03-28T12:00:00+00:00",
        "2026-03-28 09:00:00.5-03:00",
    ]
    lines = [
        envelope(_generate_payload(rng), rng.choice(arrival_times))
        for _ in range(1_500)
    ] + _EDGE_CASE_LINES
    rng.shuffle(lines)
    rows = [bronze_line(i, line, rng.randrange(5)) for i, line in enumerate(lines)]
    rng.shuffle(rows)
    return [*rows, bronze_line(-1, "", hour=7)]


def _generate_raw_trips(rng: random.Random) -> list[dict]:
    edge_case_amounts = [None, NAN, INF, -INF, -1.0, 0.0, 3.25]
    edge_cases = {
        "vendorid": [None, 2, 2**40],
        "tpep_pickup_datetime": [None, datetime(2025, 1, 5), datetime(1969, 12, 31)],
        "tpep_dropoff_datetime": [None, PICKUP, datetime(2026, 4, 1)],
        "passenger_count": [*edge_case_amounts, -0.5, 2.0**31 - 0.5, 2.0**31],
        "trip_distance": edge_case_amounts,
        "pulocationid": [None, 20],
        "dolocationid": [None, -1],
        "payment_type": [None, 0],
        "fare_amount": [
            *edge_case_amounts,
            -0.0,
            -14.5,
            0.0005,
            2.5e-5,
            12_500_000.0,
            1e16,
        ],
        "tip_amount": edge_case_amounts,
        "total_amount": edge_case_amounts,
    }
    start_times = [datetime(2025, 12, 31, 23, 59, 50), PICKUP, datetime(2026, 2, 1)]
    rows = []
    for row_id in rng.sample(range(10_000), 1_200):
        start = rng.choice(start_times)
        offset_seconds = rng.choice([0, rng.randrange(-1, 12), rng.randrange(100) / 8])
        override_columns = [name for name in edge_cases if rng.random() < 0.1]
        overrides = {name: rng.choice(edge_cases[name]) for name in override_columns}
        pickup = start + timedelta(seconds=offset_seconds)
        rows.append(raw_trip(row_id, pickup, periodo=f"{start:%Y-%m}", **overrides))
    return rows


def _generate_gold_trips(rng: random.Random) -> list[dict]:
    start_times = [
        datetime(2025, 11, 3),
        datetime(2025, 12, 16),
        datetime(2025, 12, 31, 22),
        PICKUP,
    ]
    rows = [
        gold_trip(
            rng.choice(start_times) + timedelta(minutes=rng.randrange(40) * 7.5),
            origin=rng.choice([10, 10, 20, 30, rng.randrange(40)]),
            destination=rng.choice([10, 20, 30]),
            fare=rng.choice(
                [0.0, 5.0, 10.0, 10.0, 20.0, 20.5, rng.randrange(4000) / 100]
            ),
            minutes=rng.choice([0.5, 7.5, 15, 40, 3_000]),
            payment_type=rng.choice([None, 1, 2]),
            passenger_count=rng.choice([0, 1, 2**31 - 1]),
            tip_amount=rng.choice([None, -1.0, 2.0]),
        )
        for _ in range(700)
    ]
    rows += [
        gold_trip(tip_amount=9.0, load_ts=RUN_TIME),
        gold_trip(fare=INF, trip_distance=INF, total_amount=None),
        gold_trip(
            datetime(1969, 12, 31, 23, 44, 59, 1), origin=99, destination=98, minutes=20
        ),
    ]
    return list({row["trip_key"]: row for row in rows}.values())


def _generate_gold_prices(rng: random.Random) -> list[dict]:
    start = datetime(2026, 3, 13, tzinfo=timezone.utc)
    rows = []
    for i in range(900):
        minutes = rng.choice([0, 1, 2, 5, 6]) * 1_440 + rng.randrange(12) * 30
        jitter = rng.choice([0, 0, 0, 1, -1])
        event_time = start + timedelta(
            minutes=rng.choice([0, minutes, minutes]), microseconds=jitter
        )
        delay = timedelta(seconds=rng.choice([-0.5, 0, 59.5, 60, 3_600, 86_400, i]))
        rows.append(
            gold_price(
                rng.choice(["1", "1", "2", " 2", f"rare {rng.randrange(60)}"]),
                event_time,
                rng.choice(
                    [None, 0.0, INF, 1e15, 0.1, 5.0, 5.0, 10.0, 10.0, 19.99, 20.0]
                ),
                event_key=md5(i),
                component_name=rng.choice([None, "", "1", "Part", "part", "Ｚ", "🔌"]),
                currency=rng.choice([None, "", "CLP"]),
                cantidad=rng.choice([None, None, -3, 0, 2**31 - 1]),
                monto=rng.choice([None, None, -7.5, 100.25]),
                forma_pago=rng.choice([None, "", "Débito", "Débito"]),
                cliente=rng.choice([None, "", " ", "one", "One", f"customer {i % 30}"]),
                received_at=event_time + delay,
            )
        )
    existing_row = gold_price("A", NOON, 5.0, cliente="stored first", load_ts=RUN_TIME)
    return [
        *rows,
        existing_row,
        gold_price("early", datetime(1969, 12, 31, 23, tzinfo=timezone.utc), 1.0),
    ]


def _generate_audit_rows(rng: random.Random) -> list[dict]:
    batch_runs = [
        ("batch_taxi_2025-11", "EXITOSO"),
        ("batch_taxi_2025-12", "EXITOSO"),
        ("batch_taxi_2025-12", "ERROR"),
        ("batch_taxi_2026-01", "ERROR"),
        ("batch_taxi_2026-01 ", "EXITOSO"),
        ("batchXtaxiX2026-01", "EXITOSO"),
        ("batch_taxi_", "ERROR"),
    ]
    streaming_runs = [
        ("streaming_api_1", rng.choice(["EXITOSO", "ERROR", "ERROR"]))
        for _ in range(400)
    ]
    return [
        audit_row(
            row_id,
            *run,
            fecha_ejecucion=NOON + timedelta(hours=rng.choice([0, rng.randrange(60)])),
            registros_leidos=rng.choice([None, 0, 9]),
            registros_cargados=rng.choice([None, 4]),
            registros_rechazados=rng.choice([None, 1]),
        )
        for row_id, run in enumerate(batch_runs + streaming_runs)
    ]
