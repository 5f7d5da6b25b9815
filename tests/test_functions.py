"""Compare the column functions with plain Python equivalents. All input strings are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.cleaning.prices import clean_lines
from meterlake.functions.json_limits import is_json_of_any_size
from meterlake.functions.json_text import is_blank, is_json, outermost_objects
from meterlake.functions.keys import receipt_id, trip_key
from meterlake.functions.numbers import key_form, parse_number, parse_whole_number
from meterlake.functions.times import parse_time, utc_text
from meterlake.sources.snapshot import Snapshot
from tests.rows import INF, NAN, NOON, bronze_line, envelope, create_df, values

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

tricky_text = st.text('{}[]",:\\ \né🔌', max_size=4)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | tricky_text,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(tricky_text, inner, max_size=2),
    max_leaves=8,
)


def apply(spark, function, inputs) -> list:
    df = spark.createDataFrame(pa.table({"x": list(inputs)}))
    return df.select(function(F.col("x"))).toArrow().column(0).to_pylist()


def attempt(convert, text):
    try:
        return float(convert(text))
    except ValueError:
        return None


def walk(value):
    if isinstance(value, list):
        return [obj for item in value for obj in walk(item)]
    return [value] if isinstance(value, dict) else []


def test_key_form_matches_repr_at_notation_boundaries(spark):
    numbers = [
        0.0,
        -0.0,
        18.0,
        0.001,
        0.0005,
        0.0001,
        9.9e-5,
        2.5e-5,
        9999999.0,
        1e7,
        12500000.0,
    ]
    numbers += [
        12345678.9,
        9999999999999998.0,
        1e16,
        2e23,
        1e100,
        5e-324,
        INF,
        -INF,
        NAN,
    ]
    assert apply(spark, key_form, numbers) == [repr(number) for number in numbers]


@few_large_examples
@given(st.lists(st.floats(), min_size=200, max_size=200))
def test_key_form_returns_shortest_round_trip_decimal(spark, numbers):
    assert apply(spark, key_form, numbers) == [repr(number) for number in numbers]


def test_key_form_matches_repr_across_double_range(spark):
    rng = np.random.default_rng(1)
    numbers = rng.integers(0, 2**64, 3000, np.uint64).view(np.float64).tolist()
    numbers += (10.0 ** rng.uniform(-12, 24, 30_000)).tolist()
    numbers += [2.0**power for power in range(-1074, 1024)] + [4.708197361606035e18]
    numbers += [float(f"1e{power}") for power in range(-323, 309)] + [
        1.7976931348623157e308
    ]
    assert apply(spark, key_form, numbers) == [repr(number) for number in numbers]


def test_numbers_in_ids_are_formatted_consistently_at_any_depth(spark):
    ids = ["12500000.5", '[12500000.5, {"1.5E7": 1e-7}, "2.5E9"]']
    ids += ["1e400", "[-1e400]", '["Infinity"]']
    texts = (envelope(f'{{"id": {text}, "price": 1}}') for text in ids)
    lines = [bronze_line(*indexed_text) for indexed_text in enumerate(texts)]
    actual = values(
        clean_lines(create_df(spark, "bronze_lines", lines)), "line_id", "component_id"
    )
    expected_ids = [json.dumps(json.loads(text), separators=(",", ":")) for text in ids]
    assert actual == list(enumerate(expected_ids))


@few_large_examples
@given(st.lists(st.text("019_.e+- ", max_size=5), min_size=200, max_size=200))
def test_number_parsing_matches_python(spark, texts):
    texts = [*texts, "120f", "1d", "0x1p3", "12,5", "\xa07\n"]
    texts += ["-INF", "+Infinity", "infinit", "1e999"]
    assert apply(spark, parse_number, texts) == [attempt(float, text) for text in texts]
    assert apply(spark, parse_whole_number, texts) == [
        attempt(int, text) for text in texts
    ]


def test_parse_number_accepts_signed_and_mixed_case_nan(spark):
    assert all(
        apply(
            spark, lambda text: F.isnan(parse_number(text)), ["nan", "-NaN", " +NAN "]
        )
    )


def test_parse_time_accepts_valid_timestamps(spark):
    texts = [
        "2024-02-29",
        "2026-03-28 10:00:00",
        "2026-03-28T10:00:00.5Z",
        "2026-03-28T10:00:00.123456-03:30",
        "2026-03-28T10:00:00+23:59",
        "2026-03-28T10:00:00-19:30",
        "1582-10-10",
    ]
    expected = [datetime.fromisoformat(text) for text in texts]
    expected = [ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc) for ts in expected]
    assert apply(spark, parse_time, texts) == expected


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    texts = [
        "2026-02-29",
        "0000-01-01",
        "2026-3-8",
        "2026-03",
        "1774500000",
        "28/03/2026",
        "now",
    ]
    texts += [
        "2026-03-28T10:00",
        "2026-03-28T24:00:00",
        "2026-03-28T10:00:60",
        "2026-03-28\n",
    ]
    texts += [
        "2026-03-28T10:00:00+24:00",
        "2026-03-28T10:00:00 UTC",
        "2026-03-28T10:00:00.",
        None,
    ]
    assert apply(spark, parse_time, texts) == [None] * len(texts)


def test_utc_text_matches_isoformat(spark):
    timestamps = [NOON.replace(microsecond=micros) for micros in (0, 1, 120_000)]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc))
    assert apply(spark, utc_text, timestamps) == [ts.isoformat() for ts in timestamps]


def test_trip_keys_match_existing_gold_keys(spark, sample_folder):
    key_cols = (
        "vendor_id",
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
    )
    trips_df = Snapshot(spark, sample_folder).read("taxi_trips")
    assert trips_df.filter(
        trip_key(*map(F.col, key_cols)) != F.col("trip_key")
    ).isEmpty()


def test_receipt_ids_are_unique_v3_uuids(spark):
    ids = apply(
        spark, lambda n: receipt_id(n % 30, F.lit(NOON), F.floor(n / 30)), range(900)
    )
    assert len(set(ids)) == 900
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 3 for text in ids
    )


def test_is_json_requires_single_complete_value(spark):
    valid = ["{}", " [ ]\n", "null", "0", '"x"', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{} {}",
        "{}]",
        "{},0]",
        "1,2",
        "[1",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
    ]
    assert apply(spark, is_json, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


@few_large_examples
@given(st.lists(json_values, min_size=40, max_size=40), st.sampled_from([None, 1]))
def test_is_json_of_any_size_matches_python_parser(spark, bodies, indent):
    def is_parseable(text: str) -> bool:
        return attempt(lambda text: json.loads(text) is None, text) is not None

    rng = random.Random(1)
    texts = ["", "][", "1],[2", "[]]["]
    for text in (json.dumps(body, indent=indent) for body in bodies):
        offsets = rng.choices(range(len(text)), k=30)
        texts += [
            text[:n] + rng.choice('[]{}",:\\ 0-e\n') + text[n + n % 2 :]
            for n in offsets
        ]
        texts += [text, text + text, text[1:], text[:-1]]
    assert apply(spark, is_json_of_any_size, texts) == list(map(is_parseable, texts))


def test_is_blank_detects_empty_and_whitespace_strings(spark):
    assert apply(spark, is_blank, ["", " \t\r", "　", " . "]) == [
        True,
        True,
        True,
        False,
    ]


@few_large_examples
@given(st.lists(json_values, min_size=40, max_size=40), st.sampled_from([None, 1]))
def test_outermost_objects_matches_depth_first_traversal(spark, bodies, indent):
    actual = apply(
        spark, outermost_objects, [json.dumps(body, indent=indent) for body in bodies]
    )
    assert [list(map(json.loads, texts)) for texts in actual] == list(map(walk, bodies))


@pytest.mark.parametrize("depth", [1, 4, 5, 300])
def test_outermost_objects_extracts_all_events_at_any_depth(spark, depth):
    nested = '{"}": ' * depth + "[]" + "}" * depth
    body = "[" * depth + f'{{"n": 7.0}}, "{{", {nested}' + "]" * (depth - 1) + ", {}]"
    assert apply(spark, outermost_objects, [body]) == [['{"n": 7.0}', nested, "{}"]]


def test_outermost_objects_splits_large_bodies_without_truncation(spark):
    events = [{"note": '\\"' * 100_000}, *({"n": n} for n in range(20_000))]
    [actual] = apply(spark, outermost_objects, [json.dumps(events)])
    assert list(map(json.loads, actual)) == events
