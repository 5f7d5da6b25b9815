"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from meterlake.cleaning.envelopes import to_bronze_lines
from meterlake.cleaning.prices import get_valid_events
from meterlake.functions import payloads
from meterlake.plans import run_reports, trip_cleaning, trip_reports
from tests.rows import bid, bronze_line, envelope, create_df, values


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_route_fares_prunes_key_hash_and_tip_column(spark, thin_folder, explain):
    plan = explain(trip_cleaning.raw_route_fares(spark, thin_folder))
    assert "md5" not in plan and "tip_amount" not in plan


def test_lines_are_parsed_once_without_python_udfs_or_shuffles(
    spark, thin_folder, explain
):
    lines_df = spark.read.parquet(f"{thin_folder}/bronze_lines.parquet")
    messages_df = spark.read.parquet(f"{thin_folder}/raw_messages.parquet")
    for df in (
        get_valid_events(lines_df).filter("price > 1"),
        to_bronze_lines(messages_df),
    ):
        plan = explain(df)
        assert plan.count('{"items":[') == 1
        assert "Python" not in plan and count_operators(plan, "Exchange") == 0


def test_missing_fields_do_not_trigger_reparsing(spark):
    fields = F.create_map(
        F.lit("id"), F.col("id").cast("string"), F.lit("moneda"), F.lit(None)
    )
    parsed_df = spark.range(1).select(
        fields.alias("fields"),
        F.lit("").alias("line_text"),
        F.lit("").alias("stand_in"),
    )
    error_expr = F.raise_error("parsed again").cast("map<string, variant>")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(payloads, "typed_fields", lambda: error_expr)
        texts = F.transform(F.lit(["id", "moneda", "cliente", None]), payloads.text_of)
    assert parsed_df.select(texts).first()[0] == ["0", None, None, None]


def test_placeholder_is_set_only_for_lines_that_may_exceed_parser_limits(spark):
    # Synthetic payloads: the first is long but within parser limits; the others exceed the limits
    # on number length, nesting depth and field name length.
    extras = [
        f'"note": "{"x " * 900}"',
        f'"n": {"7" * 1100}',
        f'"n": {"[" * 1100}{"]" * 1100}',
    ]
    extras.append(f'"{"k" * 60_000}": 1')
    texts = [envelope(bid("A")).replace('"id"', f'{extra}, "id"') for extra in extras]
    lines_df = create_df(
        spark, "bronze_lines", [bronze_line(n, text) for n, text in enumerate(texts)]
    )
    events_df = get_valid_events(lines_df).withColumn(
        "replaced", F.col("stand_in").isNotNull()
    )
    assert values(events_df, "line_id", "replaced") == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]


def test_line_validation_codegen_stays_under_jit_method_size_limit(
    spark, thin_folder, capsys
):
    get_valid_events(spark.read.parquet(f"{thin_folder}/bronze_lines.parquet")).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_top_zones_prunes_columns_and_avoids_global_sort(spark, thin_folder, explain):
    plan = explain(trip_reports.top_zones(spark, thin_folder))
    assert "ReadSchema: struct<pu_location_id:bigint,pickup_hour:int>" in plan
    assert count_operators(plan, "TakeOrderedAndProject") == 1


@pytest.mark.parametrize(
    "query",
    [
        run_reports.run_history,
        trip_reports.trips_in_progress,
        trip_reports.fare_outliers,
    ],
)
def test_ordered_reports_partition_by_slice_without_cross_joins(
    spark, thin_folder, explain, query
):
    plan = explain(query(spark, thin_folder))
    assert "hashpartitioning(_slice" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("query", [run_reports.run_history])
def test_ordered_report_scans_once_after_sampling(spark, thin_folder, explain, query):
    report_df = query(spark, thin_folder)
    report_df.collect()
    final_plan = explain(report_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan
