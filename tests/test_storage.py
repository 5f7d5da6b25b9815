"""Tests for Parquet tables, database tables and tables that support upserts."""

from __future__ import annotations

import sys
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from meterlake import session
from meterlake.jobs.migration import migrate
from meterlake.reports.gold_quality import count_constraint_violations
from meterlake.schemas import BUSINESS_COLUMNS, PRICES
from meterlake.sources.database import DatabaseTable, create_embedded_database
from meterlake.sources.lake import Lake
from meterlake.sources.snapshot import Snapshot
from tests.comparison import assert_same_table
from tests.rows import (
    INF,
    NOON,
    PICKUP,
    arrow_table,
    audit_row,
    create_df,
    gold_price,
    gold_trip,
    values,
    write_snapshot,
    write_table,
)


@pytest.fixture(params=["parquet", "database"])
def any_lake(request, spark, tmp_path) -> Lake:
    database = create_embedded_database(spark) if request.param == "database" else None
    return Lake.at(spark, str(tmp_path / "it's a lake"), gold_database=database)


def test_trips_round_trip_without_duplicates(spark, any_lake):
    trips = [
        gold_trip(
            PICKUP.replace(microsecond=123_456), tip_amount=None, payment_type=None
        ),
        gold_trip(PICKUP.replace(month=3, day=8, hour=2), fare=INF, total_amount=-INF),
        gold_trip(PICKUP.replace(year=9999, month=12, day=31), fare=sys.float_info.max),
    ]
    any_lake.create_tables()
    assert any_lake.trips.append_unseen(create_df(spark, "taxi_trips", trips[:1])) == 1
    any_lake.create_tables()
    updated_trips = [{**trips[0], "tip_amount": 5.0}, *trips[1:]]
    assert (
        any_lake.trips.append_unseen(create_df(spark, "taxi_trips", updated_trips)) == 2
    )
    assert (
        any_lake.trips.append_unseen(create_df(spark, "taxi_trips", updated_trips)) == 0
    )
    assert any_lake.trips.append_unseen(create_df(spark, "taxi_trips", [])) == 0
    assert_same_table(any_lake.trips.read(), arrow_table("taxi_trips", trips))


def test_migration_adds_only_missing_columns(spark, any_lake):
    old = gold_price("🔌" * 60, NOON, 1.0)
    new = gold_price("B", NOON, None, cliente="c", cantidad=2)
    legacy_table = replace(any_lake.prices, spec=PRICES.without(BUSINESS_COLUMNS))
    legacy_table.create()
    legacy_table.append(create_df(spark, "component_prices_old", [old]))

    assert migrate(any_lake)["component_prices"] == list(BUSINESS_COLUMNS)
    assert not any(migrate(any_lake).values())
    any_lake.prices.append_unseen(
        create_df(spark, "component_prices", [{**old, "monto": 9.0}, new])
    )
    stored_df = any_lake.sql("SELECT * FROM component_prices")
    assert_same_table(stored_df, arrow_table("component_prices", [old, new]))


def test_database_load_scans_only_keys_in_batch_time_range(spark, tmp_path):
    table = Lake.at(
        spark, str(tmp_path), gold_database=create_embedded_database(spark)
    ).trips
    table.create()
    misdated_trip = {
        **gold_trip(fare=1.0),
        "pickup_datetime": PICKUP + timedelta(days=40),
    }
    table.append(create_df(spark, "taxi_trips", [gold_trip(), misdated_trip]))
    batch_df = create_df(
        spark, "taxi_trips", [gold_trip(fare=fare) for fare in (14.5, 1.0, 2.0)]
    )
    assert table._scan(table._extent(batch_df)[1]).count() == 1
    assert table.append_unseen(batch_df) == 1 and table.read().count() == 3


def test_database_rejects_duplicate_keys(spark, tmp_path):
    table = Lake.at(
        spark, str(tmp_path), gold_database=create_embedded_database(spark)
    ).trips
    table.create()
    table.append(create_df(spark, "taxi_trips", [gold_trip()]))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(create_df(spark, "taxi_trips", [gold_trip()]))


def test_writes_respect_transaction_size_and_connection_limits(spark, tmp_path):
    database = replace(
        create_embedded_database(spark), rows_per_transaction=40, write_connections=3
    )
    table = Lake.at(spark, str(tmp_path), gold_database=database).trips
    df = create_df(spark, "taxi_trips", [gold_trip(fare=float(n)) for n in range(130)])
    counts = [
        batch.groupBy(F.spark_partition_id()).count()
        for batch in table._in_waves(df, 130)
    ]
    assert [values(counts_df, "count") for counts_df in counts] == [[40, 40, 40], [10]]
    table.create()
    assert table.append(df) == table.read().count() == 130


def test_partial_insert_failure_retries_remaining_rows(spark, tmp_path, monkeypatch):
    original_insert = DatabaseTable._insert
    batch_sizes = []

    def commit_one_row_then_fail(self, df):
        batch_sizes.append(df.count())
        original_insert(self, df.limit(1))
        return original_insert(self, df) if batch_sizes[-1] > 1 else 1

    monkeypatch.setattr(DatabaseTable, "_insert", commit_one_row_then_fail)
    table = Lake.at(
        spark, str(tmp_path), gold_database=create_embedded_database(spark)
    ).trips
    table.create()
    assert (
        table.append_unseen(
            create_df(spark, "taxi_trips", [gold_trip(), gold_trip(fare=1.0)])
        )
        == 2
    )
    assert batch_sizes == [2, 1] and table.read().count() == 2


def test_constraint_violations_are_counted(spark):
    events = [gold_price("A", NOON, 1.0)] * 3 + [
        gold_price("B", NOON, 1.0, load_ts=None)
    ]
    events.append(gold_price("C", NOON, 1.0, currency="Chilean pesos"))
    actual_df = count_constraint_violations(
        PRICES, create_df(spark, "component_prices", events)
    )
    assert values(
        actual_df.filter("n_violations > 0"), "column_name", "rule", "n_violations"
    ) == [
        ("currency", "max_length", 1),
        ("event_key", "unique", 2),
        ("load_ts", "not_null", 1),
    ]


def test_new_catalog_discovers_existing_partitions(spark, lake):
    lake.create_tables()
    events = [gold_price("A", NOON + timedelta(days=day), 1.0) for day in range(3)]
    lake.prices.append(create_df(spark, "component_prices", events))
    Lake.at(spark, lake.root, catalog_database="reopened").create_tables()
    actual_df = spark.sql(
        "SELECT * FROM reopened.component_prices WHERE event_date > '2026-03-28'"
    )
    assert values(actual_df, "event_date") == [date(2026, 3, 29), date(2026, 3, 30)]


def test_load_reads_only_target_partitions(spark, lake, tmp_path):
    lake.create_tables()
    corrupt_file = (
        tmp_path / "lake/gold/component_prices/event_date=2020-01-01/part-0.parquet"
    )
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("made up for the test: reading this as Parquet would fail")
    assert lake.prices.append_unseen(
        create_df(spark, "component_prices", [gold_price("A", NOON, 1.0)])
    )


def test_load_deduplicates_against_restored_keys_with_different_timestamps(
    spark, lake, tmp_path
):
    event = gold_price("A", NOON, 1.0)
    trip = gold_trip()
    snapshot_dir = write_snapshot(
        tmp_path / "snapshot",
        component_prices=[{**event, "event_timestamp": NOON + timedelta(hours=13)}],
        taxi_trips=[{**trip, "pickup_datetime": PICKUP + timedelta(days=40)}],
    )
    Snapshot(spark, snapshot_dir).restore(lake, "component_prices", "taxi_trips")
    assert lake.prices.append_unseen(create_df(spark, "component_prices", [event])) == 0
    assert lake.trips.append_unseen(create_df(spark, "taxi_trips", [trip])) == 0


def test_load_into_restored_lake_reads_only_nearby_date_partitions(
    spark, lake, tmp_path
):
    events = [gold_price("A", NOON - timedelta(days=day), 1.0) for day in range(9)]
    snapshot_dir = write_snapshot(tmp_path / "snapshot", component_prices=events)
    Snapshot(spark, snapshot_dir).restore(lake, "component_prices")
    for path in (tmp_path / "lake/gold").rglob("*.parquet"):
        if path.parent.name < "event_date=2026-03-26":
            path.write_text("made up for the test: reading this as Parquet would fail")
    batch_df = create_df(
        spark, "component_prices", [events[0], gold_price("B", NOON, 1.0)]
    )
    assert lake.prices.append_unseen(batch_df) == 1


def test_staged_files_from_crashed_write_are_never_committed(spark, lake, tmp_path):
    staged = "_temporary/0/task_202604010000_0001_m_000000/pickup_month=2026-01-01/part-0.parquet"
    write_table(tmp_path / "lake/gold/taxi_trips" / staged, "taxi_trips", [gold_trip()])
    lake.create_tables()
    assert lake.trips.append_unseen(create_df(spark, "taxi_trips", [gold_trip()])) == 1
    assert lake.trips.read().count() == 1


def test_audit_table_supports_concurrent_appends(spark, lake):
    lake.create_tables()
    dfs = [
        create_df(spark, "control_ejecucion", [audit_row(n, "run", "ERROR")])
        for n in range(8)
    ]
    session.run_concurrently(spark, (partial(lake.audit.append, df) for df in dfs))
    assert values(lake.audit.read(), "id") == list(range(8))


def create_key_totals_df(spark, **totals):
    values_sql = ", ".join(f"('{key}', {total}L)" for key, total in totals.items())
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS pairs (key, total)")


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(spark, "x")
