"""Recovery drills: interrupt a load on a trial lake, rerun it, and report the stored results.

Jobs need no drill-specific logic. Faults are injected through a lake in which writes to one table
fail.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.times import hour_partition_columns
from meterlake.jobs.catch_up import catch_up, pending_files
from meterlake.jobs.trip_load import load_month
from meterlake.plans.cleaning_sql import CLEAN_MESSAGES_SQL, build_new_events_sql
from meterlake.plans.price_loads import PENDING_EVENTS_SQL
from meterlake.plans.trial import (
    TRIAL_TIME,
    get_added_prices,
    create_results_df,
    create_trial_lake,
)
from meterlake.plans.trip_loads import UNSEEN_TRIPS_SQL
from meterlake.sources import event_files, quarantine
from meterlake.sources.lake import Lake, utc_now
from meterlake.sources.snapshot import Snapshot
from meterlake.sources.tables import ParquetTable
from meterlake.streaming import runner
from meterlake.streaming.intake import start_intake
from meterlake.streaming.live_load import load_waiting_lines, load_waiting_messages


class WriteRefused(RuntimeError):
    """Raised on a write to a table that a drill has made unavailable."""


class _UnavailableTable(ParquetTable):
    def append(self, rows: DataFrame) -> int:
        raise WriteRefused(f"{self.spec.name} takes no writes during the drill.")

    def append_unseen(
        self, rows: DataFrame, sizes: Mapping[str, int] | None = None
    ) -> int:
        return self.append(rows)


@contextmanager
def unavailable(lake: Lake, table: str | None) -> Iterator[Lake]:
    """Yield a lake in which writes to ``table`` (``trips``, ``prices`` or ``audit``) fail.

    The injected error exits the block and is suppressed. If Gold is unavailable, the load fails
    and records the failure. An unavailable audit table simulates a crash: Gold is written, but no
    audit row records it.
    """
    overrides = (
        {table: _UnavailableTable(**vars(getattr(lake, table)))} if table else {}
    )
    try:
        yield replace(lake, **overrides)
    except WriteRefused:
        pass
    except StreamingQueryException as error:
        if WriteRefused.__name__ not in str(error):
            raise


class _LatestAuditReader:
    """Reads the audit row written by the latest attempt, if any."""

    def __init__(self, lake: Lake, *columns: str):
        self._lake = lake
        self._columns = columns
        self._last_id = 0

    def next_row(self) -> tuple:
        new_row = self._lake.audit.read().filter(F.col("id") > self._last_id).first()
        if new_row is None:
            return (None,) * len(self._columns)
        self._last_id = new_row["id"]
        return tuple(new_row[name] for name in self._columns)


class _CachedRowCounter:
    """Caches a table's row count until its file list changes, since data files are immutable."""

    def __init__(self, table: ParquetTable):
        self._table = table
        self._files = set()
        self._count = 0

    def current(self) -> int:
        rows = self._table.read()
        current_files = set(rows.inputFiles())
        if current_files != self._files:
            self._files, self._count = current_files, rows.count()
        return self._count


def trip_load_restart(
    spark: SparkSession, folder: str, period: str = "2026-02"
) -> DataFrame:
    """Run a monthly load four times: with Gold down, crashing after Gold, then twice normally.

    Returns the audit row and Gold's row and distinct key counts after each attempt.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot, "taxi_trips")
    audit = _LatestAuditReader(lake, "estado", "registros_leidos", "registros_cargados")
    attempts = []
    for attempt, failing_table in enumerate(["trips", "audit", None, None], start=1):
        with unavailable(lake, failing_table) as faulty_lake:
            load_month(faulty_lake, snapshot.path("raw_trips"), period)
        gold_counts = (
            lake.trips.read().agg(F.count("*"), F.count_distinct("trip_key")).first()
        )
        attempts.append((attempt, *audit.next_row(), *gold_counts))
    return create_results_df(
        spark,
        attempts,
        "attempt int, estado string, registros_leidos bigint, registros_cargados bigint,"
        " gold_rows bigint, gold_keys bigint",
    )


TRIP_LOAD_RESTART_SQL = f"""
WITH {UNSEEN_TRIPS_SQL}, attempts AS (
    SELECT *, (SELECT count(*) FROM raw_trips WHERE periodo = '2026-02') AS n_read,
           (SELECT count(*) FROM taxi_trips)
           + (SELECT count(*) FROM unseen_trips WHERE periodo = '2026-02' AND attempt > 1) AS n_gold
    FROM (VALUES (1, 'ERROR'), (2, NULL), (3, 'EXITOSO'), (4, NULL)) AS planned (attempt, estado)
)
SELECT attempt, estado, if(estado IS NULL, NULL, n_read) AS registros_leidos,
       if(estado IS NULL, NULL, 0)::BIGINT AS registros_cargados,
       n_gold AS gold_rows, n_gold AS gold_keys
FROM attempts
"""


def price_catch_up_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the catch-up job three times, with Gold unavailable on the first attempt.

    Returns, per attempt, the number of hourly files pending beforehand, the audit row and Gold's
    row count afterwards.
    """
    lake = create_trial_lake(
        Snapshot(spark, folder), "bronze_lines", "component_prices"
    )
    counters = [
        f"registros_{name}"
        for name in ("leidos", "rechazados", "duplicados", "cargados")
    ]
    audit = _LatestAuditReader(lake, "estado", *counters)
    gold_counter = _CachedRowCounter(lake.prices)
    attempts = []
    for attempt, failing_table in enumerate(["prices", None, None], start=1):
        # Count partitions, since a snapshot's hourly file may be restored as several part files.
        partitions = (
            pending_files(lake)
            .select(event_files.extract_partition_path("file_path"))
            .distinct()
        )
        pending_count = partitions.count()
        with unavailable(lake, failing_table) as faulty_lake:
            catch_up(faulty_lake)
        attempts.append(
            (attempt, pending_count, *audit.next_row(), gold_counter.current())
        )
    count_fields = ", ".join(f"{name} bigint" for name in (*counters, "gold_rows"))
    schema = f"attempt int, pending_files bigint, estado string, {count_fields}"
    return create_results_df(spark, attempts, schema)


PRICE_CATCH_UP_RESTART_SQL = f"""
WITH {PENDING_EVENTS_SQL}, backlog AS (
    SELECT count(event_key) AS n_loadable, count(DISTINCT event_key) AS n_keys,
           (SELECT count(*) FROM lines ANTI JOIN processed_files USING (file_path)) AS n_read,
           (SELECT count(*) FROM ({build_new_events_sql("pending_events")})) AS n_new,
           (SELECT count(DISTINCT file_path) FROM bronze_lines
            ANTI JOIN processed_files USING (file_path)) AS n_files
    FROM pending_events
), attempts AS (
    SELECT *, attempt < 3 AND n_files > 0 AS ran
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM backlog)
)
SELECT attempt, if(ran, n_files, 0) AS pending_files,
       if(ran, if(attempt = 1, 'ERROR', 'EXITOSO'), NULL) AS estado,
       if(ran, n_read, NULL) AS registros_leidos,
       if(ran, n_read - n_loadable, NULL) AS registros_rechazados,
       if(ran, n_loadable - n_keys, NULL) AS registros_duplicados,
       if(ran, if(attempt = 1, 0, n_new), NULL) AS registros_cargados,
       (SELECT count(*) FROM component_prices) + if(attempt = 1, 0, n_new) AS gold_rows
FROM attempts
"""


def price_live_restart(
    spark: SparkSession,
    folder: str,
    crash_at: datetime = datetime(2026, 3, 29, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Crash the live load after writing messages before ``crash_at``, then restart with all input.

    Returns counts of Bronze events, quarantined messages and new Gold rows per arrival date.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot, "component_prices")
    messages = snapshot.read("raw_messages")
    inbox_path = lake.path("inbox")
    is_before_crash = F.col("received_at") < crash_at
    for arrival_filter, failing_table in (
        (is_before_crash, "audit"),
        (~is_before_crash, None),
    ):
        messages.filter(arrival_filter).write.parquet(inbox_path, mode="append")
        stream = spark.readStream.schema(messages.schema).parquet(inbox_path)
        with unavailable(lake, failing_table) as faulty_lake:
            load_waiting_messages(faulty_lake, stream)

    arrival_date = hour_partition_columns("received_at")["dt"]
    layer_records = (
        event_files.read_intake(lake)
        .withColumns(event_files.extract_partition_columns("file_path"))
        .select("dt", F.lit("bronze").alias("layer"))
        .union(quarantine.read_messages(lake).select("dt", F.lit("quarantine")))
        .union(get_added_prices(lake, snapshot).select(arrival_date, F.lit("gold")))
        .union(messages.select(arrival_date, F.lit("inbox")))
    )
    return layer_records.groupBy("dt").agg(
        F.count_if(F.col("layer") == "bronze").alias("bronze_events"),
        F.count_if(F.col("layer") == "quarantine").alias("quarantined_messages"),
        F.count_if(F.col("layer") == "gold").alias("gold_added"),
    )


PRICE_LIVE_RESTART_SQL = f"""
WITH {CLEAN_MESSAGES_SQL}
SELECT strftime(received_at, '%Y-%m-%d') AS dt, count(event_no) AS bronze_events,
       count(motivo) AS quarantined_messages, count(event_key) AS gold_added
FROM (
    SELECT received_at, motivo FROM routed_messages
    UNION ALL BY NAME SELECT received_at, event_no FROM message_events
    UNION ALL BY NAME SELECT received_at, event_key FROM ({build_new_events_sql("checked_message_events")})
)
GROUP BY dt
"""


def price_outage_recovery(
    spark: SparkSession, folder: str, outage_date: str = "2026-03-29"
) -> DataFrame:
    """Skip one day of Bronze events in the live load, then backfill it with the catch-up job.

    Returns the events added to Gold and which of the two jobs loaded each one.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot, "component_prices")
    runner.finish(*start_intake(lake, snapshot.stream("raw_messages")))
    is_outage_date = (
        event_files.extract_partition_columns("file_path")["dt"] == outage_date
    )
    load_waiting_lines(lake, event_files.stream_intake(lake).filter(~is_outage_date))
    catch_up(replace(lake, clock=utc_now))

    loaded_by = F.when(F.col("load_ts") == TRIAL_TIME, "live").otherwise("catch_up")
    columns = (
        "event_key",
        "component_id",
        "price",
        "cliente",
        "event_timestamp",
        "received_at",
    )
    return get_added_prices(lake, snapshot).select(
        *columns, loaded_by.alias("loaded_by")
    )


PRICE_OUTAGE_RECOVERY_SQL = f"""
WITH {CLEAN_MESSAGES_SQL}, landed AS (
    SELECT *, received_at::DATE = '2026-03-29' AS missed FROM checked_message_events
)
SELECT event_key, component_id, price, cliente, event_timestamp, received_at,
       if(missed, 'catch_up', 'live') AS loaded_by
FROM ({build_new_events_sql("landed", "missed, position")})
"""
