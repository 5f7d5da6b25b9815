"""Reports on the runs recorded in the audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.reports import runs
from meterlake.sources.snapshot import Snapshot


def _read_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read("control_ejecucion")


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all runs, numbered from newest to oldest."""
    return runs.run_history(_read_audit(spark, folder))


RUN_HISTORY_SQL = """
SELECT id, row_number() OVER (ORDER BY fecha_ejecucion DESC, id DESC) AS row_no,
       * EXCLUDE (id, detalle)
FROM control_ejecucion
"""


def quality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the loaded, rejected and duplicate record counts across all runs."""
    return runs.quality_totals(_read_audit(spark, folder))


QUALITY_TOTALS_SQL = """
SELECT count(*) AS n_runs,
       coalesce(sum(registros_cargados), 0)::BIGINT AS total_cargados,
       coalesce(sum(registros_rechazados), 0)::BIGINT AS total_rechazados,
       coalesce(sum(registros_duplicados), 0)::BIGINT AS total_duplicados
FROM control_ejecucion
"""


def daily_run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure counts and reject rates per day and load type."""
    return runs.daily_run_quality(_read_audit(spark, folder))


DAILY_RUN_QUALITY_SQL = """
SELECT fecha_ejecucion::DATE AS run_date, tipo, count(*) AS n_runs,
       count(*) FILTER (estado = 'ERROR') AS n_errors,
       coalesce(sum(registros_leidos), 0)::BIGINT AS leidos,
       coalesce(sum(registros_cargados), 0)::BIGINT AS cargados,
       coalesce(sum(registros_rechazados), 0)::BIGINT AS rechazados,
       coalesce(sum(registros_duplicados), 0)::BIGINT AS duplicados,
       rechazados / nullif(leidos, 0) AS reject_rate
FROM control_ejecucion GROUP BY run_date, tipo
"""


def run_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive failed runs of each load type into outages."""
    return runs.run_outages(_read_audit(spark, folder))


RUN_OUTAGES_SQL = """
WITH runs AS (
    SELECT *, lead(fecha_ejecucion) OVER in_order AS next_time,
           count(*) FILTER (estado != 'ERROR') OVER in_order AS stretch
    FROM control_ejecucion WINDOW in_order AS (PARTITION BY tipo ORDER BY fecha_ejecucion, id)
)
SELECT first(id ORDER BY fecha_ejecucion, id) AS first_id, tipo,
       min(fecha_ejecucion) AS started_at, max(fecha_ejecucion) AS last_error_at,
       last(next_time ORDER BY fecha_ejecucion, id) AS recovered_at, count(*) AS n_runs,
       coalesce(sum(registros_leidos), 0)::BIGINT AS rows_read
FROM runs WHERE estado = 'ERROR' GROUP BY tipo, stretch
"""


def months_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """List the months in the raw trip data, flagging those with no successful run yet."""
    return runs.months_to_load(
        Snapshot(spark, folder).read("raw_trips"), _read_audit(spark, folder)
    )


MONTHS_TO_LOAD_SQL = """
SELECT periodo, count(id) AS n_runs, max(fecha_ejecucion) AS last_run,
       count(*) FILTER (estado = 'EXITOSO') = 0 AS needs_load
FROM (SELECT DISTINCT periodo FROM raw_trips)
LEFT JOIN control_ejecucion ON proceso = 'batch_taxi_' || periodo
GROUP BY periodo
"""


def trip_audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly trip counts in Gold with the loaded counts in the audit table."""
    trips = Snapshot(spark, folder).read("taxi_trips")
    return runs.trip_reconciliation(trips, _read_audit(spark, folder))


TRIP_AUDIT_RECONCILIATION_SQL = """
SELECT periodo, count(trip_key) AS gold_rows,
       coalesce(sum(registros_cargados), 0)::BIGINT AS audited_rows,
       count(*) FILTER (estado = 'EXITOSO') AS n_success,
       count(*) FILTER (estado = 'ERROR') AS n_error,
       if(n_success > 0, if(gold_rows = audited_rows, 'complete', 'mismatch'),
          if(gold_rows > 0, 'partial', 'not_loaded')) AS status
FROM (
    SELECT strftime(pickup_datetime, '%Y-%m') AS periodo, trip_key FROM taxi_trips
    UNION ALL BY NAME
    SELECT proceso[12:] AS periodo, estado, registros_cargados
    FROM control_ejecucion WHERE starts_with(proceso, 'batch_taxi_')
)
GROUP BY periodo
"""
