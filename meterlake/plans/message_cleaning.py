"""Ingestion queries and data quality reports for pending messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.cleaning.envelopes import parse_lines, raw_payload_text
from meterlake.cleaning.messages import receipts
from meterlake.functions.payloads import field_count
from meterlake.plans.cleaning_sql import (
    CLEAN_MESSAGES_SQL,
    MESSAGE_EVENTS_SQL,
    build_new_events_sql,
)
from meterlake.plans.trial import create_trial_lake
from meterlake.reports import message_quality
from meterlake.sources import event_files, intake_logs, quarantine
from meterlake.sources.snapshot import Snapshot
from meterlake.streaming import runner
from meterlake.streaming.intake import start_intake


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read("raw_messages")


def message_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages into Bronze and quarantine, and return the events written to Bronze."""
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot)
    runner.finish(*start_intake(lake, snapshot.stream("raw_messages")))
    bronze_events = parse_lines(event_files.read_intake(lake))
    return bronze_events.withColumns(
        event_files.extract_partition_columns("file_path")
    ).select(
        "message_id",
        "event_no",
        "event_id",
        "received_at",
        "dt",
        "hour",
        field_count().alias("n_fields"),
        raw_payload_text().alias("payload"),
    )


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest messages and return those that were quarantined."""
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot)
    runner.finish(*start_intake(lake, snapshot.stream("raw_messages")))
    return quarantine.read_messages(lake)


MESSAGE_QUARANTINE_SQL = f"""
WITH {MESSAGE_EVENTS_SQL}
SELECT message_id, received_at, strftime(received_at, '%Y-%m-%d') AS dt,
       strftime(received_at, '%H') AS hour, motivo, body
FROM routed_messages WHERE motivo IS NOT NULL
"""


def message_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sender's receipt for each accepted message, with its event count and IDs."""
    return receipts(_read_messages(spark, folder))


def intake_receipt_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest messages and return each stored receipt with its count of matching Bronze events."""
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot)
    runner.finish(*start_intake(lake, snapshot.stream("raw_messages")))
    stored_receipts = intake_logs.read_receipts(lake).drop("dt", "hour")
    bronze_counts = (
        stored_receipts.select("message_id", F.explode("event_ids").alias("event_id"))
        .join(parse_lines(event_files.read_intake(lake)).select("event_id"), "event_id")
        .groupBy("message_id")
        .agg(F.count("*").alias("n_landed"))
    )
    return stored_receipts.join(bronze_counts, "message_id", "left").fillna(
        0, "n_landed"
    )


def recent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 most recent parseable messages, for inspecting incoming payloads."""
    return message_quality.get_recent_messages(_read_messages(spark, folder))


RECENT_MESSAGES_SQL = f"""
WITH {MESSAGE_EVENTS_SQL}, latest AS (
    SELECT * FROM routed_messages WHERE motivo IS DISTINCT FROM 'invalid_json'
    ORDER BY received_at DESC, message_id DESC LIMIT 30
)
SELECT message_id, row_number() OVER (ORDER BY received_at, message_id)::INTEGER AS row_no,
       received_at, body, (count(*) OVER ())::INTEGER AS n_messages
FROM latest
"""


def failed_message_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to three rejection reasons for each message whose events were all rejected."""
    return message_quality.get_failed_message_reasons(_read_messages(spark, folder))


FAILED_MESSAGE_REASONS_SQL = f"""
WITH {CLEAN_MESSAGES_SQL}, failed AS (
    SELECT message_id, count(*)::INTEGER AS n_rejected FROM checked_message_events
    GROUP BY message_id HAVING count(motivo) = count(*)
)
SELECT message_id, event_no, motivo, n_rejected
FROM checked_message_events JOIN failed USING (message_id) WHERE motivo != 'negative_price'
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY event_no) <= 3
"""


def message_load_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected, duplicate, already loaded and new events per message."""
    prices = Snapshot(spark, folder).read("component_prices")
    return message_quality.compute_load_counters(_read_messages(spark, folder), prices)


MESSAGE_LOAD_COUNTERS_SQL = f"""
WITH {CLEAN_MESSAGES_SQL}, loaded AS (
    SELECT position, true AS is_new FROM ({build_new_events_sql("checked_message_events")})
)
SELECT message_id, count(*) AS registros_leidos, count(motivo) AS registros_rechazados,
       count(event_key) - count(DISTINCT event_key) AS registros_duplicados,
       count(DISTINCT event_key) - count(is_new) AS already_loaded,
       count(is_new) AS registros_cargados
FROM checked_message_events LEFT JOIN loaded USING (position) GROUP BY message_id
"""
