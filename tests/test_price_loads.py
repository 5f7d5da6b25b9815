"""Tests for ingestion, streaming loads and backfills. Message bodies and lines are synthetic."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pytest
from meterlake.plans.cleaning_sql import MESSAGE_EVENTS_SQL
from meterlake.plans.message_cleaning import (
    intake_receipt_log,
    message_intake,
    message_receipts,
)
from meterlake.schemas import LINE_ORDER
from meterlake.sources.intake_logs import read_receipts
from meterlake.sources.tables import ParquetTable
from tests.comparison import run_sql
from tests.rows import values


def collect_audit_rows(lake) -> list[tuple]:
    audit_df = lake.audit.read().orderBy("id")
    return audit_df.select("estado", "registros_leidos", "registros_cargados").collect()


def test_intake_writes_every_event_with_its_receipt_id(spark, awkward_folder):
    sql = f"WITH {MESSAGE_EVENTS_SQL} FROM message_events ORDER BY message_id, event_no"
    expected_events = run_sql(awkward_folder, sql).to_pylist()
    ingested_events = message_intake(spark, awkward_folder).orderBy(
        "message_id", "event_no"
    )
    ingested_events = ingested_events.toArrow().to_pylist()
    ids = dict(
        message_receipts(spark, awkward_folder)
        .select("message_id", "event_ids")
        .collect()
    )

    assert len({event["event_id"] for event in ingested_events}) == sum(
        map(len, ids.values())
    )
    for event, expected in zip(ingested_events, expected_events, strict=True):
        payload = json.loads(expected["payload"])
        received_at = expected["received_at"]
        assert (
            event["event_id"] == ids[expected["message_id"]][expected["event_no"] - 1]
        )
        assert (json.loads(event["payload"]), event["n_fields"]) == (
            payload,
            len(payload),
        )
        assert event["received_at"] == received_at
        assert f"{event['dt']} {event['hour']}" == f"{received_at:%Y-%m-%d %H}"


def test_receipt_log_reports_status_and_event_count_per_message(spark, awkward_folder):
    sql = f"""WITH {MESSAGE_EVENTS_SQL}
        SELECT message_id, motivo, count(event_no) AS n
        FROM routed_messages LEFT JOIN message_events USING (message_id) GROUP BY ALL ORDER BY 1"""
    error_details = {
        "invalid_json": "JSON inválido",
        "unsupported_type": "Payload debe ser un objeto o una lista de objetos",
    }
    expected = [
        (
            (msg_id, "error", error_details[reason], None, 0)
            if reason
            else (msg_id, "ok", None, n, n)
        )
        for msg_id, reason, n in map(
            dict.values, run_sql(awkward_folder, sql).to_pylist()
        )
    ]
    receipt_log_df = intake_receipt_log(spark, awkward_folder)
    columns = ("message_id", "status", "detail", "eventos_procesados", "n_landed")
    assert values(receipt_log_df, *columns) == expected


class CrashAfterAppendTable(ParquetTable):
    def append(self, df):
        super().append(df)
        raise RuntimeError("the process ends here")
