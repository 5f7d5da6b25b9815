"""Readers for the intake's three JSON Lines logs, partitioned by ``log``, ``dt`` and ``hour``.

The logs share one root, so they are committed atomically. A receipt is never visible before its
events, and a crash cannot leave the logs inconsistent with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import MICROSECOND_JSON
from meterlake.sources import files
from meterlake.sources.lake import BRONZE_EMPTY_BODIES, BRONZE_INTAKE, Lake

EVENTS = "events"
QUARANTINE = "quarantine"
RECEIPTS = "receipts"
PARTITION_COLUMNS = ["log", "dt", "hour"]

_SCHEMA = "value string, log string, dt string, hour string"
_RECEIPT_FIELDS = (
    "message_id bigint, received_at timestamp, status string, detail string, batch_id string,"
    " eventos_procesados int, event_ids array<string>"
)


def read_lines(lake: Lake, log: str, root: str = BRONZE_INTAKE) -> DataFrame:
    """Read the ``value``, ``dt`` and ``hour`` of a log's committed lines."""
    lines_df = files.read_if_exists(lake.spark, lake.path(root), "value string", "text")
    if "log" not in lines_df.columns:
        lines_df = lines_df.withColumns(dict.fromkeys(PARTITION_COLUMNS, F.lit("")))
    partition_strings = {
        "dt": F.col("dt").cast("string"),
        "hour": F.lpad("hour", 2, "0"),
    }
    return lines_df.filter(F.col("log") == log).withColumns(partition_strings)


def stream_lines(lake: Lake, log: str) -> DataFrame:
    """Stream a log's lines. An intake commit is never split across micro-batches."""
    path = lake.path(BRONZE_INTAKE)
    files.make_folder(lake.spark, path)
    lines_df = files.create_stream_reader(lake.spark, _SCHEMA).text(path, lineSep="\n")
    return lines_df.filter(F.col("log") == log)


def read_records(lake: Lake, log: str, schema: str) -> DataFrame:
    """Parse the quarantine or receipts log with ``schema``, keeping ``dt`` and ``hour``."""
    empty_bodies_df = read_lines(lake, log, BRONZE_EMPTY_BODIES).drop("load_id")
    lines_df = read_lines(lake, log).unionByName(empty_bodies_df)
    record = F.from_json("value", schema, MICROSECOND_JSON)
    return lines_df.select(F.inline(F.array(record)), "dt", "hour")


def read_receipts(lake: Lake) -> DataFrame:
    """Read the receipt for every ingested message, whether or not its events have reached Gold."""
    return read_records(lake, RECEIPTS, _RECEIPT_FIELDS)


def find_receipt(lake: Lake, message_id: int, day: str | None = None) -> DataFrame:
    """Look up a message's receipt. Pass its UTC arrival ``day`` to enable partition pruning."""
    receipts_df = read_receipts(lake).filter(F.col("message_id") == message_id)
    return receipts_df.filter(F.col("dt") == day) if day else receipts_df
