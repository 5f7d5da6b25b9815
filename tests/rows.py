"""Builders for test rows. All trips, prices, customers and messages are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.snapshot import TABLE_COLUMNS, Snapshot

RUN_TIME = datetime(2026, 4, 1, tzinfo=timezone.utc)
PICKUP = datetime(2026, 1, 5, 8)
NOON = datetime(2026, 3, 28, 12, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def md5(*parts: object) -> str:
    return hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()


def raw_trip(
    row_id: int, pickup: datetime | None = PICKUP, **overrides: object
) -> dict:
    """Build a raw row for a valid 12.5-minute trip, then apply ``overrides``."""
    return {
        "row_id": row_id,
        "periodo": "2026-01",
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (pickup or PICKUP) + timedelta(seconds=750),
        "passenger_count": 2.0,
        "trip_distance": 2.5,
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 14.5,
        "tip_amount": 1.0,
        "total_amount": 15.5,
        **overrides,
    }


def gold_trip(
    pickup: datetime = PICKUP,
    origin: int = 10,
    destination: int = 20,
    fare: float = 14.5,
    minutes: float = 12.5,
    **overrides: object,
) -> dict:
    return {
        "trip_key": md5(1, pickup, origin, destination, fare),
        "vendor_id": 1,
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 2,
        "trip_distance": 2.5,
        "pu_location_id": origin,
        "do_location_id": destination,
        "payment_type": 1,
        "fare_amount": fare,
        "tip_amount": 1.0,
        "total_amount": 15.5,
        "trip_duration_min": minutes,
        "pickup_hour": pickup.hour,
        "pickup_dow": pickup.weekday(),
        "load_ts": NOON,
        **overrides,
    }


def gold_price(
    component_id: str, event_time: datetime, price: float | None, **overrides: object
) -> dict:
    return {
        "event_key": md5(component_id, event_time.isoformat(), price),
        "component_id": component_id,
        "component_name": f"Part {component_id}",
        "price": price,
        "currency": "CLP",
        "event_timestamp": event_time,
        "received_at": event_time,
        "load_ts": NOON,
        **overrides,
    }


def audit_row(row_id: int, process: str, status: str, **overrides: object) -> dict:
    process_type = "batch" if process.startswith("batch") else "streaming"
    base_fields = {
        "id": row_id,
        "proceso": process,
        "tipo": process_type,
        "estado": status,
    }
    return {**base_fields, "fecha_ejecucion": NOON, **overrides}


def bid(component_id: str, price: object = 5, **fields: object) -> dict:
    """Build a price event payload that is valid by default."""
    return {
        "id": component_id,
        "price": price,
        "timestamp": "2026-03-28T10:00:00Z",
        **fields,
    }


def message(message_id: int, body: object, received_at: datetime = NOON) -> dict:
    """Build a message row, serializing a list or dict body to JSON and leaving others as is."""
    text = json.dumps(body) if isinstance(body, (list, dict)) else body
    return {"message_id": message_id, "received_at": received_at, "body": text}


def envelope(payload: dict | str, received_at: str = NOON.isoformat()) -> str:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return f'{{"event_id": "e", "received_at": "{received_at}", "payload": {text}}}'


def bronze_line(line_id: int, text: str, hour: int = 12) -> dict:
    path = f"dt=2026-03-28/hour={hour:02d}/events.jsonl"
    return {"line_id": line_id, "file_path": path, "line_text": text}


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_COLUMNS[table].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given snapshot table."""
    return spark.createDataFrame(arrow_table(table, rows))


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)
    return str(path)


def write_snapshot(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a snapshot. Tables that are not provided are written empty."""
    for table in TABLE_COLUMNS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_bronze_file(
    root: Path, hour: str, *lines: str, name: str = "events.jsonl"
) -> None:
    """Simulate an external delivery of an hourly file to the Bronze layer of ``root/lake``."""
    path = root / f"lake/bronze/events/delivered/dt=2026-03-28/hour={hour}/{name}"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]


class FileStreamFeed:
    """File-based streaming test source for one table. Each ``send`` writes a new Parquet file."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self._snapshot = Snapshot(spark, str(folder))
        self._table = table
        self._sent = 0

    def send(self, rows: Iterable[Mapping]) -> None:
        self._sent += 1
        path = Path(self._snapshot.path(self._table), f"{self._sent}.parquet")
        write_table(path, self._table, rows)

    def stream(self) -> DataFrame:
        return self._snapshot.stream(self._table)
