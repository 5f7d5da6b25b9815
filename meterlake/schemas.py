"""Schemas for all inputs and stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Literal


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TimePartition:
    """A date partition column derived by truncating a timestamp column to the day or month."""

    name: str
    source: str
    unit: Literal["day", "month"]


@dataclass(frozen=True)
class TableSpec:
    """The columns, constraints and storage layout of a table.

    If a table has both a key and a partition, the key must determine the partition. Loads
    rely on this to check for existing keys only in the partitions they write to.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition: TimePartition | None = None
    sort_by: tuple[str, ...] = ()

    def without(self, names: Iterable[str]) -> TableSpec:
        """Return a copy of this spec without the given columns."""
        dropped = set(names)
        remaining = {
            name: dtype for name, dtype in self.columns.items() if name not in dropped
        }
        return replace(self, columns=remaining)


# Required trip file columns. Names are case-insensitive and extra columns are ignored.
TRIP_FILE_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}

# A raw trip also has a row ID in delivery order and the month of its source file.
RAW_TRIP_COLUMNS = {"row_id": "bigint", "periodo": "string", **TRIP_FILE_COLUMNS}

MESSAGE_COLUMNS = {"message_id": "bigint", "received_at": "timestamp", "body": "string"}
MESSAGE_ORDER = ("received_at", "message_id")

BRONZE_LINE_COLUMNS = {
    "line_id": "bigint",
    "file_path": "string",
    "line_text": "string",
}
LINE_ORDER = ("file_path", "line_id")

TRIPS = TableSpec(
    name="taxi_trips",
    columns={
        "trip_key": "string",
        "vendor_id": "bigint",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        "pu_location_id": "bigint",
        "do_location_id": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "tip_amount": "double",
        "total_amount": "double",
        "trip_duration_min": "double",
        "pickup_hour": "int",
        "pickup_dow": "int",
        "load_ts": "timestamp",
    },
    key="trip_key",
    required=(
        "trip_key",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
        "trip_duration_min",
        "pickup_hour",
        "pickup_dow",
        "load_ts",
    ),
    max_lengths={"trip_key": 64},
    partition=TimePartition("pickup_month", "pickup_datetime", "month"),
    sort_by=("pu_location_id", "do_location_id"),
)

PRICES = TableSpec(
    name="component_prices",
    columns={
        "event_key": "string",
        "component_id": "string",
        "component_name": "string",
        "price": "double",
        "currency": "string",
        "cantidad": "int",
        "monto": "double",
        "forma_pago": "string",
        "cliente": "string",
        "event_timestamp": "timestamp",
        "received_at": "timestamp",
        "load_ts": "timestamp",
    },
    key="event_key",
    required=("event_key", "component_id", "event_timestamp", "received_at", "load_ts"),
    max_lengths={
        "event_key": 64,
        "component_id": 60,
        "component_name": 200,
        "currency": 10,
        "forma_pago": 50,
        "cliente": 200,
    },
    partition=TimePartition("event_date", "event_timestamp", "day"),
    sort_by=("component_id", "event_timestamp"),
)

# Units, amount, payment method and customer: the columns missing from legacy price tables.
BUSINESS_COLUMNS = ("cantidad", "monto", "forma_pago", "cliente")

AUDIT = TableSpec(
    name="control_ejecucion",
    columns={
        "id": "bigint",
        "proceso": "string",
        "tipo": "string",
        "fecha_ejecucion": "timestamp",
        "estado": "string",
        "registros_leidos": "bigint",
        "registros_cargados": "bigint",
        "registros_rechazados": "bigint",
        "registros_duplicados": "bigint",
        "detalle": "string",
    },
    key="id",
    required=("id", "proceso", "tipo", "fecha_ejecucion", "estado"),
    max_lengths={"proceso": 120, "tipo": 20, "estado": 20},
)

# Run statuses and run name prefixes, as stored in the audit table.
SUCCEEDED = "EXITOSO"
FAILED = "ERROR"
TRIP_RUN_PREFIX = "batch_taxi_"
LIVE_RUN_PREFIX = "streaming_api_"
CATCH_UP_RUN_PREFIX = "streaming_batch_"

PROCESSED_FILES = TableSpec(
    name="processed_files", columns={"file_path": "string"}, required=("file_path",)
)

# Silver has the same columns as Gold, except for the load timestamp.
SILVER_TRIP_COLUMNS = TRIPS.without(["load_ts"]).columns
SILVER_PRICE_COLUMNS = PRICES.without(["load_ts"]).columns
