"""Import Gold and audit rows loaded by an external system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.keys import trip_key
from meterlake.schemas import PRICES, TRIPS
from meterlake.sources.tables import Table

_TRIP_KEY_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
)


def import_external_rows(table: Table, df: DataFrame) -> int:
    """Append rows so later loads find their keys even if timestamps were parsed differently."""
    if table.spec.name == TRIPS.name:
        has_key_mismatch = F.col("trip_key") != trip_key(*map(F.col, _TRIP_KEY_COLUMNS))
        return table.adopt(df, doubtful=df.filter(has_key_mismatch))
    # An event key is derived from the raw timestamp string, which Gold does not store. If that
    # string is parseable, only the time zone is ambiguous.
    return table.adopt(df, any_zone=table.spec.name == PRICES.name)
