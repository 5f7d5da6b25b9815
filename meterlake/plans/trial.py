"""Scratch lakes for trial runs of jobs that leave the snapshot unmodified."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.session import new_scratch_path
from meterlake.sources.database import Database, create_embedded_database
from meterlake.sources.lake import Lake, utc_now
from meterlake.sources.snapshot import Snapshot

# Trial runs use a fixed clock so that their results are comparable.
TRIAL_TIME = datetime(2026, 4, 1, tzinfo=timezone.utc)


def create_trial_lake(snapshot: Snapshot, *tables: str) -> Lake:
    """Create a lake in the shared scratch space, seeded with the given snapshot tables."""
    spark = snapshot.spark
    lake = Lake.at(spark, new_scratch_path(spark, "trial"), clock=lambda: TRIAL_TIME)
    if tables:
        snapshot.restore(lake, *tables)
    return lake


def create_database_trial_lake(
    snapshot: Snapshot, database: Database | None, frozen_time: datetime | None = None
) -> Lake:
    """Create a lake with its Gold and audit tables in an empty database, embedded by default.

    The clock is fixed at ``frozen_time``, which defaults to the current time so that ``load_ts``
    distinguishes rows loaded by the trial from rows in the snapshot.
    """
    spark = snapshot.spark
    now = frozen_time or utc_now()
    root = new_scratch_path(spark, "trial")
    gold_database = database or create_embedded_database(spark)
    lake = Lake.at(spark, root, gold_database=gold_database, clock=lambda: now)
    lake.create_tables()
    return lake


def get_added_prices(lake: Lake, snapshot: Snapshot) -> DataFrame:
    """Return the price events in the trial lake's Gold table that are not in the snapshot."""
    return lake.prices.read().join(
        snapshot.read("component_prices"), "event_key", "left_anti"
    )


def create_results_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of run results, such as one row per month or attempt."""
    schema = StructType.fromDDL(schema_ddl)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.fieldNames())
    }
    # Arrow data is embedded in the query plan; a list would start Python workers on every read.
    return spark.createDataFrame(pa.table(columns), schema)
