"""Snapshots: a deployment's tables and pending input, exported as ``<table>.parquet`` in a folder.

Snapshots are read-only. Reports query them directly, while jobs require restoring them into a lake
first. Restoring a snapshot is also how an existing deployment is migrated to a lake.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import schemas
from meterlake.session import configure, run_concurrently
from meterlake.sources import event_files, files
from meterlake.sources.adoption import import_external_rows
from meterlake.sources.lake import BRONZE_DELIVERED, Lake

TABLE_COLUMNS = {
    "raw_trips": schemas.RAW_TRIP_COLUMNS,
    "raw_messages": schemas.MESSAGE_COLUMNS,
    "bronze_lines": schemas.BRONZE_LINE_COLUMNS,
    "processed_files": schemas.PROCESSED_FILES.columns,
    "taxi_trips": schemas.TRIPS.columns,
    "component_prices": schemas.PRICES.columns,
    "component_prices_old": schemas.PRICES.without(schemas.BUSINESS_COLUMNS).columns,
    "control_ejecucion": schemas.AUDIT.columns,
}

RESTORABLE_TABLES = (
    "taxi_trips",
    "component_prices",
    "control_ejecucion",
    "bronze_lines",
)

_HOURLY_FILE_NAME = "events.jsonl"


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables in a snapshot folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        configure(self.spark)

    def path(self, table: str) -> str:
        """Return a table's path, which may be a single Parquet file or a folder."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        reader = self.spark.read.schema(schemas.to_ddl(TABLE_COLUMNS[table]))
        return reader.parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream. Files added to its folder arrive in later micro-batches.

        All files present at startup form a single micro-batch, because exported rows are unordered
        and a job can only restore arrival order within a batch.
        """
        reader = files.create_stream_reader(
            self.spark, schemas.to_ddl(TABLE_COLUMNS[table])
        )
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        pattern = f"{files.escape_glob(str(self.folder))}/{{{table}}}.parquet"
        return reader.parquet(pattern)

    def restore(self, lake: Lake, *tables: str, trust_times: bool = False) -> None:
        """Copy the given :data:`RESTORABLE_TABLES` into a lake. The target tables must be empty.

        Later loads widen their duplicate key lookup for rows with ambiguous timestamps. Set
        ``trust_times`` to avoid that cost when the timestamps were parsed by this library's rules.
        """
        lake.create_tables()
        target_tables = {
            table.spec.name: table for table in (lake.trips, lake.prices, lake.audit)
        }

        def restore_table(table: str) -> None:
            if table == "bronze_lines":
                self._restore_bronze(lake)
            elif not target_tables[table].read().isEmpty():
                raise ValueError(
                    f"{table} is not empty, and restoring into it could double rows."
                )
            elif trust_times:
                target_tables[table].append(self.read(table))
            else:
                import_external_rows(target_tables[table], self.read(table))

        run_concurrently(
            self.spark, (partial(restore_table, table) for table in tables)
        )

    def _restore_bronze(self, lake: Lake) -> None:
        """Rebuild the Bronze files and mark those that the snapshot lists as processed.

        A large hourly partition is split into several files whose names preserve line order.
        """
        reader = self.spark.read.schema(schemas.to_ddl(schemas.BRONZE_LINE_COLUMNS))
        # Replace LF with CR to keep each record on one line. JSON treats the two the same.
        single_line = F.replace("line_text", F.lit("\n"), F.lit("\r")).alias("value")
        (
            reader.parquet(self.path("bronze_lines"))
            .repartitionByRange(*schemas.LINE_ORDER)
            .withColumns(event_files.extract_partition_columns("file_path"))
            .sortWithinPartitions("dt", "hour", "line_id")
            .select(single_line, "dt", "hour")
            .write.partitionBy("dt", "hour")
            .text(lake.path(BRONZE_DELIVERED))
        )
        partition_path = event_files.extract_partition_path("file_path")
        restored_df = event_files.list_files(lake).withColumn(
            "origin", F.concat(partition_path, F.lit(f"/{_HOURLY_FILE_NAME}"))
        )
        processed_df = self.read("processed_files").withColumnRenamed(
            "file_path", "origin"
        )
        lake.processed_files.append(
            restored_df.join(processed_df, "origin", "left_semi")
        )
