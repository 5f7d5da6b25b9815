"""Data lake layout: the Bronze, Silver, quarantine and Gold layers under one root folder."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.schemas import AUDIT, PRICES, PROCESSED_FILES, TRIPS, TableSpec
from meterlake.session import configure
from meterlake.sources import files
from meterlake.sources.database import Database, DatabaseTable
from meterlake.sources.tables import ParquetTable, Table, quote_sql_string

# Folders, relative to the root.
BRONZE_TRIPS = "bronze/trips"
BRONZE_INTAKE = "bronze/events/intake"
BRONZE_EMPTY_BODIES = "bronze/events/empty_bodies"
BRONZE_DELIVERED = "bronze/events/delivered"
QUARANTINED_EVENTS = "quarantine/events"
SILVER_TRIPS = "silver/trips"
SILVER_PRICES = "silver/prices"
GOLD = "gold"
VIEWS = "views"
REPORTS = "reports"
CHECKPOINTS = "checkpoints"


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Lake:
    """A stateless handle to the lake's tables and paths that any job can use."""

    spark: SparkSession
    root: str
    catalog_database: str
    trips: Table
    prices: Table
    audit: Table
    processed_files: Table
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        catalog_database: str | None = None,
        gold_database: Database | None = None,
        clock: Callable[[], datetime] = utc_now,
    ) -> Lake:
        """Open the lake under ``root``, which need not exist yet.

        Parquet tables are registered in ``catalog_database``, which defaults to a name derived from
        the root. If ``gold_database`` is set, the Gold and audit tables are stored there instead.
        """
        configure(spark)
        root = files.qualify_path(spark, root)
        db_name = (
            catalog_database or f"lake_{hashlib.sha256(root.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{db_name}` LOCATION {quote_sql_string(root)}"
        )

        def build_gold_table(spec: TableSpec, shared: bool = False) -> Table:
            if gold_database:
                return DatabaseTable(
                    spark, spec, gold_database, all_or_none=spec is PRICES
                )
            return ParquetTable(
                spark, spec, db_name, f"{root}/{GOLD}/{spec.name}", shared
            )

        processed_files = ParquetTable(
            spark, PROCESSED_FILES, db_name, f"{root}/bronze/processed_files"
        )
        return cls(
            spark,
            root,
            db_name,
            build_gold_table(TRIPS),
            build_gold_table(PRICES),
            build_gold_table(AUDIT, shared=True),
            processed_files,
            clock,
        )

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root, *parts))

    def parquet_table(self, spec: TableSpec, folder: str) -> ParquetTable:
        """Return a handle to a Parquet table in the given lake folder."""
        return ParquetTable(
            self.spark, spec, self.catalog_database, self.path(folder, spec.name)
        )

    def create_tables(self) -> None:
        """Create any missing tables. Idempotent, so it is safe to call on every startup."""
        for table in (self.trips, self.prices, self.audit, self.processed_files):
            table.create()

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL with the Gold and audit tables as temp views, regardless of backend."""
        for table in (self.trips, self.prices, self.audit):
            table.read().createOrReplaceTempView(table.spec.name)
        return self.spark.sql(query)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add a ``load_ts`` column with the same timestamp for every row in the load."""
        return df.withColumn("load_ts", F.lit(self.clock()))
