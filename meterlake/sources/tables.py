"""Append-only tables with unique keys."""

from __future__ import annotations

import secrets
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.times import MICROSECOND_JSON
from meterlake.operators.dedupe import drop_existing_keys
from meterlake.schemas import TableSpec, TimePartition, to_ddl
from meterlake.sources import files

# Maximum difference, in calendar days, when one timestamp is interpreted in two time zones.
_TIMEZONE_SHIFT_DAYS = 2
_PARTITIONS_PER_CALL = 500
# Files with this many rows (a megabyte or more) are not worth a shuffle to compact.
_MIN_ROWS_PER_FILE = 30_000
_MAX_OBSERVED_PARTITIONS = 10_000


class Table(ABC):
    """A stored table that jobs read and append to."""

    spec: TableSpec

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are never modified."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all current rows with the declared schema."""

    def stream(self) -> DataFrame:
        """Stream the existing rows, followed by each load's rows as they are appended."""
        raise ValueError(
            f"{self.spec.name} is not kept in files and cannot be read as a stream."
        )

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written."""

    @abstractmethod
    def append_unseen(
        self, df: DataFrame, sizes: Mapping[str, int] | None = None
    ) -> int:
        """Append rows whose key is not already in the table and return the number written.

        ``df`` must have unique keys. It is evaluated more than once, so it should be materialized.
        Retrying after a failure appends only the rows that are still missing. Concurrent calls on
        the same table are not supported.

        Pass ``sizes`` to avoid a scan if the row count of each partition is already known. It is
        keyed by partition start date (``YYYY-MM-DD``) and must cover all rows.
        """

    def adopt(
        self, df: DataFrame, doubtful: DataFrame | None = None, any_zone: bool = False
    ) -> int:
        """Import rows loaded by an external system and return the number written.

        That system may have parsed the timestamp in a key differently. Set ``any_zone`` if it may
        have used another time zone, so that later loads also check neighbouring days for these
        rows. Keys of ``doubtful`` rows are checked by every later load, regardless of partition.
        """
        return self.append(df)

    @abstractmethod
    def add_missing_columns(self) -> list[str]:
        """Add any declared columns missing from the stored table and return their names.

        Existing rows are not rewritten and read as null in the new columns.
        """

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
        )


@dataclass(frozen=True)
class ParquetTable(Table):
    """A folder of Parquet files, registered in the catalog so that SQL can query it by name.

    The files are the source of truth. Jobs read them by path, so stale catalog metadata after a
    crash cannot cause a load to miss an existing key.
    """

    spark: SparkSession
    spec: TableSpec
    database: str
    path: str
    # Whether multiple jobs may append concurrently, as they do to the audit table.
    shared: bool = False

    @property
    def name(self) -> str:
        """The table's qualified name in the catalog."""
        return f"`{self.database}`.`{self.spec.name}`"

    def create(self) -> None:
        partition = self.spec.partition
        path_existed = files.exists(self.spark, self.path)
        files.make_folder(self.spark, self.path)
        partition_clause = f"PARTITIONED BY ({partition.name})" if partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_schema()})"
            f" USING parquet {partition_clause} LOCATION {quote_sql_string(self.path)}"
        )
        if partition and path_existed:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        return self._scan([self.path])

    def stream(self) -> DataFrame:
        reader = files.create_stream_reader(self.spark, to_ddl(self.spec.columns))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._scan(self._existing_folders(values))

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Count rows per partition. The collected result is bounded by the number of dates."""
        counts_df = df.groupBy(self._partition_value().alias("value")).count()
        return dict(counts_df.selectExpr("string(value)", "count").collect())

    def append(self, df: DataFrame) -> int:
        return self._write(df, rebalance=True)

    def append_unseen(
        self, df: DataFrame, sizes: Mapping[str, int] | None = None
    ) -> int:
        if sizes is None:
            sizes = self.partition_sizes(df)
        if not sizes:
            return 0
        folders = self._existing_folders({*sizes, *self._adopted_days_near(sizes)})
        if files.exists(self.spark, self._doubtful_keys):
            folders.append(self._doubtful_keys)
        large_partitions = _find_large_partitions(df, sizes)
        if folders:
            df = drop_existing_keys(
                df, self._scan(folders), self.spec.key, sum(sizes.values())
            )
        # Writing to a single partition already yields one file per task, so it needs no shuffle.
        return self._write(
            df,
            rebalance=len(sizes) > max(len(large_partitions), 1),
            in_place=large_partitions,
        )

    def adopt(
        self, df: DataFrame, doubtful: DataFrame | None = None, any_zone: bool = False
    ) -> int:
        if any_zone:
            epoch_day = F.unix_date(self._partition_value())
            start, end = df.agg(F.min(epoch_day), F.max(epoch_day)).first()
            if start is not None:
                files.make_folder(self.spark, f"{self._adopted_days}/{start}_{end}")
        if doubtful is not None and not doubtful.isEmpty():
            doubtful.select(self.spec.key).write.parquet(self._doubtful_keys, "append")
        sizes = self.partition_sizes(df) if self.spec.partition else {}
        large_partitions = _find_large_partitions(df, sizes)
        if not large_partitions:
            return self.append(df)
        return self._write(
            df, rebalance=len(sizes) > len(large_partitions), in_place=large_partitions
        )

    def add_missing_columns(self) -> list[str]:
        missing_columns = self.spec.without(self.spark.table(self.name).columns).columns
        if missing_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(missing_columns)})"
            )
        return list(missing_columns)

    @property
    def _doubtful_keys(self) -> str:
        """Path to the imported keys that every load checks, regardless of partition."""
        return f"{self.path}_doubtful_keys"

    @property
    def _adopted_days(self) -> str:
        """Path to the markers for date ranges imported with ``any_zone``, named in epoch days."""
        return f"{self.path}_adopted_days"

    def _adopted_days_near(self, days: Iterable[str]) -> set[str]:
        offsets = np.arange(-_TIMEZONE_SHIFT_DAYS, _TIMEZONE_SHIFT_DAYS + 1)
        candidates = np.add.outer(
            np.array(list(days), "datetime64[D]").astype(int), offsets
        )
        matched_days = set()
        for marker_path in files.glob(self.spark, self._adopted_days, "*"):
            start, end = map(int, files.base_name(marker_path).split("_"))
            matched_days.update(
                map(
                    str,
                    candidates[(start <= candidates) & (candidates <= end)].astype(
                        "datetime64[D]"
                    ),
                )
            )
        return matched_days

    def _write(
        self, df: DataFrame, rebalance: bool, in_place: Sequence[str] = ()
    ) -> int:
        """Append rows, excluding the ``in_place`` partitions from any rebalancing."""
        df = self._conform(df)
        metrics = [F.count("*").alias("rows")]
        partition_by = [self.spec.partition.name] if self.spec.partition else []
        if partition_by:
            df = df.withColumn(partition_by[0], self._partition_value())
            metrics.append(
                F.collect_set(partition_by[0]).cast("array<string>").alias("partitions")
            )
        if rebalance and in_place:
            skip_rebalance = (
                F.col(partition_by[0]).cast("string").isin(*in_place).eqNullSafe(True)
            )
            df = df.filter(skip_rebalance).union(
                df.filter(~skip_rebalance).hint("rebalance", *partition_by)
            )
        elif rebalance:
            # Coalesce small partitions into one task and split large ones across several.
            df = df.hint("rebalance", *partition_by)

        observation = Observation()
        df = df.observe(observation, *metrics)
        if partition_by or self.spec.sort_by:
            df = df.sortWithinPartitions(*partition_by, *self.spec.sort_by)
        writer = df.write.options(**self._commit_options())
        writer.parquet(self.path, "append", partition_by, files.PARQUET_CODEC)
        self._announce(observation.get.get("partitions", []))
        return observation.get["rows"]

    def _stored_schema(self) -> str:
        partition_schema = (
            {self.spec.partition.name: "date"} if self.spec.partition else {}
        )
        return to_ddl({**self.spec.columns, **partition_schema})

    def _partition_value(self) -> Column:
        return _partition_start_date(self.spec.partition)

    def _existing_folders(self, values: Iterable[str]) -> list[str]:
        batches = map(",".join, batched(values, _PARTITIONS_PER_CALL))
        patterns = (f"{self.spec.partition.name}={{{batch}}}" for batch in batches)
        return [
            path
            for pattern in patterns
            for path in files.glob(self.spark, self.path, pattern)
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.spec.columns))
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _commit_options(self) -> dict[str, str]:
        # Hadoop uses one staging folder for all writes to a path. Give each write its own, so it
        # cannot commit files left by a crashed write or delete those of a concurrent one.
        return {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
            "mapreduce.fileoutputcommitter.cleanup.skipped": str(self.shared).lower(),
        }

    def _announce(self, partitions: list[str]) -> None:
        for values in batched(partitions, _PARTITIONS_PER_CALL):
            partition_specs = " ".join(
                f"PARTITION ({self.spec.partition.name} = {quote_sql_string(value)})"
                for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.name)


def partition_sizes_metric(partition: TimePartition) -> Column:
    """Build a metric that collects the ``sizes`` for :meth:`Table.append_unseen` during a write.

    Observations do not support grouping, so this uses a top-k sketch, which is exact while all
    partitions fit within its capacity. If they do not, or if any timestamp is null, the metric is
    null and the table falls back to computing the sizes itself.
    """
    day = _partition_start_date(partition)
    capacity = F.lit(_MAX_OBSERVED_PARTITIONS)
    counts = F.call_function("approx_top_k", day, capacity, capacity)
    is_exact = (F.size(F.collect_set(day)) <= capacity) & (F.count(day) == F.count("*"))
    return F.when(is_exact, F.map_from_entries(counts).cast("map<string, bigint>"))


def _partition_start_date(partition: TimePartition) -> Column:
    day = F.to_date(partition.source)
    return F.trunc(day, "month") if partition.unit == "month" else day


def _find_large_partitions(df: DataFrame, sizes: Mapping[str, int]) -> list[str]:
    """Return the partitions with enough rows to fill a file from every task that reads ``df``."""
    candidates = {
        value: size
        for value, size in sizes.items()
        if value and size >= _MIN_ROWS_PER_FILE
    }
    num_tasks = df.rdd.getNumPartitions() if candidates else 0
    return [
        value
        for value, size in candidates.items()
        if size >= num_tasks * _MIN_ROWS_PER_FILE
    ]


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.format(file_format).option("partitionOverwriteMode", "dynamic")
    writer.save(path, mode="overwrite", partitionBy=partition_by, **MICROSECOND_JSON)


def quote_sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
