"""JDBC-backed Gold and audit tables."""

from __future__ import annotations

import logging
import math
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import INFINITY
from meterlake.operators.dedupe import drop_existing_keys
from meterlake.operators.ordered import RowNumber, with_window_measures
from meterlake.schemas import TableSpec
from meterlake.session import materialize, is_local_mode, new_scratch_path
from meterlake.sources import files
from meterlake.sources.tables import Table

logger = logging.getLogger(__name__)

_SQL_TYPES = {
    "string": "TEXT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}
_MAX_DOUBLE = sys.float_info.max
_HEX_PREFIX_COUNT = 16**4
_INSERT_RETRIES = 2
_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, batch sizes and concurrency limits."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_transaction: int = 20_000
    rows_per_statement: int = 2_000
    read_connections: int = 8
    write_connections: int = 4

    @property
    def is_derby(self) -> bool:
        """Whether this is Derby, which needs workarounds for time zones and infinite doubles."""
        return self.url.startswith("jdbc:derby:")


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty Derby database in the session's JVM for trial runs."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "An embedded database is visible only to its own process. On a cluster, pass a"
            " Database that all executors can reach."
        )
    # Derby can only persist to local disk, so fall back to in-memory storage otherwise.
    scheme, _, path = files.qualify_path(
        spark, new_scratch_path(spark, "database")
    ).partition(":")
    storage = "directory" if scheme == "file" else "memory"
    return Database(f"jdbc:derby:{storage}:{path};create=true")


@dataclass(frozen=True)
class DatabaseTable(Table):
    """A table with unique key and column length constraints enforced by the database.

    Loads commit in transactions of bounded size. With ``all_or_none``, those transactions write to
    a per-load staging table, and the new rows are then merged into the target atomically.
    """

    spark: SparkSession
    spec: TableSpec
    database: Database
    all_or_none: bool = False

    def create(self) -> None:
        if not self._exists():
            columns = ", ".join(map(self._column_definition, self._stored_columns))
            self._execute(
                f'CREATE TABLE {self.spec.name} ({columns}, UNIQUE ("{self.spec.key}"))'
            )

    def read(self) -> DataFrame:
        df = self._scan()
        decoded_columns = {
            name: F.coalesce(F.col(sign_column) * INFINITY, name)
            for name, sign_column in self._sign_columns.items()
            if sign_column in df.columns
        }
        return self._conform(df.withColumns(decoded_columns))

    def aggregate(
        self, group_by: Sequence[str], measures: Mapping[str, str]
    ) -> DataFrame:
        """Push an aggregation down to the database. ``measures`` must use its SQL dialect."""
        group_sql = ", ".join(f'"{name}"' for name in group_by)
        measure_sql = ", ".join(f'{sql} AS "{name}"' for name, sql in measures.items())
        query = f"(SELECT {group_sql}, {measure_sql} FROM {self.spec.name} GROUP BY {group_sql}) summary"
        properties = dict(self.database.properties)
        return self.spark.read.jdbc(self.database.url, query, properties=properties)

    def infinity_sign(self, name: str) -> str:
        """Return SQL for the sign of a column's encoded infinity, or 0 if it has no sign column."""
        sign_column = self._sign_columns.get(name)
        return f'"{sign_column}"' if sign_column in self._scan().columns else "0"

    def append(self, df: DataFrame) -> int:
        # Materialize first so that a query reading this table does not see its own inserts.
        return self._insert(materialize(self._conform(df)))

    def append_unseen(
        self, df: DataFrame, sizes: Mapping[str, int] | None = None
    ) -> int:
        return self._merge(df) if self.all_or_none else self._insert_missing(df)

    def add_missing_columns(self) -> list[str]:
        existing_columns = self._scan().columns
        for name in self._stored_columns:
            if name not in existing_columns:
                definition = self._column_definition(name)
                self._execute(f"ALTER TABLE {self.spec.name} ADD COLUMN {definition}")
        return list(self.spec.without(existing_columns).columns)

    def _merge(self, df: DataFrame) -> int:
        staging = replace(
            self, spec=replace(self.spec, name=f"staged_{uuid.uuid4().hex}")
        )
        columns = ", ".join(f'"{name}"' for name in self._stored_columns)
        key = self.spec.key
        staging.create()
        try:
            staging._insert_missing(df)
            return self._execute(
                f"INSERT INTO {self.spec.name} ({columns})"
                f" SELECT {columns} FROM {staging.spec.name} offered WHERE NOT EXISTS"
                f' (SELECT 1 FROM {self.spec.name} kept WHERE kept."{key}" = offered."{key}")'
            )
        finally:
            self._execute(f"DROP TABLE {staging.spec.name}")

    def _insert_missing(self, df: DataFrame) -> int:
        count, in_range = self._extent(df)
        if not count:
            return 0

        def find_new_rows(condition: str) -> DataFrame:
            return materialize(
                drop_existing_keys(df, self._scan(condition), self.spec.key, count)
            )

        new_df = pending_df = find_new_rows(in_range)
        for _ in range(_INSERT_RETRIES):
            try:
                self._insert(pending_df)
                break
            except Py4JJavaError as error:
                # The unique constraint is violated when a task is lost after committing and rerun,
                # or when another system stored the same key with a timestamp outside the range.
                logger.warning(
                    "Retrying the insert into %s: %.300s", self.spec.name, error
                )
                new_df = drop_existing_keys(
                    new_df, self._scan(f"NOT ({in_range})"), self.spec.key, count
                )
                pending_df = find_new_rows(_ALL_ROWS_PREDICATE)
        else:
            self._insert(pending_df)
        return new_df.count()

    def _extent(self, df: DataFrame) -> tuple[int, str]:
        """Return the row count and a SQL time range predicate for looking up existing keys."""
        if not self.spec.partition:
            return df.count(), _ALL_ROWS_PREDICATE
        time_column = self.spec.partition.source

        def format_bound(day: Column) -> Column:
            earliest, latest = (
                F.lit(str(limit)).cast("date") for limit in (date.min, date.max)
            )
            return (
                F.greatest(F.least(day, latest), earliest)
                .cast("timestamp")
                .cast("string")
            )

        # Pad the range in case the connection interprets the timestamps in another time zone.
        bounds = format_bound(F.date_sub(F.min(time_column), 1)), format_bound(
            F.date_add(F.max(time_column), 2)
        )
        count, start, end = df.agg(F.count("*"), *bounds).first()
        return count, f"\"{time_column}\" BETWEEN {{ts '{start}'}} AND {{ts '{end}'}}"

    def _scan(self, condition: str = _ALL_ROWS_PREDICATE) -> DataFrame:
        """Read in parallel, splitting the hashed key space evenly across connections."""
        predicates = [condition]
        if self.spec.columns[self.spec.key] == "string":
            num_partitions = self.database.read_connections
            key = f'"{self.spec.key}"'
            bounds = [
                f"'{_HEX_PREFIX_COUNT * i // num_partitions:04x}'"
                for i in range(1, num_partitions)
            ]
            lower = [_ALL_ROWS_PREDICATE, *(f"{key} >= {bound}" for bound in bounds)]
            upper = [*(f"{key} < {bound}" for bound in bounds), _ALL_ROWS_PREDICATE]
            predicates = [
                f"{low} AND {high} AND {condition}" for low, high in zip(lower, upper)
            ]

        options = {
            "fetchsize": str(self.database.rows_per_statement),
            # Derby does not support comparisons on CLOB columns.
            "pushDownPredicate": str(not self.database.is_derby),
        }
        ntz_columns = [
            name
            for name, dtype in self.spec.columns.items()
            if dtype == "timestamp_ntz"
        ]
        if ntz_columns:
            options["customSchema"] = ", ".join(
                f"{name} timestamp_ntz" for name in ntz_columns
            )
        return self.spark.read.jdbc(
            self.database.url,
            self.spec.name,
            predicates=predicates,
            properties={**self.database.properties, **options},
        )

    def _insert(self, df: DataFrame) -> int:
        count = df.count()
        if not count:
            return 0
        options = {
            **self.database.properties,
            "batchsize": str(self.database.rows_per_statement),
        }
        for batch_df in self._in_waves(self._with_stand_ins(self._conform(df)), count):
            # Sort by key so that each writer fills its own contiguous range of the unique index.
            writer = batch_df.sortWithinPartitions(self.spec.key).write
            writer.jdbc(self.database.url, self.spec.name, "append", options)
        return count

    def _in_waves(self, df: DataFrame, count: int) -> Iterator[DataFrame]:
        """Yield batches with a bounded number of partitions and rows per partition.

        Spark opens one connection and commits one transaction per partition.
        """
        partition_size = self.database.rows_per_transaction
        num_writers = self.database.write_connections
        if count <= partition_size:
            yield df.coalesce(1)
            return
        path = new_scratch_path(self.spark, "waves")
        numbered_df = with_window_measures(
            df, [], [self.spec.key], _row=RowNumber()
        ).selectExpr(
            "*",
            f"(_row - 1) DIV {partition_size * num_writers} AS wave",
            f"int((_row - 1) DIV {partition_size}) AS _part",
        )
        numbered_df.write.partitionBy("wave").parquet(path)
        for batch_index in range(math.ceil(count / (partition_size * num_writers))):
            batch_df = self.spark.read.parquet(f"{path}/wave={batch_index}")
            yield batch_df.repartitionById(
                num_writers, F.col("_part") % num_writers
            ).select(*df.columns)

    @property
    def _sign_columns(self) -> dict[str, str]:
        """The sign column for each double column (Derby only).

        In Derby, infinity is encoded as the largest finite double plus a separate sign column.
        """
        double_columns = [
            name for name, dtype in self.spec.columns.items() if dtype == "double"
        ]
        return {
            name: f"{name}_infinity"
            for name in double_columns
            if self.database.is_derby
        }

    @property
    def _stored_columns(self) -> dict[str, str]:
        return {
            **self.spec.columns,
            **dict.fromkeys(self._sign_columns.values(), "int"),
        }

    def _with_stand_ins(self, df: DataFrame) -> DataFrame:
        columns = {}
        for name, sign_column in self._sign_columns.items():
            sign = F.when(F.abs(name) == INFINITY, F.signum(name))
            columns |= {
                name: F.coalesce(sign * _MAX_DOUBLE, name),
                sign_column: sign.cast("int"),
            }
        return df.withColumns(columns)

    def _column_definition(self, name: str) -> str:
        dtype = self._stored_columns[name]
        required = name in self.spec.required
        length = self.spec.max_lengths.get(name)
        sql_type = f"VARCHAR({length})" if length else _SQL_TYPES[dtype]
        if self.database.is_derby and dtype == "timestamp":
            sql_type = "TIMESTAMP"
        if self.database.is_derby and dtype == "string":
            # Derby measures length in UTF-16 units and accepts Spark's null strings only in a CLOB.
            sql_type = (
                f"{'VARCHAR' if required else 'CLOB'}({2 * length})"
                if length
                else "CLOB"
            )
        return f'"{name}" {sql_type}' + (" NOT NULL" if required else "")

    def _exists(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = self.spec.name
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def _execute(self, statement: str) -> int:
        with self._connection() as connection:
            return connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a direct connection for statements that Spark's JDBC source cannot issue."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self.database.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()
