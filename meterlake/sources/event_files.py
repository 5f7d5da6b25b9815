"""Readers for the hourly Bronze event files.

Bronze has two folders laid out as ``dt=YYYY-MM-DD/hour=HH/<file>``. The intake stream owns one and
commits to it through Spark's file sink log. External systems deliver complete files to the other.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import semi_join
from meterlake.schemas import MESSAGE_ORDER
from meterlake.session import size_at_most
from meterlake.sources import files, intake_logs
from meterlake.sources.lake import BRONZE_DELIVERED, BRONZE_INTAKE, Lake

_HOURLY_FILE_REGEX = r"dt=([^/]+)/hour=([^/]+)/[^/]+$"
_HOUR_PARTITION_GLOB = "dt=*/hour=*"
_SPLIT_MB = 32


def use_small_splits(lake: Lake) -> AbstractContextManager[None]:
    """Cap the input split size for scans planned in this context, so tasks finish in seconds.

    A default-sized split takes a minute to parse, which can leave all other cores idle.
    """
    return size_at_most(lake.spark, "spark.sql.files.maxPartitionBytes", _SPLIT_MB)


def extract_partition_columns(file_path: Column | str) -> dict[str, Column]:
    """Extract the ``dt`` and ``hour`` partition values from a Bronze file path."""
    return {
        "dt": F.regexp_extract(file_path, _HOURLY_FILE_REGEX, 1),
        "hour": F.regexp_extract(file_path, _HOURLY_FILE_REGEX, 2),
    }


def extract_partition_path(file_path: Column | str) -> Column:
    """Extract the ``dt=YYYY-MM-DD/hour=HH`` prefix from a Bronze file path."""
    return F.substring_index(file_path, "/", 2)


def get_line_sort_keys(
    within_file_keys: Sequence[str] = ("block_start", "line_id")
) -> list[Column | str]:
    """Return the sort keys for parsed lines: hour, arrival order if known, then file and line."""
    arrival_order = F.when(
        F.col("event_no").isNotNull(), F.struct(*MESSAGE_ORDER, "event_no")
    )
    return [
        extract_partition_path("file_path"),
        arrival_order,
        "file_path",
        *within_file_keys,
    ]


def list_files(lake: Lake) -> DataFrame:
    """List the relative ``file_path`` (starting at ``dt=``) of every committed Bronze file."""

    def list_paths(folder: str, prefix: str) -> DataFrame:
        roots = (
            [lake.path(folder)] if files.exists(lake.spark, lake.path(folder)) else []
        )
        files_df = lake.spark.read.format("binaryFile").load(roots).select("path")
        return files_df.filter(F.col("path").rlike(f"{prefix}/{_HOURLY_FILE_REGEX}"))

    delivered_df = list_paths(BRONZE_DELIVERED, BRONZE_DELIVERED)
    intake_df = list_paths(BRONZE_INTAKE, f"log={intake_logs.EVENTS}")
    return delivered_df.union(intake_df).select(
        _to_relative_path("path").alias("file_path")
    )


def read_listed_files(lake: Lake, files_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the lines of the files in ``files_df``, including duplicates, and the file count.

    Only the hourly partitions that appear in ``files_df`` are collected and scanned.
    """
    file_counts = dict(
        files_df.groupBy(extract_partition_path("file_path")).count().collect()
    )
    partition_filter = F.concat(F.lit("dt="), "dt", F.lit("/hour="), "hour").isin(
        list(file_counts)
    )
    intake_df = _to_bronze_lines(
        intake_logs.read_lines(lake, intake_logs.EVENTS).filter(partition_filter)
    )
    folders = (lake.path(BRONZE_DELIVERED, partition) for partition in file_counts)
    delivered_df = _read_folders(
        lake, [path for path in folders if files.exists(lake.spark, path)]
    )
    num_files = sum(file_counts.values())
    return semi_join(delivered_df.union(intake_df), files_df, num_files), num_files


def read_bronze(lake: Lake) -> DataFrame:
    """Read all Bronze lines, from both the intake and externally delivered files."""
    root = lake.path(BRONZE_DELIVERED)
    delivered_df = _read_folders(lake, [root] if files.exists(lake.spark, root) else [])
    return delivered_df.filter(F.col("file_path").rlike(_HOURLY_FILE_REGEX)).union(
        read_intake(lake)
    )


def read_intake(lake: Lake) -> DataFrame:
    """Read the event lines committed by the intake."""
    return _to_bronze_lines(intake_logs.read_lines(lake, intake_logs.EVENTS))


def stream_intake(lake: Lake) -> DataFrame:
    """Stream the event lines committed by the intake, preserving event order."""
    return _to_bronze_lines(intake_logs.stream_lines(lake, intake_logs.EVENTS))


def stream_bronze(lake: Lake) -> DataFrame:
    """Stream the lines of :func:`read_bronze`. Pass each micro-batch to :func:`add_line_ids`."""
    pattern = f"{files.escape_glob(lake.path(BRONZE_DELIVERED))}/{_HOUR_PARTITION_GLOB}"
    delivered_df = files.create_stream_reader(lake.spark, "value string").text(
        pattern, lineSep="\n"
    )
    return _to_bronze_lines(delivered_df).union(stream_intake(lake))


def add_line_ids(batch_df: DataFrame) -> DataFrame:
    """Populate ``line_id`` in a micro-batch, since a streaming DataFrame cannot generate it."""
    return batch_df.withColumn(
        "line_id", F.coalesce("line_id", F.monotonically_increasing_id())
    )


def _read_folders(lake: Lake, folders: Sequence[str]) -> DataFrame:
    patterns = [files.escape_glob(folder) for folder in folders]
    return _to_bronze_lines(
        lake.spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
    )


def _to_relative_path(path_column: str) -> Column:
    return F.substring_index(path_column, "/", -3)


def _to_bronze_lines(text_df: DataFrame) -> DataFrame:
    # One task reads each block sequentially, so increasing IDs preserve line order within a block.
    # Streams do not support these IDs. Intake lines record their arrival order and don't need them.
    line_id = (
        F.lit(None).cast("bigint")
        if text_df.isStreaming
        else F.monotonically_increasing_id()
    )
    # Paths are URL-encoded in scan metadata but not in file listings.
    encoded_path = _to_relative_path("_metadata.file_path")
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return text_df.select(
        F.when(encoded_path.contains("%"), decoded_path)
        .otherwise(encoded_path)
        .alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        line_id.alias("line_id"),
        F.col("value").alias("line_text"),
    )
