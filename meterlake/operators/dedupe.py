"""Deduplication within a batch and against existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import prefilter


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` and adding a ``copies`` count.

    ``columns`` optionally limits the non-key columns returned. ``order_by`` must have no ties
    within a key. Partial aggregation reduces each key to one row per task before the shuffle, so
    heavily duplicated keys do not cause skew.
    """
    value_cols = [c for c in columns or df.columns if c not in keys]
    grouped = df.groupBy(*keys)
    row_count = F.count("*").alias("copies")
    if len(order_by) == 1:
        # Per-column min_by allows hash aggregation of numeric and temporal types, avoiding a sort.
        return grouped.agg(
            *(F.min_by(c, order_by[0]).alias(c) for c in value_cols), row_count
        )
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("first")
    return grouped.agg(first_row, row_count).select(*keys, "first.*", "copies")


def drop_existing_keys(
    df: DataFrame, existing: DataFrame, key: str, batch_size: int
) -> DataFrame:
    """Drop rows whose key is already in ``existing``. ``batch_size`` is the row count of ``df``.

    For a small batch, its keys are broadcast to prefilter ``existing`` so that only matches are
    shuffled. A large batch uses a shuffle join on the key, which is unique on both sides.
    """
    existing_keys = prefilter(existing.select(key), df.select(key), batch_size)
    return df.join(existing_keys, key, "left_anti")
