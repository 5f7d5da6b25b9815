"""Exact medians computed without buffering entire groups in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.ordered import GroupSum, OrderedGroups, RunningSum


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` and count (``n_values``) of each group's non-null values.

    The built-in median buffers all distinct values of a group in one task. This version counts each
    value, computes cumulative counts in parallel and averages the one or two middle values.
    """
    values = df.select(*group_cols, value_col).dropna(subset=[value_col])
    counts = values.groupBy(*group_cols, value_col).agg(F.count("*").alias("_count"))
    ranked = OrderedGroups(values, group_cols, [value_col]).annotate(
        counts, _at_or_below=RunningSum("_count"), n_values=GroupSum("_count")
    )
    cumulative_count = F.col("_at_or_below")
    total = F.col("n_values")
    preceding_count = cumulative_count - F.col("_count")
    middle_values = ranked.filter(
        (2 * cumulative_count >= total) & (2 * preceding_count <= total)
    )
    return middle_values.groupBy(*group_cols, "n_values").agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )
