"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters can reference without re-evaluating ``expr``.

    Predicate pushdown inlines a projected expression at every reference in the filter, which for
    parsed JSON means one parse per reference. Generator output is not inlined, so the column is
    produced by exploding a single-element array. The expression is projected first because
    projections use code generation and generators may not.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.explode(F.array(col_name))
    )


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once instead of once per array element."""
    return F.transform(F.array(expr), lambda x: body(x))[0]
