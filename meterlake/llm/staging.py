"""Staging of intermediate tables for shuffle-heavy jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.operators.joins import MAX_BROADCAST_KEYS, salted_join
from meterlake.session import materialize

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staged(NamedTuple):
    """A table materialised in shared scratch storage, with its row count."""

    rows: DataFrame
    size: int

    def as_join_side(self) -> DataFrame:
        """Return this table with a broadcast hint if it is small enough. Assumes short keys."""
        return F.broadcast(self.rows) if self.size <= MAX_BROADCAST_KEYS else self.rows

    def join_to(self, rows: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` to this table with :func:`lookup_join`. Assumes this table is narrow."""
        return lookup_join(
            rows, self.rows, on, how, small=self.size <= MAX_BROADCAST_KEYS
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str, *, small: bool
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with few rows per key.

    If ``small`` is set, the lookup table is broadcast. Otherwise hot keys are salted across all
    tasks using a row hash, so rows that share a key must differ in their other columns.
    """
    if small:
        return rows.join(F.broadcast(lookup), on, how)
    salted = rows.withColumn("_spread", F.xxhash64(*rows.columns))
    return salted_join(salted, lookup, [on], "_spread", how).drop("_spread")


def stage(df: DataFrame) -> Staged:
    """Materialise ``df`` and have Spark clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    observation = Observation()
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        materialized = materialize(df.observe(observation, F.count("*").alias("size")))
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)
    return Staged(materialized, observation.get["size"])


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``doc_id`` is not in ``excluded``, using a null-safe anti join."""
    ids = stage(excluded.select("doc_id")).as_join_side()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")
