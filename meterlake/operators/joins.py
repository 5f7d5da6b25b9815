"""Join strategies for inputs of very different sizes and for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import get_shuffle_partitions

# Broadcast threshold. This many keys take up a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

_MIN_WAYS = 16
_MAX_WAYS = 2_000


def prefilter(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Filter ``rows`` before a shuffle with a broadcast semi join on ``keys`` (``key_count`` rows).

    This is a no-op if there are too many keys to broadcast, so the actual join must still follow.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(F.broadcast(keys), keys.columns, "left_semi")


def semi_join(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows matching ``keys``, using a broadcast join if ``key_count`` is small."""
    right = F.broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys
    return rows.join(right, keys.columns, "left_semi")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting hot keys to mitigate skew.

    One pass over the join keys finds every key with more rows than an average partition. Rows with
    those keys are salted with a hash of the ``spread_by`` column, and only their lookup rows are
    replicated. Neither side has to be small. ``how`` must be ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how!r}.")
    num_salts = min(
        max(get_shuffle_partitions(rows.sparkSession), _MIN_WAYS), _MAX_WAYS
    )
    key_hash = F.xxhash64(*join_keys)
    hot_keys = rows.select(key_hash.alias("key")).freqItems(
        ["key"], support=1 / num_salts
    )
    salts_per_key = F.when(key_hash.isin(hot_keys.first()[0]), num_salts).otherwise(1)

    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), salts_per_key))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
