"""Sharding with jump consistent hashing (Lamping and Veach, 2014), in pure Spark SQL.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Growing from n to n + 1 shards moves 1 / (n + 1) of the rows, all to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.barrier import let
from meterlake.operators.ordered import RowNumber, with_window_measures

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_BITS = 2**32 - 1
# A key takes about ln(num_shards) jumps. Even with 2^31 shards, the probability of exceeding this
# limit is below 1e-30.
_MAX_JUMPS = 96


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the standard jump hash bucket for a bigint ``key``, interpreted as unsigned."""
    if not 1 <= num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be from 1 to 2^31 - 1, not {num_shards}."
        )

    def make_state(rng_state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            rng_state.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        def step(rng_state: Column) -> Column:
            scale = F.lit(float(2**31)) / (F.shiftrightunsigned(rng_state, 33) + 1)
            return make_state(rng_state, acc.target, F.floor((acc.target + 1) * scale))

        return F.when(
            acc.target < num_shards, let(_next_random(acc.random), step)
        ).otherwise(acc)

    zero = F.lit(0).cast("bigint")
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, make_state(key, zero, zero), jump).shard.cast("int")


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string. All nulls map to one shard."""
    return jump_hash(_key_hash(key), num_shards)


def assign_shards(
    df: DataFrame, key: str, num_shards: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, which shuffles each shard deterministically, and then by
    ``order_by``. Numbering within a shard is distributed across tasks. If a key may be heavily
    skewed, include a row id in ``order_by`` to split that key across tasks too. Duplicate rows are
    kept and get adjacent slots, as do rows with null keys. Empty input returns no rows.
    """
    tiebreakers = {f"tie_{i}": F.col(name) for i, name in enumerate(order_by)}
    keyed = df.select(
        F.struct("*").alias("row"),
        _key_hash(F.col(key)).alias("hash"),
        *(column.alias(name) for name, column in tiebreakers.items()),
    ).withColumn("shard", jump_hash(F.col("hash"), num_shards))
    numbered = with_window_measures(
        keyed, ["shard"], ["hash", *tiebreakers], number=RowNumber()
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def moved_rows(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """The rows that another number of shards moves, with ``from_shard`` and ``to_shard``."""
    source = shard_of(F.col(key), num_shards)
    target = shard_of(F.col(key), new_num_shards)
    return df.filter(source != target).withColumns(
        {"from_shard": source, "to_shard": target}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory per shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _key_hash(key: Column) -> Column:
    return F.xxhash64(key.cast("string"))


def _next_random(state: Column) -> Column:
    """Compute ``state * _MULTIPLIER + 1`` mod 2^64 in 32-bit halves, as SQL raises on overflow."""
    high = F.shiftright(state, 32)
    low = state.bitwiseAND(_LOW_BITS)
    # Treating the multiplier's lower half as negative keeps every product within 63 bits.
    mult_high = (_MULTIPLIER >> 32) + 1
    mult_low = (_MULTIPLIER & _LOW_BITS) - 2**32
    lower = low * mult_low + 1
    upper = (high * mult_low).bitwiseAND(_LOW_BITS) + (low * mult_high).bitwiseAND(
        _LOW_BITS
    )
    return F.shiftleft(upper + F.shiftright(lower, 32), 32).bitwiseOR(
        lower.bitwiseAND(_LOW_BITS)
    )
