"""Test that skew-resistant operators match Spark built-ins and distribute hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterlake.operators import dedupe
from meterlake.operators.joins import MAX_BROADCAST_KEYS, salted_join
from meterlake.operators.medians import exact_median
from meterlake.operators.ordered import (
    Lead,
    GroupSum,
    Lag,
    RemainingSum,
    RowNumber,
    RunningSum,
    with_window_measures,
)
from tests.comparison import assert_same_table
from tests.rows import values

ROW_COUNT = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which two thirds of the rows share one group and timestamp.

    The ``group`` and ``maybe`` columns contain nulls.
    """
    return spark.range(ROW_COUNT, numPartitions=5).selectExpr(
        "id",
        "if(id % 3 > 0, 'hot', nullif(string(id % 40), '7')) AS group",
        "timestamp_micros(if(id % 3 > 0, 1, hash(id))) AS time",
        "pmod(hash(id), 1000) AS amount",
        "nullif(pmod(hash(id), 5), 0) AS maybe",
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so shuffle partitions stay separate, as they would at scale."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def largest_task_share(df, count_col: str) -> float:
    partition_counts = (
        df.groupBy(F.spark_partition_id()).agg(F.count(count_col)).collect()
    )
    return max(count for _, count in partition_counts) / ROW_COUNT


@pytest.mark.parametrize("by", [["group"], ["group", "maybe"], ["amount"], []])
def test_window_measures_match_builtin_window_functions(skewed, by):
    asc_window = Window.partitionBy(*by).orderBy("time", "id")
    desc_window = Window.partitionBy(*by).orderBy(F.desc("time"), F.desc("id"))
    cases = {
        "number": (RowNumber(), F.row_number().over(asc_window).cast("bigint")),
        "so_far": (RunningSum("amount"), F.sum("amount").over(asc_window)),
        "to_come": (RemainingSum("amount"), F.sum("amount").over(desc_window)),
        "total": (GroupSum("maybe"), F.sum("maybe").over(Window.partitionBy(*by))),
        "before": (Lag("maybe"), F.lag("maybe").over(asc_window)),
        "after": (Lead("maybe"), F.lead("maybe").over(asc_window)),
    }
    actual_df = with_window_measures(
        skewed, by, ["time", "id"], **{n: pair[0] for n, pair in cases.items()}
    )
    expected_df = skewed.withColumns({name: pair[1] for name, pair in cases.items()})
    assert_same_table(actual_df, expected_df.toArrow())


def test_window_measures_distribute_hot_key_across_partitions(skewed, uncoalesced):
    numbered_df = with_window_measures(
        skewed, ["group"], ["time", "id"], number=RowNumber()
    )
    assert largest_task_share(numbered_df, "number") < 0.3


def test_exact_median_matches_builtin_median(skewed):
    df = skewed.withColumn("value", F.col("amount") * F.col("maybe") / 8)
    expected_df = df.groupBy("group").agg(
        F.count("value").alias("n_values"), F.median("value").alias("median")
    )
    assert_same_table(exact_median(df, ["group"], "value"), expected_df.toArrow())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter("group != '12'").groupBy("group").count()
    actual_df = salted_join(skewed, lookup_df, ["group"], "id", how)
    assert_same_table(actual_df, skewed.join(lookup_df, "group", how).toArrow())


def test_salted_join_distributes_hot_key_across_partitions(skewed, uncoalesced):
    lookup_df = skewed.groupBy("group").count().hint("merge")
    assert (
        largest_task_share(salted_join(skewed, lookup_df, ["group"], "id"), "count")
        < 0.3
    )


@pytest.mark.parametrize("order", [["id"], ["time", "id"]])
def test_keep_first_returns_entire_first_row_per_key(skewed, order):
    df = skewed.select("group", "id", "time", "maybe")
    group_window = Window.partitionBy("group")
    expected_df = (
        df.withColumn("copies", F.count("*").over(group_window))
        .withColumn("place", F.row_number().over(group_window.orderBy(*order)))
        .filter("place = 1")
        .drop("place")
    )
    assert_same_table(dedupe.keep_first(df, ["group"], order), expected_df.toArrow())


@pytest.mark.parametrize("size", [6, MAX_BROADCAST_KEYS + 1])
def test_drop_existing_keys_broadcasts_only_within_threshold(spark, size):
    new_keys_df = dedupe.drop_existing_keys(
        spark.range(6), spark.range(2, 100, 2), "id", size
    )
    assert values(new_keys_df, "id") == [0, 1, 3, 5]
    has_broadcast_hint = (
        "broadcast" in new_keys_df._jdf.queryExecution().analyzed().toString()
    )
    assert has_broadcast_hint == (size <= MAX_BROADCAST_KEYS)
