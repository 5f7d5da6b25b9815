"""Data quality checks for the Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import seconds_between
from meterlake.operators.dedupe import keep_first
from meterlake.operators.joins import salted_join
from meterlake.operators.medians import exact_median
from meterlake.schemas import TableSpec

# Bucket bounds in seconds: the lower bound is inclusive and the upper bound is exclusive.
_DELAY_BUCKETS = {
    "n_early": (float("-inf"), 0),
    "n_minute": (0, 60),
    "n_hour": (60, 3_600),
    "n_day": (3_600, 86_400),
    "n_later": (86_400, float("inf")),
}


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and non-null count in a single scan."""
    column_stats = [
        F.expr(
            f"struct('{name}' AS column_name, '{data_type}' AS data_type,"
            f" count(*) AS n_rows, count({name}) AS n_filled)"
        )
        for name, data_type in df.dtypes
    ]
    counts = df.agg(F.array(*column_stats).alias("columns"))
    return counts.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def count_constraint_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Count the rows that violate each of a table's declared constraints.

    Unlike a database, Parquet does not enforce constraints, so this check is how to detect a second
    writer or a manually copied file. Each row after the first for a key is a uniqueness violation.
    """
    checks = [("unique", spec.key, f"count({spec.key}) - count(DISTINCT {spec.key})")]
    checks += [
        ("not_null", name, f"count_if({name} IS NULL)") for name in spec.required
    ]
    checks += [
        ("max_length", name, f"count_if(length({name}) > {limit})")
        for name, limit in spec.max_lengths.items()
    ]
    results = [
        F.expr(
            f"struct('{column}' AS column_name, '{rule}' AS rule,"
            f" count(*) AS n_rows, {count_expr} AS n_violations)"
        )
        for rule, column, count_expr in checks
    ]
    counts = df.agg(F.array(*results).alias("results"))
    return counts.select(F.lit(spec.name).alias("table_name"), F.inline("results"))


def find_same_instant_duplicates(prices: DataFrame) -> DataFrame:
    """Find events that deduplication missed because equal timestamps were formatted differently."""
    match_columns = ["component_id", "event_timestamp", "price"]
    # Structs compare null fields as equal, so events without a price still match each other.
    events = prices.select(
        F.struct(*match_columns).alias("event"), "received_at", "event_key"
    )
    originals = (
        keep_first(events, ["event"], ["received_at", "event_key"])
        .filter(F.col("copies") > 1)
        .select("event", F.col("event_key").alias("original_key"))
    )
    return (
        salted_join(events, originals, ["event"], spread_by="event_key")
        .filter(F.col("event_key") != F.col("original_key"))
        .select("event_key", "original_key", "event.*")
    )


def summarize_event_lateness(prices: DataFrame) -> DataFrame:
    """Summarize the delay between event time and arrival time for each arrival date."""
    delay = F.col("delay")
    delays = prices.select(
        F.to_date("received_at").alias("arrival_date"),
        seconds_between("event_timestamp", "received_at").alias("delay"),
    )
    daily_stats = delays.groupBy("arrival_date").agg(
        *(
            F.count_if((delay >= low) & (delay < high)).alias(name)
            for name, (low, high) in _DELAY_BUCKETS.items()
        ),
        F.max(delay).alias("max_delay_s"),
    )
    return daily_stats.join(
        exact_median(delays, ["arrival_date"], "delay"), "arrival_date"
    ).select(
        "arrival_date",
        F.col("n_values").alias("n_events"),
        *_DELAY_BUCKETS,
        F.col("median").alias("median_delay_s"),
        "max_delay_s",
    )
