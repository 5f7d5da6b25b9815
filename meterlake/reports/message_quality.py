"""Data quality reports on incoming messages and the load outcomes of their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.cleaning.envelopes import to_bronze_lines
from meterlake.cleaning.messages import INVALID_JSON, route
from meterlake.cleaning.prices import (
    DEFAULT_RULES,
    NEGATIVE_PRICE,
    PayloadRules,
    clean_lines,
)
from meterlake.operators.dedupe import keep_first
from meterlake.schemas import MESSAGE_ORDER
from meterlake.session import checkpoint

# Number of candidate messages to scan in the first pass for each message requested.
_LOOKBACK_FACTOR = 4


def get_recent_messages(messages: DataFrame, count: int = 30) -> DataFrame:
    """Return the latest ``count`` messages that are valid JSON of any type, oldest first.

    A cutoff is computed from the arrival times alone, so only recent message bodies are read.
    Falls back to a full scan if too few of those are valid.
    """

    def get_latest_valid(df: DataFrame) -> DataFrame:
        valid = route(df).filter(~F.col("motivo").eqNullSafe(INVALID_JSON))
        return valid.orderBy(*map(F.desc, MESSAGE_ORDER)).limit(count)

    candidates = messages.orderBy(F.desc("received_at")).limit(_LOOKBACK_FACTOR * count)
    cutoff_micros = candidates.agg(F.unix_micros(F.min("received_at"))).first()[0]
    is_recent = F.col("received_at") >= F.timestamp_micros(
        F.lit(cutoff_micros).cast("bigint")
    )
    latest = checkpoint(get_latest_valid(messages.filter(is_recent)))
    if latest.count() < count:
        latest = get_latest_valid(messages)
    return latest.select(
        "message_id",
        F.row_number().over(Window.orderBy(*MESSAGE_ORDER)).alias("row_no"),
        "received_at",
        "body",
        F.count("*").over(Window.partitionBy()).cast("int").alias("n_messages"),
    )


def get_failed_message_reasons(
    messages: DataFrame, count: int = 3, rules: PayloadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first ``count`` rejection reasons for each message whose events were all rejected.

    Such a message usually means that the sender's format has changed. Negative-price rejections
    are omitted because they do not indicate a format change.
    """
    # A message's events all come from one body, so its group is no larger than one input row.
    format_error = F.when(
        F.col("motivo") != NEGATIVE_PRICE, F.struct("event_no", "motivo")
    )
    return (
        clean_lines(to_bronze_lines(messages), rules)
        .groupBy("message_id")
        .agg(
            F.slice(F.sort_array(F.collect_list(format_error)), 1, count).alias(
                "reasons"
            ),
            F.count("*").alias("n_events"),
            F.count("motivo").cast("int").alias("n_rejected"),
        )
        .filter(F.col("n_rejected") == F.col("n_events"))
        .select("message_id", F.inline("reasons"), "n_rejected")
    )


def compute_load_counters(
    messages: DataFrame, prices: DataFrame, rules: PayloadRules = DEFAULT_RULES
) -> DataFrame:
    """Compute per-message counters as if each were loaded into ``prices`` in arrival order.

    No sequential processing is needed: a key counts as loaded by the first message that contains
    it, unless it already exists in Gold.
    """
    events = clean_lines(to_bronze_lines(messages), rules)
    key_counts = checkpoint(events.groupBy(*MESSAGE_ORDER, "event_key").count())
    is_valid = F.col("event_key").isNotNull()
    loaded = (
        keep_first(
            key_counts.filter(is_valid).drop("count"), ["event_key"], MESSAGE_ORDER
        )
        .join(prices.select("event_key"), "event_key", "left_anti")
        .select("message_id", F.lit(True).alias("loaded"))
    )
    event_count = F.col("count")
    return (
        key_counts.unionByName(loaded, allowMissingColumns=True)
        .groupBy("message_id")
        .agg(
            F.sum(event_count).alias("registros_leidos"),
            F.sum(F.when(is_valid, 0).otherwise(event_count)).alias(
                "registros_rechazados"
            ),
            F.sum(F.when(is_valid, event_count - 1).otherwise(0)).alias(
                "registros_duplicados"
            ),
            (F.count("event_key") - F.count("loaded")).alias("already_loaded"),
            F.count("loaded").alias("registros_cargados"),
        )
    )
