"""Price time series per component. Prices are not grouped or converted by currency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite
from meterlake.operators.joins import salted_join
from meterlake.operators.ordered import (
    Lead,
    GroupSum,
    OrderedGroups,
    Lag,
    RemainingSum,
    RowNumber,
    RunningSum,
)
from meterlake.reports.sales import EVENT_ORDER


def filter_positive_prices(prices: DataFrame) -> DataFrame:
    """Return the events with a finite, positive price, which is safe to use in ratios."""
    return prices.filter(is_finite("price") & (F.col("price") > 0))


def compute_daily_candles(prices: DataFrame) -> DataFrame:
    """Compute daily OHLC prices per component, forward-filling the close on days without events."""
    next_event_date = F.lead("event_date").over(_component_date_window())
    fill_end_date = F.coalesce(F.date_sub(next_event_date, 1), "event_date")
    candles = (
        _aggregate_daily_ohlc(_filter_finite_prices(prices))
        .withColumn("last_quiet", fill_end_date)
        .withColumn("day", F.explode(F.sequence("event_date", "last_quiet")))
    )
    has_events = F.col("day") == F.col("event_date")
    return candles.select(
        "component_id",
        F.col("day").alias("event_date"),
        F.when(has_events, F.col("n_events")).otherwise(0).alias("n_events"),
        *(
            F.when(has_events, F.col(name)).otherwise(F.col("close_price")).alias(name)
            for name in ("open_price", "high_price", "low_price", "close_price")
        ),
    )


def volatility(prices: DataFrame) -> DataFrame:
    """Compute each component's standard deviation of daily log returns and maximum drawdown."""
    close = F.col("close_price")
    daily_returns = _aggregate_daily_ohlc(filter_positive_prices(prices)).withColumns(
        {
            "log_return": F.log(close / F.lag(close).over(_component_date_window())),
            "drawdown": 1 - close / F.max(close).over(_component_date_window()),
        }
    )
    return daily_returns.groupBy("component_id").agg(
        F.count("*").alias("n_days"),
        F.stddev_samp("log_return").alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )


def compute_change_intervals(prices: DataFrame) -> DataFrame:
    """Compute price validity intervals: one row per run of consecutive events at the same price."""
    events = _filter_finite_prices(prices)
    series = OrderedGroups(events, ["component_id"], EVENT_ORDER)
    changes = series.annotate(
        events, previous_price=Lag("price"), seq=RowNumber(), total=GroupSum(F.lit(1))
    ).filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    intervals = series.annotate(
        changes,
        interval_no=RowNumber(),
        valid_to=Lead("event_timestamp"),
        next_seq=Lead("seq"),
    )
    return intervals.select(
        "component_id",
        "interval_no",
        "price",
        "previous_price",
        F.col("event_timestamp").alias("valid_from"),
        "valid_to",
        (F.coalesce("next_seq", F.col("total") + 1) - F.col("seq")).alias("n_events"),
    )


def compute_moving_average(
    prices: DataFrame, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each price with its component's mean over the trailing ``span``, bounds inclusive.

    A sliding frame would re-aggregate the whole window for every row. Instead, time is bucketed
    into periods of length ``span``. Each window is then a prefix of its own period plus a suffix of
    the previous one, computed as two running sums. Nothing is subtracted, so an extreme outlier
    cannot cause precision loss in windows that do not contain it.
    """
    span_micros = span // timedelta(microseconds=1)
    keys = ["component_id", "event_timestamp"]
    event_micros = F.unix_micros("event_timestamp")
    offset = F.pmod(event_micros, span_micros)

    def explode_periods(df: DataFrame) -> DataFrame:
        """Assign each row to its period and copy it (``echo`` = 1) to the next at the same offset."""
        exploded = df.withColumn("echo", F.explode(F.array(F.lit(0), F.lit(1))))
        period = event_micros - offset + F.col("echo").cast("bigint") * span_micros
        return exploded.withColumns({"period": period, "offset": offset})

    events = _filter_finite_prices(prices)
    totals = events.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("price").alias("sum")
    )
    is_copy = F.col("echo") == 1
    periods = OrderedGroups(
        explode_periods(events), ["component_id", "period"], ["offset", "echo"]
    )
    partial_sums = periods.annotate(
        explode_periods(totals),
        own_n=RunningSum(F.when(is_copy, 0).otherwise(F.col("n"))),
        own_sum=RunningSum(F.when(is_copy, 0).otherwise(F.col("sum"))),
        earlier_n=RemainingSum(F.when(is_copy, F.col("n")).otherwise(0)),
        earlier_sum=RemainingSum(F.when(is_copy, F.col("sum")).otherwise(0)),
    )
    event_count = F.col("own_n") + F.col("earlier_n")
    window_stats = partial_sums.filter(~is_copy).select(
        *keys,
        event_count.alias("n_window"),
        ((F.col("own_sum") + F.col("earlier_sum")) / event_count).alias("mean_price"),
    )
    joined = salted_join(events, window_stats, keys, spread_by="event_key")
    return joined.select(*events.columns, "n_window", "mean_price")


def _filter_finite_prices(prices: DataFrame) -> DataFrame:
    columns = ("event_key", "component_id", "event_timestamp", "price")
    return prices.filter(is_finite("price")).select(*columns)


def _aggregate_daily_ohlc(prices: DataFrame) -> DataFrame:
    sort_key = F.struct(*EVENT_ORDER)
    return prices.groupBy(
        "component_id", F.to_date("event_timestamp").alias("event_date")
    ).agg(
        F.count("*").alias("n_events"),
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
    )


def _component_date_window() -> WindowSpec:
    # A plain window is sufficient here: a component has at most one row per day.
    return Window.partitionBy("component_id").orderBy("event_date")
