"""Streaming aggregates of price events and incoming messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.cleaning import messages
from meterlake.functions.numbers import is_finite, sum_or_zero
from meterlake.operators.barrier import with_computed
from meterlake.reports.sales import EVENT_ORDER, label, latest_event
from meterlake.streaming.views import DailyAggregate, LiveAggregate


class LatestPrice(LiveAggregate):
    """Latest price per product. A late event is counted but never overwrites a newer one."""

    name = "latest_price"
    schema = (
        "etiqueta string, price double, currency string, event_timestamp timestamp,"
        " event_key string, n_events bigint"
    )
    keys = ("etiqueta",)

    def single_rows(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            label(), "price", "currency", *EVENT_ORDER, F.lit(1).alias("n_events")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("etiqueta")
            .agg(
                latest_event("price", "currency").alias("latest"),
                *_build_sum_exprs("n_events"),
            )
            .select("etiqueta", "latest.*", "n_events")
        )


class HourlyPrices(DailyAggregate):
    """Hourly price range and units traded per component, updated as late events arrive."""

    name = "hourly_prices"
    schema = (
        "component_id string, hour_start timestamp, n_events bigint,"
        " min_price double, max_price double, price_sum double, cantidad bigint"
    )
    time = "hour_start"

    def single_rows(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(is_finite("price")).selectExpr(
            "component_id",
            "date_trunc('hour', event_timestamp) AS hour_start",
            "1 AS n_events",
            *(f"price AS {name}" for name in ("min_price", "max_price", "price_sum")),
            "cantidad",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("component_id", "hour_start").agg(
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            *_build_sum_exprs("n_events", "price_sum", "cantidad"),
        )

    def read(self) -> DataFrame:
        hourly_df = super().read().withColumnRenamed("price_sum", "mean_price")
        return hourly_df.withColumn(
            "mean_price", F.col("mean_price") / F.col("n_events")
        )


class IntakeHealth(DailyAggregate):
    """Message volume and bad message rate over a one-hour window that slides every 15 minutes."""

    name = "intake_health"
    schema = (
        "window_start timestamp, n_messages bigint, n_invalid bigint, n_scalar bigint,"
        " n_empty bigint, n_events bigint"
    )
    time = "window_start"

    def single_rows(self, batch_df: DataFrame) -> DataFrame:
        counted_df = with_computed(
            messages.route(batch_df), "n_events", F.array_size(messages.payloads())
        )
        windowed_df = counted_df.withColumn(
            "window", F.window("received_at", "1 hour", "15 minutes")
        )
        return windowed_df.selectExpr(
            "window.start AS window_start",
            "1 AS n_messages",
            f"int(motivo = '{messages.INVALID_JSON}') AS n_invalid",
            f"int(motivo = '{messages.UNSUPPORTED_TYPE}') AS n_scalar",
            "int(n_events = 0) AS n_empty",
            "n_events",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.time).agg(*_build_sum_exprs(*df.drop(self.time).columns))

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn("bad_share", F.expr("(n_invalid + n_scalar) / n_messages"))
        )


def _build_sum_exprs(*column_names: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in column_names]
