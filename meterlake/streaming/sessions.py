"""Customer sessionization in which late events can extend and merge existing sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.reports.customers import with_customer
from meterlake.sources.lake import Lake
from meterlake.streaming.views import DailyAggregate


class CustomerSessions(DailyAggregate):
    """Group each customer's events into sessions separated by more than ``gap`` of inactivity.

    Spark's built-in session window requires a watermark to emit results and would drop late events.
    Stored sessions are split at midnight so that an event only affects its own day. They are
    merged across days on read.
    """

    name = "customer_sessions"
    schema = (
        "cliente string, session_start timestamp, session_end timestamp,"
        " n_events bigint, monto double"
    )
    time = "session_start"

    def __init__(self, lake: Lake, gap: timedelta = timedelta(minutes=30)):
        super().__init__(lake)
        self._gap_micros = gap // timedelta(microseconds=1)

    def single_rows(self, batch_df: DataFrame) -> DataFrame:
        events_df = with_customer(batch_df).selectExpr(
            "cliente",
            "event_timestamp AS session_start",
            "event_timestamp AS session_end",
            "1 AS n_events",
            "coalesce(monto, 0d) AS monto",
        )
        # Events in the same gap-sized time bucket always share a session. Pre-aggregating them
        # bounds each customer's row count by the number of buckets, even for hot keys.
        start_micros = F.unix_micros("session_start")
        return _merge_sessions(
            events_df,
            _session_start_day(),
            start_micros - F.pmod(start_micros, self._gap_micros),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return _merge_sessions(df, _session_start_day(), self._session_number())

    def read(self) -> DataFrame:
        return _merge_sessions(super().read(), self._session_number())

    def _session_number(self) -> Column:
        window_spec = Window.partitionBy("cliente").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
        return F.count_if(idle_micros > self._gap_micros).over(window_spec)


def _session_start_day() -> Column:
    return F.unix_date(F.to_date("session_start"))


def _merge_sessions(partial_sessions_df: DataFrame, *group_keys: Column) -> DataFrame:
    return (
        partial_sessions_df.withColumn("piece", F.array(*group_keys))
        .groupBy("cliente", "piece")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.sum("monto").alias("monto"),
        )
        .drop("piece")
    )
