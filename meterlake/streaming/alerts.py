"""Streaming alerts for sudden price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.ordered import OrderedGroups, Lag
from meterlake.reports.price_series import filter_positive_prices
from meterlake.session import persisted
from meterlake.sources.lake import VIEWS, Lake
from meterlake.sources.upserts import LoadLog
from meterlake.streaming.views import LiveView

_ARRIVAL_ORDER = ["received_at", "event_timestamp", "event_key"]
_ALERT_SCHEMA = (
    "event_key string, component_id string, received_at timestamp,"
    " price double, previous_price double, direction string"
)


class PriceAlerts(LiveView):
    """Alert when a component's price rises or falls by at least ``factor`` from its previous one.

    Events are ordered by arrival within a micro-batch, and batches are applied in sequence.

    The keyed table stores each component's last price. A stateful function would process all of a
    component's events in one task, whereas a sliced window spreads a hot key across many tasks.
    """

    name = "price_alerts"
    schema = "component_id string, price double"
    keys = ("component_id",)

    def __init__(self, lake: Lake, factor: float = 2.0):
        super().__init__(lake)
        self.factor = factor
        self.alerts = LoadLog(
            lake.spark, lake.path(VIEWS, "price_alerts_raised"), _ALERT_SCHEMA
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        events_df = filter_positive_prices(stream_df).select(
            "component_id", "price", *_ARRIVAL_ORDER
        )
        return super().start(events_df, interval)

    def merge(self, batch_df: DataFrame, load_id: str) -> None:
        with persisted(batch_df):
            # Write alerts first: a replay yields the same alerts until the prices are upserted.
            self.alerts.append(load_id, self._alerts_in(batch_df))
            last_price = F.max_by("price", F.struct(*_ARRIVAL_ORDER)).alias("price")
            self.table.upsert(load_id, batch_df.groupBy("component_id").agg(last_price))

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()

    def _alerts_in(self, batch_df: DataFrame) -> DataFrame:
        # A stored price has null timestamps, so it sorts before its component's new events.
        stored_prices_df = self.table.lookup(batch_df.select("component_id"))
        events_df = batch_df.unionByName(stored_prices_df, allowMissingColumns=True)
        lagged_df = OrderedGroups(batch_df, self.keys, _ARRIVAL_ORDER).annotate(
            events_df, previous_price=Lag("price")
        )
        price = F.col("price")
        previous_price = F.col("previous_price")
        direction = F.when(price >= previous_price * self.factor, "up").when(
            price <= previous_price / self.factor, "down"
        )
        return lagged_df.withColumn("direction", direction).dropna(subset=["direction"])
