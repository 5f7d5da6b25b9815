"""Publish the datasets for the demand, fare, price and quality dashboard pages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from meterlake.reports import demand, fares, runs, sales
from meterlake.session import checkpoint, run_concurrently
from meterlake.sources import files

Report = Callable[[DataFrame], DataFrame]


class Dashboard(dict[str, DataFrame]):
    """Published datasets by name, plus the full ``routes`` summary used to rank the top routes."""

    def __init__(self, datasets: Mapping[str, DataFrame], routes: DataFrame):
        super().__init__(datasets)
        self.routes = routes


def refresh_dashboard(
    trips: DataFrame, prices: DataFrame, audit: DataFrame, output_dir: str
) -> Dashboard:
    """Write each dataset to ``output_dir/<name>``, replacing the previous version.

    Returns the datasets by name, read back from storage. Empty datasets keep their schema.
    """
    summaries = demand.zone_hour_counts(trips), fares.route_fares(trips)
    return publish_summaries(*summaries, prices, audit, output_dir)


def publish_summaries(
    zone_hours: DataFrame,
    routes: DataFrame,
    prices: DataFrame,
    audit: DataFrame,
    output_dir: str,
) -> Dashboard:
    """Like :func:`refresh_dashboard`, for trips pre-aggregated by zone and hour, and by route.

    All datasets are staged before any is published, so a failure to compute one leaves the
    previous versions intact. Replaced versions are archived in ``output_dir/_earlier``.
    """
    spark = prices.sparkSession
    refresh_id = uuid.uuid4().hex
    staging_dir = f"{output_dir}/_staged/{refresh_id}"

    def write(name: str, report: Report, source_df: DataFrame) -> DataFrame:
        report_df = report(source_df)
        report_df.write.parquet(
            f"{staging_dir}/{name}", compression=files.PARQUET_CODEC
        )
        return spark.read.schema(report_df.schema).parquet(f"{staging_dir}/{name}")

    # Materialize the summaries so the demand page, route metrics and four sales totals each
    # need only one scan.
    summary_tasks = [
        partial(write, "zone_hour_counts", lambda df: df, zone_hours),
        partial(checkpoint, routes),
        partial(checkpoint, sales.sales_totals(prices)),
    ]
    zone_hours, routes, totals = run_concurrently(spark, summary_tasks)
    specs = {
        "price_history": (sales.price_history, prices),
        "run_history": (runs.run_history, audit),
        "units_by_product": (sales.units_by_product, totals),
        "revenue_by_product": (sales.revenue_by_product, totals),
        "latest_price": (sales.latest_price, prices),
        "payment_mix": (partial(sales.payment_mix, weight="n_events"), totals),
        "price_coverage": (partial(sales.price_coverage, weight="n_events"), totals),
        "top_route_fares": (fares.top_routes, routes),
        "zone_hour_matrix": (demand.zone_hour_matrix, zone_hours),
        "trips_by_hour": (demand.trips_by_hour, zone_hours),
        "top_zones": (demand.top_zones, zone_hours),
        "quality_totals": (runs.quality_totals, audit),
    }
    written = run_concurrently(
        spark, (partial(write, name, *spec) for name, spec in specs.items())
    )
    staged = {"zone_hour_counts": zone_hours, **dict(zip(specs, written))}
    for name in staged:
        if files.exists(spark, f"{output_dir}/{name}"):
            files.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/_earlier/{refresh_id}/{name}",
            )
        files.move(spark, f"{staging_dir}/{name}", f"{output_dir}/{name}")
    published = {
        name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in staged.items()
    }
    return Dashboard(published, routes)
