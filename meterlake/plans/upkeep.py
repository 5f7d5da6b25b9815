"""Trial runs of the maintenance jobs: table setup, migration, dashboard refresh and daily run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import sum_or_zero
from meterlake.jobs.dashboard import refresh_dashboard
from meterlake.jobs.migration import migrate
from meterlake.jobs.run_due import run_due
from meterlake.plans import price_reports, run_reports, trip_reports
from meterlake.plans.cleaning_sql import CLEAN_MESSAGES_SQL, build_new_events_sql
from meterlake.plans.price_loads import PENDING_EVENTS_SQL
from meterlake.plans.trial import create_trial_lake
from meterlake.plans.trip_loads import UNSEEN_TRIPS_SQL
from meterlake.reports.gold_quality import profile_columns, count_constraint_violations
from meterlake.schemas import AUDIT, BUSINESS_COLUMNS, PRICES, TRIPS
from meterlake.session import new_scratch_path
from meterlake.sources.lake import GOLD
from meterlake.sources.snapshot import Snapshot
from meterlake.sources.trip_files import split_by_month

_TABLE_SPECS = (TRIPS, PRICES, AUDIT)
_TABLE_NAMES = tuple(spec.name for spec in _TABLE_SPECS)


def gold_tables_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate the Gold and audit tables, rerun creation, and profile their columns."""
    lake = create_trial_lake(Snapshot(spark, folder), *_TABLE_NAMES)
    lake.create_tables()
    profiles = [
        profile_columns(
            table.spec.name, spark.table(table.name).select(*table.spec.columns)
        )
        for table in (lake.trips, lake.prices, lake.audit)
    ]
    return reduce(DataFrame.union, profiles)


GOLD_TABLES_INIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           MAP {{'VARCHAR': 'string', 'INTEGER': 'int', 'BIGINT': 'bigint', 'DOUBLE': 'double',
                'TIMESTAMP': 'timestamp_ntz', 'TIMESTAMP WITH TIME ZONE': 'timestamp'
           }}[column_type] AS data_type,
           (SELECT count(*) FROM {table}) AS n_rows, n_filled
    FROM (DESCRIBE {table}) JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE n_filled
    ) USING (column_name)
    """ for table in _TABLE_NAMES)


def gold_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count unique, not-null and length constraint violations in the Gold and audit tables."""
    snapshot = Snapshot(spark, folder)
    checks = [
        count_constraint_violations(spec, snapshot.read(spec.name))
        for spec in _TABLE_SPECS
    ]
    return reduce(DataFrame.union, checks)


GOLD_CONSTRAINT_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           count(*) AS n_rows, count(*) FILTER (broken) AS n_violations
    FROM (SELECT {violation_expr} AS broken FROM {spec.name})
    """
    for spec in _TABLE_SPECS
    for rule, column, violation_expr in [
        (
            "unique",
            spec.key,
            f"lag({spec.key}) OVER (ORDER BY {spec.key}) = {spec.key}",
        ),
        *(("not_null", name, f"{name} IS NULL") for name in spec.required),
        *(
            ("max_length", name, f"length({name}) > {n}")
            for name, n in spec.max_lengths.items()
        ),
    ]
)


def price_table_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a legacy-schema price table twice, load new events, and return the table."""
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot)
    legacy_table = lake.parquet_table(PRICES.without(BUSINESS_COLUMNS), GOLD)
    legacy_table.create()
    legacy_prices = snapshot.read("component_prices_old")
    legacy_table.adopt(legacy_prices, doubtful=legacy_prices)
    migrate(lake)
    migrate(lake)
    lake.prices.append_unseen(snapshot.read("component_prices"))
    return spark.table(legacy_table.name).select(*PRICES.columns)


PRICE_TABLE_MIGRATION_SQL = """
SELECT * FROM component_prices ANTI JOIN component_prices_old USING (event_key)
UNION ALL BY NAME
SELECT * FROM component_prices_old
"""


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard datasets, read them back, and return their row counts."""
    snapshot = Snapshot(spark, folder)
    published = refresh_dashboard(
        *map(snapshot.read, _TABLE_NAMES), new_scratch_path(spark, "dashboard")
    )
    row_counts = [
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("n_rows"))
        for name, df in published.items()
    ]
    return reduce(DataFrame.union, row_counts)


DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS n_rows FROM ({query})"
    for name, query in {
        "zone_hour_counts": trip_reports.ZONE_HOUR_COUNTS_SQL,
        "trips_by_hour": trip_reports.TRIPS_BY_HOUR_SQL,
        "top_zones": trip_reports.TOP_ZONES_SQL,
        "zone_hour_matrix": trip_reports.ZONE_HOUR_MATRIX_SQL,
        "top_route_fares": trip_reports.TOP_ROUTE_FARES_SQL,
        "price_history": price_reports.PRICE_HISTORY_SQL,
        "latest_price": price_reports.LATEST_PRICE_SQL,
        "revenue_by_product": price_reports.REVENUE_BY_PRODUCT_SQL,
        "units_by_product": price_reports.UNITS_BY_PRODUCT_SQL,
        "payment_mix": price_reports.PAYMENT_MIX_SQL,
        "price_coverage": price_reports.PRICE_COVERAGE_SQL,
        "run_history": run_reports.RUN_HISTORY_SQL,
        "quality_totals": run_reports.QUALITY_TOTALS_SQL,
    }.items()
)


def load_all_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all pending loads, refresh the reports, and return summary metrics."""
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot, "bronze_lines", *_TABLE_NAMES)
    monthly_batches = split_by_month(spark, snapshot.path("raw_trips"))
    reports = run_due(lake, monthly_batches, snapshot.stream("raw_messages"))

    trip_count = reports["trips_by_hour"].agg(sum_or_zero("n_viajes")).scalar()
    return reports["price_coverage"].select(
        trip_count.alias("n_viajes"),
        (trip_count - snapshot.read("taxi_trips").count()).alias("new_viajes"),
        reports.routes.agg(F.count("*")).scalar().alias("n_routes"),
        "n_events",
        (F.col("n_events") - snapshot.read("component_prices").count()).alias(
            "new_events"
        ),
        reports["latest_price"].agg(F.count("*")).scalar().alias("n_labels"),
        reports["revenue_by_product"].agg(sum_or_zero("monto")).scalar().alias("monto"),
    )


LOAD_ALL_AND_REPORT_SQL = f"""
WITH {UNSEEN_TRIPS_SQL}, {PENDING_EVENTS_SQL}, {CLEAN_MESSAGES_SQL},
waiting AS (
    SELECT 1 AS turn, * FROM pending_events
    UNION ALL BY NAME
    SELECT 2 AS turn, * FROM checked_message_events
),
gold_trips AS (FROM taxi_trips UNION ALL BY NAME FROM due_trips),
gold_prices AS (
    FROM component_prices UNION ALL BY NAME ({build_new_events_sql("waiting", "turn, position")})
)
SELECT (SELECT count(*) FROM gold_trips) AS n_viajes,
       (SELECT count(*) FROM due_trips) AS new_viajes,
       (SELECT count(*) FILTER (n >= 20) FROM (
            SELECT count(*) AS n FROM gold_trips GROUP BY pu_location_id, do_location_id
       )) AS n_routes,
       count(*) AS n_events, count(turn) AS new_events,
       count(DISTINCT coalesce(component_name, component_id)) AS n_labels,
       coalesce(sum(monto), 0) AS monto
FROM gold_prices
"""
