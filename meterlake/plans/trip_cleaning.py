"""Raw trip cleaning and the related data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning.trips import clean_trips
from meterlake.plans.cleaning_sql import CLEAN_TRIPS_SQL, nan_to_null
from meterlake.plans.trial import create_trial_lake
from meterlake.reports import fares, trip_quality
from meterlake.sources import trip_files
from meterlake.sources.snapshot import Snapshot


def _read_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read("raw_trips")


def trips_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all months of raw trips in one pass, write them to Silver and return Silver."""
    snapshot = Snapshot(spark, folder)
    lake = create_trial_lake(snapshot)
    trip_files.write_silver(lake, clean_trips(snapshot.read("raw_trips")))
    return trip_files.read_silver(lake)


TRIPS_SILVER_SQL = f"WITH {CLEAN_TRIPS_SQL} SELECT * FROM silver_trips"


def raw_route_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean fare of each high-volume route directly from the raw files."""
    return fares.route_fares(clean_trips(_read_raw_trips(spark, folder)))


RAW_ROUTE_FARES_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, routes (origen, destino, fares, distances, n_viajes) AS (
    SELECT pu_location_id, do_location_id, sum(fare_amount), sum(trip_distance), count(*)
    FROM silver_trips GROUP BY ALL
)
SELECT origen, destino, fares / n_viajes AS tarifa_promedio,
       distances / n_viajes AS distancia_promedio, n_viajes
FROM routes WHERE n_viajes >= 20
"""


def trip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected rows with their rejection reasons."""
    return trip_quality.get_rejected_trips(_read_raw_trips(spark, folder))


TRIP_REJECTS_SQL = f"""
WITH {CLEAN_TRIPS_SQL} SELECT row_id, periodo, motivo FROM checked_trips WHERE motivo IS NOT NULL
"""


def trip_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dropped duplicates and whether each differs from the retained row."""
    return trip_quality.find_dropped_duplicates(_read_raw_trips(spark, folder))


TRIP_DUPLICATES_SQL = f"""
WITH {CLEAN_TRIPS_SQL}, copies AS (
    SELECT row_id, trip_key, [
        epoch_us(tpep_dropoff_datetime), {nan_to_null("passenger_count")}, trip_distance,
        payment_type, {nan_to_null("tip_amount")}, {nan_to_null("total_amount")}
    ] AS details
    FROM valid_trips
)
SELECT row_id, trip_key, first_value(row_id) OVER trip AS kept_row_id,
       details IS DISTINCT FROM first_value(details) OVER trip AS differs
FROM copies WINDOW trip AS (PARTITION BY trip_key ORDER BY row_id)
QUALIFY row_id != kept_row_id
"""


def trip_rule_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count the failures of each validation rule by month and vendor."""
    return trip_quality.count_rule_failures(_read_raw_trips(spark, folder))


TRIP_RULE_SCORECARD_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT periodo, vendorid, count(*) AS n_rows,
       count(*) FILTER (motivo = 'month') AS bad_month,
       count(*) FILTER (coalesce({nan_to_null("trip_distance")}, -1) < 0) AS bad_distance,
       count(*) FILTER (coalesce({nan_to_null("fare_amount")}, -1) < 0) AS bad_fare,
       count(*) FILTER (floor({nan_to_null("passenger_count")}) NOT BETWEEN 0 AND 2147483647)
           AS bad_passengers,
       count(*) FILTER ((tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE) AS bad_times,
       count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS bad_zone,
       count(*) FILTER (motivo IS NULL) AS n_valid,
       count(motivo) / count(*) AS reject_rate
FROM checked_trips GROUP BY ALL
"""


def raw_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw trip measures by month."""
    return trip_quality.profile_measures(_read_raw_trips(spark, folder))


RAW_TRIP_PROFILE_SQL = """
WITH cells AS (
    SELECT periodo, column_name, value, if(isfinite(value), value, NULL) AS finite
    FROM raw_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, tip_amount, total_amount))
)
SELECT periodo, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (finite < 0) AS n_negative,
       count(*) FILTER (finite = 0) AS n_zero,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM cells GROUP BY ALL
"""


def trip_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Match negative fares to the trips they reverse."""
    return trip_quality.match_reversals(_read_raw_trips(spark, folder))


TRIP_REVERSALS_SQL = f"""
WITH {CLEAN_TRIPS_SQL}
SELECT reversal.row_id, reversal.periodo, reversal.fare_amount, min(trip.row_id) AS original_row_id
FROM (SELECT *, -fare_amount AS cancels FROM raw_trips WHERE fare_amount < 0) AS reversal
LEFT JOIN (SELECT *, fare_amount AS cancels FROM valid_trips) AS trip
    USING (periodo, vendorid, tpep_pickup_datetime, pulocationid, dolocationid, cancels)
GROUP BY ALL
"""
