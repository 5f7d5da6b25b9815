"""Demand and fare reports on the Gold trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.reports import demand, fares
from meterlake.sources.snapshot import Snapshot


def _read_trips(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read("taxi_trips")


def zone_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by pickup zone and hour of day."""
    return demand.zone_hour_counts(_read_trips(spark, folder))


ZONE_HOUR_COUNTS_SQL = """
SELECT pu_location_id AS zona, pickup_hour AS hora, count(*) AS n_viajes
FROM taxi_trips GROUP BY ALL
"""


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by hour of day across all zones."""
    return demand.trips_by_hour(zone_hour_counts(spark, folder))


TRIPS_BY_HOUR_SQL = (
    "SELECT pickup_hour AS hora, count(*) AS n_viajes FROM taxi_trips GROUP BY ALL"
)


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten busiest pickup zones."""
    return demand.top_zones(zone_hour_counts(spark, folder))


TOP_ZONES_SQL = """
SELECT pu_location_id AS zona, count(*) AS n_viajes,
       row_number() OVER (ORDER BY count(*) DESC, pu_location_id)::INTEGER AS rank
FROM taxi_trips GROUP BY zona QUALIFY rank <= 10
"""


def zone_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the trip counts of the fifteen busiest zones by hour of day for the heat map."""
    return demand.zone_hour_matrix(zone_hour_counts(spark, folder))


ZONE_HOUR_MATRIX_SQL = f"""
SELECT pu_location_id AS zona,
       {", ".join(f"count(*) FILTER (pickup_hour = {h}) AS h{h:02d}" for h in range(24))}
FROM taxi_trips GROUP BY zona ORDER BY count(*) DESC, zona LIMIT 15
"""


def zone_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak hour for each zone and day of the week."""
    return demand.zone_peak_hours(_read_trips(spark, folder))


ZONE_PEAK_HOURS_SQL = """
SELECT pu_location_id AS zona, pickup_dow, (sum(count(*)) OVER day)::BIGINT AS n_viajes,
       pickup_hour AS peak_hour, count(*) AS peak_viajes, peak_viajes / n_viajes AS peak_share
FROM taxi_trips GROUP BY pu_location_id, pickup_dow, pickup_hour
WINDOW day AS (PARTITION BY pu_location_id, pickup_dow)
QUALIFY row_number() OVER (day ORDER BY count(*) DESC, pickup_hour) = 1
"""


def zone_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) by zone and hour of day."""
    return demand.zone_net_flow(_read_trips(spark, folder))


ZONE_NET_FLOW_SQL = """
WITH pickups AS (
    SELECT pu_location_id AS zona, pickup_hour AS hora, count(*) AS n FROM taxi_trips GROUP BY ALL
), dropoffs AS (
    SELECT do_location_id AS zona, hour(dropoff_datetime)::INTEGER AS hora, count(*) AS n
    FROM taxi_trips GROUP BY ALL
)
SELECT zona, hora, coalesce(pickups.n, 0) AS n_pickups, coalesce(dropoffs.n, 0) AS n_dropoffs,
       n_dropoffs - n_pickups AS net_inflow
FROM pickups FULL JOIN dropoffs USING (zona, hora)
"""


def zone_pickup_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the time between consecutive pickups by zone and hour of day."""
    return demand.zone_pickup_waits(_read_trips(spark, folder))


ZONE_PICKUP_WAITS_SQL = """
WITH gaps AS (
    SELECT pu_location_id AS zona, pickup_hour AS hora,
           (epoch_us(pickup_datetime) - lag(epoch_us(pickup_datetime))
               OVER (PARTITION BY pu_location_id ORDER BY pickup_datetime)) / 6e7 AS gap
    FROM taxi_trips
)
SELECT zona, hora, count(*) AS n_gaps, avg(gap) AS mean_gap_min, max(gap) AS max_gap_min
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""


def trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count in-progress trips and their passengers at 15-minute intervals."""
    return demand.trips_in_progress(_read_trips(spark, folder))


TRIPS_IN_PROGRESS_SQL = """
SELECT mark_time, count(*) AS n_viajes, sum(passenger_count)::BIGINT AS n_passengers
FROM (
    SELECT *, unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime,
                           INTERVAL 15 MINUTE)) AS mark_time
    FROM taxi_trips
)
WHERE mark_time >= pickup_datetime GROUP BY ALL
"""

_BUSY_ROUTE_TRIPS_CTE = """
busy_route_trips AS (
    SELECT *, pu_location_id AS origen, do_location_id AS destino,
           median(fare_amount) OVER route AS route_median_fare
    FROM taxi_trips
    WINDOW route AS (PARTITION BY pu_location_id, do_location_id)
    QUALIFY count(*) OVER route >= 20
)"""


def top_route_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean fare and distance for each of the 25 busiest routes."""
    return fares.top_route_fares(_read_trips(spark, folder))


TOP_ROUTE_FARES_SQL = f"""
WITH {_BUSY_ROUTE_TRIPS_CTE}, ranked AS (
    SELECT origen, destino, origen || ' → ' || destino AS ruta,
           mean(fare_amount) AS tarifa_promedio, mean(trip_distance) AS distancia_promedio,
           count(*) AS n_viajes,
           row_number() OVER (ORDER BY count(*) DESC, origen, destino)::INTEGER AS rank
    FROM busy_route_trips GROUP BY origen, destino
)
SELECT *, row_number() OVER (ORDER BY tarifa_promedio, rank)::INTEGER AS fare_rank
FROM ranked WHERE rank <= 25
"""


def route_hour_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median fare and duration of each high-volume route by hour of day."""
    return fares.route_hour_quotes(_read_trips(spark, folder))


ROUTE_HOUR_QUOTES_SQL = f"""
WITH {_BUSY_ROUTE_TRIPS_CTE}
SELECT origen, destino, pickup_hour AS hora, count(*) AS n_viajes,
       median(fare_amount) AS median_fare, median(trip_duration_min) AS median_duration_min,
       route_median_fare
FROM busy_route_trips GROUP BY ALL
"""


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips whose fare is more than twice or less than half the route's median."""
    return fares.fare_outliers(_read_trips(spark, folder))


FARE_OUTLIERS_SQL = f"""
WITH {_BUSY_ROUTE_TRIPS_CTE}
SELECT trip_key, origen, destino, fare_amount, route_median_fare AS median_fare,
       if(fare_amount > median_fare, 'high', 'low') AS side
FROM busy_route_trips WHERE fare_amount NOT BETWEEN median_fare / 2 AND median_fare * 2
"""


def trip_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by month, vendor and payment type, with subtotals."""
    return fares.revenue_rollup(_read_trips(spark, folder))


TRIP_REVENUE_ROLLUP_SQL = """
SELECT (3 - grouping(periodo) - grouping(vendor_id) - grouping(payment_type))::INTEGER AS depth,
       periodo, vendor_id, payment_type, count(*) AS n_viajes,
       coalesce(sum(fare_amount), 0) AS fare_sum, coalesce(sum(tip_amount), 0) AS tip_sum,
       coalesce(sum(total_amount), 0) AS total_sum
FROM (SELECT *, strftime(pickup_datetime, '%Y-%m') AS periodo FROM taxi_trips)
GROUP BY ROLLUP (periodo, vendor_id, payment_type) HAVING count(*) > 0
"""


def approx_route_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate 10th, 50th and 90th fare percentiles for each high-volume route."""
    return fares.route_fare_quantiles(_read_trips(spark, folder))
