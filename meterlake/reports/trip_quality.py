"""Data quality reports on raw trip files and the rows that cleaning removes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.cleaning.trips import (
    IDENTITY,
    KEY_COLUMNS,
    RULES,
    breaks,
    conform,
    is_valid,
    raw_trip_key,
    reject_reason,
    valid_trips,
)
from meterlake.functions.numbers import nan_to_null
from meterlake.operators.dedupe import keep_first
from meterlake.operators.joins import prefilter, salted_join

MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def get_rejected_trips(raw: DataFrame) -> DataFrame:
    """Return each rejected row with the first validation rule it fails."""
    reasons = conform(raw).select("row_id", "periodo", reject_reason().alias("motivo"))
    return reasons.filter(F.col("motivo").isNotNull())


def count_rule_failures(raw: DataFrame) -> DataFrame:
    """Count the failures of each rule by month and vendor. A row can fail multiple rules."""
    failures = [
        F.count_if(breaks(rule)).alias(f"bad_{rule}")
        for rule in RULES
        if rule != "vendor"
    ]
    row_count = F.col("n_rows")
    return (
        conform(raw)
        .groupBy("periodo", "vendorid")
        .agg(
            F.count("*").alias("n_rows"),
            *failures,
            F.count_if(is_valid()).alias("n_valid"),
        )
        .withColumn("reject_rate", (row_count - F.col("n_valid")) / row_count)
    )


def profile_measures(raw: DataFrame) -> DataFrame:
    """Profile each raw measure by month: null, NaN, negative and zero counts, min, max and mean."""
    # Unpivoting after the aggregate, not before, keeps the scan at one row per trip.
    profiles = F.array(*map(_build_profile_expr, MEASURES)).alias("profiles")
    return (
        conform(raw)
        .groupBy("periodo")
        .agg(profiles)
        .select("periodo", F.inline("profiles"))
    )


def find_dropped_duplicates(raw: DataFrame) -> DataFrame:
    """Return each dropped duplicate, the ID of the retained row, and whether the two differ."""
    details = ["tpep_dropoff_datetime", "payment_type"]
    details += [name for name in MEASURES if name not in KEY_COLUMNS]
    trips = valid_trips(raw).withColumns({name: nan_to_null(name) for name in MEASURES})
    originals = (
        keep_first(trips, IDENTITY, ["row_id"])
        .filter(F.col("copies") > 1)
        .select(
            *IDENTITY,
            F.col("row_id").alias("kept_row_id"),
            F.struct(*details).alias("kept"),
        )
    )
    return (
        salted_join(trips, originals, IDENTITY, spread_by="row_id")
        .filter(F.col("row_id") != F.col("kept_row_id"))
        .select(
            "row_id",
            raw_trip_key().alias("trip_key"),
            "kept_row_id",
            (F.struct(*details) != F.col("kept")).alias("differs"),
        )
    )


def match_reversals(raw: DataFrame) -> DataFrame:
    """Match each row with a negative fare to the valid trip it reverses, if any."""
    join_keys = ["periodo", *KEY_COLUMNS]
    fare = F.col("fare_amount")
    reversals = conform(raw).filter(fare < 0).withColumn("fare_amount", -fare)
    candidates = prefilter(
        valid_trips(raw), reversals.select(*join_keys), reversals.count()
    )
    originals = candidates.groupBy(*join_keys).agg(
        F.min("row_id").alias("original_row_id")
    )
    return salted_join(
        reversals, originals, join_keys, spread_by="row_id", how="left"
    ).select("row_id", "periodo", (-fare).alias("fare_amount"), "original_row_id")


def _build_profile_expr(name: str) -> Column:
    finite = f"if(abs({name}) < double('inf'), {name}, NULL)"
    return F.expr(f"""struct(
            '{name}' AS column_name,
            count(*) AS n_rows,
            count_if({name} IS NULL) AS n_null,
            count_if(isnan({name})) AS n_nan,
            count_if({finite} < 0) AS n_negative,
            count_if({finite} = 0) AS n_zero,
            min({finite}) AS min_value,
            max({finite}) AS max_value,
            avg({finite}) AS mean_value
        )""")
