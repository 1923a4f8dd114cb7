"""Data-quality checks of the trip workload and the stacked report.

Distance and uniqueness checks only report. The not-null checks on silver guard the gold
build (see `tripmart.plans.refresh`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.checks import (
    check_counts,
    check_freshness,
    check_non_negative,
    check_not_null,
    check_unique,
    stack_checks,
    stale,
)
from tripmart.sources.tables import Observed

# Freshness policy of the monthly load: the newest trip must be at most a day older than the
# end of the period.
FRESHNESS_AS_OF = "2024-02-01 00:00:00"
FRESHNESS_MAX_AGE_HOURS = 24


def check_trip_distance(bronze: DataFrame) -> DataFrame:
    return check_non_negative(bronze, "trip_distance", "trip_distance_non_negative")


def check_zone_ids_unique(raw_zones: DataFrame, bronze_zones: DataFrame) -> DataFrame:
    return stack_checks(
        check_unique(raw_zones, "LocationID", "raw_zone_ids_unique"),
        check_unique(bronze_zones, "LocationID", "zone_ids_unique"),
    )


def check_silver_not_null(silver: DataFrame) -> DataFrame:
    return check_not_null(
        silver, ["pickup_borough", "total_amount"], ["pickup_borough_not_null", "total_amount_not_null"]
    )


# Not-null checks of silver: check name -> column.
SILVER_NOT_NULL = {"pickup_borough_not_null": "pickup_borough", "total_amount_not_null": "total_amount"}


def silver_null_counts(observation: Observation) -> Observed:
    """NULL counts to take while silver is written, so the not-null checks need no second pass over
    the stored table."""
    return observation, [F.count_if(F.col(c).isNull()).alias(name) for name, c in SILVER_NOT_NULL.items()]


def report_from_counts(spark: SparkSession, failures: dict[str, int]) -> DataFrame:
    """Check rows `(check_name, failures, passed)` from counts already observed."""
    rows = [(name, int(count)) for name, count in failures.items()]
    report = spark.createDataFrame(rows, "check_name string, failures bigint")
    return report.withColumn("passed", F.col("failures") == 0)


def check_weather_hours_unique(observations: DataFrame) -> DataFrame:
    return check_unique(observations, "observation_time", "weather_hours_unique")


def check_trips_freshness(
    bronze: DataFrame, as_of=FRESHNESS_AS_OF, max_age_hours: float = FRESHNESS_MAX_AGE_HOURS
) -> DataFrame:
    return check_freshness(bronze, "tpep_pickup_datetime", as_of, max_age_hours, "trips_fresh")


def bronze_trip_checks(
    bronze: DataFrame, as_of=FRESHNESS_AS_OF, max_age_hours: float = FRESHNESS_MAX_AGE_HOURS
) -> DataFrame:
    """The distance and freshness checks of bronze trips in one pass."""
    return check_counts(bronze, {
        "trip_distance_non_negative": F.count_if(F.col("trip_distance") < 0),
        "trips_fresh": stale("tpep_pickup_datetime", as_of, max_age_hours),
    })


def quality_report(
    bronze: DataFrame, raw_zones: DataFrame, bronze_zones: DataFrame, silver: DataFrame, observations: DataFrame
) -> DataFrame:
    """All seven checks of the workload in one report: one pass over bronze trips, one over
    silver, and small aggregates over the zone and weather tables."""
    return stack_checks(
        bronze_trip_checks(bronze),
        check_zone_ids_unique(raw_zones, bronze_zones),
        check_silver_not_null(silver),
        check_weather_hours_unique(observations),
    )


def failed(report: DataFrame, names: list[str]) -> bool:
    """True when any of the named checks failed (reads the small report only)."""
    return report.where(F.col("check_name").isin(names) & ~F.col("passed")).limit(1).count() > 0


# Expected results as DuckDB SQL, over the bronze and silver views.
CHECK_TRIP_DISTANCE_QUERY = """
SELECT 'trip_distance_non_negative' AS check_name, count(*) FILTER (WHERE trip_distance < 0) AS failures,
       count(*) FILTER (WHERE trip_distance < 0) = 0 AS passed
FROM bronze_trips
"""

CHECK_ZONE_IDS_UNIQUE_QUERY = """
SELECT 'raw_zone_ids_unique' AS check_name, count(LocationID) - count(DISTINCT LocationID) AS failures,
       count(LocationID) - count(DISTINCT LocationID) = 0 AS passed FROM zone_lookup
UNION ALL
SELECT 'zone_ids_unique', count(LocationID) - count(DISTINCT LocationID),
       count(LocationID) - count(DISTINCT LocationID) = 0 FROM bronze_zones
"""

CHECK_SILVER_NOT_NULL_QUERY = """
SELECT 'pickup_borough_not_null' AS check_name, count(*) FILTER (WHERE pickup_borough IS NULL) AS failures,
       count(*) FILTER (WHERE pickup_borough IS NULL) = 0 AS passed FROM silver_trips
UNION ALL
SELECT 'total_amount_not_null', count(*) FILTER (WHERE total_amount IS NULL),
       count(*) FILTER (WHERE total_amount IS NULL) = 0 FROM silver_trips
"""

CHECK_WEATHER_HOURS_UNIQUE_QUERY = """
SELECT 'weather_hours_unique' AS check_name,
       count(observation_time) - count(DISTINCT observation_time) AS failures,
       count(observation_time) - count(DISTINCT observation_time) = 0 AS passed
FROM bronze_weather
"""

CHECK_TRIPS_FRESHNESS_QUERY = """
SELECT 'trips_fresh' AS check_name, max(tpep_pickup_datetime) AS newest,
       CAST(CASE WHEN max(tpep_pickup_datetime) IS NULL
                   OR max(tpep_pickup_datetime) < TIMESTAMP '2024-02-01 00:00:00' - INTERVAL 24 HOUR
            THEN 1 ELSE 0 END AS BIGINT) AS failures,
       NOT (max(tpep_pickup_datetime) IS NULL
            OR max(tpep_pickup_datetime) < TIMESTAMP '2024-02-01 00:00:00' - INTERVAL 24 HOUR) AS passed
FROM bronze_trips
"""
