"""Gold layer: hourly city-wide metrics and daily metrics per pickup borough.

Each is one hash aggregate over silver with partial aggregation before the shuffle, so the
shuffle carries at most one row per (task, group) however skewed the trips are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trunc_day, trunc_hour

PICKUP = "tpep_pickup_datetime"

GOLD_HOURLY_COLUMNS = ["hour", "total_trips", "avg_fare", "avg_distance", "temperature", "precipitation"]
GOLD_DAILY_COLUMNS = ["day", "pickup_borough", "total_trips", "total_fare"]


def hourly_aggregates() -> list:
    """The gold hourly measures: row count, mean amount, mean distance (NULLs skipped) and the
    greatest temperature and precipitation."""
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.max("temperature").alias("temperature"),
        F.max("precipitation").alias("precipitation"),
    ]


def mergeable_aggregates() -> list:
    """Sums, counts and maxima from which the gold measures of any union of groups follow."""
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("fare_sum"),
        F.count("total_amount").alias("fare_count"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_count"),
        F.max("temperature").alias("temperature"),
        F.max("precipitation").alias("precipitation"),
    ]


def borough_hours(silver: DataFrame) -> DataFrame:
    """Mergeable measures per pickup hour and borough: one pass over the trips for both gold tables."""
    return silver.groupBy(trunc_hour(PICKUP).alias("hour"), "pickup_borough").agg(*mergeable_aggregates())


def hourly_from_borough_hours(hours: DataFrame) -> DataFrame:
    """The gold hourly table from `borough_hours`."""
    return hours.groupBy("hour").agg(
        F.sum("trips").alias("total_trips"),
        F.try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_fare"),
        F.try_divide(F.sum("distance_sum"), F.sum("distance_count")).alias("avg_distance"),
        F.max("temperature").alias("temperature"),
        F.max("precipitation").alias("precipitation"),
    )


def daily_from_borough_hours(hours: DataFrame) -> DataFrame:
    """The gold daily table from `borough_hours`."""
    return (
        hours.where(F.col("pickup_borough").isNotNull())
        .groupBy(trunc_day("hour").alias("day"), "pickup_borough")
        .agg(F.sum("trips").alias("total_trips"), F.sum("fare_sum").alias("total_fare"))
    )


def gold_hourly_metrics(silver: DataFrame) -> DataFrame:
    """One row per pickup hour with trips."""
    return silver.groupBy(trunc_hour(PICKUP).alias("hour")).agg(*hourly_aggregates())


def gold_daily_borough_metrics(silver: DataFrame) -> DataFrame:
    """One row per pickup day and non-NULL pickup borough with trips."""
    return (
        silver.where(F.col("pickup_borough").isNotNull())
        .groupBy(trunc_day(PICKUP).alias("day"), "pickup_borough")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_fare"))
    )


# Expected results as DuckDB SQL for the gold tables, over the silver view.
GOLD_HOURLY_VIEW = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS total_trips,
       avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       max(temperature) AS temperature, max(precipitation) AS precipitation
FROM silver_trips GROUP BY 1
"""

GOLD_DAILY_VIEW = """
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day, pickup_borough,
       count(*) AS total_trips, sum(total_amount) AS total_fare
FROM silver_trips WHERE pickup_borough IS NOT NULL GROUP BY 1, 2
"""
