"""Audits of the inputs and of what the cleaning step keeps: weather coverage per day, hours
without trips and repeated trip records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import clock_literal, trunc_day
from tripmart.operators.duplicates import duplicate_profile
from tripmart.operators.filters import in_time_range
from tripmart.operators.joins import SERIES_BROADCAST_ROWS
from tripmart.plans.bronze import PERIOD_END, PERIOD_START
from tripmart.sources.files import TRIP_SCHEMA


def calendar(spark: SparkSession, start, end, step: str, name: str) -> DataFrame:
    """Every `step` ('1 hour', '1 day') from `start` up to, not including, `end`. The calendar
    is generated from its bounds, so its size depends on the period only."""
    last = clock_literal(end) - F.expr(f"INTERVAL {step}")
    return spark.range(1).select(
        F.explode(F.sequence(clock_literal(start), last, F.expr(f"INTERVAL {step}"))).alias(name)
    )


def weather_coverage(hourly: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """For every day of the period: hours observed, and hours with a temperature and with a
    precipitation value (0 where nothing matches)."""
    days = calendar(hourly.sparkSession, start, end, "1 day", "day")
    counts = hourly.groupBy(trunc_day("observation_time").alias("day")).agg(
        F.count(F.lit(1)).alias("hours_observed"),
        F.count("temperature").alias("hours_with_temperature"),
        F.count("precipitation").alias("hours_with_precipitation"),
    )
    cols = ["hours_observed", "hours_with_temperature", "hours_with_precipitation"]
    joined = days.join(counts, "day", "left")
    return joined.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def _hours_in(start, end) -> int:
    span = dt.datetime.fromisoformat(str(end)) - dt.datetime.fromisoformat(str(start))
    return int(span.total_seconds() // 3600)


def hourly_trip_gaps(hourly: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Hours of the period with no cleaned trip: the holes in the gold hourly table.

    `hourly` has one row per hour, so its rows inside the period are bounded by the period's
    hour count; within the broadcast bound they are shipped to every task."""
    hours = calendar(hourly.sparkSession, start, end, "1 hour", "hour")
    present = hourly.select("hour").where(in_time_range("hour", start, end))
    if _hours_in(start, end) <= SERIES_BROADCAST_ROWS:
        present = F.broadcast(present)
    return hours.join(present, "hour", "left_anti")


def trip_record_duplicates(trips: DataFrame) -> DataFrame:
    """Total rows, distinct rows, records delivered more than once and surplus copies."""
    return duplicate_profile(trips)


# Charge components and fees that make up a trip's total amount.
AMOUNT_PARTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "Airport_fee",
]

# Largest gap between the total and its parts still taken as rounding, in dollars.
AMOUNT_TOLERANCE = 0.005


def fare_component_audit(bronze: DataFrame) -> DataFrame:
    """Per pickup day: trips, trips with a total, trips whose total differs from the sum of
    its parts (missing parts count as 0) by more than half a cent, and the largest gap."""
    parts = F.lit(0.0)
    for c in AMOUNT_PARTS:
        parts = parts + F.coalesce(F.col(c), F.lit(0.0))
    gap = F.abs(F.col("total_amount") - parts)
    return bronze.groupBy(trunc_day("tpep_pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("total_amount").alias("trips_with_total"),
        F.count_if(gap > AMOUNT_TOLERANCE).cast("bigint").alias("mismatched"),
        F.max(gap).alias("max_gap"),
    )


def trip_duration_profile(silver: DataFrame) -> DataFrame:
    """Per pickup hour of day: cleaned trips, meters with a non-positive duration, meters
    running over a day, and the mean duration in minutes of the others (NULL if none)."""
    micros = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    day = 24 * 3600 * 1_000_000
    plausible = (micros > 0) & (micros <= day)
    return silver.groupBy(F.hour("tpep_pickup_datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(micros <= 0).cast("bigint").alias("non_positive"),
        F.count_if(micros > day).cast("bigint").alias("over_day"),
        (F.avg(F.when(plausible, micros)) / 60_000_000).alias("avg_minutes"),
    )


def weather_revisions(observations: DataFrame) -> DataFrame:
    """Hours observed by more than one landed response: how many responses, how many distinct
    temperature and precipitation values they give, and the spread of each. Overlapping and
    re-fetched responses revise values; the hourly series keeps the latest."""
    timed = observations.where(F.col("observation_time").isNotNull())
    per_hour = timed.groupBy("observation_time").agg(
        F.count_distinct("landing_id").alias("responses"),
        F.count_distinct("temperature").alias("temperatures"),
        F.count_distinct("precipitation").alias("precipitations"),
        (F.max("temperature") - F.min("temperature")).alias("temperature_spread"),
        (F.max("precipitation") - F.min("precipitation")).alias("precipitation_spread"),
    )
    return per_hour.where(F.col("responses") > 1)


def period_days(start=PERIOD_START, end=PERIOD_END) -> list[dt.date]:
    """The calendar days of the period, for jobs that work one day at a time."""
    first = dt.datetime.fromisoformat(start).date()
    stop = dt.datetime.fromisoformat(end)
    days, day = [], first
    while dt.datetime.combine(day, dt.time()) < stop:
        days.append(day)
        day += dt.timedelta(days=1)
    return days


# Expected results as DuckDB SQL.
WEATHER_COVERAGE_QUERY = """
WITH days AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY)) AS day
),
c AS (
  SELECT CAST(CAST(observation_time AS DATE) AS TIMESTAMP) AS day, count(*) AS n,
         count(temperature) AS nt, count(precipitation) AS np
  FROM hourly_weather GROUP BY 1
)
SELECT days.day, coalesce(n, 0) AS hours_observed, coalesce(nt, 0) AS hours_with_temperature,
       coalesce(np, 0) AS hours_with_precipitation
FROM days LEFT JOIN c USING (day)
"""

HOURLY_TRIP_GAPS_QUERY = """
SELECT hour FROM (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31 23:00', INTERVAL 1 HOUR)) AS hour)
WHERE hour NOT IN (SELECT hour FROM gold_hourly)
"""

# Sum of the amount parts in the same order as `fare_component_audit` adds them.
AMOUNT_PARTS_SUM_SQL = "0.0 + " + " + ".join(f'coalesce("{c}", 0.0)' for c in AMOUNT_PARTS)

FARE_COMPONENT_AUDIT_QUERY = f"""
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day, count(*) AS trips,
       count(total_amount) AS trips_with_total,
       count(*) FILTER (WHERE abs(total_amount - ({AMOUNT_PARTS_SUM_SQL})) > {AMOUNT_TOLERANCE}) AS mismatched,
       max(abs(total_amount - ({AMOUNT_PARTS_SUM_SQL}))) AS max_gap
FROM bronze_trips GROUP BY 1
"""

TRIP_DURATION_PROFILE_QUERY = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       count(*) FILTER (WHERE date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) <= 0) AS non_positive,
       count(*) FILTER (WHERE date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) > 86400000000) AS over_day,
       avg(CASE WHEN date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
                 AND date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) <= 86400000000
            THEN date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) END) / 60000000 AS avg_minutes
FROM silver_trips GROUP BY 1
"""

WEATHER_REVISIONS_QUERY = """
SELECT observation_time, count(*) AS responses, count(DISTINCT temperature) AS temperatures,
       count(DISTINCT precipitation) AS precipitations,
       max(temperature) - min(temperature) AS temperature_spread,
       max(precipitation) - min(precipitation) AS precipitation_spread
FROM bronze_weather WHERE observation_time IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

TRIP_RECORD_DUPLICATES_QUERY = f"""
WITH g AS (SELECT count(*) AS n FROM yellow_trips GROUP BY {', '.join(f'"{c}"' for c in TRIP_SCHEMA.names)})
SELECT CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n >= 2) AS repeated_records, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM g
"""
