"""Analyses of trip demand beyond the gold tables: finer grains (zone, borough, flows), daily
shares and smoothing, calendar profiles, weather effects and peak hours.

Aggregations over silver are single hash aggregates with partial aggregation, so one hot
pickup zone adds at most one row per task to the shuffle. Windows run on gold-sized inputs
(one row per hour or per day and borough), partitioned where the analysis has a natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import hour_of_day, iso_weekday, trunc_day, trunc_hour
from tripmart.operators.aggregates import percent_of_group
from tripmart.operators.windows import centered_moving_average, dedup_by_rank, top_n_per_group
from tripmart.plans.gold import hourly_aggregates

PICKUP = "tpep_pickup_datetime"


def _trips() -> F.Column:
    return F.count(F.lit(1))


def zone_hourly_metrics(silver: DataFrame) -> DataFrame:
    """Per pickup hour, borough and zone: trips, mean amount, mean distance."""
    return silver.groupBy(trunc_hour(PICKUP).alias("hour"), "pickup_borough", "pickup_zone").agg(
        _trips().alias("total_trips"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def borough_hourly_metrics(silver: DataFrame) -> DataFrame:
    """The gold hourly measures per pickup hour and borough."""
    return silver.groupBy(trunc_hour(PICKUP).alias("hour"), "pickup_borough").agg(*hourly_aggregates())


def borough_flows(silver: DataFrame) -> DataFrame:
    """Trips, amount and mean distance between pickup and drop-off boroughs."""
    return silver.groupBy("pickup_borough", "dropoff_borough").agg(
        _trips().alias("trips"),
        F.sum("total_amount").alias("total_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def zone_flows(silver: DataFrame) -> DataFrame:
    """Origin-destination matrix between pickup and drop-off zones."""
    return silver.groupBy("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone").agg(
        _trips().alias("trips"), F.sum("total_amount").alias("total_fare")
    )


def top_pickup_zones(silver: DataFrame, n: int = 5) -> DataFrame:
    """The `n` busiest pickup zones of each borough (ties by zone name, NULL last)."""
    per_zone = silver.groupBy("pickup_borough", "pickup_zone").agg(
        _trips().alias("trips"), F.sum("total_amount").alias("total_fare")
    )
    order = [F.col("trips").desc(), F.col("pickup_zone").asc_nulls_last()]
    ranked = top_n_per_group(per_zone, ["pickup_borough"], order, n, rank_col="rank")
    return ranked.select("pickup_borough", "rank", "pickup_zone", "trips", "total_fare")


def borough_daily_share(daily: DataFrame) -> DataFrame:
    """Each borough's percentage of the day's trips."""
    shared = percent_of_group(daily, ["day"], "total_trips")
    return shared.select("day", "pickup_borough", "total_trips", "percentage")


def borough_daily_moving_average(daily: DataFrame, size: int = 7) -> DataFrame:
    """Centred `size`-row moving average of daily trips within each borough."""
    rows = daily.select("day", "pickup_borough", "total_trips")
    out = centered_moving_average(rows, "day", "total_trips", size, partition_by=["pickup_borough"])
    return out.select("day", "pickup_borough", "total_trips", "moving_avg")


def borough_totals(daily: DataFrame) -> DataFrame:
    """Month totals per borough: active days, trips, amount and amount per trip."""
    totals = daily.groupBy("pickup_borough").agg(
        _trips().alias("days"),
        F.sum("total_trips").alias("total_trips"),
        F.sum("total_fare").alias("total_fare"),
    )
    return totals.withColumn("fare_per_trip", F.try_divide(F.col("total_fare"), F.col("total_trips")))


def weekday_hour_profile(series: DataFrame) -> DataFrame:
    """Mean trips per weekday (1 = Monday) and hour of day over the complete hourly series."""
    return series.groupBy(iso_weekday("hour").alias("weekday"), hour_of_day("hour").alias("hour_of_day")).agg(
        _trips().alias("hours"), F.avg("total_trips").alias("avg_trips")
    )


def rain_effect(series: DataFrame) -> DataFrame:
    """Hourly demand, amount and distance in wet (precipitation > 0) and dry hours."""
    precip = F.col("precipitation")
    condition = F.when(precip > 0, "wet").when(precip == 0, "dry")
    return (
        series.withColumn("condition", condition)
        .where(F.col("condition").isNotNull())
        .groupBy("condition")
        .agg(
            _trips().alias("hours"),
            F.avg("total_trips").alias("avg_trips"),
            F.avg("avg_fare").alias("avg_fare"),
            F.avg("avg_distance").alias("avg_distance"),
        )
    )


def temperature_band_profile(series: DataFrame, width: float = 5.0) -> DataFrame:
    """Mean hourly trips per temperature band `[band_low, band_low + width)`."""
    band = (F.floor(F.col("temperature") / width) * width).cast("double")
    return series.groupBy(band.alias("band_low")).agg(_trips().alias("hours"), F.avg("total_trips").alias("avg_trips"))


def peak_hour_per_day(hourly: DataFrame) -> DataFrame:
    """The hour with the most trips of each day (earliest on ties)."""
    days = hourly.withColumn("day", trunc_day("hour"))
    peak = dedup_by_rank(days, ["day"], [F.col("total_trips").desc(), F.col("hour").asc()])
    return peak.select("day", F.col("hour").alias("peak_hour"), "total_trips")


def daily_metrics(silver: DataFrame) -> DataFrame:
    """City-wide daily trips, amounts, distance and temperature range."""
    return silver.groupBy(trunc_day(PICKUP).alias("day")).agg(
        _trips().alias("total_trips"),
        F.sum("total_amount").alias("total_fare"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def borough_hour_of_day_profile(silver: DataFrame) -> DataFrame:
    """Trips, active days and mean amount per borough and hour of day.

    Counted in two steps, first per borough, hour of day and day, then per borough and hour
    of day, so the distinct day count needs no row expansion and the trip rows are combined
    before any shuffle."""
    per_day = silver.groupBy(
        "pickup_borough", hour_of_day(PICKUP).alias("hour_of_day"), trunc_day(PICKUP).alias("day")
    ).agg(
        _trips().alias("trips"),
        F.sum("total_amount").alias("fare_sum"),
        F.count("total_amount").alias("fare_count"),
    )
    return per_day.groupBy("pickup_borough", "hour_of_day").agg(
        F.sum("trips").alias("trips"),
        F.count(F.lit(1)).alias("active_days"),
        F.try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_fare"),
    )


def zone_daily_metrics(silver: DataFrame) -> DataFrame:
    """Daily trips and amount per pickup borough and zone."""
    return silver.groupBy(trunc_day(PICKUP).alias("day"), "pickup_borough", "pickup_zone").agg(
        _trips().alias("total_trips"), F.sum("total_amount").alias("total_fare")
    )


def demand_cube(silver: DataFrame) -> DataFrame:
    """Trips and amount for every place, time and combination of both, with all subtotals.

    Places are the city, boroughs and zones, as `place_level` says; times are the whole period, days, hours
    of the day and single hours, as `time_level` says. The levels tell a subtotal from a zone without a name.
    Trips are summed per zone and hour first, so the twelve groupings read few rows.
    """
    place, time = ["pickup_borough", "pickup_zone"], ["day", "hour_of_day"]
    hours = silver.groupBy(*place, trunc_day(PICKUP).alias("day"), hour_of_day(PICKUP).alias("hour_of_day")).agg(
        _trips().alias("trips"), F.sum("total_amount").alias("total_fare")
    )
    sets = [[*a, *b] for a in ([], place[:1], place) for b in ([], time[:1], time[1:], time)]

    def summed(column: str) -> F.Column:
        return F.grouping(column) == 1

    place_level = F.when(summed("pickup_borough"), "city").when(summed("pickup_zone"), "borough").otherwise("zone")
    time_level = (
        F.when(summed("day") & summed("hour_of_day"), "period").when(summed("hour_of_day"), "day")
        .when(summed("day"), "hour_of_day").otherwise("hour")
    )
    return hours.groupingSets(sets, *place, *time).agg(
        place_level.alias("place_level"), time_level.alias("time_level"),
        F.sum("trips").alias("trips"), F.sum("total_fare").alias("total_fare"),
    )


# Expected results as DuckDB SQL, over the silver, gold and series views.
ZONE_HOURLY_METRICS_QUERY = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, pickup_borough, pickup_zone,
       count(*) AS total_trips, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM silver_trips GROUP BY 1, 2, 3
"""

BOROUGH_HOURLY_METRICS_QUERY = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, pickup_borough, count(*) AS total_trips,
       avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       max(temperature) AS temperature, max(precipitation) AS precipitation
FROM silver_trips GROUP BY 1, 2
"""

BOROUGH_FLOWS_QUERY = """
SELECT pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS total_fare,
       avg(trip_distance) AS avg_distance
FROM silver_trips GROUP BY 1, 2
"""

ZONE_FLOWS_QUERY = """
SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, count(*) AS trips,
       sum(total_amount) AS total_fare
FROM silver_trips GROUP BY 1, 2, 3, 4
"""

TOP_PICKUP_ZONES_QUERY = """
SELECT pickup_borough, CAST(rank AS INTEGER) AS rank, pickup_zone, trips, total_fare FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_borough
                               ORDER BY trips DESC, pickup_zone ASC NULLS LAST) AS rank
  FROM (SELECT pickup_borough, pickup_zone, count(*) AS trips, sum(total_amount) AS total_fare
        FROM silver_trips GROUP BY 1, 2))
WHERE rank <= 5
"""

BOROUGH_DAILY_SHARE_QUERY = """
SELECT day, pickup_borough, total_trips,
       total_trips / sum(total_trips) OVER (PARTITION BY day) * 100 AS percentage
FROM gold_daily
"""

BOROUGH_DAILY_MOVING_AVERAGE_QUERY = """
SELECT day, pickup_borough, total_trips,
       CASE WHEN count(total_trips) OVER w = 7 THEN avg(total_trips) OVER w END AS moving_avg
FROM gold_daily
WINDOW w AS (PARTITION BY pickup_borough ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""

BOROUGH_TOTALS_QUERY = """
SELECT pickup_borough, count(*) AS days, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       sum(total_fare) AS total_fare, sum(total_fare) / sum(total_trips) AS fare_per_trip
FROM gold_daily GROUP BY 1
"""

WEEKDAY_HOUR_PROFILE_QUERY = """
SELECT CAST(isodow(hour) AS INTEGER) AS weekday, CAST(hour(hour) AS INTEGER) AS hour_of_day,
       count(*) AS hours, avg(total_trips) AS avg_trips
FROM hourly_series GROUP BY 1, 2
"""

RAIN_EFFECT_QUERY = """
SELECT CASE WHEN precipitation > 0 THEN 'wet' ELSE 'dry' END AS condition, count(*) AS hours,
       avg(total_trips) AS avg_trips, avg(avg_fare) AS avg_fare, avg(avg_distance) AS avg_distance
FROM hourly_series WHERE precipitation > 0 OR precipitation = 0 GROUP BY 1
"""

TEMPERATURE_BAND_PROFILE_QUERY = """
SELECT CAST(5 * floor(temperature / 5) AS DOUBLE) AS band_low, count(*) AS hours,
       avg(total_trips) AS avg_trips
FROM hourly_series GROUP BY 1
"""

PEAK_HOUR_PER_DAY_QUERY = """
SELECT day, hour AS peak_hour, total_trips FROM (
  SELECT CAST(CAST(hour AS DATE) AS TIMESTAMP) AS day, hour, total_trips,
         row_number() OVER (PARTITION BY CAST(hour AS DATE) ORDER BY total_trips DESC, hour) AS rn
  FROM gold_hourly)
WHERE rn = 1
"""

DAILY_METRICS_QUERY = """
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day, count(*) AS total_trips,
       sum(total_amount) AS total_fare, avg(total_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM silver_trips GROUP BY 1
"""

BOROUGH_HOUR_OF_DAY_PROFILE_QUERY = """
SELECT pickup_borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
       count(*) AS trips, count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS active_days,
       avg(total_amount) AS avg_fare
FROM silver_trips GROUP BY 1, 2
"""

ZONE_DAILY_METRICS_QUERY = """
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day, pickup_borough, pickup_zone,
       count(*) AS total_trips, sum(total_amount) AS total_fare
FROM silver_trips GROUP BY 1, 2, 3
"""

DEMAND_CUBE_QUERY = """
SELECT pickup_borough, pickup_zone, day, hour_of_day,
       CASE grouping(pickup_borough, pickup_zone) WHEN 3 THEN 'city' WHEN 1 THEN 'borough' ELSE 'zone' END AS place_level,
       CASE grouping(day, hour_of_day) WHEN 3 THEN 'period' WHEN 2 THEN 'hour_of_day' WHEN 1 THEN 'day' ELSE 'hour' END AS time_level,
       count(*) AS trips, sum(total_amount) AS total_fare
FROM (SELECT *, date_trunc('day', tpep_pickup_datetime) AS day,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day FROM silver_trips)
GROUP BY ROLLUP (pickup_borough, pickup_zone), CUBE (day, hour_of_day)
"""
