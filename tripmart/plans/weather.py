"""Weather beyond the plain match of a trip's hour: gaps bridged, long trips split over their hours, and the
history of what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trunc_hour
from tripmart.operators.asof import join_as_of
from tripmart.operators.windows import dedup_by_rank
from tripmart.plans.bronze import PERIOD_END, PERIOD_START
from tripmart.plans.operations import DAY_MICROS, DROPOFF, MINUTE_MICROS, PICKUP

MEASURES = ["temperature", "precipitation"]


def weather_as_of_pickup(trips: DataFrame, weather: DataFrame, start=PERIOD_START, end=PERIOD_END,
                         small: bool = False) -> DataFrame:
    """Cleaned trips with the last temperature and precipitation measured before their pickup and the age of
    each in minutes. The two may come from different hours."""
    columns = [PICKUP, DROPOFF, "pickup_borough", "pickup_zone"]
    matched = trips.select(*columns)
    for measure in MEASURES:
        matched = join_as_of(matched, weather, PICKUP, "observation_time", measure, start, end, small)
    return matched.select(*columns, *[c for m in MEASURES for c in (m, f"{m}_age")])


def trip_minutes_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Minutes under way in every hour, with the hour's weather.

    Trips are split at the full hours, at most 25 of them. Durations of zero or less and of over a day are
    meter faults and left out."""
    micros = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF))
    last = F.col(DROPOFF) - F.expr("INTERVAL 1 MICROSECOND")
    hours = F.sequence(trunc_hour(PICKUP), trunc_hour(last), F.expr("INTERVAL 1 HOUR"))
    split = trips.where((micros > 0) & (micros <= DAY_MICROS)).select(PICKUP, DROPOFF, F.explode(hours).alias("hour"))
    inside = F.timestamp_diff(
        "MICROSECOND", F.greatest(F.col(PICKUP), F.col("hour")), F.least(F.col(DROPOFF), F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    )
    driven = split.groupBy("hour").agg(
        F.count(F.lit(1)).alias("trips"), (F.sum(inside) / MINUTE_MICROS).alias("trip_minutes")
    )
    return driven.join(weather.withColumnRenamed("observation_time", "hour"), "hour", "left").select(
        "hour", "trips", "trip_minutes", *MEASURES
    )


def weather_history(observations: DataFrame) -> DataFrame:
    """The hourly weather as it was known over time: one row per hour and span in which its values stayed.

    A response replaces what was known of its hours from the moment it was fetched. `known_until` is NULL
    for what is known now."""
    timed = observations.where(F.col("observation_time").isNotNull() & F.col("fetched_at").isNotNull())
    fetches = dedup_by_rank(timed, ["observation_time", "fetched_at"], [F.desc("landing_id"), F.desc("list_idx")])
    by_fetch = Window.partitionBy("observation_time").orderBy("fetched_at")
    values = F.struct(*MEASURES)
    changed = fetches.withColumn("before", F.lag(values).over(by_fetch)).where(~F.col("before").eqNullSafe(values))
    return changed.select(
        "observation_time",
        F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(by_fetch).alias("known_until"),
        *MEASURES,
    )


def weather_known_at(history: DataFrame, instant) -> DataFrame:
    """The hourly weather as it was known at an instant."""
    at = F.lit(instant).cast("timestamp")
    known = history.where((F.col("known_from") <= at) & F.coalesce(F.col("known_until") > at, F.lit(True)))
    return known.select("observation_time", *MEASURES)
