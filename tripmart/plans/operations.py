"""Analyses for running a fleet: where cars gather, how long rides take, how many cars a day needs and
which hours look wrong.

All work on cleaned trips with their zones. Trips are first counted per hour, instant or duration, with
partial aggregation before the shuffle, so every window sorts counts instead of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import clock_literal, hour_of_day, trunc_day, trunc_hour
from tripmart.operators.windows import dedup_by_rank
from tripmart.plans.audits import calendar
from tripmart.plans.bronze import PERIOD_END, PERIOD_START

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

PAIR = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
DAY_MICROS = 24 * 3600 * 1_000_000
MINUTE_MICROS = 60_000_000


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per hour, borough and zone, with the running surplus of arrivals.

    Arrivals at unknown zones share one row per hour. A trip departs and arrives in different hours
    where its clock says so, even if the drop-off lies before the pickup or outside the period.
    """

    def event(time: str, side: str, departures: int, arrivals: int):
        return F.struct(
            trunc_hour(time).alias("hour"),
            F.col(f"{side}_borough").alias("borough"),
            F.col(f"{side}_zone").alias("zone"),
            F.lit(departures).alias("departures"),
            F.lit(arrivals).alias("arrivals"),
        )

    both_ends = F.array(event(PICKUP, "pickup", 1, 0), event(DROPOFF, "dropoff", 0, 1))
    counted = (
        trips.select(F.inline(both_ends))
        .groupBy("hour", "borough", "zone")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    )
    so_far = Window.partitionBy("borough", "zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("surplus", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of the minutes between every pair of known zones.

    Durations of zero or less and of over a day are meter faults and left out. Percentiles are read
    from the running count of each pair's distinct durations, so a busy pair costs no more memory
    than its different durations.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF))
    durations = (
        trips.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
        .select(*PAIR, micros.alias("micros"))
        .where((F.col("micros") > 0) & (F.col("micros") <= DAY_MICROS))
        .groupBy(*PAIR, "micros")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    pair = Window.partitionBy(*PAIR)
    ranked = durations.withColumns({
        "up_to": F.sum("rides").over(pair.orderBy("micros").rowsBetween(Window.unboundedPreceding, 0)),
        "trips": F.sum("rides").over(pair),
    })

    def shortest(condition):
        return F.min(F.when(condition, F.col("micros")))

    lower_middle = shortest(2 * F.col("up_to") >= F.col("trips"))
    upper_middle = shortest(2 * F.col("up_to") > F.col("trips"))
    return ranked.groupBy(*PAIR).agg(
        F.sum("rides").alias("trips"),
        ((lower_middle + upper_middle) / (2 * MINUTE_MICROS)).alias("median_minutes"),
        (shortest(100 * F.col("up_to") >= 95 * F.col("trips")) / MINUTE_MICROS).alias("p95_minutes"),
    )


def daily_fleet_peak(trips: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """For every day of the period, the most trips under way at one instant and the first such instant.

    Starts and ends are netted per instant. Each day then sums its own instants on top of the trips
    that midnight finds under way, so days are independent of each other.
    """
    under_way = trips.where(F.col(DROPOFF) > F.col(PICKUP))
    changes = F.array(
        F.struct(F.col(PICKUP).alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col(DROPOFF).alias("instant"), F.lit(-1).alias("change")),
    )
    midnights = calendar(trips.sparkSession, start, end, "1 day", "instant").withColumn("change", F.lit(0))
    instants = (
        under_way.select(F.inline(changes))
        .where(F.col("instant") < clock_literal(end))
        .unionByName(midnights)
        .groupBy(trunc_day("instant").alias("day"), "instant")
        .agg(F.sum("change").alias("change"))
    )
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    opening = instants.groupBy("day").agg(F.sum("change").alias("net")).select(
        "day", F.coalesce(F.sum("net").over(earlier_days), F.lit(0)).alias("carried")
    )
    so_far = Window.partitionBy("day").orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.withColumn("inside", F.sum("change").over(so_far)).join(opening, "day")
    counted = running.select("day", (F.col("carried") + F.col("inside")).alias("peak_trips"), F.col("instant").alias("peak_at"))
    return dedup_by_rank(counted, ["day"], [F.desc("peak_trips"), F.asc("peak_at")])


def demand_anomalies(trips: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Hours with under half or over twice the median trips of their hour of day.

    Hours without trips count as 0. Of an even number of days the lower middle one is the median.
    """
    counts = trips.groupBy(trunc_hour(PICKUP).alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    hours = calendar(trips.sparkSession, start, end, "1 hour", "hour").join(counts, "hour", "left")
    hours = hours.select("hour", hour_of_day("hour").alias("clock"), F.coalesce("trips", F.lit(0)).alias("total_trips"))
    usual = hours.groupBy("clock").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total_trips)").cast("bigint").alias("expected_trips")
    )
    total, expected = F.col("total_trips"), F.col("expected_trips")
    kind = F.when(2 * total < expected, "low").when(total > 2 * expected, "high")
    return hours.join(usual, "clock").select("hour", "total_trips", "expected_trips", kind.alias("kind")).where("kind IS NOT NULL")
