"""Results over groups of similar rides: trip data that are safe to publish, and rides that could share a car.

Records that are equal in every column are one ride, so callers pass trips without repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trunc_hour
from tripmart.plans.operations import PAIR, PICKUP

GROUP_TRIPS = 10  # fewest trips of a published row

# From most to least detailed: the places that trips have in common.
LEVELS = {"zones": PAIR, "boroughs": ["pickup_borough", "dropoff_borough"], "city": []}
SUMS = ["trips", "amount", "distance", "distances"]


def hourly_pairs(trips: DataFrame) -> DataFrame:
    """Trips, amounts and distances added up per hour and pair of zones."""
    return trips.groupBy(trunc_hour(PICKUP).alias("hour"), *PAIR).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount"),
        F.sum("trip_distance").alias("distance"), F.count("trip_distance").alias("distances"),
    )


def anonymous_release(pairs: DataFrame, least: int = GROUP_TRIPS) -> tuple[DataFrame, DataFrame]:
    """Averages over groups of at least `least` trips, and one row with the number of `withheld` trips.

    Small groups are merged with others of the same boroughs, then with all of the hour. Each level adds up
    the sums of the one before, so trips are read once."""
    published = []
    for level, places in LEVELS.items():
        pairs = pairs.groupBy("hour", *places).agg(*[F.sum(c).alias(c) for c in SUMS])
        large = pairs.where(F.col("trips") >= least)
        published.append(large.select(
            "hour", F.lit(level).alias("level"),
            *[(F.col(c) if c in places else F.lit(None).cast("string")).alias(c) for c in PAIR],
            "trips", (F.col("amount") / F.col("trips")).alias("avg_fare"),
            F.try_divide("distance", "distances").alias("avg_distance"),
        ))
        pairs = pairs.where(F.col("trips") < least)
    zones, boroughs, city = published
    return zones.unionByName(boroughs).unionByName(city), pairs.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("withheld"))


def shared_ride_potential(trips: DataFrame) -> DataFrame:
    """Per pickup zone, rides of one or two passengers and the most pairs of them that could share a car.

    Two rides can share if they have the same route and start at most five minutes apart. In a run of rides
    of one route with no longer pause, neighbours can share, so a run of n rides gives n // 2 pairs and no
    pair spans two runs."""
    small = trips.where(F.col("passenger_count").isin(1, 2) & F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    run = F.session_window(PICKUP, "5 minutes 1 microsecond")  # a pause of exactly five minutes ends no run
    runs = small.groupBy(*PAIR, run).agg(F.count(F.lit(1)).alias("rides"))
    return runs.groupBy("pickup_borough", "pickup_zone").agg(
        F.sum("rides").alias("trips"), F.sum(F.floor(F.col("rides") / 2)).cast("bigint").alias("shared_pairs")
    )
