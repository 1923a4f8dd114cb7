"""Metered fares learned from past trips, to quote a ride before it starts.

The estimate is a sum of medians: that of all fares, then, of what is left to explain, those by distance, by
pickup zone, by pair of zones and by hour of day. Medians keep flat fares, faulty meters and impossible
distances from bending the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import clock_literal, hour_of_day
from tripmart.operators.joins import DIMENSION_BROADCAST_ROWS, has_at_most
from tripmart.plans.operations import PICKUP
from tripmart.session import shared_dir

LEARN_UNTIL = "2024-01-25 00:00:00"
LONGEST_MILES = 100.0  # longer distances count as this one
KNOWN_BEFORE = [PICKUP, "PULocationID", "DOLocationID", "trip_distance"]


def _traits() -> list[tuple[Column, int]]:
    """What fares depend on, coarse before fine, each with the trips that a median needs to count."""
    miles = F.least(F.abs("trip_distance"), F.lit(LONGEST_MILES))  # a negative distance is a wrong sign
    return [
        (F.lit(0), 1),
        (F.floor(4 * F.log2(1 + miles)), 5),
        (F.round(4 * miles), 30),
        (F.col("PULocationID"), 30),
        (F.struct("PULocationID", "DOLocationID"), 30),
        (hour_of_day(PICKUP), 30),
    ]


def estimate_fares(trips: DataFrame, split: str = LEARN_UNTIL) -> DataFrame:
    """The trips from `split` on with `estimated_fare`, and `usual_fare`, the median of all learned fares.

    Trips without a fare above 0 are left out. Without any trip to learn from, both are 0. `trips` is read once
    for every trait, so it should be a stored table. Equal amounts are counted before the medians are taken,
    so a trait that most trips share costs no more than its different amounts."""
    shared_dir(trips.sparkSession)
    estimated = trips.where("fare_amount > 0").select(*KNOWN_BEFORE, "fare_amount", F.lit(0.0).alias("estimated_fare"))
    for number, (trait, fewest) in enumerate(_traits()):
        left = F.round(100 * (F.col("fare_amount") - F.col("estimated_fare"))).cast("bigint")
        estimated = estimated.withColumn("trait", trait)
        amounts = estimated.where(F.col(PICKUP) < clock_literal(split)).groupBy("trait", left.alias("cents")).agg(F.count(F.lit(1)).alias("trips"))
        medians = amounts.groupBy("trait").agg(
            (F.percentile("cents", F.lit(0.5), F.col("trips")) / 100).alias("median"), F.sum("trips").alias("trips")
        ).where(F.col("trips") >= fewest).select("trait", "median").checkpoint()
        small = has_at_most(medians, DIMENSION_BROADCAST_ROWS)
        step = F.coalesce("median", F.lit(0.0))
        estimated = (
            estimated.join(F.broadcast(medians) if small else medians, "trait", "left")
            .withColumn("estimated_fare", F.col("estimated_fare") + step)
            .drop("trait", "median")
        )
        if number == 0:
            estimated = estimated.withColumn("usual_fare", F.col("estimated_fare"))
    return estimated.where(F.col(PICKUP) >= clock_literal(split))


def fare_errors(estimated: DataFrame) -> DataFrame:
    """One row: trips, and the mean absolute error of the estimates and of the usual fare."""
    return estimated.agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.abs(F.col("fare_amount") - F.col("estimated_fare"))).alias("model_error"),
        F.avg(F.abs(F.col("fare_amount") - F.col("usual_fare"))).alias("usual_error"),
    )
