"""The quickest way between any two zones, through other zones where that is faster or no car went directly.

Zones are linked where enough trips went from one to the other, and a link takes their median time. Routes
grow by one link a round, from those that the round before found or improved, until none gets any quicker. The
tables hold pairs of zones, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import DIMENSION_BROADCAST_ROWS, has_at_most
from tripmart.plans.operations import PAIR, zone_travel_times
from tripmart.session import shared_dir

FEWEST_TRIPS = 5  # a link with fewer trips may rest on a faulty meter
ENDS = ["origin", "target"]


def zone_links(trips: DataFrame, fewest: int = FEWEST_TRIPS) -> DataFrame:
    """Median minutes between different zones with enough plausible trips: (origin, target, minutes)."""
    ends = [F.struct(F.col(f"{side}_borough").alias("borough"), F.col(f"{side}_zone").alias("zone")) for side in ("pickup", "dropoff")]
    times = zone_travel_times(trips).where(F.col("trips") >= fewest)
    links = times.select(ends[0].alias("origin"), ends[1].alias("target"), F.col("median_minutes").alias("minutes"))
    return links.where(~F.col("origin").eqNullSafe(F.col("target")))


def quickest_routes(links: DataFrame) -> DataFrame:
    """For every two ends that links connect: (origin, target, minutes, stops), where `stops` lists the ends
    passed on the way.

    Minutes must be above 0. Of equally quick routes the one with fewest stops counts, then the first by the
    order of its stops."""
    spark = links.sparkSession
    shared_dir(spark)
    links = links.checkpoint()
    onward = links.toDF("target", "next", "more")
    onward = F.broadcast(onward) if has_at_most(links, DIMENSION_BROADCAST_ROWS) else onward
    none = F.slice(F.array("origin"), 1, 0)
    route = F.struct(F.col("minutes"), F.lit(0).alias("passed"), none.alias("stops"), F.lit(1).alias("round"))
    tasks = spark.sparkContext.defaultParallelism  # pairs of zones are few, but each is extended by many links
    best = links.select(*ENDS, route.alias("route")).repartition(tasks, "origin").checkpoint()
    number = 1
    while not (latest := best.where(F.col("route.round") == number)).isEmpty():
        number += 1
        longer = F.struct(
            (F.col("route.minutes") + F.col("more")).alias("minutes"), (F.col("route.passed") + 1).alias("passed"),
            F.concat("route.stops", F.array("target")).alias("stops"), F.lit(number).alias("round"),
        )
        found = latest.join(onward, "target").where(~F.col("origin").eqNullSafe(F.col("next")))
        found = found.select("origin", F.col("next").alias("target"), longer.alias("route")).groupBy(*ENDS).agg(F.min("route").alias("route"))
        best = best.unionByName(found).groupBy(*ENDS).agg(F.min("route").alias("route")).repartition(tasks, "origin").checkpoint()
    return best.select(*ENDS, "route.minutes", "route.stops")


def fastest_zone_routes(trips: DataFrame, fewest: int = FEWEST_TRIPS) -> DataFrame:
    """The quickest route between every two zones with its stops, beside the median time of direct trips.

    `direct_minutes` is NULL where too few trips went directly."""
    shared_dir(trips.sparkSession)
    links = zone_links(trips, fewest).checkpoint()
    direct = links.withColumnRenamed("minutes", "direct_minutes")
    names = [F.col(f"{end}.{part}").alias(name) for name, (end, part) in
             zip(PAIR, [(end, part) for end in ENDS for part in ("borough", "zone")])]
    return quickest_routes(links).join(direct, ENDS, "left").select(
        *names, "minutes", "direct_minutes", F.transform("stops", lambda stop: stop["zone"]).alias("stops")
    )
