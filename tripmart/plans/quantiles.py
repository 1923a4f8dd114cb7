"""Quantiles of amounts and distances for any range of days, from small summaries stored per day and zone.

A summary is a KLL sketch. It holds a few hundred values however many trips it covers, and summaries of
several days merge without reading the trips again. Ranks are off by less than one percent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans.bronze import PICKUP_DATE, with_pickup_date
from tripmart.plans.workload import Workload
from tripmart.sources.tables import TableStore

SKETCH_SIZE = 400
ZONE = ["pickup_borough", "pickup_zone"]
MEASURES = {"amount": "total_amount", "distance": "trip_distance"}


def store_summaries(store: TableStore, work: Workload, days: Sequence[dt.date], name: str = "fare_summaries") -> None:
    """Write the summaries of these pickup days, replacing earlier ones of the same days."""
    trips = with_pickup_date(work.silver).where(F.col(PICKUP_DATE).isin(list(days)))
    sketches = [F.kll_sketch_agg_double(column, F.lit(SKETCH_SIZE)).alias(measure) for measure, column in MEASURES.items()]
    counts = [F.count(column).alias(f"{measure}_count") for measure, column in MEASURES.items()]
    summaries = trips.groupBy(PICKUP_DATE, *ZONE).agg(F.count(F.lit(1)).alias("trips"), *counts, *sketches)
    store.replace_partitions(summaries, "gold", name, PICKUP_DATE, days)


def quantiles(store: TableStore, first: dt.date, last: dt.date, name: str = "fare_summaries") -> DataFrame:
    """Median and 95th percentile per pickup zone over the days from `first` to `last`, both included."""
    days = store.read("gold", name).where(F.col(PICKUP_DATE).between(F.lit(first), F.lit(last)))
    merged = days.groupBy(*ZONE).agg(
        F.sum("trips").alias("trips"),
        *[F.sum(f"{measure}_count").alias(f"{measure}_count") for measure in MEASURES],
        *[F.kll_merge_agg_double(measure).alias(measure) for measure in MEASURES],
    )

    def quantile(measure: str, rank: float):
        return F.when(F.col(f"{measure}_count") > 0, F.kll_sketch_get_quantile_double(measure, F.lit(rank)))

    return merged.select(*ZONE, "trips", *[
        quantile(measure, rank).alias(f"{label}_{measure}") for measure in MEASURES for label, rank in (("median", 0.5), ("p95", 0.95))
    ])
