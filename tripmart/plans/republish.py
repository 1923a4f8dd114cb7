"""Trip files that are published again with corrections: only the days whose records changed are replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trunc_day
from tripmart.operators.duplicates import record_digest
from tripmart.plans import bronze as B
from tripmart.plans import gold as G
from tripmart.plans.workload import Workload
from tripmart.session import shared_dir
from tripmart.sources.tables import TableStore

DAY = B.PICKUP_DATE


def load_by_day(store: TableStore, work: Workload) -> None:
    """Store the trips of `work` and all that is made of them, each table split by day.

    Trips are gathered by day once; the cleaned ones are made from the stored days."""
    trips = store.replace(B.with_pickup_date(work.bronze_trips), "bronze", "trips", [DAY])
    silver = store.replace(_silver(work, trips), "silver", "trips", [DAY], gather=False)
    for name, table in _gold(silver).items():
        store.replace(table, "gold", name, [DAY])


def _silver(work: Workload, stored: DataFrame) -> DataFrame:
    return B.with_pickup_date(work.with_trips(stored.drop(DAY)).silver)


def _gold(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        "hourly_metrics": G.gold_hourly_metrics(silver).withColumn(DAY, F.col("hour").cast("date")),
        "daily_borough_metrics": G.gold_daily_borough_metrics(silver).withColumn(DAY, F.col("day").cast("date")),
    }


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days whose trip records differ between two editions, with the records of each, removed and added.

    Records have no id, so they are compared whole, NULL equal to NULL, and counted: a corrected record is one
    removed and one added. Digests stand for the records. Their sums tell which days differ, and only the
    digests of these days are shuffled."""
    digests = record_digest(old.columns)
    editions = old.withColumns({"in_old": F.lit(1), "in_new": F.lit(0)}).unionByName(
        new.withColumns({"in_old": F.lit(0), "in_new": F.lit(1)})
    ).select(trunc_day(B.PICKUP).alias("day"), "in_old", "in_new", *[digest.alias(name) for name, digest in digests.items()])
    surplus = F.col("in_new") - F.col("in_old")
    halves = [half for name in digests for half in (F.col(name).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(name, 32))]
    sums = editions.groupBy("day").agg(F.array(F.sum(surplus), *[F.sum(surplus * half) for half in halves]).alias("sums"))
    days = [row.day for row in sums.where(F.exists("sums", lambda total: total != 0)).select("day").collect()]  # at most one row a day
    records = editions.where(F.col("day").isin(days)).groupBy("day", *digests).agg(
        F.sum("in_old").alias("in_old"), F.sum("in_new").alias("in_new"))
    return records.groupBy("day").agg(
        F.sum("in_old").alias("old_records"),
        F.sum("in_new").alias("new_records"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("removed"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("added"),
    ).where("removed > 0 OR added > 0")


def take_in_edition(store: TableStore, work: Workload) -> DataFrame:
    """Bring tables stored by `load_by_day` up to the trips of `work`, the new edition; return the changed days.

    Other days keep their files. The trips themselves are replaced last: after a stop half-way, the next run
    finds the same days changed and does them again. An edition taken in before changes nothing, and the
    stored list of the last changes stays."""
    shared_dir(work.spark)
    changes = changed_days(store.read("bronze", "trips").drop(DAY), work.bronze_trips).checkpoint()
    days = sorted(row.day.date() for row in changes.select("day").collect())  # at most one row a day
    if not days:
        return changes
    changes = store.replace(changes, "quality", "republished_days")
    # The changed days are gathered once, for both tables of trips.
    edition = B.with_pickup_date(work.bronze_trips).where(F.col(DAY).isin(days))
    edition = store.replace(edition, "bronze", "changed_trips", [DAY])
    store.replace_partitions(_silver(work, edition), "silver", "trips", DAY, days, gather=False)
    silver = store.read("silver", "trips").where(F.col(DAY).isin(days))
    for name, table in _gold(silver).items():
        store.replace_partitions(table, "gold", name, DAY, days)
    store.replace_partitions(edition, "bronze", "trips", DAY, days, gather=False)
    return changes
