"""Incremental maintenance of stored tables: merging a new load into the hourly gold table,
replacing single days of silver, and rebuilding gold one day at a time.

Stored tables are partitioned by pickup date, so each operation rewrites only the days it
touches (dynamic partition overwrite) and a rerun of the same step gives the same table.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trunc_hour
from tripmart.plans import bronze as B
from tripmart.plans import gold as G
from tripmart.plans import silver as S
from tripmart.plans.workload import Workload
from tripmart.session import shared_dir
from tripmart.sources.tables import TableStore

PICKUP = "tpep_pickup_datetime"
DATE_COL = B.PICKUP_DATE


# Merging loads into the hourly gold table -------------------------------------------------

def hourly_state(silver: DataFrame, load_id: str) -> DataFrame:
    """Per-hour mergeable state of one load: sums and counts behind the means, the maxima, and
    the ids of the loads already folded in."""
    return (
        silver.groupBy(trunc_hour(PICKUP).alias("hour"))
        .agg(*G.mergeable_aggregates())
        .withColumn("loads", F.array(F.lit(load_id)))
        .withColumn(DATE_COL, F.col("hour").cast("date"))
    )


def _merge_state(old: DataFrame, new: DataFrame, load_id: str) -> DataFrame:
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.hour") == F.col("n.hour"), "full_outer")
    seen = F.coalesce(F.array_contains(F.col("o.loads"), F.lit(load_id)), F.lit(False))
    fresh = F.col("n.hour").isNotNull() & ~seen

    def add(c: str) -> F.Column:
        summed = F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))
        return F.when(fresh, summed).otherwise(F.col(f"o.{c}"))

    def top(c: str) -> F.Column:
        return F.when(fresh, F.greatest(F.col(f"o.{c}"), F.col(f"n.{c}"))).otherwise(F.col(f"o.{c}"))

    loads = F.when(fresh, F.concat(F.coalesce(F.col("o.loads"), F.array().cast("array<string>")), F.col("n.loads")))
    return joined.select(
        F.coalesce(F.col("o.hour"), F.col("n.hour")).alias("hour"),
        add("trips").alias("trips"),
        add("fare_sum").alias("fare_sum"),
        add("fare_count").alias("fare_count"),
        add("distance_sum").alias("distance_sum"),
        add("distance_count").alias("distance_count"),
        top("temperature").alias("temperature"),
        top("precipitation").alias("precipitation"),
        loads.otherwise(F.col("o.loads")).alias("loads"),
        F.coalesce(F.col(f"o.{DATE_COL}"), F.col(f"n.{DATE_COL}")).alias(DATE_COL),
    )


def merge_hourly_load(store: TableStore, work: Workload, load_id: str, layer: str = "gold",
                      name: str = "hourly_metrics") -> None:
    """Upsert the trips of `work` (one load) into the stored hourly gold table.

    Next to the published table `<name>`, a state table `<name>_state` keeps per hour what
    exact merging needs (sums and counts behind the means, the maxima, the loads folded in).
    Hours present in both are combined, new hours inserted; only the days the load touches
    are rewritten in either table. An hour that already lists `load_id` is left unchanged,
    so applying a load twice, or again after a stop half-way, changes nothing.
    """
    # The load is read once; its stored hours serve both to find the days it touches and to merge.
    shared_dir(work.spark)
    new = hourly_state(work.silver, load_id).checkpoint(eager=True)
    state_name = f"{name}_state"
    existing = store.try_read(layer, state_name)
    if existing is None:
        merged = new
    else:
        touched = new.select(DATE_COL).distinct()
        old = existing.join(touched, DATE_COL, "left_semi")
        merged = _merge_state(old, new, load_id)
    # Materialise the merged days so the writes no longer read the tables they replace.
    merged = merged.checkpoint(eager=True)
    published = hourly_from_state(merged).withColumn(DATE_COL, F.col("hour").cast("date"))
    # Both tables come from the same materialised merge, so they are written as concurrent
    # jobs. If only one of them lands, a rerun of the load repairs the other: the state's load
    # ids prevent double counting and the published days are rebuilt from the state.
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [
            pool.submit(store.overwrite_partitions, merged, layer, state_name, [DATE_COL]),
            pool.submit(store.overwrite_partitions, published, layer, name, [DATE_COL]),
        ]
        for write in writes:
            write.result()


def read_hourly_metrics(store: TableStore, layer: str = "gold", name: str = "hourly_metrics") -> DataFrame:
    """The published hourly gold table maintained by `merge_hourly_load`."""
    return store.read(layer, name).select(*G.GOLD_HOURLY_COLUMNS)


def hourly_from_state(state: DataFrame) -> DataFrame:
    """The gold hourly table from the merged state."""
    return state.select(
        "hour",
        F.col("trips").alias("total_trips"),
        F.try_divide(F.col("fare_sum"), F.col("fare_count")).alias("avg_fare"),
        F.when(F.col("distance_count") > 0, F.col("distance_sum") / F.col("distance_count")).alias("avg_distance"),
        "temperature",
        "precipitation",
    )


# Late weather ------------------------------------------------------------------------------

def correct_hourly_weather(store: TableStore, work: Workload, layer: str = "gold",
                           name: str = "hourly_metrics") -> DataFrame:
    """Give the stored hourly gold table the weather that `work` knows by now; return the changed hours.

    Trips are not read. The changes are stored as `<name>_corrections` before the table is replaced,
    so a rerun after a stop between the two finds them again. A rerun after both finds no change and
    leaves both tables as they are.
    """
    stored = store.read(layer, name)
    latest = work.hourly_weather.toDF("hour", "new_temperature", "new_precipitation")
    compared = stored.join(latest, "hour", "left")
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in ("temperature", "precipitation")]
    changed = compared.where(~(same[0] & same[1])).select(
        "hour", "total_trips",
        F.col("temperature").alias("old_temperature"), "new_temperature",
        F.col("precipitation").alias("old_precipitation"), "new_precipitation",
    )
    if changed.isEmpty():
        return changed
    changes = store.replace(changed, layer, f"{name}_corrections")
    revised = {c: F.col(f"new_{c}") for c in ("temperature", "precipitation")}
    store.replace(compared.withColumns(revised).select(*stored.columns), layer, name)
    return changes


# Silver partitioned by pickup day --------------------------------------------------------

def store_silver_by_day(store: TableStore, work: Workload, layer: str = "silver", name: str = "trips_by_day") -> None:
    """Write the whole silver table partitioned by pickup date."""
    store.replace(B.with_pickup_date(work.silver), layer, name, partition_by=[DATE_COL])


def next_day(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=1)


def rerun_silver_days(store: TableStore, work: Workload, days: Sequence[dt.date],
                      layer: str = "silver", name: str = "trips_by_day") -> None:
    """Rebuild silver for `days` only and replace just those days' partitions, in one scan of the
    trips from the first to the last of them. A day that has no trips any more becomes empty."""
    if not days:
        return
    period = work.with_period(min(days).isoformat(), next_day(max(days)).isoformat())
    rebuilt = B.with_pickup_date(period.silver).where(F.col(DATE_COL).isin(list(days)))
    store.replace_partitions(rebuilt, layer, name, DATE_COL, days)


def read_silver_by_day(store: TableStore, layer: str = "silver", name: str = "trips_by_day") -> DataFrame:
    return store.read(layer, name).select(*S.SILVER_COLUMNS)


# Day-by-day backfill of gold --------------------------------------------------------------

def _done(store: TableStore, name: str) -> set:
    progress = store.try_read("control", name)
    if progress is None:
        return set()
    return {r[DATE_COL] for r in progress.select(DATE_COL).distinct().collect()}


def _mark_done(store: TableStore, name: str, day: dt.date) -> None:
    marker = store.spark.range(1).select(F.current_timestamp().alias("done_at"), F.lit(day).alias(DATE_COL))
    store.overwrite_partitions(marker, "control", name, [DATE_COL])


def stage_trips_by_day(store: TableStore, work: Workload, name: str = "trips_by_day") -> DataFrame:
    """The period's bronze trips stored by pickup date (one pass over the raw files), so each
    day can later be read on its own by partition pruning. Every period has a table of its own.
    A completed staging is recorded and reused by later calls; an interrupted one is redone."""
    name = "_".join([name, *(re.sub(r"\D", "", str(bound)) for bound in (work.start, work.end))])
    staged_marker = f"{name}_staged"
    period_start = dt.date.fromisoformat(str(work.start)[:10])
    if period_start not in _done(store, staged_marker):
        store.replace(B.with_pickup_date(work.bronze_trips), "bronze", name, partition_by=[DATE_COL])
        _mark_done(store, staged_marker, period_start)
    return store.read("bronze", name)


def backfill_hourly_by_day(store: TableStore, work: Workload, days: Sequence[dt.date],
                           max_days: int | None = None, layer: str = "gold",
                           name: str = "hourly_backfill") -> list[dt.date]:
    """Rebuild the gold hourly table one pickup day at a time and return the days done in this
    call. The period's trips are staged by pickup date once; each day then reads only its own
    partition, writes its hours into that day's partition of the table, and is recorded as
    done. A restart skips recorded days; a day that was written but not recorded is redone.
    `max_days` bounds the days handled by one call."""
    done = _done(store, f"{name}_days")
    todo = [d for d in days if d not in done]
    if max_days is not None:
        todo = todo[:max_days]
    if not todo:
        return []
    staged = stage_trips_by_day(store, work)
    for day in todo:
        day_trips = staged.where(F.col(DATE_COL) == F.lit(day)).drop(DATE_COL)
        day_work = work.with_period(day.isoformat(), next_day(day).isoformat()).with_trips(day_trips)
        hours = G.gold_hourly_metrics(day_work.silver).withColumn(DATE_COL, F.lit(day))
        store.overwrite_partitions(hours, layer, name, [DATE_COL])
        _mark_done(store, f"{name}_days", day)
    return todo


def read_backfilled(store: TableStore, layer: str = "gold", name: str = "hourly_backfill") -> DataFrame:
    return store.read(layer, name).select(*G.GOLD_HOURLY_COLUMNS)
