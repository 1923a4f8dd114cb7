"""Incremental maintenance gives the same tables as a full rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripmart.functions import clock_literal
from tripmart.plans import maintenance as M
from tripmart.plans.audits import period_days
from tripmart.plans.workload import Workload
from tripmart.sources.tables import TableStore


@pytest.fixture(scope="module")
def work(spark, data_root):
    return Workload.from_dir(spark, f"{data_root}/sf0.01")


def test_upsert_of_overlapping_loads_is_exact_and_idempotent(spark, scratch, work):
    first = F.col("tpep_dropoff_datetime") < clock_literal("2024-01-16 00:00:00")
    load1, load2 = work.raw_trips.where(first), work.raw_trips.where(~first)
    store = TableStore(spark, scratch)
    M.merge_hourly_load(store, work.with_trips(load1), "load-1")
    first = M.read_hourly_metrics(store).toPandas()
    assert_same(first, M.G.gold_hourly_metrics(work.with_trips(load1).silver).toPandas())
    M.merge_hourly_load(store, work.with_trips(load2), "load-2")
    merged = M.read_hourly_metrics(store).toPandas()
    M.merge_hourly_load(store, work.with_trips(load2), "load-2")
    again = M.read_hourly_metrics(store).toPandas()
    assert_same(merged, work.gold_hourly.toPandas())
    assert_same(again, merged)
    shared = store.read("gold", "hourly_metrics_state").where(F.size("loads") == 2).count()
    assert shared > 0


def test_backfill_resumes_without_doubling(spark, scratch, work):
    store = TableStore(spark, scratch)
    days = period_days(work.start, work.end)
    assert len(days) == 31
    first = M.backfill_hourly_by_day(store, work, days, max_days=10)
    assert first == days[:10]
    # An unfinished day: its hours are written but it is not recorded as done.
    day = days[10]
    partial = M.G.gold_hourly_metrics(work.with_period(day.isoformat(), M.next_day(day).isoformat()).silver)
    store.overwrite_partitions(partial.withColumn("pickup_date", F.lit(day)), "gold", "hourly_backfill", ["pickup_date"])
    rest = M.backfill_hourly_by_day(store, work, days)
    assert rest == days[10:]
    result = M.read_backfilled(store)
    assert result.count() == result.select("hour").distinct().count()
    assert_same(result.toPandas(), work.gold_hourly.toPandas())


def test_day_overwrite_touches_only_that_day(spark, scratch, work):
    import datetime as dt

    store = TableStore(spark, scratch)
    M.store_silver_by_day(store, work)
    root = store.current_folder("silver", "trips_by_day")

    def files_of_other_days():
        return {
            (d, f) for d in os.listdir(root) if d.startswith("pickup_date=") and d != "pickup_date=2024-01-15"
            for f in os.listdir(f"{root}/{d}")
        }

    before = files_of_other_days()
    M.rerun_silver_days(store, work, [dt.date(2024, 1, 15)])
    assert files_of_other_days() == before
    assert_same(M.read_silver_by_day(store).toPandas(), work.silver.toPandas())


def test_upsert_rerun_after_stop_between_writes(spark, scratch, work, monkeypatch):
    first = F.col("tpep_dropoff_datetime") < clock_literal("2024-01-16 00:00:00")
    load1, load2 = work.raw_trips.where(first), work.raw_trips.where(~first)
    store = TableStore(spark, scratch)
    M.merge_hourly_load(store, work.with_trips(load1), "load-1")

    real = TableStore.overwrite_partitions

    def stop_before_publishing(self, df, layer, name, partition_by, **options):
        if name == "hourly_metrics":
            raise RuntimeError("stopped")
        return real(self, df, layer, name, partition_by, **options)

    monkeypatch.setattr(TableStore, "overwrite_partitions", stop_before_publishing)
    with pytest.raises(RuntimeError):
        M.merge_hourly_load(store, work.with_trips(load2), "load-2")
    monkeypatch.setattr(TableStore, "overwrite_partitions", real)
    M.merge_hourly_load(store, work.with_trips(load2), "load-2")
    assert_same(M.read_hourly_metrics(store).toPandas(), work.gold_hourly.toPandas())
