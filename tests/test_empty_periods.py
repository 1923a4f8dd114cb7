"""Periods and days without trips give empty tables and full reports, and stopped writes leave old tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_inputs
from tripmart.plans import jobs
from tripmart.plans import maintenance as M
from tripmart.plans.workload import Workload
from tripmart.sources.tables import TableStore


@pytest.fixture(scope="module")
def no_trips(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("no-trips")), trips=[("2023-05-01 00:00:00", 1, 1, 1.0, 10.0)])


@pytest.mark.parametrize("name", ["bronze_trips", "silver_trips", "gold_hourly_metrics", "gold_daily_borough_metrics",
                                  "silver_day_overwrite", "backfill_by_day", "dashboard_datasets"])
def test_a_period_without_trips_gives_an_empty_table(spark, no_trips, name):
    result = getattr(jobs, name)(spark, no_trips)
    assert result.columns
    if name != "dashboard_datasets":
        assert result.count() == 0


def test_refresh_without_trips_reports_every_check(spark, no_trips):
    report = {r.check_name: r.failures for r in jobs.refresh(spark, no_trips).collect()}
    assert report == {"trip_distance_non_negative": 0, "zone_ids_unique": 0, "pickup_borough_not_null": 0,
                      "total_amount_not_null": 0}


def test_loads_without_trips_merge_into_an_empty_table(spark, no_trips, scratch):
    store, work = TableStore(spark, scratch), Workload.from_dir(spark, no_trips)
    M.merge_hourly_load(store, work, "load-1")
    M.merge_hourly_load(store, work, "load-2")
    assert M.read_hourly_metrics(store).count() == 0


def test_rerun_of_days_that_all_lost_their_trips(spark, data_root, scratch):
    work, gone = Workload.from_dir(spark, f"{data_root}/sf0.001"), dt.date(2024, 1, 15)
    store, day = TableStore(spark, scratch), F.col("tpep_pickup_datetime").cast("date")
    M.store_silver_by_day(store, work)
    M.rerun_silver_days(store, work.with_trips(work.raw_trips.where(day != F.lit(gone))), [gone])
    kept = work.silver.where(day != F.lit(gone)).count()
    assert M.read_silver_by_day(store).count() == kept > 0


def test_a_partitioned_table_replaced_by_no_rows_keeps_its_columns(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(4).select("id", F.lit(dt.date(2024, 1, 1)).alias("day"))
    store.replace(rows, "gold", "numbers", ["day"])
    store.replace(rows.where("id < 0"), "gold", "numbers", ["day"])
    again = TableStore(spark, scratch).read("gold", "numbers")
    assert again.count() == 0 and again.schema.simpleString() == "struct<id:bigint,day:date>"


def test_a_stopped_write_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(10), "gold", "numbers")
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") > 90, F.raise_error(F.lit("stopped")).cast("bigint")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace(failing, "gold", "numbers")
    assert store.read("gold", "numbers").count() == 10
    assert store.replace(spark.range(3), "gold", "numbers").count() == 3


def test_a_store_keeps_the_last_two_versions_that_it_wrote(spark, scratch):
    first = TableStore(spark, scratch)
    first.replace(spark.range(1), "gold", "numbers")
    store = TableStore(spark, scratch)
    for size in (2, 3, 4):
        store.replace(spark.range(size), "gold", "numbers")
    assert [spark.read.parquet(folder).count() for folder in store.old_versions("gold", "numbers")] == [1, 3]
    assert store.read("gold", "numbers").count() == 4


def test_late_weather_applied_twice_keeps_the_list_of_corrections(spark, data_root, scratch):
    work, before = (Workload.from_dir(spark, f"{data_root}/sf0.001") for _ in range(2))
    before.raw_weather = work.raw_weather.where("fetched_at < '2024-02-05T00:00:00Z'")
    store = TableStore(spark, scratch)
    store.replace(before.gold_hourly, "gold", "hourly_metrics")
    changed = M.correct_hourly_weather(store, work).count()
    assert M.correct_hourly_weather(store, work).count() == 0
    assert store.read("gold", "hourly_metrics_corrections").count() == changed > 0
