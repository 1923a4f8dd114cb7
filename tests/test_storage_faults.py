"""Stored tables keep their rows when loads are resumed, rerun or read what they replace."""

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators.stats import correlation_matrix, ols_fit
from tripmart.plans import maintenance as M
from tripmart.plans.audits import period_days
from tripmart.plans.workload import Workload
from tripmart.sources.tables import TableStore


def test_table_replaced_from_itself_under_a_root_with_a_space(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "my tables"))
    table = store.replace(spark.range(10), "gold", "numbers")
    assert store.replace(table.where("id < 4"), "gold", "numbers").count() == 4
    same = TableStore(spark, f"file://{tmp_path}/my tables").read("gold", "numbers")
    assert store.replace(same.where("id < 2"), "gold", "numbers").count() == 2


def test_backfill_resumes_after_another_period_was_staged(spark, data_root, tmp_path):
    january = Workload.from_dir(spark, f"{data_root}/sf0.001")
    later = january.raw_trips.withColumn("tpep_pickup_datetime", F.expr("tpep_pickup_datetime + interval 31 days"))
    february = january.with_period("2024-02-01 00:00:00", "2024-03-01 00:00:00").with_trips(later)
    store, days = TableStore(spark, str(tmp_path)), period_days()[:3]
    M.backfill_hourly_by_day(store, january, days, max_days=1)
    M.backfill_hourly_by_day(store, february, [dt.date(2024, 2, 3)])
    M.backfill_hourly_by_day(store, january, days)
    hours = M.read_backfilled(store).where(F.col("hour").cast("date") == F.lit(days[1])).count()
    assert hours == january.gold_hourly.where(F.col("hour").cast("date") == F.lit(days[1])).count() > 0


def test_rerun_of_a_day_without_trips_leaves_no_rows(spark, data_root, tmp_path):
    work = Workload.from_dir(spark, f"{data_root}/sf0.001")
    store, gone, kept = TableStore(spark, str(tmp_path)), dt.date(2024, 1, 20), dt.date(2024, 1, 22)
    M.store_silver_by_day(store, work)
    before = M.read_silver_by_day(store).count()
    day = F.col("tpep_pickup_datetime").cast("date")
    withdrawn = work.silver.where(day == F.lit(gone)).count()
    M.rerun_silver_days(store, work.with_trips(work.raw_trips.where(day != F.lit(gone))), [gone, kept])
    after = M.read_silver_by_day(store)
    assert after.where(day == F.lit(gone)).count() == 0
    assert after.count() == before - withdrawn < before


def test_statistics_of_a_constant_column_are_null_over_many_partitions(spark):
    rows = spark.range(0, 343, 1, 7).select(F.lit(1.0).alias("x"), (F.col("id") % 11).cast("double").alias("y"))
    cells = {(r.col_x, r.col_y): r["corr"] for r in correlation_matrix(rows, ["x", "y"]).collect()}
    assert cells == {("x", "x"): None, ("x", "y"): None, ("y", "x"): None, ("y", "y"): 1.0}
    fit = ols_fit(rows, "x", "y").first()
    assert (fit.n, fit.slope, fit.intercept, fit.r2) == (343, None, None, None)


def test_loaded_dimensions_ignore_later_changes_of_the_raw_files(spark, data_root, tmp_path):
    source = Workload.from_dir(spark, f"{data_root}/sf0.001")
    folder = str(tmp_path)
    for name, table in (("yellow_trips", source.raw_trips), ("zone_lookup", source.raw_zones),
                        ("weather_responses", source.raw_weather)):
        table.write.parquet(f"{folder}/{name}.parquet")
    loaded = Workload.from_dir(spark, folder).with_loaded_dimensions()
    hours = loaded.hourly_weather.count()
    source.raw_weather.limit(0).write.mode("overwrite").parquet(f"{folder}/weather_responses.parquet")
    assert loaded.hourly_weather.count() == hours > 0


def test_zone_csv_with_its_published_header(spark, tmp_path):
    from tripmart.sources.files import read_zone_lookup

    path = tmp_path / "zone_lookup.csv"
    path.write_text('OBJECTID,Zone,Location ID,Borough\n1,"Newark Airport",1,EWR\n')
    assert read_zone_lookup(spark, str(path)).first().LocationID == 1
