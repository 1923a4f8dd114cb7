"""Loads of several months, of old file layouts and of late weather. All rows are made up for the tests."""

from pyspark.sql import functions as F

from tests.fixtures import T, write_inputs
from tripmart.plans import history, maintenance, months
from tripmart.plans.workload import Workload
from tripmart.sources.files import read_zone_lookup
from tripmart.sources.tables import TableStore

PERIODS = [("2023-12-01 00:00:00", "2024-01-01 00:00:00"), ("2024-01-01 00:00:00", "2024-02-01 00:00:00"),
           ("2024-03-01 00:00:00", "2024-04-01 00:00:00")]


def test_months_share_tables_and_are_replaced_alone(spark, scratch):
    work = Workload.from_dir(spark, write_inputs(spark, f"{scratch}/inputs"))
    store = TableStore(spark, f"{scratch}/tables")
    for start, end in [*reversed(PERIODS), PERIODS[1]]:
        months.load_period(store, work.with_period(start, end))
    found = [tuple(r) for r in months.period_report(store, PERIODS).orderBy("period_start").collect()]
    assert found == [
        (T("2023-12-01"), 1, 1, 1, 1, 10.0, T("2023-12-31 23:59:59"), True),
        (T("2024-01-01"), 9, 4, 3, 3, 60.0, T("2024-01-31 23:59:59"), True),
        (T("2024-03-01"), 0, 0, 0, 0, None, None, False),
    ]
    emptied = work.with_period(*PERIODS[0]).with_trips(work.raw_trips.limit(0))
    months.load_period(store, emptied)
    assert [r.bronze_trips for r in months.period_report(store, PERIODS).orderBy("period_start").collect()] == [0, 9, 0]


def test_files_of_all_years_become_one_table(spark, scratch):
    spark.sql("SELECT 2.0D AS passenger_count, double('NaN') AS RatecodeID, 7L AS PULocationID, 1.5D AS airport_fee").write.parquet(f"{scratch}/old")
    spark.sql("SELECT 0.75D AS cbd_congestion_fee, 3L AS Passenger_Count").write.parquet(f"{scratch}/new")
    store = TableStore(spark, f"{scratch}/tables")
    files = {"2011 x=1": f"{scratch}/old", "2025": f"{scratch}/new"}
    history.load_trip_files(store, files)
    table = history.load_trip_files(store, {"2011 x=1": f"{scratch}/old"})
    assert table.schema == history.HISTORY_SCHEMA
    rows = table.select("passenger_count", "RatecodeID", "PULocationID", "Airport_fee", "cbd_congestion_fee").collect()
    assert sorted(map(tuple, rows)) == [(2, None, 7, 1.5, None), (3, None, None, None, 0.75)]


def test_late_weather_changes_only_its_hours_and_only_once(spark, scratch):
    folder = write_inputs(spark, f"{scratch}/inputs")
    work, revised = Workload.from_dir(spark, folder), Workload.from_dir(spark, folder)
    later = work.raw_weather.withColumns({
        "landing_id": F.lit("w2"),
        "fetched_at": F.col("fetched_at") + F.expr("INTERVAL 1 DAY"),
        "hourly": F.expr("named_struct('time', array('2024-01-01T00:00'), 'temperature_2m', array(cast(null as double)), 'precipitation', array(0.0D))"),
    })
    revised.raw_weather = work.raw_weather.unionByName(later)
    store = TableStore(spark, f"{scratch}/tables")
    store.replace(work.gold_hourly, "gold", "hourly_metrics")
    changes = maintenance.correct_hourly_weather(store, revised)
    assert [tuple(r) for r in changes.collect()] == [(T("2024-01-01 00:00"), 2, 1.5, None, 0.0, 0.0)]
    stored = sorted(map(tuple, store.read("gold", "hourly_metrics").collect()))
    assert stored == sorted(map(tuple, revised.gold_hourly.collect()))
    assert maintenance.correct_hourly_weather(store, revised).isEmpty()


def test_zone_export_keeps_texts_and_reads_empty_ones_as_null(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('OBJECTID,Zone,Location ID,Borough\n1," Ça, ""x""\nline ",4,North\n2,"",5,007\n3,,,\n', encoding="utf-8")
    rows = [tuple(r) for r in read_zone_lookup(spark, str(path)).select("OBJECTID", "Zone", "LocationID", "Borough").collect()]
    assert rows == [(1, ' Ça, "x"\nline ', 4, "North"), (2, None, 5, "007"), (3, None, None, None)]
