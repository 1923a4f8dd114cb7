"""Hand-computed results on small made-up inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import T, ZONES, write_inputs
from tripmart.functions import round_half_even, share_label, trunc_hour
from tripmart.operators.stats import correlation_matrix, ols_fit
from tripmart.operators.windows import centered_moving_average
from tripmart.plans import bronze as B
from tripmart.plans import dashboard as D
from tripmart.plans import jobs
from tripmart.plans.workload import Workload


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("inputs")))


@pytest.fixture(scope="module")
def work(spark, inputs):
    return Workload.from_dir(spark, inputs)


def test_zone_load_keeps_greatest_name_per_id(work):
    kept = {(r.LocationID, r.Zone, r.Borough) for r in work.bronze_zones.collect()}
    assert kept == {(loc, z, b) for loc, z, b, keep in ZONES if keep}


def test_zone_uniqueness_check_before_and_after_load(spark, inputs):
    rows = {r.check_name: (r.failures, r.passed) for r in jobs.check_zone_ids_unique(spark, inputs).collect()}
    assert rows == {"raw_zone_ids_unique": (2, False), "zone_ids_unique": (0, True)}


def test_weather_positions_follow_the_time_list(work):
    rows = sorted((r.observation_time, r.temperature, r.precipitation) for r in work.bronze_weather.collect())
    assert rows == [
        (T("2024-01-01 00:00:00"), 1.5, 0.0),
        (T("2024-01-01 01:00:00"), None, 0.2),
        (T("2024-01-01 02:00:00"), 3.0, None),
    ]


def test_bronze_keeps_period_and_check_counts_negative_distance(spark, inputs, work):
    assert work.bronze_trips.count() == 9
    (check,) = jobs.check_trip_distance(spark, inputs).collect()
    assert (check.failures, check.passed) == (1, False)


def test_silver_rows_and_gold_tables(work):
    assert work.silver.count() == 4
    hourly = sorted(tuple(r) for r in work.gold_hourly.collect())
    assert hourly == [
        (T("2024-01-01 00:00:00"), 2, 5.0, 3.0, 1.5, 0.0),
        (T("2024-01-01 01:00:00"), 1, 20.0, -1.0, None, 0.2),
        (T("2024-01-31 23:00:00"), 1, 30.0, None, None, None),
    ]
    daily = sorted(tuple(r) for r in work.gold_daily.collect())
    assert daily == [
        (T("2024-01-01 00:00:00"), "East", 1, 0.0),
        (T("2024-01-01 00:00:00"), "North", 2, 30.0),
        (T("2024-01-31 00:00:00"), "East", 1, 30.0),
    ]


def test_silver_keeps_unmatched_dropoff(work):
    rows = work.silver.where(F.col("dropoff_zone").isNull()).collect()
    assert [(r.pickup_zone, r.total_amount) for r in rows] == [("Cove", 0.0)]


def test_dashboard_summary_and_shares(work):
    (summary,) = D.dashboard_summary(work.hourly_series).collect()
    assert (summary.total_trips, summary.hourly_records) == (2, 1)
    shares = {r.pickup_borough: r.label for r in D.borough_share(work.daily_series).collect()}
    assert shares == {"East": "2 (50.0%)", "North": "2 (50.0%)"}


def test_silver_rejects_reasons(work):
    from tripmart.plans.silver import silver_rejects
    reasons = sorted(r.reason for r in silver_rejects(work.bronze_trips, work.zone_dim).collect())
    assert reasons == ["amount_negative", "amount_null", "pickup_borough_null",
                       "pickup_zone_unknown", "pickup_zone_unknown"]


def test_moving_average_small_frame(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 7)], "t int, v double")
    out = centered_moving_average(df, "t", "v", 4).orderBy("t")
    assert [r.moving_avg for r in out.collect()] == [None, None, 2.5, 3.5, 4.5, None]


def test_moving_average_is_null_below_full_frame(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(167)], "t int, v double")
    out = centered_moving_average(df, "t", "v", 168)
    assert out.where(F.col("moving_avg").isNotNull()).count() == 0
    assert out.count() == 167


def test_correlation_and_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 9.0)], "x double, y double")
    cells = {(r.col_x, r.col_y): r.corr for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert cells[("x", "y")] == cells[("y", "x")] == 0.97
    assert cells[("x", "x")] == 1.0
    (fit,) = ols_fit(df, "x", "y").collect()
    assert fit.n == 3
    assert fit.slope == pytest.approx(3.5)
    assert fit.intercept == pytest.approx(-2.0)
    assert round(fit.r2, 6) == 0.942308


def test_constant_column_gives_null_without_error(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (1.0, 9.0)], "x double, y double")
    cells = {(r.col_x, r.col_y): r.corr for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert cells[("x", "y")] is None and cells[("x", "x")] is None
    (fit,) = ols_fit(df, "x", "y").collect()
    assert (fit.slope, fit.intercept, fit.r2) == (None, None, None)
    (fit_y,) = ols_fit(df.select(F.col("y").alias("x"), F.col("x").alias("y")), "x", "y").collect()
    assert fit_y.r2 is None and fit_y.slope == 0.0


def test_summary_of_no_rows(spark):
    empty = spark.createDataFrame([], "hour timestamp_ntz, total_trips bigint")
    (row,) = D.dashboard_summary(empty).collect()
    assert (row.total_trips, row.hourly_records) == (0, 0)


def test_hour_truncation_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
        (row,) = df.select(trunc_hour("ts").alias("h")).collect()
        assert row.h == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rounding_and_labels(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,)], "v double")
    assert [r.r for r in df.select(round_half_even("v", 2).alias("r")).collect()] == [0.12, 0.55, 0.57]
    (label,) = spark.range(1).select(share_label(F.lit(1234567), F.lit(12.25)).alias("l")).collect()
    assert label.l == "1,234,567 (12.2%)"


def test_unreadable_weather_time_is_null(spark):
    df = spark.createDataFrame([("2024-01-05T13:00",), ("2024-13-05T13:00",), ("junk",), (None,)], "t string")
    from tripmart.functions import parse_clock_text
    got = [r.ts for r in df.select(parse_clock_text("t").alias("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 13, 0), None, None, None]


def test_zone_dedup_is_idempotent(work):
    once = B.bronze_zones(work.raw_zones)
    twice = B.bronze_zones(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_weather_matched_on_the_utc_clock(spark, tmp_path):
    # 2024-01-01 00:15 in New York is 05:15 UTC, so it takes the 05:00 observation.
    folder = write_inputs(
        spark, str(tmp_path),
        trips=[("2024-01-01 00:15:00", 1, 1, 1.0, 10.0)],
        hourly=(["2024-01-01T00:00", "2024-01-01T05:00"], [1.0, 7.0], [0.0, 0.5]),
    )
    local = jobs.silver_trips(spark, folder).collect()
    zoned = jobs.silver_trips_zoned_weather(spark, folder).collect()
    assert [(r.temperature, r.precipitation) for r in local] == [(1.0, 0.0)]
    assert [(r.temperature, r.precipitation) for r in zoned] == [(7.0, 0.5)]


def test_records_outside_the_period_by_month(spark, inputs):
    rows = {r.month: r.rows for r in jobs.trips_outside_period(spark, inputs).collect()}
    assert rows == {T("2023-12-01 00:00:00"): 1, T("2024-02-01 00:00:00"): 1}


def test_freshness_fails_for_old_or_missing_trips(work):
    from tripmart.plans.quality import check_trips_freshness

    (fresh,) = check_trips_freshness(work.bronze_trips).collect()
    assert (fresh.newest, fresh.failures, fresh.passed) == (T("2024-01-31 23:59:59"), 0, True)
    (old,) = check_trips_freshness(work.bronze_trips, as_of="2024-03-01 00:00:00").collect()
    assert (old.failures, old.passed) == (1, False)
    (empty,) = check_trips_freshness(work.bronze_trips.limit(0)).collect()
    assert (empty.newest, empty.failures, empty.passed) == (None, 1, False)
