"""Every aggregate over a few rows whose results are worked out by hand. All rows are made up."""

from collections import Counter

import pytest

from tests.fixtures import TRIPS, WEATHER_SCHEMA, T, write_inputs
from tripmart.plans import analytics, audits, bronze, dashboard, quality, silver
from tripmart.plans.workload import Workload

FIRST, SECOND = T("2024-01-01 00:00"), T("2024-01-02 00:00")
LATE = T("2024-01-01 23:00")


def rows(df):
    return Counter(map(tuple, df.collect()))


def check(df, *expected):
    assert rows(df) == Counter(expected)


@pytest.fixture(scope="module")
def cleaned(spark):
    """A repeated trip, an unnamed zone, missing values and both ends of a day."""
    schema = ("tpep_pickup_datetime timestamp_ntz, total_amount double, trip_distance double, pickup_borough string, "
              "pickup_zone string, dropoff_borough string, dropoff_zone string, temperature double, precipitation double")
    repeated = (T("2024-01-01 00:50"), 20.0, None, "A", "a1", "B", "b1", 3.0, None)
    return spark.createDataFrame([
        (T("2024-01-01 00:10"), 10.0, 2.0, "A", "a1", "B", "b1", 1.0, 0.0),
        repeated,
        repeated,
        (T("2024-01-01 00:20"), 6.0, 4.0, "A", None, None, None, None, None),
        (T("2024-01-01 23:59:59"), 0.0, 1.0, "B", "b1", "A", "a1", -2.0, 0.5),
        (T("2024-01-02 00:00"), 8.0, 3.0, "A", "a2", "A", None, 5.0, 0.0),
    ], schema)


def test_hourly_metrics_by_zone_and_borough(cleaned):
    check(analytics.zone_hourly_metrics(cleaned),
          (FIRST, "A", "a1", 3, 50 / 3, 2.0), (FIRST, "A", None, 1, 6.0, 4.0),
          (LATE, "B", "b1", 1, 0.0, 1.0), (SECOND, "A", "a2", 1, 8.0, 3.0))
    check(analytics.borough_hourly_metrics(cleaned),
          (FIRST, "A", 4, 14.0, 3.0, 3.0, 0.0), (LATE, "B", 1, 0.0, 1.0, -2.0, 0.5), (SECOND, "A", 1, 8.0, 3.0, 5.0, 0.0))


def test_daily_metrics(cleaned):
    check(analytics.daily_metrics(cleaned), (FIRST, 5, 56.0, 56 / 5, 7 / 3, -2.0, 3.0), (SECOND, 1, 8.0, 8.0, 3.0, 5.0, 5.0))
    check(analytics.zone_daily_metrics(cleaned),
          (FIRST, "A", "a1", 3, 50.0), (FIRST, "A", None, 1, 6.0), (FIRST, "B", "b1", 1, 0.0), (SECOND, "A", "a2", 1, 8.0))


def test_flows_keep_unknown_ends(cleaned):
    check(analytics.zone_flows(cleaned),
          ("A", "a1", "B", "b1", 3, 50.0), ("A", None, None, None, 1, 6.0), ("B", "b1", "A", "a1", 1, 0.0), ("A", "a2", "A", None, 1, 8.0))
    check(analytics.borough_flows(cleaned), ("A", "B", 3, 50.0, 2.0), ("A", None, 1, 6.0, 4.0), ("B", "A", 1, 0.0, 1.0), ("A", "A", 1, 8.0, 3.0))


def test_borough_profile_counts_days_once(cleaned):
    check(analytics.borough_hour_of_day_profile(cleaned), ("A", 0, 5, 2, 64 / 5), ("B", 23, 1, 1, 0.0))


def test_busiest_zones_break_ties_by_name_with_unnamed_last(spark, cleaned):
    check(analytics.top_pickup_zones(cleaned),
          ("A", 1, "a1", 3, 50.0), ("A", 2, "a2", 1, 8.0), ("A", 3, None, 1, 6.0), ("B", 1, "b1", 1, 0.0))
    seven = spark.createDataFrame([("A", zone, 1.0) for zone in ["e", "Z", None, "b", "d", "a", "c"]],
                                  "pickup_borough string, pickup_zone string, total_amount double")
    check(analytics.top_pickup_zones(seven), *[("A", i, zone, 1, 1.0) for i, zone in enumerate("Zabcd", 1)])


@pytest.fixture(scope="module")
def series(spark):
    """Three Mondays' hours and a Sunday's; two hours of 2024-01-08 have equal demand."""
    schema = "hour timestamp_ntz, total_trips long, avg_fare double, avg_distance double, temperature double, precipitation double"
    return spark.createDataFrame([
        (T("2024-01-01 00:00"), 10, 5.0, 1.0, -2.5, 0.0),
        (T("2024-01-08 01:00"), 20, 1.0, 1.0, 0.0, -1.0),
        (T("2024-01-08 00:00"), 20, 7.0, 3.0, 5.0, 0.2),
        (T("2024-01-07 00:00"), 20, 9.0, 2.0, 4.9, 0.0),
    ], schema)


def test_calendar_profiles(series):
    check(analytics.weekday_hour_profile(series), (1, 0, 2, 15.0), (1, 1, 1, 20.0), (7, 0, 1, 20.0))
    check(dashboard.hour_of_day_profile(series), (0, 50 / 3), (1, 20.0))


def test_weather_profiles(series):
    check(analytics.rain_effect(series), ("wet", 1, 20.0, 7.0, 3.0), ("dry", 2, 15.0, 7.0, 1.5))
    check(analytics.temperature_band_profile(series), (-5.0, 1, 10.0), (0.0, 2, 20.0), (5.0, 1, 20.0))


def test_peak_hour_is_the_earliest_of_equal_ones(series):
    check(analytics.peak_hour_per_day(series),
          (T("2024-01-01"), T("2024-01-01"), 10), (T("2024-01-07"), T("2024-01-07"), 20), (T("2024-01-08"), T("2024-01-08"), 20))


def daily(spark, *counts):
    schema = "day timestamp_ntz, pickup_borough string, total_trips long, total_fare double"
    return spark.createDataFrame([(T(f"2024-01-{day:02}"), borough, n, 10.0 * n) for day, borough, n in counts], schema)


def test_borough_totals_and_shares(spark):
    df = daily(spark, (1, "A", 3), (1, "B", 5), (2, "A", 1))
    check(analytics.borough_totals(df), ("A", 2, 4, 40.0, 10.0), ("B", 1, 5, 50.0, 10.0))
    check(analytics.borough_daily_share(df),
          (T("2024-01-01"), "A", 3, 37.5), (T("2024-01-01"), "B", 5, 62.5), (T("2024-01-02"), "A", 1, 100.0))


def test_largest_borough_total(spark):
    found = dashboard.max_borough_total(daily(spark, (1, "A", 40), (1, "B", 5))).first()
    assert (found.max_total, found.axis_limit) == (40, pytest.approx(46.0))
    check(dashboard.max_borough_total(daily(spark, (1, "A", 40)).limit(0)), (None, None))


def test_borough_average_needs_a_full_week(spark):
    df = daily(spark, *[(day, "A", 2 * day) for day in range(1, 9)], *[(day, "B", 1) for day in range(1, 7)])
    found = {(r.pickup_borough, r.day.day): r.moving_avg for r in analytics.borough_daily_moving_average(df).collect()}
    assert len(found) == 14
    assert {key: value for key, value in found.items() if value is not None} == {("A", 4): 8.0, ("A", 5): 10.0}


def observations(spark, *values):
    schema = "landing_id string, fetched_at timestamp, list_idx int, observation_time timestamp_ntz, temperature double, precipitation double"
    return spark.createDataFrame([(name, T(f"2024-01-{day:02}"), 0, time and T(f"2024-01-01 {time}"), t, p)
                                  for name, day, time, t, p in values], schema)


def test_latest_fetch_wins_with_its_missing_values(spark):
    df = observations(
        spark,
        ("w9", 1, "00:00", 1.0, 1.0), ("w1", 2, "00:00", None, 2.0),
        ("wb", 1, "01:00", 6.0, 6.5), ("wa", 1, "01:00", 5.0, 5.5),
        ("w1", 2, None, 9.0, 9.0),
    )
    check(bronze.hourly_weather(df), (T("2024-01-01 00:00"), None, 2.0), (T("2024-01-01 01:00"), 6.0, 6.5))
    check(quality.check_weather_hours_unique(df), ("weather_hours_unique", 2, False))


def test_revisions_count_responses_not_rows(spark):
    df = observations(
        spark,
        ("w1", 1, "00:00", 1.0, 0.0), ("w2", 2, "00:00", 3.0, 0.0), ("w2", 2, "00:00", 3.0, 0.0),
        ("w1", 1, "01:00", 1.0, 0.0), ("w1", 1, "01:00", 2.0, 0.0),
    )
    check(audits.weather_revisions(df), (T("2024-01-01 00:00"), 2, 2, 1, 2.0, 0.0))


def test_response_root_counts_list_elements(spark):
    fetched = T("2024-01-02 06:00")
    place = (40.7, -74.0, 0.1, 0, "GMT", "GMT", 10.0)
    landed = spark.createDataFrame([
        ("w1", "1.0", fetched, *place, None, (["2024-01-01T00:00", None], [1.0, None, 2.0], None), None, None),
        ("w2", "2.0", fetched, *[None] * 7, None, None, True, "made-up error"),
    ], WEATHER_SCHEMA)
    check(bronze.weather_response_root(landed),
          ("w1", fetched, 40.7, -74.0, 10.0, "GMT", 0, 2, 3, None, False), ("w2", fetched, *[None] * 8, True))


def test_repeated_zone_ids_compare_names_exactly(spark):
    schema = "OBJECTID long, Shape_Leng double, the_geom string, Shape_Area double, Zone string, LocationID int, Borough string, service_zone string"
    raw = spark.createDataFrame([(i, 1.0, "", 1.0, zone, location, borough, "") for i, (location, zone, borough) in enumerate([
        (5, "Gate", "X"), (5, "gate ", None), (5, "gate", "X"), (6, None, "Y"), (6, "Hill", "Z"), (7, "Isle", "X"), (None, "J", "X"), (None, "K", "X"),
    ])], schema)
    check(bronze.raw_zone_duplicates(raw, bronze.bronze_zones(raw)), (5, 3, 3, 1, "gate ", None), (6, 2, 1, 2, "Hill", "Z"))


def test_durations_of_stopped_and_forgotten_meters(spark):
    ends = ["01 10:10", "01 10:20", "01 10:00", "01 09:00", "02 10:00", "02 10:00:01"]
    df = spark.createDataFrame([(T("2024-01-01 10:00"), T(f"2024-01-{end}")) for end in ends],
                               "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    check(audits.trip_duration_profile(df), (10, 6, 2, 1, 490.0))


def test_amounts_that_differ_from_their_parts(spark):
    parts = ", ".join(f"{name} double" for name in audits.AMOUNT_PARTS)
    charges = [(10.0, 8.0, 2.0), (12.0, 8.0, None), (None, 8.0, 1.0), (8.004, 8.0, None)]
    df = spark.createDataFrame([(T("2024-01-01 10:00"), total, fare, extra, *[None] * 6) for total, fare, extra in charges],
                               f"tpep_pickup_datetime timestamp_ntz, total_amount double, {parts}")
    check(audits.fare_component_audit(df), (FIRST, 4, 3, 1, 4.0))


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    unknown_end = ("2024-01-02 05:00:00", 1, None, 1.0, 3.0)
    return Workload.from_dir(spark, write_inputs(spark, str(tmp_path_factory.mktemp("inputs")), [*TRIPS, unknown_end]))


def test_trips_without_a_zone_or_weather(work):
    check(silver.unmatched_dropoff_zones(work.zoned_trips), (99, 1), (None, 1))
    check(silver.trips_without_weather(work.enriched()), (5, 2, 3, 2))


def test_report_holds_every_check(work):
    report = quality.quality_report(work.bronze_trips, work.raw_zones, work.bronze_zones, work.silver, work.bronze_weather)
    failures = {"trip_distance_non_negative": 1, "raw_zone_ids_unique": 2, "zone_ids_unique": 0, "pickup_borough_not_null": 0,
                "total_amount_not_null": 0, "weather_hours_unique": 0, "trips_fresh": 0}
    check(report, *[(name, n, n == 0) for name, n in failures.items()])
