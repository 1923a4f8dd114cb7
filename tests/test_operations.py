"""Fleet analyses against hand-computed results. All trips are made up for the tests."""

import datetime as dt

import pytest

from tests.fixtures import T
from tripmart.plans import forecast, operations

NORTH, SOUTH, UNKNOWN = ("Borough", "North"), ("Borough", "South"), (None, None)


def trips(spark, *rows):
    """Trips of (pickup, drop-off) in January 2024, with their zones."""
    schema = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string")
    return spark.createDataFrame([(T(f"2024-01-{a}"), T(f"2024-01-{b}"), *start, *stop) for a, b, start, stop in rows], schema)


def test_balance_counts_both_ends_and_runs_over_hours(spark):
    df = trips(
        spark,
        ("01 10:05", "01 10:20", NORTH, SOUTH),
        ("01 10:50", "01 11:10", NORTH, SOUTH),
        ("01 12:00", "01 11:59", SOUTH, NORTH),
        ("01 12:30", "01 12:40", SOUTH, UNKNOWN),
    )
    found = {(r.hour.hour, r.zone): (r.departures, r.arrivals, r.surplus) for r in operations.zone_hourly_balance(df).collect()}
    assert found == {
        (10, "North"): (2, 0, -2), (11, "North"): (0, 1, -1),
        (10, "South"): (0, 1, 1), (11, "South"): (0, 1, 2), (12, "South"): (2, 0, 0),
        (12, None): (0, 1, 1),
    }


def test_travel_times_are_exact_percentiles_of_plausible_rides(spark):
    rides = [("01 10:00", f"01 10:{minutes:02}", NORTH, SOUTH) for minutes in (4, 6, 10, 30)]
    faults = [("01 10:00", "01 10:00", NORTH, SOUTH), ("01 10:00", "02 10:01", NORTH, SOUTH), ("01 10:00", "01 10:09", NORTH, UNKNOWN)]
    back = [("01 10:00", f"01 10:{minutes:02}", SOUTH, NORTH) for minutes in (1, 7, 7)]
    found = {r.pickup_zone: (r.trips, r.median_minutes, r.p95_minutes)
             for r in operations.zone_travel_times(trips(spark, *rides, *faults, *back)).collect()}
    assert found == {"North": (4, 8.0, 30.0), "South": (3, 7.0, 7.0)}


def test_fleet_peak_counts_trips_of_earlier_days(spark):
    df = trips(
        spark,
        ("01 10:00", "01 10:20", NORTH, SOUTH),
        ("01 10:10", "01 10:30", NORTH, SOUTH),
        ("01 10:20", "01 10:40", NORTH, SOUTH),
        ("01 23:00", "03 00:00", NORTH, SOUTH),
        ("02 09:00", "02 08:00", NORTH, SOUTH),
    )
    days = operations.daily_fleet_peak(df, "2024-01-01 00:00:00", "2024-01-04 00:00:00").orderBy("day").collect()
    assert [(r.peak_trips, r.peak_at) for r in days] == [
        (2, T("2024-01-01 10:10")), (1, T("2024-01-02 00:00")), (0, T("2024-01-03 00:00")),
    ]


def test_anomalies_exclude_exactly_half_and_twice(spark):
    counts = {1: 4, 2: 4, 3: 2, 4: 8, 5: 9, 6: 1, 7: 4}
    df = trips(spark, *[(f"{day:02} 09:30", f"{day:02} 09:40", NORTH, SOUTH) for day, n in counts.items() for _ in range(n)],
               ("02 11:00", "02 11:10", NORTH, SOUTH))
    found = operations.demand_anomalies(df, "2024-01-01 00:00:00", "2024-01-08 00:00:00").orderBy("hour").collect()
    assert [tuple(r) for r in found] == [
        (T("2024-01-02 11:00"), 1, 0, "high"), (T("2024-01-05 09:00"), 9, 4, "high"), (T("2024-01-06 09:00"), 1, 4, "low"),
    ]


def series(spark, days):
    """Hourly demand that doubles with rain, for the first `days` days of January."""
    first = T("2024-01-01 00:00")
    rows = []
    for i in range(24 * days):
        rain = float(i % 5 == 0)
        rows.append((first + dt.timedelta(hours=i), int((20 + 5 * (i % 24)) * (1 + rain)), 5.0 + i % 7, rain))
    return spark.createDataFrame(rows, "hour timestamp_ntz, total_trips long, temperature double, precipitation double")


def test_forecast_learns_rain_and_beats_the_usual_demand(spark):
    found = forecast.forecast_demand(series(spark, 28))
    assert found.count() == 96 and found.where("predicted IS NULL").isEmpty()
    errors = forecast.forecast_errors(found).first()
    assert errors.hours == 96 and errors.model_error < 0.2 * errors.usual_error


@pytest.mark.parametrize("split, rows", [("2024-01-01 00:00:00", 48), ("2024-02-01 00:00:00", 0)])
def test_forecast_without_hours_to_learn_or_to_predict(spark, split, rows):
    found = forecast.forecast_demand(series(spark, 2), split)
    assert [r.predicted for r in found.collect()] == [0.0] * rows
