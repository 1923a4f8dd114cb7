"""Column names and types of every job's result, which dashboards and later loads rely on."""

import pytest

from tests.fixtures import write_inputs
from tripmart.plans import jobs
from tripmart.sources.files import TRIP_SCHEMA
from tripmart.streaming import jobs as streams

CHECKS = "check_name string, failures bigint, passed boolean"
HOURLY = "hour timestamp_ntz, total_trips bigint, avg_fare double, avg_distance double, temperature double, precipitation double"
DAILY = "day timestamp_ntz, pickup_borough string, total_trips bigint, total_fare double"
FIT = "n bigint, slope double, intercept double, r2 double"
TRIPS = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in TRIP_SCHEMA)
CLEANED = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
    "total_amount double, pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string, "
    "temperature double, precipitation double"
)

COLUMNS = {
    jobs.check_zone_ids_unique: CHECKS,
    jobs.check_silver_not_null: CHECKS,
    jobs.check_trip_distance: CHECKS,
    jobs.check_weather_hours_unique: CHECKS,
    jobs.check_trips_freshness: "check_name string, newest timestamp_ntz, failures bigint, passed boolean",
    jobs.quality_report: CHECKS,
    jobs.refresh: CHECKS,
    jobs.bronze_trips: TRIPS,
    jobs.bronze_zones: "OBJECTID bigint, Shape_Leng double, the_geom string, Shape_Area double, Zone string, LocationID int, Borough string, service_zone string",
    jobs.bronze_weather: "landing_id string, fetched_at timestamp, list_idx int, observation_time timestamp_ntz, temperature double, precipitation double",
    jobs.hourly_weather: "observation_time timestamp_ntz, temperature double, precipitation double",
    jobs.weather_response_root: "landing_id string, fetched_at timestamp, latitude double, longitude double, elevation double, timezone string, utc_offset_seconds int, time_count int, temperature_count int, precipitation_count int, is_error boolean",
    jobs.zone_dimension: "location_id int, borough string, zone string",
    jobs.raw_zone_duplicates: "location_id int, lookup_rows bigint, distinct_zones bigint, distinct_boroughs bigint, kept_zone string, kept_borough string",
    jobs.trips_outside_period: "month timestamp_ntz, rows bigint",
    jobs.silver_trips: CLEANED,
    jobs.silver_trips_zoned_weather: CLEANED,
    jobs.silver_day_overwrite: CLEANED,
    jobs.silver_rejects: "reason string, rows bigint",
    jobs.unmatched_dropoff_zones: "dolocationid int, rows bigint",
    jobs.trips_without_weather: "trips bigint, no_weather_hour bigint, null_temperature bigint, null_precipitation bigint",
    jobs.gold_hourly_metrics: HOURLY,
    jobs.gold_daily_borough_metrics: DAILY,
    jobs.backfill_by_day: HOURLY,
    jobs.refresh_months: "period_start timestamp_ntz, bronze_trips bigint, silver_trips bigint, gold_hours bigint, gold_borough_days bigint, total_amount double, newest_pickup timestamp_ntz, fresh boolean",
    jobs.hourly_series: HOURLY,
    jobs.daily_series: DAILY,
    jobs.hourly_moving_average: "hour timestamp_ntz, total_trips bigint, moving_avg double",
    jobs.hourly_correlation_matrix: "col_x string, col_y string, corr double",
    jobs.trips_temperature_fit: FIT,
    jobs.trips_precipitation_fit: FIT,
    jobs.trips_temperature_trendline: "hour timestamp_ntz, temperature double, total_trips bigint, fitted double",
    jobs.hour_of_day_profile: "hour_of_day int, total_trips double",
    jobs.borough_share: "pickup_borough string, total_trips bigint, percentage double, label string",
    jobs.dashboard_summary: "total_trips bigint, hourly_records bigint",
    jobs.max_borough_total: "max_total bigint, axis_limit double",
    jobs.zone_hourly_metrics: "hour timestamp_ntz, pickup_borough string, pickup_zone string, total_trips bigint, avg_fare double, avg_distance double",
    jobs.borough_hourly_metrics: "hour timestamp_ntz, pickup_borough string, total_trips bigint, avg_fare double, avg_distance double, temperature double, precipitation double",
    jobs.borough_flows: "pickup_borough string, dropoff_borough string, trips bigint, total_fare double, avg_distance double",
    jobs.zone_flows: "pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string, trips bigint, total_fare double",
    jobs.top_pickup_zones: "pickup_borough string, rank int, pickup_zone string, trips bigint, total_fare double",
    jobs.borough_daily_share: "day timestamp_ntz, pickup_borough string, total_trips bigint, percentage double",
    jobs.borough_daily_moving_average: "day timestamp_ntz, pickup_borough string, total_trips bigint, moving_avg double",
    jobs.borough_totals: "pickup_borough string, days bigint, total_trips bigint, total_fare double, fare_per_trip double",
    jobs.weekday_hour_profile: "weekday int, hour_of_day int, hours bigint, avg_trips double",
    jobs.rain_effect: "condition string, hours bigint, avg_trips double, avg_fare double, avg_distance double",
    jobs.temperature_band_profile: "band_low double, hours bigint, avg_trips double",
    jobs.peak_hour_per_day: "day timestamp_ntz, peak_hour timestamp_ntz, total_trips bigint",
    jobs.daily_metrics: "day timestamp_ntz, total_trips bigint, total_fare double, avg_fare double, avg_distance double, min_temperature double, max_temperature double",
    jobs.borough_hour_of_day_profile: "pickup_borough string, hour_of_day int, trips bigint, active_days bigint, avg_fare double",
    jobs.zone_daily_metrics: "day timestamp_ntz, pickup_borough string, pickup_zone string, total_trips bigint, total_fare double",
    jobs.weather_coverage: "day timestamp_ntz, hours_observed bigint, hours_with_temperature bigint, hours_with_precipitation bigint",
    jobs.hourly_trip_gaps: "hour timestamp_ntz",
    jobs.trip_record_duplicates: "total_rows bigint, distinct_rows bigint, repeated_records bigint, surplus_rows bigint",
    jobs.hourly_demand_forecast: "hour timestamp_ntz, total_trips bigint, predicted double",
    jobs.zone_hourly_balance: "hour timestamp_ntz, borough string, zone string, departures bigint, arrivals bigint, surplus bigint",
    jobs.zone_travel_times: "pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string, trips bigint, median_minutes double, p95_minutes double",
    jobs.fastest_zone_routes: "pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string, minutes double, direct_minutes double, stops array<string>",
    jobs.demand_cube: "pickup_borough string, pickup_zone string, day timestamp_ntz, hour_of_day int, place_level string, time_level string, trips bigint, total_fare double",
    jobs.daily_fleet_peak: "day timestamp_ntz, peak_trips bigint, peak_at timestamp_ntz",
    jobs.demand_anomalies: "hour timestamp_ntz, total_trips bigint, expected_trips bigint, kind string",
    jobs.idle_time_between_trips: "borough string, zone string, hour_of_day int, pickups bigint, served bigint, mean_idle_minutes double",
    jobs.trip_fare_estimates: "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, fare_amount double, estimated_fare double",
    streams.stream_bronze_trips: TRIPS,
    streams.stream_silver_trips: CLEANED,
    streams.stream_hourly_metrics: HOURLY,
    streams.stream_daily_borough_metrics: DAILY,
    streams.stream_quality_counts: "rows_read bigint, bronze_rows bigint, quarantined_rows bigint, negative_distance bigint, silver_rows bigint",
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("inputs")))


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns(spark, inputs, job):
    assert ", ".join(f"{name} {kind}" for name, kind in job(spark, inputs).dtypes) == COLUMNS[job]
