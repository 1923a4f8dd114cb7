"""Runnable jobs: each takes a session and the folder holding the raw inputs
(`yellow_trips.parquet`, `zone_lookup.parquet`, `weather_responses.parquet`) and returns its
result as a DataFrame.

Jobs that publish tables write them below a fresh run folder in the cluster's shared folder
(`spark.checkpoint.dir`) and return the stored table, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession

from tripmart.operators.filters import drop_incomplete
from tripmart.operators.ordering import sort_ascending
from tripmart.plans import analytics as A
from tripmart.plans import audits as U
from tripmart.plans import bronze as B
from tripmart.plans import dashboard as D
from tripmart.plans import fares as E
from tripmart.plans import forecast as P
from tripmart.plans import gold as G
from tripmart.plans import idle as I
from tripmart.plans import maintenance as M
from tripmart.plans import months as R
from tripmart.plans import operations as O
from tripmart.plans import quality as Q
from tripmart.plans import quantiles as K
from tripmart.plans import sharing as H
from tripmart.plans import routes as T
from tripmart.plans import silver as S
from tripmart.plans import weather as W
from tripmart.plans.refresh import refresh_layers, stored_observations
from tripmart.plans.workload import Workload
from tripmart.session import new_run_dir
from tripmart.sources.files import TripInputs
from tripmart.sources.tables import TableStore


def _work(spark: SparkSession, data_dir: str) -> Workload:
    return Workload.from_dir(spark, data_dir)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, purpose))


# Bronze -----------------------------------------------------------------------------------

def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the month's trip records into the bronze trip table, partitioned by pickup date."""
    trips = B.with_pickup_date(_work(spark, data_dir).bronze_trips)
    stored = _store(spark, "bronze_trips").replace(trips, "bronze", "trips", partition_by=[B.PICKUP_DATE])
    return stored.drop(B.PICKUP_DATE)


def bronze_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup, one row per id, and record the uniqueness check after the write."""
    work, store = _work(spark, data_dir), _store(spark, "bronze_zones")
    zones = store.replace(work.bronze_zones, "bronze", "zones")
    store.replace(Q.check_zone_ids_unique(work.raw_zones, zones), "quality", "zone_ids_unique")
    return zones


def bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weather root and child tables; return the positional observations rebuilt
    from them."""
    work, store = _work(spark, data_dir), _store(spark, "bronze_weather")
    tables = {("bronze", "weather" if name == "root" else f"weather__{name}"): df
              for name, df in B.weather_tables(work.raw_weather).items()}
    stored = store.replace_many(tables)
    return stored_observations({name: df for (_, name), df in stored.items()})


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return _work(spark, data_dir).hourly_weather


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _work(spark, data_dir).zone_dim


def weather_response_root(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.weather_response_root(_work(spark, data_dir).raw_weather)


def raw_zone_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return B.raw_zone_duplicates(work.raw_zones, work.bronze_zones)


def trips_outside_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records outside the period and count them by pickup month."""
    work, store = _work(spark, data_dir), _store(spark, "trips_outside_period")
    dropped = store.replace(B.trips_outside_period(work.raw_trips, work.start, work.end),
                            "quarantine", "trips_outside_period")
    return B.trips_outside_period_by_month(dropped)


# Silver -----------------------------------------------------------------------------------

def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver trip table, then its not-null check report from the NULLs counted
    while the table was written."""
    work, store = _work(spark, data_dir), _store(spark, "silver_trips")
    nulls = Observation("silver_not_null")
    silver = store.replace(B.with_pickup_date(work.silver), "silver", "trips", partition_by=[B.PICKUP_DATE],
                           observed=Q.silver_null_counts(nulls)).drop(B.PICKUP_DATE)
    store.replace(Q.report_from_counts(spark, nulls.get), "quality", "silver_not_null")
    return silver


def silver_trips_zoned_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips whose weather is matched on the UTC clock of the pickup."""
    return _work(spark, data_dir).enriched(S.TRIP_TIME_ZONE).select(*S.SILVER_COLUMNS)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trips the cleaning step drops, with their reason; count per reason."""
    work, store = _work(spark, data_dir), _store(spark, "silver_rejects")
    rejected = store.replace(S.silver_rejects(work.bronze_trips, work.zone_dim), "quarantine", "silver_rejects")
    return S.count_by(rejected, "reason")


def unmatched_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unmatched_dropoff_zones(_work(spark, data_dir).zoned_trips)


def trips_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.trips_without_weather(_work(spark, data_dir).enriched())


# Gold -------------------------------------------------------------------------------------

def gold_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, "gold_hourly").replace(_work(spark, data_dir).gold_hourly, "gold", "hourly_metrics")


def gold_daily_borough_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, "gold_daily").replace(_work(spark, data_dir).gold_daily, "gold", "daily_borough_metrics")


# Checks -----------------------------------------------------------------------------------

def check_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_trip_distance(_work(spark, data_dir).bronze_trips)


def check_zone_ids_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return Q.check_zone_ids_unique(work.raw_zones, work.bronze_zones)


def check_silver_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_silver_not_null(_work(spark, data_dir).silver)


def check_weather_hours_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_weather_hours_unique(_work(spark, data_dir).bronze_weather)


def check_trips_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_trips_freshness(_work(spark, data_dir).bronze_trips)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every check and store the report as a table."""
    work = _work(spark, data_dir)
    report = Q.quality_report(work.bronze_trips, work.raw_zones, work.bronze_zones, work.silver, work.bronze_weather)
    return _store(spark, "quality_report").replace(report, "quality", "report")


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold from the raw inputs and return the check report."""
    return refresh_layers(spark, TripInputs.from_dir(data_dir), new_run_dir(spark, "refresh"))


# Dashboard --------------------------------------------------------------------------------

def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _work(spark, data_dir).hourly_series.transform(sort_ascending, "hour")


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _work(spark, data_dir).daily_series.transform(sort_ascending, "day", "pickup_borough")


def hourly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_ascending(D.hourly_moving_average(_work(spark, data_dir).hourly_series), "hour")


def hourly_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.hourly_correlation_matrix(_work(spark, data_dir).hourly_series)


def trips_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.trips_fit(_work(spark, data_dir).hourly_series, "temperature")


def trips_precipitation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.trips_fit(_work(spark, data_dir).hourly_series, "precipitation")


def trips_temperature_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_ascending(D.trips_temperature_trendline(_work(spark, data_dir).hourly_series), "hour")


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_ascending(D.hour_of_day_profile(_work(spark, data_dir).hourly_series), "hour_of_day")


def borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_ascending(D.borough_share(_work(spark, data_dir).daily_series), "total_trips", "pickup_borough")


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dashboard_summary(_work(spark, data_dir).hourly_series)


def max_borough_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.max_borough_total(D.borough_share(_work(spark, data_dir).daily_series))


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every panel dataset as a table and return them stacked as `(dataset, row)`."""
    work, store = _work(spark, data_dir), _store(spark, "dashboard")
    hours = store.replace(G.borough_hours(work.silver), "gold", "borough_hours")
    series = store.replace_many({
        ("dashboard", "hourly_series"): drop_incomplete(G.hourly_from_borough_hours(hours)),
        ("dashboard", "daily_series"): drop_incomplete(G.daily_from_borough_hours(hours)),
    })
    hourly, daily = series[("dashboard", "hourly_series")], series[("dashboard", "daily_series")]
    panels = {("dashboard", name): df for name, df in D.dashboard_datasets(hourly, daily).items()
              if name != "hourly_series"}
    stored = {"hourly_series": hourly}
    stored.update({name: df for (_, name), df in store.replace_many(panels).items()})
    return D.stack_datasets(stored)


# Analyses ---------------------------------------------------------------------------------

def zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zone_hourly_metrics(_work(spark, data_dir).silver)


def borough_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.borough_hourly_metrics(_work(spark, data_dir).silver)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.borough_flows(_work(spark, data_dir).silver)


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zone_flows(_work(spark, data_dir).silver)


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.demand_cube(_work(spark, data_dir).silver)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_pickup_zones(_work(spark, data_dir).silver)


def borough_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.borough_daily_share(_work(spark, data_dir).gold_daily)


def borough_daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.borough_daily_moving_average(_work(spark, data_dir).gold_daily)


def borough_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.borough_totals(_work(spark, data_dir).gold_daily)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekday_hour_profile(_work(spark, data_dir).hourly_series)


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rain_effect(_work(spark, data_dir).hourly_series)


def temperature_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.temperature_band_profile(_work(spark, data_dir).hourly_series)


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.peak_hour_per_day(_work(spark, data_dir).gold_hourly)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_metrics(_work(spark, data_dir).silver)


def borough_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.borough_hour_of_day_profile(_work(spark, data_dir).silver)


def zone_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zone_daily_metrics(_work(spark, data_dir).silver)


# Operations -------------------------------------------------------------------------------

def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.zone_hourly_balance(_work(spark, data_dir).zoned_trips)


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.zone_travel_times(_work(spark, data_dir).zoned_trips)


def fastest_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fastest_zone_routes(_work(spark, data_dir).zoned_trips)


def daily_fleet_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return O.daily_fleet_peak(work.zoned_trips, work.start, work.end)


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return O.demand_anomalies(work.zoned_trips, work.start, work.end)


def idle_time_between_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.idle_time_between_trips(_work(spark, data_dir).zoned_trips)


def trip_fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote the fares of the last week of the month and store the errors of the quotes beside them."""
    store = _store(spark, "fares")
    trips = store.replace(_work(spark, data_dir).zoned_trips.select(*E.KNOWN_BEFORE, "fare_amount"), "silver", "fares")
    estimated = store.replace(E.estimate_fares(trips), "forecast", "fares")
    store.replace(E.fare_errors(estimated), "quality", "fare_errors")
    return estimated.drop("usual_fare")


def anonymous_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish averages over groups of at least ten trips and store how many trips were withheld."""
    work, store = _work(spark, data_dir), _store(spark, "release")
    rides = work.with_trips(work.raw_trips.distinct())
    pairs = store.replace(H.hourly_pairs(rides.zoned_trips), "gold", "hourly_pairs")
    release, withheld = H.anonymous_release(pairs)
    store.replace(withheld, "quality", "withheld_trips")
    return store.replace(release, "gold", "anonymous_trips")


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return H.shared_ride_potential(work.with_trips(work.raw_trips.distinct()).zoned_trips)


# The days that typical amounts are asked for.
QUANTILE_DAYS = (dt.date(2024, 1, 8), dt.date(2024, 1, 14))


def fare_quantiles_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summaries of the whole period, then answer one range of days from them."""
    work, store = _work(spark, data_dir), _store(spark, "fare_summaries")
    K.store_summaries(store, work, U.period_days(work.start, work.end))
    return K.quantiles(store, *QUANTILE_DAYS)


def weather_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return W.weather_as_of_pickup(work.zoned_trips, work.hourly_weather, work.start, work.end, work.weather_small)


def trip_minutes_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return W.trip_minutes_by_weather(work.zoned_trips, work.hourly_weather)


def weather_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the hourly weather; `weather.weather_known_at` reads any instant from it."""
    return W.weather_history(_work(spark, data_dir).bronze_weather)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week of the month and store the errors of the model beside it."""
    store = _store(spark, "demand_forecast")
    series = store.replace(_work(spark, data_dir).hourly_series, "gold", "hourly_series")
    forecast = store.replace(P.forecast_demand(series), "forecast", "hourly_demand")
    store.replace(P.forecast_errors(forecast), "quality", "forecast_errors")
    return forecast.drop("usual")


# Audits -----------------------------------------------------------------------------------

def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return U.weather_coverage(work.hourly_weather, work.start, work.end)


def hourly_trip_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, data_dir)
    return U.hourly_trip_gaps(work.gold_hourly, work.start, work.end)


def trip_record_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.trip_record_duplicates(_work(spark, data_dir).raw_trips)


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.fare_component_audit(_work(spark, data_dir).bronze_trips)


def trip_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.trip_duration_profile(_work(spark, data_dir).silver)


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.weather_revisions(_work(spark, data_dir).bronze_weather)


# Maintenance ------------------------------------------------------------------------------

# The day the partitioned silver table is rebuilt for after its first full write.
RERUN_DAY = dt.date(2024, 1, 15)


# Months that are loaded one after another; each ends where the next begins.
MONTHS = [
    ("2023-12-01 00:00:00", "2024-01-01 00:00:00"),
    ("2024-01-01 00:00:00", "2024-02-01 00:00:00"),
    ("2024-02-01 00:00:00", "2024-03-01 00:00:00"),
]


def refresh_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load several months into the same tables and report what each holds."""
    work, store = _work(spark, data_dir), _store(spark, "months")
    for start, end in MONTHS:
        R.load_period(store, work.with_period(start, end))
    return R.period_report(store, MONTHS)


def silver_day_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by pickup day, then rebuild one day in place."""
    work, store = _work(spark, data_dir), _store(spark, "silver_by_day")
    M.store_silver_by_day(store, work)
    M.rerun_silver_days(store, work, [RERUN_DAY])
    return M.read_silver_by_day(store)


def backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold hourly table one day of the period at a time."""
    work, store = _work(spark, data_dir), _store(spark, "backfill")
    M.backfill_hourly_by_day(store, work, U.period_days(work.start, work.end))
    return M.read_backfilled(store)
