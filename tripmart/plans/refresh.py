"""The full layer refresh: raw inputs to bronze, silver and gold tables in one run.

Order: bronze trips, zones and weather are written; silver is built from the stored bronze
tables and written; the checks run; gold is written only when silver passes its not-null
checks. Every table is replaced as a whole, so a rerun after a stop or a success leaves the
same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.checks import check_unique, stack_checks
from tripmart.plans import bronze as B
from tripmart.plans import gold as G
from tripmart.plans import silver as S
from tripmart.plans.quality import (
    SILVER_NOT_NULL,
    check_silver_not_null,
    check_trip_distance,
    failed,
    report_from_counts,
    silver_null_counts,
)
from tripmart.plans.workload import Workload
from tripmart.sources.files import TripInputs
from tripmart.sources.tables import TableStore

# Checks whose failure stops the run before gold is touched.
BLOCKING_CHECKS = ["pickup_borough_not_null", "total_amount_not_null"]


def load_bronze(store: TableStore, work: Workload, observation: Observation | None = None) -> dict[str, DataFrame]:
    """Write the bronze tables (as concurrent jobs) and return them as stored. With
    `observation`, the trip write also counts negative distances, so the distance check needs
    no second pass."""
    trips = ("bronze", "trips")
    tables = {trips: B.with_pickup_date(work.bronze_trips), ("bronze", "zones"): work.bronze_zones}
    for name, df in B.weather_tables(work.raw_weather).items():
        tables[("bronze", "weather" if name == "root" else f"weather__{name}")] = df
    negative = F.count_if(F.col("trip_distance") < 0).alias("failures")
    observed = {trips: (observation, [negative])} if observation else None
    stored = store.replace_many(tables, {trips: [B.PICKUP_DATE]}, observed)
    out = {name: df for (_, name), df in stored.items()}
    out["trips"] = out["trips"].drop(B.PICKUP_DATE)
    return out


def stored_observations(tables: dict[str, DataFrame]) -> DataFrame:
    """Positional weather observations rebuilt from the stored root and child tables."""
    children = {k.removeprefix("weather__"): v for k, v in tables.items() if k.startswith("weather__")}
    return B.bronze_weather_from_tables(tables["weather"], children)


def build_silver(store: TableStore, bronze: dict[str, DataFrame], observation: Observation | None = None) -> DataFrame:
    """Write silver from the stored bronze tables and return it as stored. With
    `observation`, the write also counts NULL boroughs and amounts (the not-null checks).

    Stored bronze has few files a day, and each task reads few days, so silver needs no shuffle by day."""
    hourly = B.hourly_weather(stored_observations(bronze))
    zone_dim = B.zone_dimension(bronze["zones"])
    silver = B.with_pickup_date(S.silver_trips(bronze["trips"], zone_dim, hourly))
    observed = silver_null_counts(observation) if observation else None
    stored = store.replace(silver, "silver", "trips", partition_by=[B.PICKUP_DATE], gather=False, observed=observed)
    return stored.drop(B.PICKUP_DATE)


def refresh_checks(bronze_trips: DataFrame, bronze_zones: DataFrame, silver: DataFrame) -> DataFrame:
    """The refresh's checks computed by aggregates over the stored tables."""
    return stack_checks(
        check_trip_distance(bronze_trips),
        check_unique(bronze_zones, "LocationID", "zone_ids_unique"),
        check_silver_not_null(silver),
    )


def observed_checks(spark: SparkSession, bronze_obs: Observation, silver_obs: Observation,
                    bronze_zones: DataFrame) -> DataFrame:
    """The refresh's checks from the counts observed while bronze and silver were written.
    Only the zone-id check (a distinct count over the small zone table) runs as a query."""
    nulls = silver_obs.get
    counted = report_from_counts(spark, {
        "trip_distance_non_negative": bronze_obs.get["failures"],
        **{name: nulls[name] for name in SILVER_NOT_NULL},
    })
    zones = check_unique(bronze_zones, "LocationID", "zone_ids_unique")
    ordered = counted.where(F.col("check_name") == "trip_distance_non_negative").unionByName(zones)
    return ordered.unionByName(counted.where(F.col("check_name") != "trip_distance_non_negative"))


def publish_gold(store: TableStore, report: DataFrame, silver: DataFrame) -> DataFrame:
    """Store the check report, and write the gold tables only when silver passes its not-null
    checks. Returns the stored report."""
    report = store.replace(report, "quality", "refresh_report")
    if failed(report, BLOCKING_CHECKS):
        return report
    store.replace_many({
        ("gold", "hourly_metrics"): G.gold_hourly_metrics(silver),
        ("gold", "daily_borough_metrics"): G.gold_daily_borough_metrics(silver),
    })
    return report


def refresh_layers(spark: SparkSession, inputs: TripInputs, root: str,
                   start: str = B.PERIOD_START, end: str = B.PERIOD_END) -> DataFrame:
    """Rebuild every layer under `root` from the trips picked up in `[start, end)` and return the
    stored check report."""
    store = TableStore(spark, root)
    bronze_obs, silver_obs = Observation("bronze_checks"), Observation("silver_checks")
    bronze = load_bronze(store, Workload(spark, inputs, start, end), bronze_obs)
    silver = build_silver(store, bronze, silver_obs)
    report = observed_checks(spark, bronze_obs, silver_obs, bronze["zones"])
    return publish_gold(store, report, silver)
