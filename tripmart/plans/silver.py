"""Silver layer: in-period trips cleaned and enriched with pickup and drop-off zones and the
weather of the pickup hour.

Plan shape: one scan of the trip files (period and amount predicates pushed into the Parquet
reader, seven columns read), three broadcast hash joins against size-checked dimensions, no
shuffle of the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import (
    DIMENSION_BROADCAST_ROWS,
    SERIES_BROADCAST_ROWS,
    has_at_most,
    join_time_bucket,
    lookup,
)

PICKUP = "tpep_pickup_datetime"

# Columns of the silver trip table, in order.
SILVER_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "temperature",
    "precipitation",
]

# Time zone of the trip clocks, used when weather is kept on a UTC clock.
TRIP_TIME_ZONE = "America/New_York"


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def zoned_trips(bronze: DataFrame, zone_dim: DataFrame, zones_small: bool | None = None) -> DataFrame:
    """Bronze trips that pass the cleaning rules, with every bronze column, the zone names and
    the flag `dropoff_found` (the drop-off id matched a zone).

    Rules: `total_amount >= 0` (NULL fails) and a pickup zone with a non-NULL borough. The
    pickup lookup is therefore an inner join against the zones that have a borough.
    """
    if zones_small is None:
        zones_small = has_at_most(zone_dim, DIMENSION_BROADCAST_ROWS)
    pickup_zones = _maybe_broadcast(zone_dim.where(F.col("borough").isNotNull()), zones_small)
    dropoff_zones = _maybe_broadcast(zone_dim.withColumn("dropoff_found", F.lit(True)), zones_small)

    paid = bronze.where(F.col("total_amount") >= 0)
    picked = lookup(paid, pickup_zones, "PULocationID", "location_id",
                    {"borough": "pickup_borough", "zone": "pickup_zone"}, how="inner")
    dropped = lookup(picked, dropoff_zones, "DOLocationID", "location_id",
                     {"borough": "dropoff_borough", "zone": "dropoff_zone", "dropoff_found": "dropoff_found"})
    return dropped.withColumn("dropoff_found", F.coalesce(F.col("dropoff_found"), F.lit(False)))


def enriched_trips(
    bronze: DataFrame,
    zone_dim: DataFrame,
    weather: DataFrame,
    weather_tz: str | None = None,
    zones_small: bool | None = None,
    weather_small: bool | None = None,
) -> DataFrame:
    """`zoned_trips` with the weather of the pickup hour and the flag `weather_found`."""
    if weather_small is None:
        weather_small = has_at_most(weather, SERIES_BROADCAST_ROWS)
    hours = _maybe_broadcast(weather.withColumn("weather_found", F.lit(True)), weather_small)
    enriched = join_time_bucket(zoned_trips(bronze, zone_dim, zones_small), hours, PICKUP, "observation_time",
                                ["temperature", "precipitation", "weather_found"], fact_tz=weather_tz)
    return enriched.withColumn("weather_found", F.coalesce(F.col("weather_found"), F.lit(False)))


def silver_trips(bronze: DataFrame, zone_dim: DataFrame, weather: DataFrame, weather_tz: str | None = None) -> DataFrame:
    """The 11-column silver trip table. Repeated trips stay repeated; negative distances stay."""
    return enriched_trips(bronze, zone_dim, weather, weather_tz).select(*SILVER_COLUMNS)


def silver_rejects(bronze: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Bronze trips the cleaning step drops, each with the first rule it fails: amount_null,
    amount_negative, pickup_zone_unknown, pickup_borough_null."""
    small = has_at_most(zone_dim, DIMENSION_BROADCAST_ROWS)
    zones = _maybe_broadcast(zone_dim.withColumn("__known", F.lit(True)), small)
    joined = lookup(bronze, zones, "PULocationID", "location_id", {"borough": "__borough", "__known": "__known"})
    amount = F.col("total_amount")
    reason = (
        F.when(amount.isNull(), "amount_null")
        .when(amount < 0, "amount_negative")
        .when(F.col("__known").isNull(), "pickup_zone_unknown")
        .when(F.col("__borough").isNull(), "pickup_borough_null")
    )
    rejected = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return rejected.select(*bronze.columns, "reason")


def count_by(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def unmatched_dropoff_zones(zoned: DataFrame) -> DataFrame:
    """Drop-off ids of cleaned trips that match no zone (NULL is its own group), with counts."""
    unmatched = zoned.where(~F.col("dropoff_found"))
    return unmatched.groupBy(F.col("DOLocationID").alias("dolocationid")).agg(F.count(F.lit(1)).alias("rows"))


def trips_without_weather(enriched: DataFrame) -> DataFrame:
    """One row: cleaned trips, those whose pickup hour has no observation, and those with a
    NULL temperature or precipitation."""
    return enriched.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(~F.col("weather_found")).cast("bigint").alias("no_weather_hour"),
        F.count_if(F.col("temperature").isNull()).cast("bigint").alias("null_temperature"),
        F.count_if(F.col("precipitation").isNull()).cast("bigint").alias("null_precipitation"),
    )
