"""Bronze layer: raw inputs loaded as tables with their own columns.

- trips: the records of one period, every source column, repeats kept;
- zones: one row per zone id, the one with the greatest zone name;
- weather: landed responses split into positional hourly observations, and the hourly series
  that keeps, for each hour, the most recently fetched response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import parse_clock_text, trunc_month
from tripmart.operators.filters import filter_outside_time_range, filter_time_range, project_rename
from tripmart.operators.joins import join_by_position
from tripmart.operators.windows import dedup_by_rank
from tripmart.sources.nested import normalize_nested, positional_rows

# The monthly load period: January 2024, start inclusive, end exclusive, as wall-clock values.
PERIOD_START = "2024-01-01 00:00:00"
PERIOD_END = "2024-02-01 00:00:00"

PICKUP = "tpep_pickup_datetime"

# Partition column of stored trip tables: the pickup's calendar date.
PICKUP_DATE = "pickup_date"


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add the pickup date used to partition stored trip tables."""
    return trips.withColumn(PICKUP_DATE, F.col(PICKUP).cast("date"))


def bronze_trips(trips: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Trip records whose pickup lies in `[start, end)`, all columns, repeats kept."""
    return filter_time_range(trips, PICKUP, start, end)


def trips_outside_period(trips: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The records the monthly load drops: pickup outside `[start, end)` or NULL."""
    return filter_outside_time_range(trips, PICKUP, start, end)


def trips_outside_period_by_month(dropped: DataFrame) -> DataFrame:
    """Dropped records counted by pickup month (NULL month for NULL pickups)."""
    return dropped.groupBy(trunc_month(PICKUP).alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def bronze_zones(zones: DataFrame) -> DataFrame:
    """One row per `LocationID` (all NULL ids form one group): the row with the greatest
    `Zone` by code points, a NULL zone ranking lowest, ties to the greatest `OBJECTID`."""
    order = [F.col("Zone").desc_nulls_last(), F.col("OBJECTID").desc_nulls_last()]
    return dedup_by_rank(zones, ["LocationID"], order).select(*zones.columns)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The dimension joined to trips: `(location_id, borough, zone)`, values unchanged."""
    return project_rename(zones, {"LocationID": "location_id", "Borough": "borough", "Zone": "zone"})


def raw_zone_duplicates(zones: DataFrame, kept: DataFrame) -> DataFrame:
    """Zone ids on two or more lookup rows, with their distinct names and boroughs and the
    zone and borough the bronze load keeps."""
    groups = (
        zones.where(F.col("LocationID").isNotNull())
        .groupBy(F.col("LocationID").alias("location_id"))
        .agg(
            F.count(F.lit(1)).alias("lookup_rows"),
            F.count_distinct("Zone").alias("distinct_zones"),
            F.count_distinct("Borough").alias("distinct_boroughs"),
        )
        .where(F.col("lookup_rows") >= 2)
    )
    keep = kept.select(
        F.col("LocationID").alias("location_id"),
        F.col("Zone").alias("kept_zone"),
        F.col("Borough").alias("kept_borough"),
    )
    return groups.join(keep, "location_id", "left")


def weather_tables(responses: DataFrame) -> dict[str, DataFrame]:
    """Root table (one row per response, arrays removed) and one child table per hourly array
    `(parent_id, list_idx, value)`, keyed by the unique `landing_id`."""
    return normalize_nested(responses, "landing_id", "hourly")


def bronze_weather(responses: DataFrame) -> DataFrame:
    """One row per element of `hourly.time` of each response, with the same position of the
    temperature and precipitation arrays (NULL where they are shorter or missing)."""
    rows = positional_rows(
        responses,
        spine=F.col("hourly.time"),
        values={"temperature": F.col("hourly.temperature_2m"), "precipitation": F.col("hourly.precipitation")},
        keep=["landing_id", "fetched_at"],
        spine_col="time_text",
    )
    return rows.select(
        "landing_id",
        "fetched_at",
        "list_idx",
        parse_clock_text("time_text").alias("observation_time"),
        "temperature",
        "precipitation",
    )


def bronze_weather_from_tables(root: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """The same rows as `bronze_weather`, rebuilt from the stored root and child tables by
    joining on parent id and list index."""
    spine = children["hourly__time"].select("parent_id", "list_idx", F.col("value").alias("time_text"))
    spine = spine.join(
        root.select(F.col("landing_id").alias("parent_id"), "fetched_at"), "parent_id", "left"
    )
    rebuilt = join_by_position(
        spine,
        {"temperature": children["hourly__temperature_2m"], "precipitation": children["hourly__precipitation"]},
    )
    return rebuilt.select(
        F.col("parent_id").alias("landing_id"),
        "fetched_at",
        "list_idx",
        parse_clock_text("time_text").alias("observation_time"),
        "temperature",
        "precipitation",
    )


def hourly_weather(observations: DataFrame) -> DataFrame:
    """One row per observed hour, values taken together from the most recently fetched
    response (ties to the greatest landing id, then the last position within a response).
    NULL values are not filled from older ones."""
    timed = observations.where(F.col("observation_time").isNotNull())
    order = [F.col("fetched_at").desc_nulls_last(), F.col("landing_id").desc_nulls_last(),
             F.col("list_idx").desc()]
    latest = dedup_by_rank(timed, ["observation_time"], order)
    return latest.select("observation_time", "temperature", "precipitation")


def weather_response_root(responses: DataFrame) -> DataFrame:
    """One row per landed response, error bodies included, with its metadata and the length
    of each hourly array (NULL when the array is)."""

    def length(field: str):
        arr = F.col(f"hourly.{field}")
        return F.when(arr.isNotNull(), F.size(arr)).cast("int")

    return responses.select(
        "landing_id",
        "fetched_at",
        "latitude",
        "longitude",
        "elevation",
        "timezone",
        "utc_offset_seconds",
        length("time").alias("time_count"),
        length("temperature_2m").alias("temperature_count"),
        length("precipitation").alias("precipitation_count"),
        (F.coalesce(F.col("error"), F.lit(False)) if "error" in responses.columns else F.lit(False)).alias("is_error"),
    )


# Expected results as DuckDB SQL for the bronze tables, as views over the raw tables.
BRONZE_TRIPS_VIEW = f"""
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '{PERIOD_START}'
  AND tpep_pickup_datetime < TIMESTAMP '{PERIOD_END}'
"""

BRONZE_ZONES_VIEW = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY LocationID ORDER BY Zone DESC NULLS LAST, OBJECTID DESC) AS rn
  FROM zone_lookup)
WHERE rn = 1
"""

BRONZE_WEATHER_VIEW = """
SELECT landing_id, fetched_at, CAST(i - 1 AS INTEGER) AS list_idx,
       try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS observation_time,
       hourly.temperature_2m[i] AS temperature,
       hourly.precipitation[i] AS precipitation
FROM (SELECT *, generate_subscripts(hourly.time, 1) AS i
      FROM weather_responses WHERE hourly.time IS NOT NULL)
"""

HOURLY_WEATHER_VIEW = """
SELECT observation_time, temperature, precipitation FROM (
  SELECT *, row_number() OVER (
    PARTITION BY observation_time ORDER BY fetched_at DESC, landing_id DESC, list_idx DESC) AS rn
  FROM bronze_weather WHERE observation_time IS NOT NULL)
WHERE rn = 1
"""
