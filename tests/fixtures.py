"""Small hand-made raw inputs with known results. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tripmart.sources.files import TRIP_SCHEMA

ZONE_SCHEMA = StructType([
    StructField("OBJECTID", LongType()),
    StructField("Shape_Leng", DoubleType()),
    StructField("the_geom", StringType()),
    StructField("Shape_Area", DoubleType()),
    StructField("Zone", StringType()),
    StructField("LocationID", IntegerType()),
    StructField("Borough", StringType()),
    StructField("service_zone", StringType()),
])

WEATHER_SCHEMA = StructType([
    StructField("landing_id", StringType()),
    StructField("load_id", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("generationtime_ms", DoubleType()),
    StructField("utc_offset_seconds", IntegerType()),
    StructField("timezone", StringType()),
    StructField("timezone_abbreviation", StringType()),
    StructField("elevation", DoubleType()),
    StructField("hourly_units", StructType([
        StructField("time", StringType()),
        StructField("temperature_2m", StringType()),
        StructField("precipitation", StringType()),
    ])),
    StructField("hourly", StructType([
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m", ArrayType(DoubleType())),
        StructField("precipitation", ArrayType(DoubleType())),
    ])),
    StructField("error", BooleanType()),
    StructField("reason", StringType()),
])

# (LocationID, Zone, Borough, kept by the one-row-per-id load)
ZONES = [
    (1, "Alpha", "North", True),
    (2, "Bay", "South", False),
    (2, "Cove", "East", True),
    (2, None, "West", False),
    (3, "Dune", None, True),
    (None, "Edge", "North", False),
    (None, "Fen", "South", True),
]

# One response: three hours, a longer temperature list and a shorter precipitation list.
WEATHER_HOURLY = (
    ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"],
    [1.5, None, 3.0, 9.9],
    [0.0, 0.2],
)


def T(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# (pickup, PULocationID, DOLocationID, trip_distance, total_amount)
TRIPS = [
    ("2023-12-31 23:59:59", 1, 1, 1.0, 10.0),
    ("2024-01-01 00:00:00", 1, 2, 2.0, 10.0),
    ("2024-01-01 00:59:59", 2, 99, 4.0, 0.0),
    ("2024-01-01 00:30:00", 1, 1, 1.0, -5.0),
    ("2024-01-01 00:30:00", 1, 1, 1.0, None),
    ("2024-01-01 00:30:00", 3, 1, 1.0, 7.0),
    ("2024-01-01 00:30:00", 99, 1, 1.0, 7.0),
    ("2024-01-01 00:30:00", None, 1, 1.0, 7.0),
    ("2024-01-01 01:15:00", 1, 1, -1.0, 20.0),
    ("2024-01-31 23:59:59", 2, 1, None, 30.0),
    ("2024-02-01 00:00:00", 1, 1, 1.0, 10.0),
]


def trip_row(pickup: str, pu, do, distance, amount) -> tuple:
    start = T(pickup)
    values = {
        "VendorID": 2,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + dt.timedelta(minutes=10),
        "passenger_count": 1,
        "trip_distance": distance,
        "PULocationID": pu,
        "DOLocationID": do,
        "total_amount": amount,
    }
    return tuple(values.get(f.name) for f in TRIP_SCHEMA.fields)


def write_inputs(spark: SparkSession, folder: str, trips=TRIPS, zones=ZONES, hourly=WEATHER_HOURLY) -> str:
    """Write the three raw inputs under `folder` with the standard file names."""
    spark.createDataFrame([trip_row(*t) for t in trips], TRIP_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/yellow_trips.parquet")
    zone_rows = [(i + 1, 1.0, "MULTIPOLYGON EMPTY", 1.0, z, loc, b, "Boro Zone")
                 for i, (loc, z, b, _) in enumerate(zones)]
    spark.createDataFrame(zone_rows, ZONE_SCHEMA).coalesce(1).write.parquet(f"{folder}/zone_lookup.parquet")
    fetched = dt.datetime(2024, 1, 2, 6, 0, tzinfo=dt.timezone.utc)
    weather_rows = [("w1", "1704175200.000000", fetched, 40.7, -74.0, 0.1, 0, "GMT", "GMT", 10.0,
                     ("iso8601", "°C", "mm"), hourly, None, None)]
    spark.createDataFrame(weather_rows, WEATHER_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/weather_responses.parquet")
    return folder
