"""File sources: Parquet trip records, the zone lookup (CSV or Parquet) and landed weather
responses (JSON documents or Parquet with nested columns)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared schema of a trip record file, used wherever files are read as a stream.
TRIP_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
    ]
)


def scan_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All columns of Parquet files, schema from the file footers."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    multi_line: bool = False,
    infer: bool = True,
) -> DataFrame:
    """CSV with a header row. Doubled quotes inside quoted fields are honoured; types are
    inferred unless a schema is given (declare one for large inputs: inference reads the data
    twice). Without `infer` all columns are text."""
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    reader = reader.option("multiLine", multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON documents, one document per file (multi-line), one row per document."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _has_suffix(path: str, suffix: str) -> bool:
    return path.lower().rstrip("/").endswith(suffix)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trip record files (Parquet) with every source column."""
    return scan_parquet(spark, path)


# Columns of the zone lookup that hold numbers; all others are text.
ZONE_NUMBERS = {"OBJECTID": "bigint", "Shape_Leng": "double", "Shape_Area": "double", "LocationID": "int"}


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup, from a CSV export with a header row or from Parquet.

    Exports that name the id `Location ID` are accepted. Texts of a CSV export stay as they are,
    blanks included; empty ones are NULL, and so are numbers that cannot be read.
    """
    if not _has_suffix(path, ".csv"):
        return scan_parquet(spark, path)
    header = scan_csv(spark, path, multi_line=True, infer=False).withColumnRenamed("Location ID", "LocationID")
    return header.select(
        *[
            F.col(f"`{c}`").try_cast(ZONE_NUMBERS[c]).alias(c) if c in ZONE_NUMBERS else F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c)
            for c in header.columns
        ]
    )


# A landed weather response as a JSON document; only refused requests have `error` and `reason`.
WEATHER_DOCUMENT = """
    landing_id string, load_id string, fetched_at string, latitude double, longitude double,
    generationtime_ms double, utc_offset_seconds int, timezone string, timezone_abbreviation string,
    elevation double, hourly_units struct<time: string, temperature_2m: string, precipitation: string>,
    hourly struct<time: array<string>, temperature_2m: array<double>, precipitation: array<double>>,
    error boolean, reason string
"""


def read_weather_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed weather responses: JSON documents or Parquet rows with nested `hourly` arrays.

    A response as the API returns it carries no landing id or fetch time. For JSON documents
    without them, the landed file's path becomes `landing_id` (unique per response) and its
    modification time `fetched_at`.
    """
    if not _has_suffix(path, ".json"):
        return scan_parquet(spark, path)
    fetched = F.col("fetched_at").try_cast("timestamp")
    return scan_json(spark, path, WEATHER_DOCUMENT).withColumns({
        "landing_id": F.coalesce("landing_id", F.col("_metadata.file_path")),
        "fetched_at": F.coalesce(fetched, F.col("_metadata.file_modification_time")),
    })


@dataclass(frozen=True)
class TripInputs:
    """Locations of the three raw inputs of the workload."""

    trips: str
    zones: str
    weather: str

    @classmethod
    def from_dir(cls, folder: str) -> "TripInputs":
        """The standard file names inside one landing folder."""
        base = folder.rstrip("/")
        return cls(
            trips=f"{base}/yellow_trips.parquet",
            zones=f"{base}/zone_lookup.parquet",
            weather=f"{base}/weather_responses.parquet",
        )

    def read_trips(self, spark: SparkSession) -> DataFrame:
        return read_trips(spark, self.trips)

    def read_zones(self, spark: SparkSession) -> DataFrame:
        """The zone lookup; a landing folder may hold it as `zone_lookup.csv` instead."""
        return _first_readable(spark, read_zone_lookup, [self.zones, _swap_suffix(self.zones, ".parquet", ".csv")])

    def read_weather(self, spark: SparkSession) -> DataFrame:
        """The weather responses; a landing folder may hold them as JSON documents in a
        `weather_responses/` folder instead."""
        folder = _swap_suffix(self.weather, ".parquet", "")
        return _first_readable(spark, read_weather_responses, [self.weather, f"{folder}/*.json" if folder else None])


def _swap_suffix(path: str, old: str, new: str) -> str | None:
    return path[: -len(old)] + new if path.endswith(old) else None


def _first_readable(spark: SparkSession, reader, paths: list[str | None]) -> DataFrame:
    """Read the first of `paths` that exists."""
    candidates = [p for p in paths if p]
    for path in candidates[:-1]:
        try:
            return reader(spark, path)
        except AnalysisException:
            continue
    return reader(spark, candidates[-1])
