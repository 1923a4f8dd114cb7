"""The trip workload over one set of raw inputs: every layer as a lazily built DataFrame.

Frames are built once per `Workload` and reused, so a job that needs several of them plans
each only once (and checks each dimension's size only once).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.filters import drop_incomplete
from tripmart.operators.joins import DIMENSION_BROADCAST_ROWS, SERIES_BROADCAST_ROWS, has_at_most
from tripmart.plans import bronze as B
from tripmart.plans import gold as G
from tripmart.plans import silver as S
from tripmart.session import shared_dir
from tripmart.sources.files import TripInputs


class Workload:
    """Bronze, silver and gold frames derived from `inputs` for the period `[start, end)`."""

    def __init__(self, spark: SparkSession, inputs: TripInputs, start=B.PERIOD_START, end=B.PERIOD_END):
        self.spark = spark
        self.inputs = inputs
        self.start = start
        self.end = end

    @classmethod
    def from_dir(cls, spark: SparkSession, folder: str, **kwargs) -> "Workload":
        return cls(spark, TripInputs.from_dir(folder), **kwargs)

    def with_period(self, start, end) -> "Workload":
        """The same inputs over another trip period, sharing the frames and size checks made so
        far that do not depend on the period."""
        other = Workload(self.spark, self.inputs, start, end)
        for name in ("raw_trips", "raw_zones", "raw_weather", "bronze_zones", "zone_dim", "zones_small",
                     "bronze_weather", "hourly_weather", "weather_small"):
            if name in self.__dict__:
                setattr(other, name, self.__dict__[name])
        return other

    def with_trips(self, trips: DataFrame) -> "Workload":
        """The same period and dimensions over another set of raw trip records (one load)."""
        other = self.with_period(self.start, self.end)
        other.raw_trips = trips
        return other

    def with_loaded_dimensions(self) -> "Workload":
        """The same workload with its zone and weather tables computed and stored now."""
        other = self.with_period(self.start, self.end)
        shared_dir(self.spark)
        other.zone_dim = self.zone_dim.checkpoint(eager=True)
        other.hourly_weather = self.hourly_weather.checkpoint(eager=True)
        return other

    @cached_property
    def raw_trips(self) -> DataFrame:
        return self.inputs.read_trips(self.spark)

    @cached_property
    def raw_zones(self) -> DataFrame:
        return self.inputs.read_zones(self.spark)

    @cached_property
    def raw_weather(self) -> DataFrame:
        return self.inputs.read_weather(self.spark)

    @cached_property
    def bronze_trips(self) -> DataFrame:
        return B.bronze_trips(self.raw_trips, self.start, self.end)

    @cached_property
    def bronze_zones(self) -> DataFrame:
        return B.bronze_zones(self.raw_zones)

    @cached_property
    def zone_dim(self) -> DataFrame:
        return B.zone_dimension(self.bronze_zones)

    @cached_property
    def zones_small(self) -> bool:
        """The zone dimension has at most as many rows as the raw lookup, whose count Spark
        reads from the Parquet footers; bounding the raw rows bounds the dimension."""
        return has_at_most(self.raw_zones, DIMENSION_BROADCAST_ROWS)

    @cached_property
    def bronze_weather(self) -> DataFrame:
        return B.bronze_weather(self.raw_weather)

    @cached_property
    def hourly_weather(self) -> DataFrame:
        return B.hourly_weather(self.bronze_weather)

    @cached_property
    def weather_small(self) -> bool:
        """The hourly series has at most one row per landed time element; counting the
        elements needs no shuffle."""
        elements = self.raw_weather.select(F.explode("hourly.time"))
        return has_at_most(elements, SERIES_BROADCAST_ROWS)

    def enriched(self, weather_tz: str | None = None) -> DataFrame:
        return S.enriched_trips(
            self.bronze_trips, self.zone_dim, self.hourly_weather, weather_tz,
            zones_small=self.zones_small, weather_small=self.weather_small,
        )

    @cached_property
    def zoned_trips(self) -> DataFrame:
        """Cleaned trips with their zones; the same rows as silver, without reading any weather."""
        return S.zoned_trips(self.bronze_trips, self.zone_dim, self.zones_small)

    @cached_property
    def silver(self) -> DataFrame:
        return self.enriched().select(*S.SILVER_COLUMNS)

    @cached_property
    def gold_hourly(self) -> DataFrame:
        return G.gold_hourly_metrics(self.silver)

    @cached_property
    def gold_daily(self) -> DataFrame:
        return G.gold_daily_borough_metrics(self.silver)

    @cached_property
    def hourly_series(self) -> DataFrame:
        """Gold hourly rows with no NULL or NaN in any column (sort at the consumer)."""
        return drop_incomplete(self.gold_hourly)

    @cached_property
    def daily_series(self) -> DataFrame:
        """Gold daily rows with no NULL or NaN in any column (sort at the consumer)."""
        return drop_incomplete(self.gold_daily)
