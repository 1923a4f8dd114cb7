"""Runnable streaming jobs: each reads the trip file of a landing folder as a stream, runs
until everything available is processed, and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.workload import Workload
from tripmart.session import new_run_dir
from tripmart.sources.tables import TableStore
from tripmart.streaming import trips as T


def _setup(spark: SparkSession, data_dir: str, purpose: str) -> tuple[Workload, TableStore, T.StreamSettings]:
    work = Workload.from_dir(spark, data_dir)
    root = new_run_dir(spark, purpose)
    settings = T.StreamSettings.for_path(spark, work.inputs.trips, f"{root}/_checkpoint")
    return work, TableStore(spark, root), settings


def stream_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    work, store, settings = _setup(spark, data_dir, "stream_bronze")
    T.run_to_end(T.start_bronze(spark, settings, store, work.start, work.end))
    return T.read_bronze_stream_table(store)


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    work, store, settings = _setup(spark, data_dir, "stream_silver")
    T.run_to_end(T.start_silver(spark, settings, store, work))
    return T.read_silver_stream_table(store)


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    work, store, settings = _setup(spark, data_dir, "stream_hourly")
    T.run_to_end(T.start_hourly_metrics(spark, settings, store, work))
    return store.read("gold", "hourly_metrics_stream")


def stream_daily_borough_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    work, store, settings = _setup(spark, data_dir, "stream_daily")
    T.run_to_end(T.start_daily_borough_metrics(spark, settings, store, work))
    return store.read("gold", "daily_borough_metrics_stream")


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work, store, settings = _setup(spark, data_dir, "stream_quality")
    T.run_to_end(T.start_quality_counts(spark, settings, store, work))
    return store.read("quality", "stream_counts")


def stream_zone_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    work, store, settings = _setup(spark, data_dir, "stream_silence")
    T.run_to_end(T.start_zone_silence(spark, settings, store, work))
    return store.read("alerts", "zone_silences")
