"""Readers for the raw inputs and the layered table store."""

from tripmart.sources.files import (
    TRIP_SCHEMA,
    TripInputs,
    read_trips,
    read_weather_responses,
    read_zone_lookup,
    scan_csv,
    scan_json,
    scan_parquet,
)
from tripmart.sources.nested import normalize_nested, positional_rows
from tripmart.sources.tables import TableStore

__all__ = [
    "TRIP_SCHEMA",
    "TableStore",
    "TripInputs",
    "normalize_nested",
    "positional_rows",
    "read_trips",
    "read_weather_responses",
    "read_zone_lookup",
    "scan_csv",
    "scan_json",
    "scan_parquet",
]
