"""One trip table from files whose columns changed over the years."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripmart.sources.files import TRIP_SCHEMA, read_trips
from tripmart.sources.tables import TableStore

# The trip columns of all years; the last one was introduced in 2025.
HISTORY_SCHEMA = StructType([*TRIP_SCHEMA.fields, StructField("cbd_congestion_fee", DoubleType())])

SOURCE_FILE = "source_file"


def conform_trips(trips: DataFrame) -> DataFrame:
    """The columns of HISTORY_SCHEMA, matched by name in any letter case, position and numeric type.

    Missing columns and values that do not fit their type are NULL.
    """
    present = {c.lower(): c for c in trips.columns}

    def column(field: StructField):
        found = present.get(field.name.lower())
        value = F.col(f"`{found}`") if found else F.lit(None)
        return value.try_cast(field.dataType).alias(field.name)

    return trips.select(*[column(field) for field in HISTORY_SCHEMA.fields])


def load_trip_files(store: TableStore, files: Mapping[str, str], layer: str = "bronze", name: str = "trip_history") -> DataFrame:
    """Load trip files, given as name and path, into one table and return it.

    A file that was loaded before under the same name is replaced.
    """
    for file, path in files.items():
        store.replace_partition(conform_trips(read_trips(store.spark, path)), layer, name, SOURCE_FILE, file)
    return store.read(layer, name).select(*HISTORY_SCHEMA.names)
