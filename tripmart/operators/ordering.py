"""Output ordering with NULLs placed explicitly (Spark sorts NULL first when ascending)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_ascending(df: DataFrame, *cols: str) -> DataFrame:
    """Order by `cols` ascending, NULLs last (time order, key order, measure order)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
