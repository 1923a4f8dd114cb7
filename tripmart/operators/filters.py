"""Row filters and projections. Every predicate is a plain comparison, so Catalyst pushes it
into the Parquet scan as a row-group filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import clock_literal


def in_time_range(col: str, start, end):
    """Predicate `start <= col < end` on wall-clock values; NULL times are not in range."""
    return (F.col(col) >= clock_literal(start)) & (F.col(col) < clock_literal(end))


def filter_time_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with `start <= col < end`. Unlike `between`, the end is excluded."""
    return df.where(in_time_range(col, start, end))


def filter_outside_time_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """The complement of `filter_time_range`: rows outside the range or with a NULL time."""
    return df.where(F.coalesce(~in_time_range(col, start, end), F.lit(True)))


def filter_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows with `col >= 0`: zero stays, negative and NULL values go."""
    return df.where(F.col(col) >= 0)


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no NULL and no NaN in any of `cols` (default: all columns)."""
    return df.na.drop(how="any", subset=cols)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the keys of `mapping`, renamed to its values, in mapping order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def project_exclude(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every column except `cols`."""
    return df.drop(*cols)
