"""Group totals and shares. Grand totals are scalar subqueries: Spark computes them once as a
separate job and inlines the value, so no row set is joined to every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_totals(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """One row per group of `keys` with the sum of `value` (partial sums before the shuffle)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def grand_total(df: DataFrame, value: str) -> Column:
    """The sum of `value` over all rows, as a scalar subquery column."""
    return df.select(F.sum(value)).scalar()


def percent_of_total(df: DataFrame, value: str, name: str = "percentage") -> DataFrame:
    """Add `value / sum(value) * 100`, unrounded; NULL when the total is zero."""
    return df.withColumn(name, F.try_divide(F.col(value), grand_total(df, value)) * 100)


def percent_of_group(df: DataFrame, keys: Sequence[str], value: str, name: str = "percentage") -> DataFrame:
    """Add each row's `value` as a percentage of its group's total. Groups are small (one row
    per member) so the group sum is a window partitioned by `keys`."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.try_divide(F.col(value), total) * 100)


def max_value(df: DataFrame, value: str, name: str) -> DataFrame:
    """One row with the greatest `value`, NULL over no rows."""
    return df.agg(F.max(value).alias(name))


def count_and_total(df: DataFrame, value: str, total_name: str, count_name: str) -> DataFrame:
    """One row: the sum of `value` (0 over no rows) and the row count."""
    return df.agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(total_name),
        F.count(F.lit(1)).alias(count_name),
    )
