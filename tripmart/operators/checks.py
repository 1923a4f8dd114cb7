"""Data-quality checks. Each returns rows `(check_name, failures, passed)`, so results from
several checks stack with `unionByName`. All are single aggregates over the checked table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import clock_literal


def _result(name: str, failures: Column) -> list[Column]:
    fails = F.coalesce(failures, F.lit(0)).cast("bigint")
    return [F.lit(name).alias("check_name"), fails.alias("failures"), (fails == 0).alias("passed")]


def check_non_negative(df: DataFrame, col: str, name: str) -> DataFrame:
    """Rows with `col < 0` are failures; zero and NULL pass."""
    return df.agg(*_result(name, F.count_if(F.col(col) < 0)))


def check_unique(df: DataFrame, col: str, name: str) -> DataFrame:
    """Surplus rows: non-NULL values minus distinct non-NULL values. Exact; NULLs are ignored.
    The distinct count is one partially aggregated shuffle on `col`."""
    return df.agg(*_result(name, F.count(col) - F.count_distinct(col)))


def check_counts(df: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """Several checks over one table in a single pass: each value of `failures` is an
    aggregate expression counting that check's failures."""
    counts = df.agg(*[expr.alias(f"__n{i}") for i, expr in enumerate(failures.values())])
    cells = [F.struct(*_result(name, F.col(f"__n{i}"))) for i, name in enumerate(failures)]
    return counts.select(F.inline(F.array(*cells)))


def check_not_null(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """One result per column: the number of NULLs in it. One pass over `df`."""
    names = list(names) if names else [f"{c}_not_null" for c in cols]
    return check_counts(df, {n: F.count_if(F.col(c).isNull()) for n, c in zip(names, cols)})


def stale(ts_col: str, as_of, max_age_hours: float) -> Column:
    """Aggregate expression: 1 when the newest `ts_col` is missing or older than
    `as_of - max_age`, else 0."""
    newest = F.max(ts_col)
    as_of = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    limit = clock_literal(as_of - dt.timedelta(hours=max_age_hours))
    return F.when(newest.isNull() | (newest < limit), 1).otherwise(0)


def check_freshness(df: DataFrame, ts_col: str, as_of, max_age_hours: float, name: str) -> DataFrame:
    """Fails when the table is empty or its newest `ts_col` is older than `as_of - max_age`.
    Returns `(check_name, newest, failures, passed)`."""
    result = _result(name, stale(ts_col, as_of, max_age_hours))
    return df.agg(result[0], F.max(ts_col).alias("newest"), *result[1:])


def stack_checks(*reports: DataFrame) -> DataFrame:
    """All check rows in one report."""
    cols = ["check_name", "failures", "passed"]
    return reduce(lambda a, b: a.unionByName(b), [r.select(*cols) for r in reports])
