"""Correlation and least-squares statistics as single-pass aggregates.

All of them are ordinary aggregates (partial per task, merged once), so they scale with the
input. Divisions use `try_divide`, so constant columns give NULL instead of an error under
ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import round_half_even


def _varies(x: str):
    """Whether a column has two values. Its variance may be tiny but not zero when partial
    variances of a constant column are merged."""
    return F.min(x) < F.max(x)


def _pearson(x: str, y: str):
    return F.when(_varies(x) & _varies(y), F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))


def correlation_matrix(df: DataFrame, cols: Sequence[str], digits: int | None = 2) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of `cols`, one row per pair
    `(col_x, col_y, corr)`, rounded half to even when `digits` is given. NULL for fewer than
    two rows or a constant column. One aggregate computes the distinct pairs."""
    cols = list(cols)
    pairs = {}
    aggs = []
    for i, (x, y) in enumerate(combinations(cols, 2)):
        pairs[(x, y)] = pairs[(y, x)] = f"__c{i}"
        aggs.append(_pearson(x, y).alias(f"__c{i}"))
    for i, x in enumerate(cols):
        pairs[(x, x)] = f"__d{i}"
        aggs.append(_pearson(x, x).alias(f"__d{i}"))
    wide = df.agg(*aggs)
    value = (lambda c: round_half_even(F.col(c), digits)) if digits is not None else F.col
    cells = [
        F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), value(pairs[(x, y)]).alias("corr"))
        for x in cols
        for y in cols
    ]
    return wide.select(F.inline(F.array(*cells)))


def ols_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of `y` on `x` with an intercept, over rows where both are
    non-NULL: one row `(n, slope, intercept, r2)`. slope, intercept and r2 are NULL for fewer
    than two rows or a constant `x`; r2 is also NULL for a constant `y`."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    moments = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("sxy"),
        F.when(_varies(x), F.var_samp(x)).alias("sxx"),
        F.when(_varies(y), F.var_samp(y)).alias("syy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return moments.select(
        F.col("n"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")).alias("r2"),
    )


def ols_trendline(df: DataFrame, x: str, y: str, name: str = "fitted") -> DataFrame:
    """Every row of `df` with its fitted value `intercept + slope * x` from `ols_fit` over the
    same rows; NULL when the fit is. The fit is a scalar subquery evaluated once."""
    fit = ols_fit(df, x, y).select(F.struct("slope", "intercept")).scalar()
    return df.withColumn(name, fit.getField("intercept") + fit.getField("slope") * F.col(x))
