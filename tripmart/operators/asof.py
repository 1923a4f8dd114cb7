"""As-of join: every fact gets the last value observed before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import clock_literal, trunc_hour


def join_as_of(facts: DataFrame, series: DataFrame, ts_col: str, series_ts_col: str, value: str, start, end,
               small: bool = False) -> DataFrame:
    """Add `value` of the latest row of `series` that has one at or before the fact's time, and
    `<value>_age`, the minutes since. Both are NULL where nothing was observed yet.

    Facts lie in `[start, end)`. A value holds until the next one, and each such span is listed under every
    hour of that period that it touches, so the join is one on equal hours. The listed spans are at most the
    observations plus the hours of the period; with `small` they are broadcast and facts stay in place.
    """
    known = series.where(F.col(value).isNotNull()).select(F.col(series_ts_col).alias("__from"), F.col(value))
    following = F.lead("__from").over(Window.orderBy("__from"))  # one row per observed hour
    known = known.withColumn("__until", F.coalesce(following, F.greatest(clock_literal(end), "__from")))
    first, last = F.greatest(F.col("__from"), clock_literal(start)), F.least(F.col("__until"), clock_literal(end))
    hours = F.sequence(trunc_hour(first), trunc_hour(last), F.expr("INTERVAL 1 HOUR"))
    spans = known.where(first < last).withColumn("__hour", F.explode(hours))
    ts = F.col(ts_col)
    within = (trunc_hour(ts) == F.col("__hour")) & (ts >= F.col("__from")) & (ts < F.col("__until"))
    joined = facts.join(F.broadcast(spans) if small else spans, within, "left")
    age = F.timestamp_diff("MICROSECOND", F.col("__from"), ts) / 60_000_000
    return joined.withColumn(f"{value}_age", age).drop("__from", "__until", "__hour")
