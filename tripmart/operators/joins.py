"""Equi-joins against dimension tables and observation series.

A dimension is broadcast only after its row count has been checked against a bound; beyond
the bound the join is left to the planner (a shuffle join, with adaptive execution free to
split skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import local_to_utc_clock, trunc_day, trunc_hour

# Row bounds under which a side is shipped to every executor. A zone lookup has hundreds of
# rows and an hourly series about 8,800 rows a year, far below these.
DIMENSION_BROADCAST_ROWS = 200_000
SERIES_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has no more than `max_rows` rows. Reads at most `max_rows + 1` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast when its size is checked to be within `max_rows`, else `df`
    unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict[str, str],
    how: str = "left",
) -> DataFrame:
    """Add `columns` (dimension column -> output name) of the dimension row whose `dim_key`
    equals `fact_key`. NULL keys match nothing. `dim` must hold one row per key (pass it
    through `bounded_broadcast` to avoid a shuffle of the fact side)."""
    key = f"__key_{fact_key}"
    right = dim.select(F.col(dim_key).alias(key), *[F.col(src).alias(dst) for src, dst in columns.items()])
    return fact.join(right, fact[fact_key] == right[key], how).drop(key)


def time_bucket(c: Column | str, unit: str = "hour") -> Column:
    if unit == "hour":
        return trunc_hour(c)
    if unit == "day":
        return trunc_day(c)
    raise ValueError(f"unsupported unit {unit}")


def join_time_bucket(
    facts: DataFrame,
    obs: DataFrame,
    ts_col: str,
    obs_ts_col: str,
    columns: list[str],
    unit: str = "hour",
    fact_tz: str | None = None,
) -> DataFrame:
    """Attach the observation whose time equals the fact time floored to `unit`. Not an as-of
    join: a missing bucket gives NULL. `obs` should hold one row per time (else facts repeat).
    With `fact_tz`, the fact time is read as local time there and converted to UTC first,
    for observations kept on a UTC clock."""
    ts = F.col(ts_col)
    if fact_tz:
        ts = local_to_utc_clock(ts, fact_tz)
    key = "__obs_bucket"
    right = obs.select(F.col(obs_ts_col).alias(key), *columns)
    left = facts.withColumn(key, time_bucket(ts, unit))
    return left.join(right, key, "left").drop(key)


def join_by_position(
    spine: DataFrame,
    children: dict[str, DataFrame],
    keys: tuple[str, str] = ("parent_id", "list_idx"),
    value_col: str = "value",
) -> DataFrame:
    """Rebuild parallel arrays from child tables `(parent_id, list_idx, value)`: each child's
    value joins the spine row with the same parent and index. The spine drives, so missing
    positions give NULL and extra ones are dropped."""
    out = spine
    for name, child in children.items():
        out = out.join(child.select(*keys, F.col(value_col).alias(name)), list(keys), "left")
    return out
