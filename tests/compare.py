"""Comparison of a Spark result with an expected DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["yellow_trips", "zone_lookup", "weather_responses"]


def duck_result(sql: str, data_dir: str, cleaned_trips: str | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    if cleaned_trips:
        con.execute(f"CREATE VIEW silver_trips AS SELECT * FROM read_parquet('{cleaned_trips}/*.parquet')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[col] = series.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
    return out


def _cell_equal(a, b, rel: float, abs_tol: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in rec) for rec in frame.astype(object).itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    def part(v):
        if v is None:
            return (1, "", 0)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (0, "num", round(float(v), 6))
        return (0, type(v).__name__, v)

    return tuple(part(v) for v in row)


def assert_same(spark_frame: pd.DataFrame, duck_frame: pd.DataFrame, ordered: bool = False,
                rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal column names, row counts and values (floats within tolerance), as multisets
    unless `ordered`."""
    assert list(spark_frame.columns) == list(duck_frame.columns), (list(spark_frame.columns), list(duck_frame.columns))
    left, right = _rows(_normalise(spark_frame)), _rows(_normalise(duck_frame))
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for j, (x, y) in enumerate(zip(a, b)):
            assert _cell_equal(x, y, rel, abs_tol), f"row {i} column {spark_frame.columns[j]}: {x!r} != {y!r}\n{a}\n{b}"
