"""Scalar functions against plain Python on generated values."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.functions import parse_clock_text, trunc_day, trunc_hour, trunc_month
from tripmart.operators.aggregates import percent_of_total
from tripmart.operators.duplicates import duplicate_profile

PATTERN = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$")


def _python_parse(text):
    if text is None or not PATTERN.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


texts = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, h, mi: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}",
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    ),
    st.text(max_size=20),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_weather_time_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(parse_clock_text("t").alias("ts")).collect()]
    assert got == [_python_parse(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)),
                min_size=1, max_size=60))
def test_truncations_match_python(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    rows = df.select(trunc_hour("ts").alias("h"), trunc_day("ts").alias("d"), trunc_month("ts").alias("m")).collect()
    for s, r in zip(stamps, rows):
        assert r.h == s.replace(minute=0, second=0, microsecond=0)
        assert r.d == s.replace(hour=0, minute=0, second=0, microsecond=0)
        assert r.m == s.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def test_share_of_a_zero_total_is_null(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "k string, v bigint")
    assert [r.percentage for r in percent_of_total(df, "v").collect()] == [None, None]


def test_small_projection_and_filter_operators(spark):
    from tripmart.functions import clock_timestamp
    from tripmart.operators.filters import (
        drop_incomplete,
        filter_non_negative,
        filter_not_null,
        project_exclude,
        project_rename,
    )

    rows = [(1, "a", 0.0, "2024-01-01 05:06:07"), (2, None, -1.0, None), (3, "c", float("nan"), "2024-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "id int, name string, amount double, ts string")
    assert project_exclude(df, ["name", "ts"]).columns == ["id", "amount"]
    assert project_rename(df, {"name": "label", "id": "key"}).columns == ["label", "key"]
    assert sorted(r.id for r in filter_not_null(df, "name").collect()) == [1, 3]
    # Spark orders NaN above every number, so a NaN amount passes the non-negative rule.
    assert sorted(r.id for r in filter_non_negative(df, "amount").collect()) == [1, 3]
    assert [r.id for r in drop_incomplete(df).collect()] == [1]
    (first,) = df.where("id = 1").select(clock_timestamp("ts").alias("t")).collect()
    assert first.t == dt.datetime(2024, 1, 1, 5, 6, 7)


def test_wide_rows_are_counted_by_their_digests(spark):
    rows = [(1.0, None, "a"), (None, 1.0, "a"), (0.0, 1.0, None), (-0.0, 1.0, None), (float("nan"), 1.0, ""), (float("nan"), 1.0, "")]
    found = duplicate_profile(spark.createDataFrame(rows, "x double, y double, note string"))
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("note" in line for line in shuffles)
    assert tuple(found.first()) == (6, 4, 2, 2)
