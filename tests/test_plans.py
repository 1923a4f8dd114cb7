"""The physical plans have the intended shape: pruned, pushed-down scans, broadcast
dimension joins, partial aggregation and no Python in the hot path."""

import re

import pytest

from tripmart.plans.workload import Workload


def plan_text(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def work(spark, data_root):
    return Workload.from_dir(spark, f"{data_root}/sf0.01")


def test_silver_scan_is_pruned_and_filtered(work):
    text = plan_text(work.silver)
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in text
    assert "LessThan(tpep_pickup_datetime" in text
    assert "GreaterThanOrEqual(total_amount,0.0)" in text
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz," \
           "passenger_count:bigint,trip_distance:double,PULocationID:int,DOLocationID:int,total_amount:double>" in text


def test_silver_joins_are_broadcast(work):
    text = plan_text(work.silver)
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", text)) == 3
    assert "SortMergeJoin" not in text


def test_gold_aggregates_partially_before_shuffle(work):
    text = plan_text(work.gold_hourly)
    assert "partial_count" in text and "partial_avg" in text


def test_no_python_evaluation(work):
    for df in (work.silver, work.gold_hourly, work.gold_daily, work.hourly_series):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_moving_average_windows_are_blocked(work):
    from tripmart.plans.dashboard import hourly_moving_average

    text = plan_text(hourly_moving_average(work.hourly_series))
    frames = [line for line in text.splitlines() if "specifiedwindowframe(RowFrame, -84, 83)" in line]
    assert frames, "the centred frame is missing"
    assert all("__block" in line for line in frames)
