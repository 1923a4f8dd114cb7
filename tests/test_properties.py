"""Laws the results must obey, and agreement with brute-force versions."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart.operators.duplicates import duplicate_profile
from tripmart.operators.windows import centered_moving_average, sequence_number
from tripmart.plans import analytics as A
from tripmart.plans import bronze as B
from tripmart.plans import dashboard as D
from tripmart.plans.workload import Workload


@pytest.fixture(scope="module")
def work(spark, data_root):
    return Workload.from_dir(spark, f"{data_root}/sf0.01")


def test_gold_counts_sum_to_silver(work):
    silver = work.silver.count()
    assert work.gold_hourly.agg(F.sum("total_trips")).first()[0] == silver
    assert work.gold_daily.agg(F.sum("total_trips")).first()[0] == silver
    assert A.borough_flows(work.silver).agg(F.sum("trips")).first()[0] == silver


def test_shares_sum_to_hundred(work):
    assert D.borough_share(work.daily_series).agg(F.sum("percentage")).first()[0] == pytest.approx(100.0)
    per_day = A.borough_daily_share(work.gold_daily).groupBy("day").agg(F.sum("percentage").alias("p"))
    assert all(r.p == pytest.approx(100.0) for r in per_day.collect())


def test_correlation_matrix_is_symmetric(work):
    cells = {(r.col_x, r.col_y): r.corr for r in D.hourly_correlation_matrix(work.hourly_series).collect()}
    assert len(cells) == 25
    for (x, y), v in cells.items():
        assert v == cells[(y, x)]
        assert v is None or -1.0 <= v <= 1.0
        if x == y and v is not None:
            assert v == 1.0


def test_trendline_mean_equals_mean_of_trips(work):
    row = D.trips_temperature_trendline(work.hourly_series).agg(
        F.avg("fitted").alias("f"), F.avg("total_trips").alias("t")
    ).first()
    assert row.f == pytest.approx(row.t)


def test_both_weather_rebuilds_agree(work):
    tables = {k: v for k, v in B.weather_tables(work.raw_weather).items()}
    children = {k: v for k, v in tables.items() if k != "root"}
    rebuilt = B.bronze_weather_from_tables(tables["root"], children)
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, work.bronze_weather.collect()))


def test_hourly_weather_has_one_row_per_hour(work):
    hourly = work.hourly_weather
    assert hourly.count() == hourly.select("observation_time").distinct().count()


def test_session_zone_does_not_change_results(spark, work, data_root):
    before = sorted(map(tuple, work.gold_hourly.collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, Workload.from_dir(spark, f"{data_root}/sf0.01").gold_hourly.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def _brute_moving_average(pdf: pd.DataFrame, keys, order, value, size):
    out = []
    groups = pdf.groupby(keys, dropna=False) if keys else [((), pdf)]
    for _, g in groups:
        g = g.sort_values(order)
        out.append(g.assign(expected=g[value].rolling(size, center=True).mean()))
    return pd.concat(out)


@pytest.mark.parametrize("size,block", [(4, 4), (7, 5), (168, 200), (5, 1000)])
def test_blocked_moving_average_matches_single_window(spark, size, block):
    rng = random.Random(size * 1000 + block)
    rows = [(g, t, float(rng.randint(0, 50))) for g in ["a", "b", None] for t in range(rng.randint(1, 400))]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    got = centered_moving_average(df, "t", "v", size, partition_by=["g"], block_rows=block).toPandas()
    expected = _brute_moving_average(pd.DataFrame(rows, columns=["g", "t", "v"]), ["g"], "t", "v", size)
    merged = got.merge(expected, on=["g", "t"], how="outer", suffixes=("", "_e"))
    assert len(merged) == len(rows)
    for a, b in zip(merged["moving_avg"], merged["expected"]):
        assert (pd.isna(a) and pd.isna(b)) or a == pytest.approx(b)


def test_sequence_number_matches_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["x", "y"]), i) for i in rng.sample(range(10_000), 3_000)]
    df = spark.createDataFrame(rows, "k string, t int").repartition(5)
    got = sequence_number(df, ["t"], ["k"], "seq")
    w = Window.partitionBy("k").orderBy("t")
    expected = df.withColumn("seq", F.row_number().over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_duplicate_profile_matches_brute_force(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/odd/yellow_trips.parquet")
    (got,) = duplicate_profile(trips).collect()
    counts = trips.groupBy(*trips.columns).count()
    total = trips.count()
    distinct = counts.count()
    repeated = counts.where("count >= 2").count()
    assert tuple(got) == (total, distinct, repeated, total - distinct)
    assert got.surplus_rows > 0


def test_quarantine_and_rejects_account_for_every_row(work):
    from tripmart.plans.silver import silver_rejects

    dropped = B.trips_outside_period(work.raw_trips)
    assert dropped.count() == work.raw_trips.count() - work.bronze_trips.count()
    by_month = B.trips_outside_period_by_month(dropped).agg(F.sum("rows")).first()[0]
    assert by_month == dropped.count()
    rejected = silver_rejects(work.bronze_trips, work.zone_dim)
    assert rejected.count() == work.bronze_trips.count() - work.silver.count()
    assert rejected.columns[:-1] == work.bronze_trips.columns


def test_calendar_audits_cover_the_whole_period(work):
    from tripmart.plans import audits as U

    coverage = U.weather_coverage(work.hourly_weather).collect()
    assert len(coverage) == 31
    assert all(0 <= r.hours_with_temperature <= r.hours_observed <= 24 for r in coverage)
    gaps = U.hourly_trip_gaps(work.gold_hourly).count()
    assert gaps + work.gold_hourly.count() == 744
