"""Idle cars, fare estimates and republished trip files, against plain computations over the same trips."""

import datetime as dt
import os
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.fixtures import T
from tripmart.plans import fares, idle, jobs, republish
from tripmart.plans.workload import Workload
from tripmart.sources.tables import TableStore

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
ENDS = f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string"


def queue_by_hand(trips):
    """Pickups, served pickups and mean minutes of the served cars per place and hour of day."""
    events = []
    for start, end, *places in trips:
        if dt.timedelta(0) < end - start <= dt.timedelta(days=1):
            events += [(start, 1, tuple(places[:2])), (end, 0, tuple(places[2:]))]
    waiting, found = defaultdict(deque), defaultdict(list)
    for at, asks, place in sorted((e for e in events if e[2][1] is not None), key=lambda e: e[:2]):
        if not asks:
            waiting[place].append(at)
            continue
        while waiting[place] and waiting[place][0] < at - dt.timedelta(minutes=60):
            waiting[place].popleft()
        found[*place, at.hour].append((at - waiting[place].popleft()).total_seconds() / 60 if waiting[place] else None)
    minutes = {key: [wait for wait in waits if wait is not None] for key, waits in found.items()}
    return {key: (len(found[key]), len(m), pytest.approx(sum(m) / len(m)) if m else None) for key, m in minutes.items()}


def idle_rows(trips):
    return {tuple(row)[:3]: tuple(row)[3:] for row in idle.idle_time_between_trips(trips).collect()}


def test_pickups_take_the_car_that_waits_longest(spark):
    def ride(start, end, origin, target):
        return T(f"2024-01-01 {start}"), T(f"2024-01-01 {end}"), "B", origin, "B", target

    rides = [ride("09:00", "10:00", "far", "here"), ride("09:00", "10:05", "far", "here")]
    rides += [ride(start, "12:00", "here", None) for start in ("10:10", "10:12", "10:15")]
    assert idle_rows(spark.createDataFrame(rides, ENDS)) == {("B", "here", 10): (3, 2, 8.5), ("B", "far", 9): (2, 0, None)}
    patience = [ride("09:00", "10:00", "far", "here"), ride("11:00", "12:00", "here", None), ride("11:00", "12:00", "here", None),
                ride("09:30", "13:00", "far", "here"), ride("14:01", "15:00", "here", None)]
    found = idle_rows(spark.createDataFrame(patience, ENDS))
    assert found["B", "here", 11] == (2, 1, 60.0) and found["B", "here", 14] == (1, 0, None)


@pytest.mark.parametrize("seed, spread", [(1, 300), (2, 3000), (3, 20000)])
def test_crowded_and_empty_queues_agree_with_a_plain_queue(spark, seed, spread):
    chance = random.Random(seed)
    places = [("B", "x"), ("B", "y"), (None, "x"), ("C", None)]
    rides = []
    for _ in range(1500):
        start = T("2024-01-01 22:00:00") + dt.timedelta(minutes=chance.randrange(spread))
        origin = chance.choice(places[:2])
        rides.append((start, start + dt.timedelta(minutes=chance.randrange(-1, 90)), *origin, *chance.choice(places)))
    assert idle_rows(spark.createDataFrame(rides, ENDS)) == queue_by_hand(rides)
    assert idle_rows(spark.createDataFrame([], ENDS)) == {}


def test_a_crowded_hour_is_served_without_a_row_per_car(spark):
    chance, hour = random.Random(4), T("2024-01-01 10:00:00")
    ends = [hour + dt.timedelta(microseconds=chance.randrange(7_200_000_000)) for _ in range(20_000)]
    rides = [(end, end + dt.timedelta(minutes=chance.randrange(1, 50)), "B", "x", "B", "x") for end in ends]
    found = idle.idle_time_between_trips(spark.createDataFrame(rides, ENDS))
    assert "sequence(" not in found._jdf.queryExecution().toString()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()} == queue_by_hand(rides)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_idle_time_of_the_month(spark, data_root, scale):
    ends = [PICKUP, DROPOFF, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
    trips = Workload.from_dir(spark, f"{data_root}/{scale}").silver.select(*ends).collect()
    rows = jobs.idle_time_between_trips(spark, f"{data_root}/{scale}").collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in rows} == queue_by_hand(map(tuple, trips))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_fare_estimates_beat_the_usual_fare(spark, data_root, scale):
    trips = Workload.from_dir(spark, f"{data_root}/{scale}").zoned_trips.where("fare_amount > 0")
    estimated = fares.estimate_fares(trips).checkpoint()
    errors = fares.fare_errors(estimated).first()
    assert errors.trips == trips.where(F.col(PICKUP) >= F.lit(T(fares.LEARN_UNTIL))).count()
    assert estimated.where("estimated_fare IS NULL").isEmpty()
    assert errors.model_error < 0.78 * errors.usual_error


def test_fares_of_few_and_odd_trips(spark):
    columns = f"{PICKUP} timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, fare_amount double"
    past = [(T("2024-01-02 08:00:00"), 1, 2, 1.0, fare) for fare in (10.0, 11.0, 90.0)]
    ahead = [(T("2024-01-26 08:00:00"), None, None, miles, 12.0) for miles in (None, float("nan"), -1.0, 1e9)]
    unpaid = [(T("2024-01-26 08:00:00"), 1, 2, 1.0, fare) for fare in (None, 0.0, -3.0)]
    found = fares.estimate_fares(spark.createDataFrame(past + ahead + unpaid, columns)).collect()
    assert [(row.estimated_fare, row.usual_fare) for row in found] == [(11.0, 11.0)] * 4
    assert {row.estimated_fare for row in fares.estimate_fares(spark.createDataFrame(ahead, columns)).collect()} == {0.0}


def files_by_day(store):
    found = defaultdict(set)
    for layer, name in (("bronze", "trips"), ("silver", "trips"), ("gold", "hourly_metrics"), ("gold", "daily_borough_metrics")):
        for folder, _, names in os.walk(store.current_folder(layer, name)):
            found[os.path.basename(folder)] |= {(layer, name, file) for file in names if file.endswith(".parquet")}
    return found


def test_a_new_edition_replaces_only_changed_days(spark, data_root, scratch):
    work, store = Workload.from_dir(spark, f"{data_root}/sf0.001"), TableStore(spark, scratch)
    republish.load_by_day(store, work)
    before, trips, day = files_by_day(store), work.bronze_trips, F.col(PICKUP).cast("date")
    # Made up for the test: one day has lost its trips, and one trip of another day comes twice.
    twice = trips.where(day == "2024-01-20").limit(1).checkpoint()
    edition = work.with_trips(trips.where(day != "2024-01-10").unionByName(twice))
    gone = trips.where(day == "2024-01-10").count()
    there = trips.where(day == "2024-01-20").count()
    changes = [tuple(row) for row in republish.take_in_edition(store, edition).orderBy("day").collect()]
    assert changes == [(T("2024-01-10"), gone, 0, gone, 0), (T("2024-01-20"), there, there + 1, 0, 1)]
    after = files_by_day(store)
    changed = {"pickup_date=2024-01-10", "pickup_date=2024-01-20"}
    assert {name for name in before if before[name] != after[name]} == changed
    for layer, name, expected in (("bronze", "trips", edition.bronze_trips), ("silver", "trips", edition.silver),
                                  ("gold", "hourly_metrics", edition.gold_hourly), ("gold", "daily_borough_metrics", edition.gold_daily)):
        assert_same(store.read(layer, name).select(*expected.columns).toPandas(), expected.toPandas())
    assert republish.take_in_edition(store, edition).isEmpty()
    assert files_by_day(store) == after and store.read("quality", "republished_days").count() == 2


def test_editions_are_compared_by_digests_of_changed_days(spark):
    columns = f"{PICKUP} timestamp_ntz, extra double, tolls double, note string"
    # Made up for the test: a fee moves to the next column, and one copy of a record replaces another record.
    old = [(T("2024-01-01 08:00:00"), 1.0, None, "a"), (T("2024-01-02 08:00:00"), 0.0, 2.0, None), (T("2024-01-03 08:00:00"), 1.0, 1.0, "b"),
           (T("2024-01-03 08:00:00"), 1.0, 1.0, "c")]
    new = [(T("2024-01-01 08:00:00"), None, 1.0, "a"), (T("2024-01-02 08:00:00"), -0.0, 2.0, None), *[old[2]] * 2]
    changes = republish.changed_days(spark.createDataFrame(old, columns), spark.createDataFrame(new, columns))
    shuffles = [line for line in changes._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("note" in line or "tolls" in line for line in shuffles)
    assert sorted(map(tuple, changes.collect())) == [(T("2024-01-01"), 1, 1, 1, 1), (T("2024-01-03"), 2, 2, 1, 1)]
