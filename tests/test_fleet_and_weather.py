"""Weather matched as of the pickup, split trips, silences, quantiles, releases and shared rides, each against
a plain computation over the same cleaned trips or rows made up for the test."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.fixtures import T
from tripmart.plans import jobs, quantiles, sharing, weather
from tripmart.plans.workload import Workload
from tripmart.sources.tables import TableStore
from tripmart.streaming import trips as streams
from tripmart.streaming.jobs import stream_zone_silence

HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def work(spark, folder):
    return Workload.from_dir(spark, folder)


@pytest.fixture(scope="module")
def silver(work):
    return work.silver.collect()


def test_weather_as_of_pickup_bridges_gaps(spark, folder, work):
    series = spark.createDataFrame([(T("2023-12-31 22:30:00"), 1.0, None), (T("2024-01-01 09:00:00"), 3.5, 0.1), (T("2024-01-01 10:00:00"), None, 0.2)],
                                   "observation_time timestamp_ntz, temperature double, precipitation double")
    trips = spark.createDataFrame([(T(f"2024-01-01 {t}"), None, "B", None) for t in ("00:00:00", "09:00:00", "10:20:00")],
                                  f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, pickup_borough string, pickup_zone string")
    found = weather.weather_as_of_pickup(trips, series).orderBy(PICKUP).collect()
    assert [tuple(r)[4:] for r in found] == [(1.0, 90.0, None, None), (3.5, 0.0, 0.1, 0.0), (3.5, 80.0, 0.2, 20.0)]
    known = sorted((r.observation_time, r.temperature) for r in work.hourly_weather.collect() if r.temperature is not None)
    rows = jobs.weather_as_of_pickup(spark, folder).collect()
    assert len(rows) == work.silver.count()
    for row in rows[::50]:
        at, value = max(pair for pair in known if pair[0] <= row[PICKUP])
        assert row.temperature == value and row.temperature_age == pytest.approx((row[PICKUP] - at) / MINUTE)


def test_trip_minutes_are_split_at_full_hours(spark, folder, silver):
    minutes, trips = defaultdict(float), Counter()
    for row in silver:
        at, end = row[PICKUP], row[DROPOFF]
        if not dt.timedelta(0) < end - at <= 24 * HOUR:
            continue
        while at < end:
            hour = at.replace(minute=0, second=0, microsecond=0)
            minutes[hour] += (min(end, hour + HOUR) - at) / MINUTE
            trips[hour] += 1
            at = hour + HOUR
    found = {r.hour: r for r in jobs.trip_minutes_by_weather(spark, folder).collect()}
    assert {h: r.trips for h, r in found.items()} == trips
    assert all(r.trip_minutes == pytest.approx(minutes[h]) for h, r in found.items())


def plain_silences(pickups):
    zones = defaultdict(list)
    for borough, zone, at in pickups:
        zones[borough, zone].append(at)
    newest = max(at for _, _, at in pickups)
    silences = []
    for zone, times in zones.items():
        times = sorted(times)
        silences += [(*zone, a, b) for a, b in zip(times, times[1:]) if b - a > 3 * HOUR]
        silences += [(*zone, times[-1], None)] if newest - times[-1] > 3 * HOUR else []
    return Counter(silences)


def test_silences_after_a_restart_and_late_records(spark, folder, work, silver, scratch):
    expected = plain_silences([(r.pickup_borough, r.pickup_zone, r[PICKUP]) for r in silver])
    assert Counter(map(tuple, stream_zone_silence(spark, folder).collect())) == expected
    store = TableStore(spark, f"{scratch}/tables")
    even = F.pmod(F.xxhash64(PICKUP), F.lit(2)) == 0
    for part in (even, ~even):
        work.raw_trips.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        settings = streams.StreamSettings(f"{scratch}/landing", f"{scratch}/checkpoint")
        streams.run_to_end(streams.start_zone_silence(spark, settings, store, work))
    assert Counter(map(tuple, store.read("alerts", "zone_silences").collect())) == expected


def test_silences_of_made_up_spells(spark):
    spells = [("A", None, "00:00", "01:00"), ("A", None, "05:00", "06:00"), ("B", "x", "08:00", "09:00")]
    rows = [(b, z, T(f"2024-01-01 {a}:00"), T(f"2024-01-01 {e}:00")) for b, z, a, e in spells]
    df = spark.createDataFrame(rows, "pickup_borough string, pickup_zone string, first_pickup timestamp_ntz, last_pickup timestamp_ntz")
    # The newest pickup is exactly three hours after the last of zone A, so only the pause inside counts.
    assert [tuple(r) for r in streams.zone_silences(df).collect()] == [("A", None, T("2024-01-01 01:00:00"), T("2024-01-01 05:00:00"))]


def test_quantiles_stay_within_their_error(spark, work, silver, scratch):
    store, days = TableStore(spark, scratch), [dt.date(2024, 1, d) for d in range(1, 32)]
    quantiles.store_summaries(store, work, days)
    quantiles.store_summaries(store, work, days[3:5])
    groups = defaultdict(list)
    for row in silver:
        if days[1] <= row[PICKUP].date() <= days[20]:
            groups[row.pickup_borough, row.pickup_zone].append(row.total_amount)
    found = {(r.pickup_borough, r.pickup_zone): r for r in quantiles.quantiles(store, days[1], days[20]).collect()}
    assert {zone: r.trips for zone, r in found.items()} == {zone: len(v) for zone, v in groups.items()}
    for zone, row in found.items():
        for share, value in ((0.5, row.median_amount), (0.95, row.p95_amount)):
            below = sum(v < value for v in groups[zone]) / len(groups[zone])
            up_to = sum(v <= value for v in groups[zone]) / len(groups[zone])
            assert below <= share + 0.02 and up_to >= share - 0.02


def test_weather_history_ends_in_the_current_weather(spark, folder, work):
    history = jobs.weather_as_known_on(spark, folder)
    now = {tuple(r)[0]: tuple(r)[1:] for r in work.hourly_weather.collect()}
    assert {r.observation_time: (r.temperature, r.precipitation) for r in history.where("known_until IS NULL").collect()} == now
    instant = "2024-01-20T12:00:00Z"
    earlier = Workload.from_dir(spark, folder)
    earlier.raw_weather = work.raw_weather.where(F.col("fetched_at") <= F.lit(instant).cast("timestamp"))
    known = weather.weather_known_at(history, instant)
    assert sorted(map(str, known.collect())) == sorted(map(str, earlier.hourly_weather.collect()))


def test_released_groups_hold_every_trip_once(spark):
    places = [("A", "a", "B", "b")] * 10 + [("A", "a", "B", "c")] * 6 + [("A", None, "B", "b")] * 4 + [("C", "c", "C", "c")] * 9
    rows = [(T("2024-01-01 08:00:00") + i * MINUTE, *place, 10.0, None if place[0] == "C" else 2.0) for i, place in enumerate(places)]
    df = spark.createDataFrame(rows, f"{PICKUP} timestamp_ntz, pickup_borough string, pickup_zone string, dropoff_borough string, "
                                     "dropoff_zone string, total_amount double, trip_distance double")
    release, withheld = sharing.anonymous_release(sharing.hourly_pairs(df))
    assert sorted((r.level, r.pickup_borough, r.pickup_zone, r.trips, r.avg_fare, r.avg_distance) for r in release.collect()) == [
        ("boroughs", "A", None, 10, 10.0, 2.0), ("zones", "A", "a", 10, 10.0, 2.0)]
    assert withheld.first().withheld == 9


def test_rides_pair_within_five_minutes(spark):
    times = {"a": ["08:00", "08:04", "08:08", "08:12"], "b": ["08:00", "08:05", "08:10"], "c": ["23:58", "23:40"]}
    rows = [(T(f"2024-01-01 {t}:00"), 1, None, zone, "D", "d") for zone, clock in times.items() for t in clock]
    rows += [(T("2024-01-02 00:03:00"), 2, None, "c", "D", "d"), (T("2024-01-01 08:01:00"), 3, None, "a", "D", "d")]
    df = spark.createDataFrame(rows, f"{PICKUP} timestamp_ntz, passenger_count long, pickup_borough string, pickup_zone string, "
                                     "dropoff_borough string, dropoff_zone string")
    found = sorted((r.pickup_zone, r.trips, r.shared_pairs) for r in sharing.shared_ride_potential(df).collect())
    assert found == [("a", 4, 2), ("b", 3, 1), ("c", 3, 1)]
