"""Quickest routes against a plain search of all ways. All trips and links are made up for the tests."""

import random

import pytest

from tests.fixtures import T
from tripmart.plans.routes import fastest_zone_routes, quickest_routes


def plain_routes(links):
    """Every way without a repeated end, tried in full."""
    best = {}

    def walk(origin, at, minutes, stops):
        for (start, target), more in links.items():
            if start == at and target != origin and target not in stops:
                found = (minutes + more, len(stops), stops)
                best[origin, target] = min(best.get((origin, target), found), found)
                walk(origin, target, minutes + more, (*stops, target))

    for origin in {start for start, _ in links}:
        walk(origin, origin, 0, ())
    return {pair: (minutes, stops) for pair, (minutes, _, stops) in best.items()}


@pytest.mark.parametrize("seed, ends, links", [(1, 7, 20), (2, 7, 9), (3, 8, 16)])
def test_routes_equal_a_plain_search(spark, seed, ends, links):
    chance = random.Random(seed)
    pairs = [(a, b) for a in range(ends) for b in range(ends) if a != b]
    links = {pair: float(chance.randint(1, 9)) for pair in chance.sample(pairs, links)}
    df = spark.createDataFrame([(*pair, minutes) for pair, minutes in links.items()], "origin int, target int, minutes double")
    found = {(r.origin, r.target): (r.minutes, tuple(r.stops)) for r in quickest_routes(df).collect()}
    assert found == plain_routes(links)


def test_routes_of_trips_pass_zones_that_have_enough_trips(spark):
    def rides(count, minutes, origin, target):
        return [(T("2024-01-01 10:00"), T(f"2024-01-01 10:{minutes:02}"), *origin, *target)] * count

    a, b, c = ("North", "A"), (None, "B"), ("South", "C")
    trips = rides(5, 10, a, b) + rides(5, 12, b, c) + rides(5, 40, a, c) + rides(4, 1, c, a) + rides(9, 5, a, a) + rides(9, 5, a, (None, None))
    schema = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pickup_borough string, pickup_zone string, "
              "dropoff_borough string, dropoff_zone string")
    df = spark.createDataFrame(trips, schema)
    assert sorted(map(tuple, fastest_zone_routes(df).collect()), key=str) == sorted([
        (*a, *b, 10.0, 10.0, []), (*b, *c, 12.0, 12.0, []), (*a, *c, 22.0, 40.0, ["B"]),
    ], key=str)
    assert fastest_zone_routes(df.limit(0)).isEmpty()
