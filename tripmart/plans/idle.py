"""How long cars stand idle between a drop-off and the next pickup.

Trip records name no car, so cars queue at every place: a drop-off adds one, a pickup takes the one that waits
longest, and a car that nobody takes within an hour drives off. Cars are numbered in order of arrival. What has
to be known of a place is then one number, `taken`: up to which car the queue is used up. A moment at which
`asked` passengers ask for a car, the cars up to `gone` have driven off and those up to `here` have arrived
moves it to `least(greatest(taken, gone) + asked, here)`.

Such moves combine: whatever the state before an hour, the state after it is the state before plus all that
asked, kept between the outcomes of the least and of the greatest possible state. So every hour of a place is
worked out on its own, short summaries of the hours are chained, and no task holds all trips of a busy place.
As cars wait for an hour at most, an hour needs no arrivals but its own and those of the hour before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import hour_of_day, trunc_hour
from tripmart.plans.operations import DAY_MICROS, DROPOFF, MINUTE_MICROS, PICKUP
from tripmart.session import shared_dir

PATIENCE = 60 * MINUTE_MICROS  # how long a car waits before it drives off: at most an hour
PLACE = ["borough", "zone"]
PLACE_HOUR = [*PLACE, "hour"]
MOMENTS = ["at", "arrive", "asked"]


def _hours(trips: DataFrame) -> DataFrame:
    """Per place and hour its moments, in microseconds from the start of the hour, with the cars that arrive and
    the passengers that ask then. Arrivals of the hour before come along, at negative times."""

    def event(side: str, instant: str, later: int, arrive: int, asked: int) -> Column:
        hour = trunc_hour(instant) + F.expr(f"INTERVAL {later} HOUR")
        return F.struct(
            F.col(f"{side}_borough").alias("borough"), F.col(f"{side}_zone").alias("zone"), hour.alias("hour"),
            F.timestamp_diff("MICROSECOND", hour, F.col(instant)).alias("at"), F.lit(arrive).alias("arrive"), F.lit(asked).alias("asked"),
        )

    events = F.array(event("dropoff", DROPOFF, 0, 1, 0), event("dropoff", DROPOFF, 1, 1, 0), event("pickup", PICKUP, 0, 0, 1))
    micros = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF))
    driven = trips.where((micros > 0) & (micros <= DAY_MICROS))
    # One shuffle by hour serves both groupings.
    moments = driven.select(F.inline(events)).where("zone IS NOT NULL").repartition(*PLACE_HOUR).groupBy(*PLACE_HOUR, "at").agg(
        F.sum("arrive").alias("arrive"), F.sum("asked").alias("asked"))
    return moments.groupBy(*PLACE_HOUR).agg(
        *[F.collect_list(name).alias(name) for name in MOMENTS],
        F.sum(F.when(F.col("at") < 0, F.col("arrive")).otherwise(0)).alias("arrived_before"),
        F.sum(F.when(F.col("at") >= 0, F.col("arrive")).otherwise(0)).alias("arrived"),
        F.sum("asked").alias("pickups"),
    )


def _states(taken: int, asked: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The state before every step, and that after the last."""
    states = [taken]
    for more, low, high in zip(asked.tolist(), least.tolist(), most.tolist()):
        taken = min(max(taken + more, low), high)
        states.append(taken)
    return np.array(states)


class _Hour:
    """An hour of a place. Its cars are numbered from the first arrival of the hour before."""

    def __init__(self, at: np.ndarray, arrive: np.ndarray, asked: np.ndarray):
        order = np.argsort(at)
        at, arrive, asked = at[order], arrive[order], asked[order]
        self.at, self.here = at, np.concatenate([[0], np.cumsum(arrive)])
        self.arrivals = np.concatenate([[0], np.cumsum(arrive * at)])  # sum of the times at which cars arrived
        calls = np.flatnonzero(asked)
        self.called, self.asked, self.most = at[calls], asked[calls], self.here[calls + 1]
        self.gone = self.here[np.searchsorted(at, self.called - PATIENCE)]

    def states(self, taken: int) -> np.ndarray:
        return _states(taken, self.asked, self.gone + self.asked, self.most)

    def _arrivals_up_to(self, car: np.ndarray) -> np.ndarray:
        last = np.maximum(np.searchsorted(self.here, car) - 1, 0)  # the moment at which the car arrived
        return self.arrivals[last] + (car - self.here[last]) * self.at[last]

    def waits(self, taken: int) -> tuple[int, int]:
        """How many pickups find a car, and how long these cars had waited together."""
        states = self.states(taken)
        before, after = np.maximum(states[:-1], self.gone), states[1:]
        waited = (after - before) * self.called - self._arrivals_up_to(after) + self._arrivals_up_to(before)
        return int((after - before).sum()), int(waited.sum())


def _outcomes(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """The states after an hour that the least and the greatest possible state before it lead to."""
    for at, arrive, asked, arrived_before in batches:
        hours = [(_Hour(*moments), start) for *moments, start in zip(at, arrive, asked, arrived_before)]
        yield pd.DataFrame([(hour.states(0)[-1], hour.states(start)[-1]) for hour, start in hours], columns=["least", "most"])


def _chained(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    """The states before the hours of a place, which are given in order."""
    for asked, least, most in batches:
        yield pd.Series([_states(0, *hours)[:-1] for hours in zip(asked, least, most)], dtype=object)


def _waits(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for at, arrive, asked, taken in batches:
        rows = [_Hour(*moments).waits(start) for *moments, start in zip(at, arrive, asked, taken)]
        yield pd.DataFrame(rows, columns=["served", "micros"])


def _starts(hours: DataFrame) -> DataFrame:
    """Per place and hour with pickups the state before it, in the hour's own numbers."""
    earlier = Window.partitionBy(*PLACE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # Cars that arrived before the hour before: the hour's numbers start behind them.
    first = F.coalesce(F.sum("arrived").over(earlier), F.lit(0)) - F.col("arrived_before")
    numbered = hours.select(*PLACE_HOUR, "pickups", "least", "most", first.alias("first")).where("pickups > 0")
    steps = F.struct("hour", "first", "pickups", (F.col("least") + F.col("first")).alias("least"), (F.col("most") + F.col("first")).alias("most"))
    places = numbered.groupBy(*PLACE).agg(F.sort_array(F.collect_list(steps)).alias("hours"))
    states = places.withColumn("taken", F.pandas_udf(_chained, "array<bigint>")("hours.pickups", "hours.least", "hours.most"))
    return states.select(*PLACE, F.inline(F.arrays_zip("hours", "taken"))).select(
        *[F.col(c).alias(f"at_{c}") for c in PLACE], F.col("hours.hour").alias("at_hour"),
        F.greatest(F.col("taken") - F.col("hours.first"), F.lit(0)).alias("taken"),
    )


def idle_time_between_trips(trips: DataFrame) -> DataFrame:
    """Pickups per borough, zone and hour of day, how many found a waiting car, and how long these cars had waited.

    Durations of zero or less and of over a day are meter faults and left out, as are places without a
    zone name. The mean is NULL where no pickup found a car."""
    shared_dir(trips.sparkSession)
    outcomes = F.pandas_udf(_outcomes, "least bigint, most bigint")
    hours = _hours(trips).withColumn("outcomes", outcomes(*MOMENTS, "arrived_before")).select("*", "outcomes.*").checkpoint()
    same = [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in PLACE_HOUR]
    waited = F.pandas_udf(_waits, "served bigint, micros bigint")(*MOMENTS, "taken")
    waits = hours.where("pickups > 0").join(_starts(hours), same).withColumn("waits", waited)
    return waits.groupBy(*PLACE, hour_of_day("hour").alias("hour_of_day")).agg(
        F.sum("pickups").alias("pickups"), F.sum("waits.served").alias("served"), F.sum("waits.micros").alias("micros"),
    ).select(*PLACE, "hour_of_day", "pickups", "served", F.when(F.col("served") > 0, F.col("micros") / F.col("served") / MINUTE_MICROS).alias("mean_idle_minutes"))
