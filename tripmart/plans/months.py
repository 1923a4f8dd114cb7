"""Several load periods side by side in the same layered tables, each replaced on its own."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans import gold as G
from tripmart.plans.workload import Workload
from tripmart.sources.tables import TableStore

PERIOD = "period"  # partition column: the first day of the period
PICKUP = "tpep_pickup_datetime"
FRESH_HOURS = 24


def load_period(store: TableStore, work: Workload) -> None:
    """Replace the rows of the workload's period in the bronze, silver and gold tables.

    Rows of other periods stay in place. Each layer is built from the stored one before it.
    """
    period = dt.date.fromisoformat(str(work.start)[:10])
    stored = work.with_period(work.start, work.end)
    stored.bronze_trips = store.replace_partition(work.bronze_trips, "bronze", "trips", PERIOD, period)
    silver = store.replace_partition(stored.silver, "silver", "trips", PERIOD, period)
    store.replace_partition(G.gold_hourly_metrics(silver), "gold", "hourly_metrics", PERIOD, period)
    store.replace_partition(G.gold_daily_borough_metrics(silver), "gold", "daily_borough_metrics", PERIOD, period)


def period_report(store: TableStore, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """What the stored tables hold for each (start, end), periods without trips included.

    A period is fresh if its newest pickup lies within FRESH_HOURS before its end.
    """
    rows = [tuple(map(dt.datetime.fromisoformat, bounds)) for bounds in periods]
    report = store.spark.createDataFrame(rows, "period_start timestamp_ntz, period_end timestamp_ntz")
    report = report.withColumn(PERIOD, F.col("period_start").cast("date"))
    counted = F.count(F.lit(1))
    for layer, name, measures in (
        ("bronze", "trips", [counted.alias("bronze_trips"), F.max(PICKUP).alias("newest_pickup")]),
        ("silver", "trips", [counted.alias("silver_trips"), F.sum("total_amount").alias("total_amount")]),
        ("gold", "hourly_metrics", [counted.alias("gold_hours")]),
        ("gold", "daily_borough_metrics", [counted.alias("gold_borough_days")]),
    ):
        report = report.join(store.read(layer, name).groupBy(PERIOD).agg(*measures), PERIOD, "left")
    fresh = F.col("newest_pickup") >= F.col("period_end") - F.expr(f"INTERVAL {FRESH_HOURS} HOURS")
    counts = ["bronze_trips", "silver_trips", "gold_hours", "gold_borough_days"]
    return report.select(
        "period_start",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        "total_amount",
        "newest_pickup",
        F.coalesce(fresh, F.lit(False)).alias("fresh"),
    )
