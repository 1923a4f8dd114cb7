"""The layer refresh: reruns give the same tables, and a failed gate leaves gold untouched."""

from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.fixtures import write_inputs
from tripmart.plans import silver as S
from tripmart.plans.refresh import publish_gold, refresh_checks, refresh_layers
from tripmart.sources.files import TripInputs
from tripmart.sources.tables import TableStore

TABLES = [("bronze", "trips"), ("bronze", "zones"), ("bronze", "weather"), ("bronze", "weather__hourly__time"),
          ("silver", "trips"), ("gold", "hourly_metrics"), ("gold", "daily_borough_metrics"),
          ("quality", "refresh_report")]


def _snapshot(store):
    return {t: store.read(*t).toPandas() for t in TABLES}


def test_rerun_gives_same_tables(spark, scratch):
    inputs = TripInputs.from_dir(write_inputs(spark, f"{scratch}/in"))
    root = f"{scratch}/tables"
    refresh_layers(spark, inputs, root)
    first = _snapshot(TableStore(spark, root))
    refresh_layers(spark, inputs, root)
    second = _snapshot(TableStore(spark, root))
    for t in TABLES:
        assert_same(second[t], first[t])
    store = TableStore(spark, root)
    counted = refresh_checks(store.read("bronze", "trips"), store.read("bronze", "zones"), store.read("silver", "trips"))
    assert_same(store.read("quality", "refresh_report").toPandas(), counted.toPandas())
    report = {r.check_name: r.passed for r in TableStore(spark, root).read("quality", "refresh_report").collect()}
    assert report == {"trip_distance_non_negative": False, "zone_ids_unique": True,
                      "pickup_borough_not_null": True, "total_amount_not_null": True}


def test_failed_not_null_check_stops_before_gold(spark, scratch):
    inputs = TripInputs.from_dir(write_inputs(spark, f"{scratch}/in"))
    root = f"{scratch}/tables"
    refresh_layers(spark, inputs, root)
    store = TableStore(spark, root)
    daily_before = store.read("gold", "daily_borough_metrics").toPandas()
    assert len(daily_before) > 0
    # A silver table with a missing borough, as a faulty upstream change would produce.
    broken = store.read("silver", "trips").withColumn("pickup_borough", F.lit(None).cast("string"))
    broken = store.replace(broken.select(*S.SILVER_COLUMNS), "silver", "broken_trips")
    report = refresh_checks(store.read("bronze", "trips"), store.read("bronze", "zones"), broken)
    report = publish_gold(store, report, broken)
    failures = {r.check_name: r.failures for r in report.collect()}
    assert failures["pickup_borough_not_null"] == broken.count() > 0
    # Gold built from the broken silver would have no daily rows at all.
    assert_same(store.read("gold", "daily_borough_metrics").toPandas(), daily_before)
