"""Streams fed in several files and restarted part-way give exactly the batch results."""

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from tripmart.plans.workload import Workload
from tripmart.sources.tables import TableStore
from tripmart.streaming import trips as T


@pytest.fixture(scope="module")
def work(spark, data_root):
    return Workload.from_dir(spark, f"{data_root}/sf0.01")


def _split_files(data_root: str, folder: str, parts: int = 4) -> list[str]:
    """Cut the stored trip table into `parts` files, in stored (arrival) order."""
    table = pq.read_table(f"{data_root}/sf0.01/yellow_trips.parquet")
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{folder}/trips-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _land(files: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for f in files:
        os.link(f, f"{landing}/{os.path.basename(f)}")


def _run_in_two_parts_with_replay(spark, scratch, data_root, start):
    files = _split_files(data_root, f"{scratch}/files")
    landing, ckpt = f"{scratch}/landing", f"{scratch}/checkpoint"
    settings = T.StreamSettings(source=landing, checkpoint=ckpt, max_files_per_trigger=1)
    _land(files[:2], landing)
    T.run_to_end(start(settings))
    _land(files[2:], landing)
    T.run_to_end(start(settings))
    # A stop after the last batch wrote its output but before it was committed: the batch
    # is replayed on restart.
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    assert commits[-1] == 3
    for name in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    T.run_to_end(start(settings))


def test_bronze_stream_survives_restart_and_replay(spark, scratch, data_root, work):
    store = TableStore(spark, f"{scratch}/tables")
    _run_in_two_parts_with_replay(
        spark, scratch, data_root, lambda s: T.start_bronze(spark, s, store, work.start, work.end)
    )
    assert_same(T.read_bronze_stream_table(store).toPandas(), work.bronze_trips.toPandas())


def test_hourly_stream_counts_late_rows_once(spark, scratch, data_root, work):
    store = TableStore(spark, f"{scratch}/tables")
    _run_in_two_parts_with_replay(spark, scratch, data_root, lambda s: T.start_hourly_metrics(spark, s, store, work))
    assert_same(store.read("gold", "hourly_metrics_stream").toPandas(), work.gold_hourly.toPandas())


def test_silver_stream_is_exactly_once(spark, scratch, data_root, work):
    store = TableStore(spark, f"{scratch}/tables")
    _run_in_two_parts_with_replay(spark, scratch, data_root, lambda s: T.start_silver(spark, s, store, work))
    assert_same(T.read_silver_stream_table(store).toPandas(), work.silver.toPandas())


def test_daily_stream_survives_restart_and_replay(spark, scratch, data_root, work):
    store = TableStore(spark, f"{scratch}/tables")
    _run_in_two_parts_with_replay(
        spark, scratch, data_root, lambda s: T.start_daily_borough_metrics(spark, s, store, work)
    )
    assert_same(store.read("gold", "daily_borough_metrics_stream").toPandas(), work.gold_daily.toPandas())


def test_quality_counters_survive_restart_and_replay(spark, scratch, data_root, work):
    store = TableStore(spark, f"{scratch}/tables")
    _run_in_two_parts_with_replay(spark, scratch, data_root, lambda s: T.start_quality_counts(spark, s, store, work))
    (row,) = store.read("quality", "stream_counts").collect()
    bronze = work.bronze_trips
    assert row.rows_read == work.raw_trips.count()
    assert row.bronze_rows == bronze.count()
    assert row.quarantined_rows == row.rows_read - row.bronze_rows
    assert row.negative_distance == bronze.where("trip_distance < 0").count()
    assert row.silver_rows == work.silver.count()


def test_bronze_stream_refuses_a_filled_table_without_its_checkpoint(spark, scratch, data_root, work):
    store, landing = TableStore(spark, f"{scratch}/tables"), f"{scratch}/landing"
    _land(_split_files(data_root, f"{scratch}/files", parts=1), landing)
    T.run_to_end(T.start_bronze(spark, T.StreamSettings(landing, f"{scratch}/first"), store, work.start, work.end))
    with pytest.raises(ValueError, match="checkpoint"):
        T.start_bronze(spark, T.StreamSettings(landing, f"{scratch}/second"), store, work.start, work.end)
