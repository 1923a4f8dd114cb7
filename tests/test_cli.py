"""The command line runs a named job and the full refresh."""

from tripmart.__main__ import main
from tripmart.sources.tables import TableStore


def test_run_named_job(spark, data_root, scratch):
    main(["run", "zone_dimension", "--input", f"{data_root}/sf0.001", "--output", f"{scratch}/out"])
    out = spark.read.parquet(f"{scratch}/out")
    assert out.columns == ["location_id", "borough", "zone"]
    assert out.count() > 0


def test_refresh_command(spark, data_root, scratch):
    main(["refresh", "--input", f"{data_root}/sf0.001", "--root", f"{scratch}/tables"])
    assert TableStore(spark, f"{scratch}/tables").read("gold", "hourly_metrics").count() > 0
