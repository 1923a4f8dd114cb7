"""Reading the raw inputs in their landed formats: a CSV zone export and JSON weather
documents. The rows are made up for the tests."""

import json

from pyspark.sql import functions as F

from tripmart.plans import bronze as B
from tripmart.plans.workload import Workload
from tripmart.sources.files import TripInputs, read_weather_responses, read_zone_lookup
from tripmart.sources.nested import normalize_nested
from tripmart.sources.tables import TableStore

CSV = '''OBJECTID,Shape_Leng,the_geom,Shape_Area,Zone,LocationID,Borough,service_zone
1,0.1,"MULTIPOLYGON (((0 0, 1 1, 1 0, 0 0)))",0.01,"Alpha ""North"" Yards",1,North,Boro Zone
2,0.1,"MULTIPOLYGON (((0 0, 1 1, 1 0, 0 0)))",0.01,Bay,2,South,Boro Zone
3,0.1,,0.01,Cove,2,East,Boro Zone
'''

DOC = {
    "landing_id": "doc-1",
    "fetched_at": "2024-01-02T06:00:00Z",
    "latitude": 40.7,
    "hourly": {
        "time": ["2024-01-01T00:00", "2024-01-01T01:00"],
        "temperature_2m": [1.5, 2.5, 9.0],
        "precipitation": [0.1],
    },
}


def test_csv_zone_lookup_keeps_quoted_fields(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "w") as fh:
        fh.write(CSV)
    zones = read_zone_lookup(spark, path)
    assert zones.count() == 3
    kept = {r.LocationID: r.Zone for r in B.bronze_zones(zones).collect()}
    assert kept == {1: 'Alpha "North" Yards', 2: "Cove"}
    assert zones.where(F.col("the_geom").isNull()).count() == 1


def test_json_weather_documents(spark, scratch):
    folder = f"{scratch}/weather"
    import os

    os.makedirs(folder)
    with open(f"{folder}/doc-1.json", "w") as fh:
        json.dump(DOC, fh, indent=2)
    docs = read_weather_responses(spark, f"{folder}/doc-1.json")
    rows = sorted((r.list_idx, r.observation_time.hour, r.temperature, r.precipitation)
                  for r in B.bronze_weather(docs).collect())
    assert rows == [(0, 0, 1.5, 0.1), (1, 1, 2.5, None)]


def test_nested_split_into_root_and_children(spark, scratch):
    import os

    os.makedirs(f"{scratch}/w")
    with open(f"{scratch}/w/doc.json", "w") as fh:
        json.dump(DOC, fh)
    tables = normalize_nested(read_weather_responses(spark, f"{scratch}/w/doc.json"), "landing_id", "hourly")
    assert set(tables) == {"root", "hourly__time", "hourly__temperature_2m", "hourly__precipitation"}
    assert "hourly" not in tables["root"].columns
    assert tables["hourly__temperature_2m"].count() == 3
    assert tables["hourly__time"].columns == ["parent_id", "list_idx", "value"]


def test_table_replace_is_repeatable(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    store.replace(df, "bronze", "t")
    again = store.replace(df, "bronze", "t")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, df.collect()))
    assert store.try_read("bronze", "missing") is None


def test_workload_reads_csv_zones(spark, scratch, data_root):
    path = f"{scratch}/zones.csv"
    with open(path, "w") as fh:
        fh.write(CSV)
    base = TripInputs.from_dir(f"{data_root}/sf0.001")
    work = Workload(spark, TripInputs(trips=base.trips, zones=path, weather=base.weather))
    pickup_zones = {r.pickup_zone for r in work.silver.select("pickup_zone").distinct().collect()}
    assert pickup_zones <= {'Alpha "North" Yards', "Cove"}


def test_json_responses_without_landing_metadata(spark, scratch):
    import os

    folder = f"{scratch}/landed"
    os.makedirs(folder)
    bare = {k: v for k, v in DOC.items() if k not in ("landing_id", "fetched_at")}
    for name in ("a.json", "b.json"):
        with open(f"{folder}/{name}", "w") as fh:
            json.dump(bare, fh)
    docs = read_weather_responses(spark, f"{folder}/*.json")
    ids = {r.landing_id for r in docs.select("landing_id").collect()}
    assert len(ids) == 2 and all(i.endswith(".json") for i in ids)
    assert docs.where(F.col("fetched_at").isNull()).count() == 0
    hourly = B.hourly_weather(B.bronze_weather(docs))
    assert hourly.count() == 2


def test_replace_a_table_from_itself(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(5).withColumn("v", F.col("id")), "silver", "t")
    doubled = store.read("silver", "t").withColumn("v", F.col("v") * 2)
    out = store.replace(doubled, "silver", "t")
    assert sorted(r.v for r in out.collect()) == [0, 2, 4, 6, 8]


def test_landing_folder_with_csv_zones_and_json_weather(spark, scratch, data_root):
    import os
    import shutil

    folder = f"{scratch}/landing"
    os.makedirs(f"{folder}/weather_responses")
    shutil.copy(f"{data_root}/sf0.001/yellow_trips.parquet", f"{folder}/yellow_trips.parquet")
    with open(f"{folder}/zone_lookup.csv", "w") as fh:
        fh.write(CSV)
    with open(f"{folder}/weather_responses/doc-1.json", "w") as fh:
        json.dump(DOC, fh)
    work = Workload.from_dir(spark, folder)
    assert work.raw_zones.count() == 3
    assert work.bronze_weather.count() == 2
    assert work.silver.count() > 0
