"""Structured Streaming jobs over arriving trip files.

Every job reads the trip folder as a file stream with a declared schema and keeps its
progress (offsets, and aggregation state where there is any) in a checkpoint folder on
shared storage, so a restart resumes exactly where the last committed batch ended.

- Bronze writes each micro-batch into its own `batch=<id>` partition of the bronze and
  quarantine tables, replacing it if the batch is replayed: no row is lost or doubled.
- Silver uses Spark's file sink, whose commit log makes the output exactly-once.
- Hourly and daily metrics keep per-key aggregates in the state store with no watermark,
  so records days late still count; each batch republishes the full (hour- or day-sized)
  result table. State size is one row per hour or per day and borough.
- Quality counters are one global aggregate republished after every batch.

The zone and weather tables are static sides of stream-static joins. They are stored in the
checkpoint folder and checked for size when the job starts, so later changes of their raw files
take effect at the next start.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.filters import in_time_range
from tripmart.plans import bronze as B
from tripmart.plans import gold as G
from tripmart.plans import silver as S
from tripmart.plans.workload import Workload
from tripmart.sources.files import TRIP_SCHEMA
from tripmart.sources.tables import TableStore

PICKUP = "tpep_pickup_datetime"


@dataclass
class StreamSettings:
    """Where a stream reads and keeps its progress, and how it is triggered.

    `source` is a folder that trip files land in; `name_glob` optionally restricts the stream
    to files whose names match it.
    """

    source: str
    checkpoint: str
    name_glob: str | None = None
    # Bounds each micro-batch, so a large backlog is worked off in many batches rather than one.
    max_files_per_trigger: int | None = 1000
    available_now: bool = True

    @classmethod
    def for_path(cls, spark: SparkSession, path: str, checkpoint: str, **kwargs) -> "StreamSettings":
        """Settings for a trip path that is either a landing folder or a single file (then its
        folder is watched for that file name)."""
        files = spark.read.parquet(path).inputFiles()
        target = path.rstrip("/")
        folder, _, name = target.rpartition("/")
        if len(files) == 1 and files[0].endswith(f"/{name}"):
            return cls(source=folder, checkpoint=checkpoint, name_glob=name, **kwargs)
        return cls(source=path, checkpoint=checkpoint, **kwargs)


def read_trip_stream(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    if settings.name_glob:
        reader = reader.option("pathGlobFilter", settings.name_glob)
    return reader.parquet(settings.source)


def _trigger(writer, settings: StreamSettings):
    return writer.trigger(availableNow=True) if settings.available_now else writer.trigger(processingTime="10 seconds")


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"


def start_bronze(spark: SparkSession, settings: StreamSettings, store: TableStore,
                 start=B.PERIOD_START, end=B.PERIOD_END) -> StreamingQuery:
    """Append in-period trips to bronze and the others to quarantine, batch by batch.

    Without its checkpoint a stream would read all files again beside the rows stored already, so
    it does not start on a table that has any."""
    bronze_path = store.path("bronze", "trips_stream")
    if store.exists(bronze_path) and not store.exists(f"{settings.checkpoint}/offsets"):
        raise ValueError(f"{bronze_path} has rows, but the checkpoint {settings.checkpoint} is missing: restore it or use a new table")
    quarantine_path = store.path("quarantine", "trips_outside_period_stream")
    in_period = in_time_range(PICKUP, start, end)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(in_period).write.mode("overwrite").parquet(_batch_path(bronze_path, batch_id))
        outside = batch.where(F.coalesce(~in_period, F.lit(True)))
        outside.write.mode("overwrite").parquet(_batch_path(quarantine_path, batch_id))

    writer = read_trip_stream(spark, settings).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", settings.checkpoint).queryName("bronze_trips_stream")
    return _trigger(writer, settings).start()


def read_bronze_stream_table(store: TableStore) -> DataFrame:
    return store.read("bronze", "trips_stream").select(*TRIP_SCHEMA.names)


def _static_dimensions(work: Workload) -> tuple[DataFrame, DataFrame, bool, bool]:
    return work.zone_dim, work.hourly_weather, work.zones_small, work.weather_small


def cleaned_stream(stream: DataFrame, work: Workload) -> DataFrame:
    """The silver rows of a trip stream (stream-static joins with the zone and weather tables)."""
    zone_dim, weather, zones_small, weather_small = _static_dimensions(work)
    bronze = B.bronze_trips(stream, work.start, work.end)
    enriched = S.enriched_trips(bronze, zone_dim, weather, zones_small=zones_small, weather_small=weather_small)
    return enriched.select(*S.SILVER_COLUMNS)


def start_silver(spark: SparkSession, settings: StreamSettings, store: TableStore, work: Workload) -> StreamingQuery:
    """Append cleaned trips to the silver table through the exactly-once file sink."""
    silver = cleaned_stream(read_trip_stream(spark, settings), work.with_loaded_dimensions())
    writer = (
        silver.writeStream.format("parquet")
        .option("path", store.path("silver", "trips_stream"))
        .option("checkpointLocation", settings.checkpoint)
        .queryName("silver_trips_stream")
    )
    return _trigger(writer, settings).start()


def read_silver_stream_table(store: TableStore) -> DataFrame:
    return store.read("silver", "trips_stream").select(*S.SILVER_COLUMNS)


def _publish_complete(store: TableStore, layer: str, name: str, finish: Callable[[DataFrame], DataFrame]):
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(finish(batch), layer, name)

    return publish


def _start_complete(aggregated: DataFrame, settings: StreamSettings, store: TableStore, layer: str, name: str,
                    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    """Republish the whole aggregate after every batch, each time passed through `finish`."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(_publish_complete(store, layer, name, finish))
        .option("checkpointLocation", settings.checkpoint)
        .queryName(f"{name}_stream")
    )
    return _trigger(writer, settings).start()


def start_hourly_metrics(spark: SparkSession, settings: StreamSettings, store: TableStore,
                         work: Workload) -> StreamingQuery:
    """Keep the hourly gold table current as trips arrive, late ones included."""
    silver = cleaned_stream(read_trip_stream(spark, settings), work.with_loaded_dimensions())
    return _start_complete(G.gold_hourly_metrics(silver), settings, store, "gold", "hourly_metrics_stream")


def start_daily_borough_metrics(spark: SparkSession, settings: StreamSettings, store: TableStore,
                                work: Workload) -> StreamingQuery:
    """Keep the daily per-borough gold table current as trips arrive."""
    silver = cleaned_stream(read_trip_stream(spark, settings), work.with_loaded_dimensions())
    return _start_complete(G.gold_daily_borough_metrics(silver), settings, store, "gold", "daily_borough_metrics_stream")


def start_quality_counts(spark: SparkSession, settings: StreamSettings, store: TableStore,
                         work: Workload) -> StreamingQuery:
    """Running counters of the trip stream: rows read, kept, quarantined, with a negative
    distance, and cleaned."""
    work = work.with_loaded_dimensions()
    zone_dim, zones_small = work.zone_dim, work.zones_small
    stream = read_trip_stream(spark, settings)
    in_period = F.coalesce(in_time_range(PICKUP, work.start, work.end), F.lit(False))
    known = zone_dim.where(F.col("borough").isNotNull()).select(
        F.col("location_id").alias("__pu"), F.lit(True).alias("__clean_zone")
    )
    known = F.broadcast(known) if zones_small else known
    flagged = stream.join(known, stream["PULocationID"] == known["__pu"], "left")
    cleaned = in_period & (F.col("total_amount") >= 0) & F.col("__clean_zone").isNotNull()
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(in_period).cast("bigint").alias("bronze_rows"),
        F.count_if(in_period & (F.col("trip_distance") < 0)).cast("bigint").alias("negative_distance"),
        F.count_if(F.coalesce(cleaned, F.lit(False))).cast("bigint").alias("silver_rows"),
    )
    counts = counts.select(
        "rows_read",
        "bronze_rows",
        (F.col("rows_read") - F.col("bronze_rows")).alias("quarantined_rows"),
        "negative_distance",
        "silver_rows",
    )
    return _start_complete(counts, settings, store, "quality", "stream_counts")


SILENCE = "INTERVAL 3 HOURS"
ZONE = ["pickup_borough", "pickup_zone"]


def zone_silences(spells: DataFrame) -> DataFrame:
    """Pauses between the busy spells of each zone, and the open one after the last spell if the newest pickup
    of all zones is by now more than three hours later."""
    silences = spells.select(
        *ZONE, F.col("last_pickup").alias("silent_from"),
        F.lead("first_pickup").over(Window.partitionBy(*ZONE).orderBy("first_pickup")).alias("silent_until"),
        F.max("last_pickup").over(Window.partitionBy()).alias("newest"),  # few spells a zone
    )
    open_silence = F.col("newest") > F.col("silent_from") + F.expr(SILENCE)
    return silences.where(F.col("silent_until").isNotNull() | open_silence).drop("newest")


def start_zone_silence(spark: SparkSession, settings: StreamSettings, store: TableStore, work: Workload) -> StreamingQuery:
    """Keep the list of silences current: times of over three hours without a pickup in a zone.

    State is one row per busy spell of a zone, a session window of its pickups. A late record joins the spells
    around it, so the next batch corrects or withdraws the alerts that it disproves."""
    silver = cleaned_stream(read_trip_stream(spark, settings), work.with_loaded_dimensions())
    spell = F.session_window(PICKUP, "3 hours 1 microsecond")  # exactly three hours are no silence
    spells = silver.groupBy(*ZONE, spell).agg(F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup"))
    return _start_complete(spells, settings, store, "alerts", "zone_silences", zone_silences)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
