"""Layered table store: Parquet tables under `<root>/<layer>/<name>`.

The root should be a folder shared by the cluster (see `tripmart.session.shared_dir`). A
table is replaced as a whole with `replace`, or partition by partition with
`overwrite_partitions` (only the partitions present in the new data are rewritten).

`replace` writes a new version folder beside the old one. The version counts from the moment its schema
file stands in it, which is written last, so a stopped write leaves the old table in place, and a table
without rows keeps its columns. Versions that another run left behind are listed by `old_versions`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Most tables written at once by `replace_many`.
MAX_CONCURRENT_WRITES = 8

VERSION_PREFIX = "version-"
SCHEMA_FILE = "_schema.json"

# Versions of one table that a store leaves in place of those it wrote itself: the current one, and the
# one before it for readers that have it open.
KEPT_VERSIONS = 2

# Counts taken while a table is written: an observation and its aggregates.
Observed = tuple[Observation, Sequence[Column]]


def _prepared(df: DataFrame, partition_by: Sequence[str] | None, gather: bool, observed: Observed | None) -> DataFrame:
    """Rows of one partition together, so that it has few files whatever order they came in, and counted
    behind that shuffle, where a repeated task counts once.

    Adaptive execution splits partitions beyond its advisory size, so a busy day has several tasks."""
    rows = df.hint("rebalance", *partition_by) if partition_by and gather else df
    return rows.observe(observed[0], *observed[1]) if observed else rows


class TableStore:
    """Bronze, silver and gold tables kept as Parquet folders below one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _located(self, path: str) -> tuple[JavaObject, JavaObject]:
        """A path with the file system that it names."""
        located = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return located.getFileSystem(self.spark._jsc.hadoopConfiguration()), located

    def exists(self, path: str) -> bool:
        """Whether there is a file or folder at `path`, on whatever file system it names."""
        files, located = self._located(path)
        return files.exists(located)

    def _versions(self, layer: str, name: str) -> list[str]:
        """Complete versions of a table, the current one last."""
        path = self.path(layer, name)
        files, located = self._located(path)
        if not files.exists(located):
            return []
        names = sorted(status.getPath().getName() for status in files.listStatus(located))
        found = [f"{path}/{n}" for n in names if n.startswith(VERSION_PREFIX)]
        return [folder for folder in found if self.exists(f"{folder}/{SCHEMA_FILE}")]

    def current_folder(self, layer: str, name: str) -> str:
        """The folder that holds the rows of the table now."""
        return (self._versions(layer, name) or [self.path(layer, name)])[-1]

    def old_versions(self, layer: str, name: str) -> list[str]:
        """Folders of replaced versions, which may go once nobody reads them."""
        return self._versions(layer, name)[:-1]

    def _write_schema(self, folder: str, schema: StructType) -> None:
        """Complete a version: its schema file appears at once and whole."""
        files, draft = self._located(f"{folder}/_draft.json")
        stream = files.create(draft)
        stream.write(bytearray(schema.json().encode()))
        stream.close()
        files.rename(draft, self._located(f"{folder}/{SCHEMA_FILE}")[1])

    def _read_version(self, folder: str) -> DataFrame:
        files, located = self._located(f"{folder}/{SCHEMA_FILE}")
        stream = files.open(located)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return self.spark.read.schema(StructType.fromJson(json.loads(text))).parquet(folder)

    def read(self, layer: str, name: str) -> DataFrame:
        """The table as it stands now; later replacements don't show in the returned frame."""
        versions = self._versions(layer, name)
        # A stream appends its files to the table's own folder, which has no versions.
        return self._read_version(versions[-1]) if versions else self.spark.read.parquet(self.path(layer, name))

    def try_read(self, layer: str, name: str) -> DataFrame | None:
        """The table, or None when it has never been written."""
        try:
            df = self.read(layer, name)
            df.schema  # resolves the file listing
            return df
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _new_version(self, layer: str, name: str) -> str:
        """A fresh folder that sorts behind all complete versions."""
        versions = self._versions(layer, name)
        number = int(versions[-1].rpartition(VERSION_PREFIX)[2].partition("-")[0]) + 1 if versions else 1
        return f"{self.path(layer, name)}/{VERSION_PREFIX}{number:09d}-{uuid.uuid4().hex[:8]}"

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] | None = None,
                gather: bool = True, observed: Observed | None = None) -> DataFrame:
        """Write `df` as the whole table and return it as stored. Until it is complete, readers see the old
        content, and so does `df` if it reads the table that it replaces.

        `gather` brings the rows of a partition together first; leave it out where they are already."""
        folder = self._new_version(layer, name)
        writer = _prepared(df, partition_by, gather, observed).write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
        self._write_schema(folder, _stored_schema(df, partition_by))
        self._drop_replaced(self._written.setdefault(self.path(layer, name), []), folder)
        return self._read_version(folder)

    def _drop_replaced(self, written: list[str], newest: str) -> None:
        """Delete versions that this store wrote and then replaced, such as those of earlier micro-batches."""
        written.append(newest)
        while len(written) > KEPT_VERSIONS:
            files, located = self._located(written.pop(0))
            files.delete(located, True)

    def replace_many(
        self, tables: dict[tuple[str, str], DataFrame], partition_by: dict[tuple[str, str], list[str]] | None = None,
        observed: dict[tuple[str, str], Observed] | None = None,
    ) -> dict[tuple[str, str], DataFrame]:
        """Replace several independent tables, keyed by (layer, name), as concurrent Spark jobs
        so small writes do not leave the cluster idle; return the stored tables."""
        partition_by, observed = partition_by or {}, observed or {}
        with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(tables))) as pool:
            futures = {
                key: pool.submit(self.replace, df, *key, partition_by=partition_by.get(key), observed=observed.get(key))
                for key, df in tables.items()
            }
            return {key: future.result() for key, future in futures.items()}

    def overwrite_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str],
                             gather: bool = True, observed: Observed | None = None) -> None:
        """Replace only the partitions that occur in `df`; all others stay as they are. A
        rerun with the same data gives the same table.

        Spark writes all files aside and moves them into place when the last task is done."""
        versions = self._versions(layer, name)
        if not versions:
            self.replace(df, layer, name, partition_by, gather, observed)
            return
        (
            _prepared(df, partition_by, gather, observed).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(versions[-1])
        )

    def replace_partition(self, df: DataFrame, layer: str, name: str, column: str, value: object) -> DataFrame:
        """Write `df` as one whole partition, which may become empty, and return its stored rows.
        Other partitions stay as they are."""
        self.replace_partitions(df.withColumn(column, F.lit(value)), layer, name, column, [value], gather=False)
        return self.read(layer, name).where(F.col(column) == F.lit(value)).drop(column)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str, values: Sequence[object],
                           gather: bool = True) -> None:
        """Give the partitions of these values the rows of `df`; those without any become empty."""
        sizes, each = Observation(), sorted(set(values))
        counted = [F.count_if(F.col(column) == F.lit(value)).alias(str(value)) for value in each]
        self.overwrite_partitions(df, layer, name, [column], gather, (sizes, counted))
        for value in each:
            if not sizes.get[str(value)]:
                self.clear_partition(layer, name, column, value)

    def clear_partition(self, layer: str, name: str, column: str, value: object) -> None:
        """Leave one partition without rows."""
        table = self.read(layer, name).drop(column)
        empty = self.spark.createDataFrame([], table.schema)
        empty.write.mode("overwrite").parquet(f"{self.current_folder(layer, name)}/{column}={value}")


def _stored_schema(df: DataFrame, partition_by: Sequence[str] | None) -> StructType:
    """The columns of `df` as they are read back: partition columns last."""
    keys = list(partition_by or [])
    fields: list[StructField] = [f for f in df.schema.fields if f.name not in keys]
    return StructType(fields + [df.schema[key] for key in keys])
