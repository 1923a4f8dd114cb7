"""Small helpers that the text operators share."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import shared_dir

# The largest table of fixed-width keys that a join may broadcast.
BROADCAST_ROWS = 1_000_000


def slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Consecutive parts of a string array with at most that much text each, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield texts.slice(start, end - start)
        start, done = end, ends[end - 1]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store `df` in the cluster's shared checkpoint folder and continue from the stored rows."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores appended until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ascii_lower(col):
    """Lower-case A-Z only, whatever the language of the text."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sized(table: DataFrame) -> DataFrame:
    """Store a narrow table and mark it for broadcast if it is small enough.

    A larger one is joined by a shuffle, in which adaptive execution splits frequent keys.
    """
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def power_of_two(n: float) -> int:
    """The smallest power of two that is at least `n`."""
    return 1 << max(0, math.ceil(math.log2(max(n, 1))))


def labelled_sample(
    df: DataFrame, labels: DataFrame, label: str, most_rows: int, id_column: str = "doc_id"
) -> DataFrame:
    """Rows of `df` with their label as an integer column `label`, for at most `most_rows` labels.

    Labels are taken in the order of a hash of their id, so the same rows return on every run.
    Rows whose id or label is null are left out.
    """
    chosen = (
        labels.select(F.col(id_column), F.col(label).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64(id_column), id_column, "label")
        .limit(most_rows)
    )
    return df.drop("label").join(F.broadcast(chosen), id_column)
