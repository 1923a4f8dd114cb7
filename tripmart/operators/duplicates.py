"""Measurement of repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_digest(columns: Sequence[str]) -> dict[str, Column]:
    """Two 64-bit hashes that stand for a whole row, whatever its width: equal rows (NULL equal to NULL) have
    equal ones, and with 128 bits different rows practically never do.

    Hashes skip NULLs, so whether each value is there is hashed as well."""
    values = [F.col(f"`{c}`") for c in columns]
    known = [value.isNotNull() for value in values]
    return {"digest_1": F.xxhash64(*values, *known), "digest_2": F.xxhash64(*known, *reversed(values))}


def duplicate_profile(df: DataFrame) -> DataFrame:
    """One row `(total_rows, distinct_rows, repeated_records, surplus_rows)`, where rows equal
    in every column (NULL equal to NULL) are copies of one record.

    The rows are read once and grouped by their digests, so that memory and shuffle don't depend on
    how wide they are; copies within a task are combined before the shuffle.
    """
    digests = df.select(*[digest.alias(name) for name, digest in record_digest(df.columns).items()])
    records = digests.groupBy(*digests.columns).agg(F.count(F.lit(1)).alias("__copies"))
    total = F.coalesce(F.sum("__copies"), F.lit(0))
    return records.agg(
        total.alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("__copies") > 1).alias("repeated_records"),
        (total - F.count(F.lit(1))).alias("surplus_rows"),
    )
