"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a hash to shards. It starts with as many prefix bits as evenly filled
shards would need; then only shards that are still too large are split by one more bit, until each
fits. A shard's name is its prefix in binary, so the directory stays valid for rows that arrive later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage, fresh_name, sized

SHARD_BYTES = 64 << 20
HASH_BITS = 62


def key_hash(columns: list[str]) -> Column:
    """A hash of HASH_BITS bits over all `columns`, nulls included."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _prefix(key: str, bits: int) -> Column:
    return F.shiftright(F.col(key), HASH_BITS - bits)


def shard_directory(df: DataFrame, keys: list[str], text_column: str = "text", most_bytes: int = SHARD_BYTES) -> DataFrame:
    """All shards as (bits, prefix, shard, shard_bytes), sized by the UTF-8 bytes of their texts.

    `keys` should tell rows apart: rows with equal keys share a shard. A shard may exceed
    `most_bytes` only if all its rows have equal keys. An empty table has no shards.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    open_rows = cut_lineage(df.select(key_hash(keys).alias("key"), size.alias("bytes")))
    total = open_rows.agg(F.sum("bytes")).first()[0] or 0
    bits = max(0, int(total // most_bytes).bit_length() - 1)
    shards = []
    while True:
        filled = cut_lineage(
            open_rows.groupBy(_prefix("key", bits).alias("prefix")).agg(
                F.sum("bytes").alias("shard_bytes"), (F.min("key") == F.max("key")).alias("one_key")
            )
        )
        fits = (F.col("shard_bytes") <= most_bytes) | F.col("one_key")
        name = F.lpad(F.bin("prefix"), bits, "0") if bits else F.lit("")
        shards.append(filled.filter(fits).select(F.lit(bits).alias("bits"), "prefix", name.alias("shard"), "shard_bytes"))
        too_large = filled.filter(~fits).select("prefix")
        if too_large.isEmpty():
            return reduce(DataFrame.unionByName, shards)
        open_rows = open_rows.withColumn("prefix", _prefix("key", bits)).join(sized(too_large), "prefix", "left_semi")
        open_rows, bits = cut_lineage(open_rows.select("key", "bytes")), bits + 1


def assign_shards(df: DataFrame, directory: DataFrame, keys: list[str]) -> DataFrame:
    """Add `shard` and `shard_bytes` to rows; columns of these names are replaced."""
    directory = sized(directory)
    used = [row.bits for row in directory.select("bits").distinct().collect()]  # at most HASH_BITS values
    key, choice = fresh_name(df, "_key"), fresh_name(df, "_choice")
    choices = F.array(*[F.struct(F.lit(b).alias("bits"), _prefix(key, b).alias("prefix")) for b in sorted(used)])
    rows = df.drop("shard", "shard_bytes").withColumn(key, key_hash(keys)).withColumn(choice, F.explode(choices))
    at = (F.col(f"{choice}.bits") == directory.bits) & (F.col(f"{choice}.prefix") == directory.prefix)
    others = [rows[f"`{c}`"] for c in df.columns if c not in ("shard", "shard_bytes")]
    return rows.join(directory, at).select(*others, directory.shard, directory.shard_bytes)


def write_shards(df: DataFrame, path: str, keys: list[str], text_column: str = "text", most_bytes: int = SHARD_BYTES) -> None:
    """Write `df` as Parquet with one folder for each shard."""
    directory = shard_directory(df, keys, text_column, most_bytes)
    assigned = assign_shards(df, directory, keys).drop("shard_bytes")
    assigned.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard").write.partitionBy("shard").parquet(path)
