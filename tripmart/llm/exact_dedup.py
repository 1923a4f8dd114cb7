"""Exact deduplication of texts by progressive refinement.

Texts are compared first by length, then by a hash of their beginning, and only those that still
have a possible twin by a hash of the whole. Texts are equal when they are identical after
lower-casing A-Z; a null text counts as empty. Of equal texts the row with the largest id stays.

The lengths and beginnings that several texts share may be too many to broadcast. They are therefore set as
bits in a table of bounded size. A bit that two of them share only costs a needless hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import ascii_lower, cut_lineage, fresh_name, sized

PREFIX_CHARS = 256
SCREEN_WORDS = 1 << 17  # of 64 bits each: at most 131,072 rows are broadcast at any input size


def normal_text(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def _shared(keys: DataFrame, key: str) -> DataFrame:
    """Bits of the keys that occur more than once, as (word, bits); null keys don't count."""
    repeated = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).filter("n > 1")
    place = F.pmod(F.shiftright(key, 6), F.lit(SCREEN_WORDS))
    return repeated.groupBy(place.alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast({key} & 63 as int)))").alias("bits"))


def _may_repeat(df: DataFrame, key: str, shared: DataFrame, name: str) -> DataFrame:
    """Add whether another row may have the same key."""
    word, bits = fresh_name(df, "_word"), fresh_name(df, "_bits")
    hit = F.expr(f"coalesce(shiftrightunsigned({bits}, cast({key} & 63 as int)) & 1, 0) = 1")
    placed = df.withColumn(word, F.pmod(F.shiftright(key, 6), F.lit(SCREEN_WORDS)))
    return placed.join(F.broadcast(shared.toDF(word, bits)), word, "left").withColumn(name, hit).drop(word, bits)


def with_full_hash(df: DataFrame, text_column: str, output: str, digest: str | None = None) -> DataFrame:
    """Add the SHA-256 of the normalised text where another row may have the same; null elsewhere.

    With `digest`, that column gets the SHA-256 of every text, from the same computation."""
    length, start, maybe = (fresh_name(df, name) for name in ("_length", "_start", "_maybe"))
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    sized_rows = df.withColumn(length, F.xxhash64(F.octet_length(text)))
    same_length = _may_repeat(sized_rows, length, _shared(sized_rows.select(length), length), maybe)
    beginning = F.xxhash64(length, ascii_lower(F.substring(text, 1, PREFIX_CHARS)))
    started = same_length.withColumn(start, F.when(F.col(maybe), beginning)).drop(maybe, length)
    possible = _may_repeat(started, start, _shared(started.select(start), start), maybe)
    full = F.sha2(normal_text(text), 256)
    if digest:
        possible, full = possible.withColumn(digest, full), F.col(digest)
    return possible.withColumn(output, F.when(F.col(maybe), full)).drop(start, maybe)


def copy_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: str | None = None) -> DataFrame:
    """Every row with `keep_id`, `group_size` and `kept`, without its text.

    Other columns of `df` pass through, but for those with the names of results in any letter case. Rows that
    repeat both id and text all count in `group_size` and are marked alike. If all ids of a group are null,
    `keep_id` is null and all are kept. With `digest`, that column has the SHA-256 of every normalised text.
    """
    full, results = fresh_name(df, "_full"), {text_column.lower(), "keep_id", "group_size", "kept", (digest or "").lower()}
    others = [F.col(f"`{c}`") for c in df.columns if c.lower() not in results]
    rows = with_full_hash(df.select(*others, F.col(f"`{text_column}`")), text_column, full, digest)
    rows = cut_lineage(rows.drop(F.col(f"`{text_column}`")))
    own = F.col(f"`{id_column}`")
    groups = (
        rows.filter(F.col(full).isNotNull()).groupBy(full).agg(F.max(own).alias("keep_id"), F.count("*").alias("group_size"))
    ).filter("group_size > 1")
    # Rows stay where they are if the repeated texts are few enough, however many rows one of them has.
    return (
        rows.join(sized(groups), full, "left")
        .withColumns({
            "keep_id": F.when(F.col("group_size").isNull(), own).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
        })
        .drop(full)
        .withColumn("kept", own.eqNullSafe(F.col("keep_id")))
    )


def drop_copies(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Exactly one whole row of each text: that with the largest id, also among repeated or null ids."""
    full = fresh_name(df, "_full")
    hashed = with_full_hash(df, text_column, full)
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    best = (
        hashed.filter(F.col(full).isNotNull())
        .groupBy(full)
        .agg(F.max_by(row, F.struct(F.col(id_column))).alias("row"))
        .select("row.*")
    )
    return hashed.filter(F.col(full).isNull()).drop(full).unionByName(best)
