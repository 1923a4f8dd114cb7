"""Near-duplicate detection by SimHash fingerprints of word shingles.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes of a text's shingles.
Two texts are linked if their fingerprints differ in at most three bits.

Candidates come from the pigeonring principle. The fingerprint is a ring of four segments of 16 bits.
If two differ in at most three bits, some segment starts a chain whose cumulative differences stay
within a proportional budget of 3/4 bit a segment: none in the first, at most one in the first two,
two in the first three. The first two steps are the join key: one side has its two segments as they
are, the other also with each single set bit of the second segment cleared (of two values that differ
in one bit, one has it set). The last two steps are checked on the joined rows. A key of 32 bits keeps
the candidates few even for billions of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage, sized
from tripmart.llm.components import connected_components

HASH_SEED = 42
MAX_BITS = 3


def text_fingerprint(text: str | None, width: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8", len(words) - width + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)]
        votes += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """Fingerprint of the shingles of `width` words, repeats included, as `long`."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(text.as_py(), width) for text in texts], pa.int64())

    return compute(text)


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links between rows of (node, print) with distinct prints that differ in at most MAX_BITS bits."""
    ring = prints.select(
        "node",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("turn"), _turned("print", 16 * i).alias("bits")) for i in range(4)])
        ).alias("ring"),
    ).select("node", "ring.turn", "ring.bits")
    key = "shiftleft(cast(turn as bigint), 32) | shiftrightunsigned(bits, 32)"
    exact = ring.select(F.col("node").alias("a"), F.col("bits").alias("bits_a"), F.expr(key).alias("key"))
    cleared = (
        "transform(filter(sequence(0, 15), i -> shiftrightunsigned(bits, 32 + i) & 1 = 1), "
        f"i -> ({key}) - shiftleft(1L, i))"
    )
    varied = ring.select(
        F.col("node").alias("b"),
        F.col("bits").alias("bits_b"),
        F.explode(F.expr(f"concat(array({key}), {cleared})")).alias("key"),
    )
    chain = "bit_count(shiftrightunsigned(bits_a ^ bits_b, 16)) <= 2"
    return exact.join(
        varied,
        (exact.key == varied.key)
        & (F.col("a") != F.col("b"))
        & F.expr(chain)
        & F.expr(f"bit_count(bits_a ^ bits_b) <= {MAX_BITS}"),
    ).select("a", "b")


def _turned(column: str, bits: int) -> Column:
    return F.expr(f"shiftleft({column}, {bits}) | shiftrightunsigned({column}, {64 - bits})") if bits else F.col(column)


def near_duplicate_groups(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3
) -> DataFrame:
    """Every row with `fingerprint` and `component_id`, the smallest id it reaches over links.

    Other columns pass through; the text does not. Texts without words share fingerprint zero. Rows
    with equal fingerprints are one node of the graph, so large groups of copies make no pairs. A
    null id takes part through its fingerprint and has the component of its group, which is null
    only if no linked row has an id.
    """
    others = [c for c in df.columns if c not in (text_column, "fingerprint", "component_id")]
    rows = cut_lineage(df.select(*others, fingerprint(F.col(text_column), width).alias("fingerprint")))
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min(id_column).alias("least_id")))
    links = close_pairs(prints.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("print")))
    members = connected_components(links)
    joined = prints.join(members, prints.fingerprint == members.node, "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(*others, "fingerprint", "component_id")


def drop_near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3
) -> DataFrame:
    """The rows of `df` without those whose group has a smaller id.

    Rows that repeat an id count as one document and stay or go together. Rows without an id stay,
    as no id names them.
    """
    groups = near_duplicate_groups(df.select(id_column, text_column), id_column, text_column, width)
    dropped = groups.filter(F.col(id_column) > F.col("component_id")).select(id_column).distinct()
    return df.join(sized(dropped), id_column, "left_anti").select(*[f"`{c}`" for c in df.columns])
