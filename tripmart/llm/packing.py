"""Packing of tokenised documents into training sequences of one length.

Documents are cut into pieces of at most the sequence length. The histogram of piece lengths, which
has one row for each possible length at any input size, is packed longest length first, each time
into the packs with the most room left. Packs with the same contents are one pattern with a count.
Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.bpe import TokenCache, letters_to_bytes
from tripmart.llm.common import cut_lineage, power_of_two, slices

SEQUENCE_TOKENS = 2048
RANKED_TOGETHER = 50_000  # pieces of one length that a task numbers on average
CACHED_CHUNKS = 100_000
SLICE_BYTES = 2 << 20  # text that a task encodes at once
END_TOKEN = 1
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space next to a blank, and special tokens: texts with these are encoded without the cache.
UNUSUAL = r" [\s\v\x{85}\pZ]|[\s\v\x{85}\pZ] $|<\|"


class ByteCodec:
    """Token ids by a byte-level vocabulary file, with a cache of words and the blank before them."""

    START = "\0"  # marks the first word of a text, which has no blank before it

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        ranks = {letters_to_bytes(name): i for name, i in definition["model"]["vocab"].items() if name not in special}
        self._library = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._token_bytes[i] = len(token)
        self._cache = TokenCache(self._learn, CACHED_CHUNKS)

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """Encode all chunks as one text, in which each starts a word, and cut the tokens apart."""
        first = [chunk.startswith(self.START) for chunk in chunks]
        later = [f" {chunk}" for chunk, is_first in zip(chunks, first) if not is_first]
        tokens = self._whole("".join(later))
        token_ends = np.cumsum(self._token_bytes[tokens])
        ends = 4 * np.searchsorted(token_ends, np.cumsum([len(chunk.encode()) for chunk in later]), side="right")
        raw = tokens.tobytes()
        found = (raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))
        return [self._whole(chunk[1:]).tobytes() if is_first else next(found) for chunk, is_first in zip(chunks, first)]

    def _whole(self, text: str, special: set[str] | str = frozenset()) -> np.ndarray:
        return self._library.encode_to_numpy(text, allowed_special=special, disallowed_special=()).astype(np.int32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text."""
        texts = pc.fill_null(texts, "")
        unusual = pc.match_substring_regex(texts, UNUSUAL)
        plain = texts.filter(pc.invert(unusual))
        marked = pc.binary_join_element_wise(self.START, plain, "")
        known = iter(self._cache.tokens(pc.split_pattern(marked, " ")))
        others = (self._whole(text, "all") for text in texts.filter(unusual).to_pylist())
        return [next(others if is_unusual else known) for is_unusual in unusual.to_pylist()]


@lru_cache(maxsize=2)
def byte_codec(path: str) -> ByteCodec:
    return ByteCodec(path)


def cut_document(text: Column, path: str, size: int = SEQUENCE_TOKENS) -> Column:
    """Pieces of at most `size` tokens: array of (start, length, ids_crc32, doc_tokens).

    Every document ends with one END_TOKEN; a null or empty text is that token alone.
    """
    fields = ["start", "length", "ids_crc32", "doc_tokens"]

    @F.arrow_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def cut(texts: pa.Array) -> pa.Array:
        counts, rows = [0], []
        for part in slices(texts, SLICE_BYTES):
            for ids in byte_codec(path).encode(part):
                ids = ids.astype("<u4").tobytes() + END_TOKEN.to_bytes(4, "little")
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), total))
                counts.append(len(rows))
        columns = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [()] * 4)]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(columns, fields))

    return cut(text)


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence, each with the number of its sequences.

    Every length goes to the shortest packs, those with the most room, as long as it fits.
    """
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(packs, default=0)
            if room < length:
                packs[size - length][length,] += left
                break
            pattern, count = packs[room].popitem()
            used = min(count, left)
            if count > used:
                packs[room][pattern] = count - used
            if not packs[room]:
                del packs[room]
            packs[room - length][*pattern, length] += used
            left -= used
    return [(pattern, count) for group in packs.values() for pattern, count in group.items()]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, first sequence, offset).

    The pieces of a length with ranks from `first rank` to before `end rank` go to as many
    consecutive sequences, each at `offset`.
    """
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return rows


def with_rank(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Number the rows of each `length` from 0 as `rank`, without one task for a common length.

    Rows are spread over numbered groups by the hash of `keys`; each group starts after the sizes
    of those before it.
    """
    groups = power_of_two(pieces.count() / RANKED_TOGETHER)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("length", "_group").orderBy(*keys)
    return (
        pieces.withColumn("_row", F.row_number().over(inside))
        .join(starts, ["length", "_group"])
        .withColumn("rank", F.col("_first") + F.col("_row") - 1)
        .drop("_group", "_row", "_first")
    )


def pack_pieces(pieces: DataFrame, keys: list[str], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length` of 1 to `size`.

    `keys` order the pieces of one length. Rows with equal keys are packed in any order.
    """
    ranked = cut_lineage(with_rank(cut_lineage(pieces), keys))
    histogram = {row.length: row["count"] for row in ranked.groupBy("length").count().collect()}
    schema = "length long, _from long, _to long, _sequence long, offset long"
    where = pieces.sparkSession.createDataFrame(places(pack_histogram(histogram, size)), schema)
    inside = (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to"))
    return (
        ranked.join(F.broadcast(where), (ranked.length == where.length) & inside)
        .drop(where.length)
        .withColumn("sequence_id", F.col("_sequence") + F.col("rank") - F.col("_from"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    df: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of each document with its place in a training sequence.

    Returns the id, `start` (tokens of the document before the piece), `length`, `ids_crc32`
    (checksum of the ids as little-endian unsigned 32-bit integers), `doc_tokens`, `sequence_id` and
    `offset`. `path` names a byte-level vocabulary file.
    """
    cut = df.select(F.col(id_column), cut_document(F.col(text_column), path, size).alias("_pieces"))
    # Every document has a piece, so `outer` adds no row; without it Spark would first cut all
    # documents once more, only to filter out those without pieces.
    return pack_pieces(cut.select(id_column, F.inline_outer("_pieces")), [id_column, "start"], size)
