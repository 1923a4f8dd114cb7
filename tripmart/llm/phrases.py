"""Collocations: phrases of two to five words that occur more often than their parts would by chance.

Frequent phrases are found by dynamic itemset counting. The texts are dealt to a few shards, which are
scanned in turn, again and again. All words are counted from the first scan on. A longer phrase starts to
be counted with the scan after both of its subphrases (all but its last and all but its first word) have
reached the threshold, and is done when every shard was scanned once since. Phrases of different lengths are
so counted in the same scans, and one that cannot be frequent is hardly ever counted.

Most phrases are too rare to be worth a row of their own. One scan ahead of the others therefore adds up the
occurrences of all phrases by hash in a table of bounded size. A phrase whose slot stays below the threshold
can't be frequent and is never counted. Larger corpora share slots more and have more rows to count.

Tasks see which subphrases have reached the threshold from a second such table, which has for each slot the
number of the scan. If phrases share a slot, some start to be counted too early, but still over each shard
once. Neither table changes a count.

Capitals A-Z count as small letters. Phrases don't cross the marks `.,;:!?` or line ends. Everything is
counted by language, where a null language is `und`. A null text has no words; no texts give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage, power_of_two, sized, slices
from tripmart.session import new_run_dir

SHARDS = 3
LONGEST = 5
SLICE_BYTES = 4 << 20  # text that a task counts at once
HELD_ROWS = 1_000_000  # counted phrases that a task holds to add up those of several parts
BYTES_PER_SLOT, FEWEST_SLOTS, MOST_SLOTS = 64, 1 << 16, 1 << 27  # of one byte each
NEVER = 255  # no phrase of the slot has reached the threshold
FULL = 255  # occurrences at which a slot stops counting
TASK_BYTES_PER_SLOT = 2  # text that a task reads at least, so that its table is no larger
BLOCK_SLOTS = 1 << 16  # slots that are added up as one row

WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32

COUNTED = "lang string, length int, phrase string, hash long, start int, n long"
ROWS = pa.schema([("lang", pa.string()), ("length", pa.int32()), ("phrase", pa.string()), ("hash", pa.int64()), ("start", pa.int32()), ("n", pa.int64())])


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _hashes(strings: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(s) for s in strings.to_pylist()], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts in order, with the number of their piece and of their text."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    offsets = np.frombuffer(ended.buffers()[1], np.int32)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    kinds = KINDS[data]
    inside = np.concatenate([[False], kinds == WORD])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])  # a text always ends with a break
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(SMALL[data[inside[1:]]]))
    return words, np.cumsum(kinds == BREAK)[starts], np.searchsorted(offsets - offsets[0], starts, "right") - 1


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first place of every distinct row of small integers, and how often the row occurs."""
    codes, span = columns[0].astype(np.int64), int(columns[0].max()) + 1
    for column in columns[1:]:
        width = int(column.max()) + 1
        if span * width >= 1 << 62:
            codes = np.unique(codes, return_inverse=True)[1]
            span = int(codes.max()) + 1
        codes, span = codes * width + column, span * width
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    return first, counts


class Words:
    """All words of some texts, with their languages, pieces and hashes."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        words, self.piece, text = split_words(texts)
        encoded, named = words.dictionary_encode(), pc.fill_null(langs, "und").dictionary_encode()
        self.vocabulary, self.langs = encoded.dictionary, named.dictionary
        self.word, self.lang = encoded.indices.to_numpy(), named.indices.to_numpy()[text]
        self.word_hash = _hashes(self.vocabulary)[self.word]
        # Of the phrase of the current length that starts at each word.
        self.hashes = _mix(_hashes(self.langs)[self.lang] ^ self.word_hash)

    def whole(self, length: int) -> np.ndarray:
        """For each word, whether a phrase of that length starts there."""
        return self.piece[: max(len(self.piece) - length + 1, 0)] == self.piece[length - 1 :]

    def lengthen(self, at: np.ndarray, length: int) -> None:
        """Extend the phrases at these words to `length` words."""
        self.hashes[at] = _mix(self.hashes[at] * np.uint64(31) + self.word_hash[at + length - 1])

    def counted(self, at: np.ndarray, length: int, start: np.ndarray) -> pa.RecordBatch:
        """One row for each different phrase of `length` words at these places."""
        if not len(at):
            return pa.RecordBatch.from_pylist([], ROWS)
        first, counts = _distinct([self.lang[at], *[self.word[at + i] for i in range(length)]])
        place = at[first]
        parts = [self.vocabulary.take(pa.array(self.word[place + i])) for i in range(length)]
        return pa.RecordBatch.from_arrays([
            self.langs.take(pa.array(self.lang[place])), pa.array(np.full(len(first), length, np.int32)),
            pc.binary_join_element_wise(*parts, " "), pa.array(self.hashes[place].view(np.int64)),
            pa.array(start[first].astype(np.int32)), pa.array(counts),
        ], schema=ROWS)

    def totals(self) -> pa.RecordBatch:
        """The number of all words of each language, as phrases of no words."""
        sizes = np.bincount(self.lang, minlength=len(self.langs))
        zeros, ones = np.zeros(len(sizes), np.int32), np.ones(len(sizes), np.int32)
        columns = [self.langs, pa.array(zeros), pa.array([""] * len(sizes)), pa.array(zeros, pa.int64()), pa.array(ones), pa.array(sizes)]
        return pa.RecordBatch.from_arrays(columns, schema=ROWS)


def _shift(slots: int) -> np.uint64:
    """By how much to shift a hash for one of so many slots, a power of two."""
    return np.uint64(64 - (slots - 1).bit_length())


def count_phrases(words: Words, scan: int, shards: int, reached: np.ndarray, possible: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are due in this scan, for some texts of its shard.

    `reached` has for every slot the scan after which a phrase there had reached the threshold, `possible` a
    bit for every slot with enough occurrences."""
    shift, bit_shift = _shift(len(reached)), _shift(len(possible) * 8)

    def may_be_frequent(at: np.ndarray) -> np.ndarray:
        slot = words.hashes[at] >> bit_shift
        return (possible[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

    if scan <= shards:
        yield words.totals()
        at = np.arange(len(words.word))
        at = at[may_be_frequent(at)]
        yield words.counted(at, 1, np.ones(len(at)))
    since = reached[words.hashes >> shift]
    for length in range(2, LONGEST + 1):
        whole = words.whole(length)
        at = np.flatnonzero(whole & (since[: len(whole)] != NEVER) & (since[1 : len(whole) + 1] != NEVER))
        words.lengthen(at, length)
        at = at[may_be_frequent(at)]
        start = np.maximum(since[at], since[at + 1]).astype(np.int32) + 1
        due = (start <= scan) & (scan < start + shards)
        yield words.counted(at[due], length, start[due])
        since = np.full(len(words.word), NEVER, np.uint8)
        # In a shared slot a phrase may seem to have reached the threshold before it was first counted.
        since[at] = np.maximum(reached[words.hashes[at] >> shift], start)


def _add_occurrences(table: np.ndarray, words: Words) -> None:
    """Add all phrases of up to five words to a table of slots."""
    for length in range(1, LONGEST + 1):
        at = np.flatnonzero(words.whole(length))
        if length > 1:
            words.lengthen(at, length)
        slots, counts = np.unique((words.hashes[at] >> _shift(len(table))).astype(np.uint32), return_counts=True)
        table[slots] = np.minimum(table[slots] + counts, FULL)


def _possible_slots(texts: DataFrame, slots: int, least: int) -> np.ndarray:
    """A bit for every slot whose phrases occur at least `least` times together."""

    def add_up(batches):
        table = np.zeros(slots, np.uint8)
        for words in _read(batches):
            _add_occurrences(table, words)
        for block in range(0, slots, BLOCK_SLOTS):
            yield pa.RecordBatch.from_pydict({"block": [block // BLOCK_SLOTS], "counts": [table[block : block + BLOCK_SLOTS].tobytes()]})

    def merge(batches):
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), np.uint8).astype(np.uint16)
                tables[block] = np.minimum(tables.get(block, 0) + counts, FULL).astype(np.uint16)
        for block, counts in tables.items():
            bits = np.packbits(counts >= min(least, FULL), bitorder="little")
            yield pa.RecordBatch.from_pydict({"block": [block], "bits": [bits.tobytes()]})

    blocks = texts.mapInArrow(add_up, "block long, counts binary").repartition("block")
    found = blocks.mapInArrow(merge, "block long, bits binary").toArrow().sort_by("block")
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8)
    return bits if len(bits) else np.zeros(slots // 8, np.uint8)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of a task's texts, a bounded part at a time."""
    for batch in batches:
        done = 0
        for texts in slices(batch["text"], SLICE_BYTES):
            words = Words(batch["lang"].slice(done, len(texts)), texts)
            done += len(texts)
            if len(words.word):
                yield words


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted phrases with one row for those of several batches, as far as they fit in memory."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > 2 * HELD_ROWS:
            held = _sums(held)
            rows = sum(map(len, held))
            if rows > HELD_ROWS:
                yield from held
                held, rows = [], 0
    yield from _sums(held)


def _sums(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    keys = [name for name in ROWS.names if name != "n"]
    total = pa.Table.from_batches(batches, ROWS).group_by(keys).aggregate([("n", "sum")])
    return total.rename_columns([*keys, "n"]).cast(ROWS).to_batches(max_chunksize=10_000)


def _dealt(df: DataFrame, lang_column: str, text_column: str, shards: int, folder: str) -> int:
    """Store languages and texts as shards of about equal size; return the bytes of text."""
    size = Observation()
    rows = df.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    rows = rows.withColumn("shard", F.monotonically_increasing_id() % shards)
    rows = rows.observe(size, F.sum(F.octet_length("text")).alias("bytes"))
    rows.write.partitionBy("shard").parquet(folder)
    return size.get["bytes"] or 0


def _newly_reached(state: DataFrame, scan: int, slots: int) -> np.ndarray:
    """Slots of the phrases that reached the threshold in this scan, at most one row for 64 of them."""
    slot = F.shiftrightunsigned("hash", int(_shift(slots)))
    fresh = state.filter((F.col("reached") == scan) & F.col("length").between(1, LONGEST - 1)).select(slot.alias("slot"))
    packed = fresh.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    table = packed.toArrow()
    bits = np.unpackbits(table["bits"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(bits)
    return table["word"].to_numpy()[row] * 64 + bit


def frequent_phrases(df: DataFrame, least: int, shards: int = SHARDS, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Exact counts `n` of all phrases of up to five words that occur at least so often in a language.

    Rows of length 0 have the number of all words of the language."""
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "phrases")
    size = _dealt(df, lang_column, text_column, shards, folder)
    slots = min(max(power_of_two(size / BYTES_PER_SLOT), FEWEST_SLOTS), MOST_SLOTS)
    texts = spark.read.schema("lang string, text string, shard long").parquet(folder)
    tasks = math.ceil(size / (TASK_BYTES_PER_SLOT * slots)) or 1
    possible = _possible_slots(texts.select("lang", "text").coalesce(tasks), slots, least)
    reached = np.full(slots // 4, NEVER, np.uint8)
    state = spark.createDataFrame([], f"{COUNTED}, reached int")
    scan = last_reached = 0
    while scan < last_reached + shards:
        scan += 1

        def count(batches, scan=scan, reached=reached):
            counted = (count_phrases(words, scan, shards, reached, possible) for words in _read(batches))
            yield from _added_up(chain.from_iterable(counted))

        shard = texts.filter(F.col("shard") == (scan - 1) % shards).coalesce(math.ceil(tasks / shards))
        found = shard.select("lang", "text").mapInArrow(count, COUNTED).withColumn("reached", F.lit(None).cast("int"))
        total = state.unionByName(found).groupBy("lang", "length", "phrase", "hash").agg(
            F.min("start").alias("start"), F.sum("n").alias("n"), F.min("reached").alias("reached")
        )
        frequent = (F.col("n") >= least) | (F.col("length") == 0)
        state = cut_lineage(
            total.withColumn("reached", F.coalesce("reached", F.when(frequent, F.lit(scan))))
            .filter(frequent | (F.col("start") + shards - 1 > scan))
        )
        fresh = _newly_reached(state, scan, len(reached))
        reached = reached.copy()
        reached[fresh[reached[fresh] == NEVER]] = scan
        last_reached = scan if len(fresh) else last_reached
    return state.filter("reached is not null").select("lang", "length", "phrase", "n")


def _scored(frequent: DataFrame) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut and the counts of its parts."""
    words, k = F.split("phrase", " "), F.col("k")
    cuts = frequent.filter("length > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "length", "phrase", F.col("n").alias("a"), "k",
        F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice(words, k + 1, F.col("length")), " ").alias("rest"),
    )
    counts = sized(frequent.filter("length > 0").select("lang", "phrase", "n"))
    totals = sized(frequent.filter("length = 0").select("lang", "n"))
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    big = {c: f"cast({c} as decimal(19, 0))" for c in "alrn"}  # products may pass 64 bits
    score = F.expr(f"(1000 * {big['a']} * {big['n']}) div ({big['l']} * {big['r']})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.join(totals, "lang").groupBy("lang", "length", "phrase", "a", "n").agg(weakest).select(
        "lang", "length", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def _longest_around(frequent: DataFrame) -> DataFrame:
    """For every phrase that lies in a longer frequent one, the highest count of such a phrase."""
    words, size = F.split("phrase", " "), F.col("length")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda at: F.array_join(F.slice(words, at, length), " "))))
    return frequent.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("around")
    )


def collocations(
    df: DataFrame, least: int = 100, most: int = 2000, absorbed_percent: int = 100, shards: int = SHARDS,
    lang_column: str = "lang", text_column: str = "text",
) -> DataFrame:
    """The `most` highest-scoring phrases of each language that occur at least `least` times.

    With a, l and r the counts of a phrase and of the two parts of a cut, and n that of all words, the score
    is floor(1000 * a * n / (l * r)) at the weakest cut. A phrase is left out if a longer one around it has at
    least `absorbed_percent` of its count."""
    frequent = frequent_phrases(df, least, shards, lang_column, text_column)
    scored = _scored(frequent).join(_longest_around(frequent), ["lang", "phrase"], "left")
    kept = scored.filter(F.coalesce(100 * F.col("around") < absorbed_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
