"""Conversations from messages that quote each other.

Lines that start with one or more `>` are quotes of that level. What a message quotes at each level is
normalised and hashed, as a whole and by its lines, and looked up among the messages that wrote
it themselves. Where several did, their own quotes tell them apart. The nearest quote that is found
names the message replied to. Replies then form conversations, whose messages keep only their own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage, fresh_name

LINE_CHARS = 40  # shorter lines are common; alone they only tell who wrote them if one message did
BLOCKS = 256  # ranges of ids, so that a passage that very many messages share is searched by many tasks

# Lines such as "On Monday Ann wrote:" before a quote, in English, German, French and Spanish.
INTRODUCTION = r"(?i)^(on|am|le|el)\s.*(wrote|schrieb.*|a écrit|escribió)\s*:$"


def quote_level(line: Column) -> Column:
    marks = F.regexp_extract(line, r"^(>[> ]*)", 1)
    return F.length(F.replace(marks, F.lit(" "), F.lit("")))


def _lines(text: Column) -> Column:
    """The lines of a text without quote marks: array of (level, text)."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(quote_level(line).alias("level"), F.regexp_replace(line, r"^>[> ]*", "").alias("text")),
    )


def _at_level(lines: Column, level: Column | int) -> Column:
    """The lines of one quote level, as an array; those that introduce a quote belong to none."""
    texts = F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["text"])
    return F.filter(texts, lambda line: ~F.rlike(line, F.lit(INTRODUCTION)))


def own_text(text: Column) -> Column:
    """A message without quotes and the lines that introduce them; a null text gives an empty one."""
    return F.trim(F.array_join(_at_level(_lines(F.coalesce(text, F.lit(""))), 0), "\n"))


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _passages(lines: Column) -> Column:
    """All of some lines, then this and each line: array of (whole, chars, hash), empty without words."""
    text = _normal(F.array_join(lines, " "))
    whole = F.array(F.struct(F.lit(True).alias("whole"), text.alias("text")))
    single = F.array_distinct(F.concat(F.array(text), F.transform(lines, _normal)))
    parts = F.transform(single, lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")))
    return F.transform(
        F.filter(F.concat(whole, parts), lambda p: p["text"] != ""),
        lambda p: F.struct(p["whole"].alias("whole"), F.length(p["text"]).alias("chars"), F.sha1(p["text"]).alias("hash")),
    )


def _written_and_quoted(messages: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """A row for each passage that a message wrote or quotes: id, block, key and, if quoted, `rank`.

    Passages have one key by their words and one that adds what the level below them quotes, which
    tells equal messages of different conversations apart. Blocks are ranges of ids.
    """
    ids = messages.select(F.col(id_column).alias("id")).dropna()
    starts = F.array(*[F.lit(row.id) for row in ids.orderBy(F.xxhash64("id")).limit(BLOCKS).collect()])
    lines = messages.select(F.col(id_column).alias("id"), _lines(F.coalesce(F.col(text_column), F.lit(""))).alias("lines"))
    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda line: line["level"])))
    said = lines.dropna(subset="id").select(
        "id",
        F.size(F.filter(starts, lambda start: start <= F.col("id"))).alias("block"),
        F.transform(levels, lambda level: F.struct(
            level.alias("level"), _passages(_at_level(F.col("lines"), level)).alias("passages")
        )).alias("said"),
    )

    def with_below(said_there: Column, position: Column) -> Column:
        """A level with the hash of all that the next level quotes, if there is one."""
        following = F.get("said", position + 1)
        quoted = F.when(following["level"] == said_there["level"] + 1, F.get(following["passages"], F.lit(0))["hash"])
        return F.struct(said_there["level"].alias("level"), said_there["passages"].alias("passages"), quoted.alias("below"))

    passages = (
        said.select("id", "block", F.inline(F.transform("said", with_below)))
        .select("id", "block", "level", "below", F.inline("passages"))
        .withColumn("with_below", F.explode(F.array(F.lit(True), F.lit(False))))
        .filter("whole or below is not null or not with_below")
    )
    below = F.when(F.col("with_below"), F.coalesce("below", F.lit("nothing")))
    sure = F.col("whole") | F.col("with_below") | (F.col("chars") >= LINE_CHARS)
    rank = F.struct(sure.alias("sure"), -F.col("level"), "whole", "chars", "with_below")
    # The key is declared free of nulls: joins then add no filter, and both readers of the rows share one shuffle.
    key = F.coalesce(F.unhex(F.sha1(F.concat_ws(" ", "whole", "hash", below))), F.lit(b""))
    return passages.select("id", "block", key.alias("key"), F.when(F.col("level") > 0, rank).alias("rank"))


def reply_links(messages: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """For each message that quotes an earlier one: (id, parent_id).

    Of the passages at the nearest level the whole quote decides, then the longest line. If several
    earlier messages wrote it, the last of those counts that quote the same as the reply does below
    it, or else the last of all. A short line without equal quotes below it counts only if nothing else
    is found and a single earlier message wrote it. Ids must ascend in the order of sending.
    """
    rows = _written_and_quoted(messages, id_column, text_column).repartition("key", "block")
    writer = F.when(F.col("rank").isNull(), F.col("id"))
    # A message sorts behind its own quotes, so it is never its own parent.
    so_far = Window.partitionBy("key", "block").orderBy("id", F.col("rank").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    blocks_before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy("key", "block")
        .agg(F.min(writer).alias("first"), F.max(writer).alias("last"))
        .select(
            "key", "block", F.min("first").over(blocks_before).alias("first_before"), F.max("last").over(blocks_before).alias("last_before")
        )
        .filter("last_before is not null")
    )
    found = (
        rows.withColumns({"first": F.min(writer).over(so_far), "last": F.max(writer).over(so_far)})
        .filter("rank is not null")
        .join(earlier, ["key", "block"], "left")
        .withColumn("writer", F.coalesce("last", "last_before"))
        .filter("writer is not null and (rank.sure or writer = coalesce(first_before, first))")
    )
    return found.groupBy("id").agg(F.max_by("writer", F.struct("rank", "writer")).alias("parent_id"))


def thread_roots(links: DataFrame) -> DataFrame:
    """For each reply the first message of its conversation and the number of steps to it.

    Every round doubles the steps that are followed, so a chain of a thousand replies takes ten.
    Replies that have reached the first message take no part in later rounds.
    """
    first_step = links.select("id", F.col("parent_id").alias("root"), F.lit(1).cast("long").alias("depth"))
    paths = cut_lineage(first_step.withColumn("open", F.lit(True)))
    while not paths.filter("open").isEmpty():
        onward = paths.toDF("root", "next", "more", "further")
        moved = paths.filter("open").join(onward, "root", "left").select(
            "id",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("further", F.lit(False)).alias("open"),
        )
        paths = cut_lineage(paths.filter("not open").unionByName(moved))
    return paths.drop("open")


def build_conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """All messages with `thread_id`, `depth`, `parent_id` and their own words in the text column.

    Ordered by these columns and then by id, a conversation reads from its first message through
    each level of replies. A message that quotes nothing known starts a conversation. Rows without
    an id keep their text and have no thread. Columns of the added names are replaced.
    """
    links = cut_lineage(reply_links(messages, id_column, text_column))
    root = fresh_name(messages, "_root")
    replies = links.join(thread_roots(links), "id").withColumnsRenamed({"id": id_column, "root": root})
    rows = messages.drop("thread_id", "depth", "parent_id").withColumn(text_column, own_text(F.col(text_column)))
    return (
        rows.join(replies, id_column, "left")
        .withColumn("thread_id", F.coalesce(root, id_column))
        .withColumn("depth", F.coalesce("depth", F.lit(0)))
        .drop(root)
    )
