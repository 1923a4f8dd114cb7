"""Web archives in the WARC format: writing, and reading in parallel with verified record borders.

Archives are written by Spark's text writer, whose line separator is the blank lines that end a
record, and read by its text reader, which splits large files. Both work on any store that Spark
reaches. The reader cuts wherever a record could start. A payload may hold the same bytes, so each
cut is only a candidate: from its header follows the offset of its successor, and only candidates
that are reachable from the start of the file are records. Runs of candidates that follow each other
directly are skipped in one step; pointer jumping links the runs, in as many rounds as the logarithm
of their number. Pieces of a payload that was cut are put together again.

Texts are numbered within the splits that tasks read, and only sums of splits are brought together for a
file, so a single large archive is spread over tasks like many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage, sized
from tripmart.session import new_run_dir

END = "\r\n\r\n"
MAGIC = "WARC/1."
CUT = END + MAGIC
LEAST_SHARED_BYTES = 1000  # smaller payloads are always stored


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks cannot enter the header."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record_name(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def with_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Add `payload_bytes`, `payload_digest`, `record_type` and `refers_to`.

    Of rows with equal payloads of at least LEAST_SHARED_BYTES the one with the largest key is the
    response, the others revisit it. Rows that repeat its key are responses too.
    """
    content = F.coalesce(F.col(payload), F.lit(""))
    measured = pages.withColumns({"payload_bytes": F.octet_length(content).cast("long"), "payload_digest": F.sha1(content)})
    shared = (
        measured.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max(key).alias("refers_to"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    revisits = F.col("refers_to").isNotNull() & ~F.col(key).eqNullSafe(F.col("refers_to"))
    return (
        measured.join(sized(shared), ["payload_digest", "payload_bytes"], "left")
        .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisits, F.col("refers_to")))
    )


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write a record for every row: its whole payload, or a reference to the equal one that is stored.

    A null payload counts as empty.
    """
    rows = with_revisits(pages.select(key, url, payload), key, payload)
    stored = F.when(F.col("record_type") == "response", F.coalesce(F.col(payload), F.lit(""))).otherwise("")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("payload_bytes")),
        F.lit("\r\n"),
    )
    block = F.concat(http, stored)
    same_payload = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    is_revisit = F.col("record_type") == "revisit"
    rows.select(
        F.concat(
            F.lit(f"{MAGIC}1\r\n"),
            _header("WARC-Type", F.col("record_type")),
            _header("WARC-Record-ID", _record_name(F.col(key))),
            _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            _header("WARC-Target-URI", F.col(url)),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
            _header("WARC-Profile", F.when(is_revisit, same_payload)),
            _header("WARC-Refers-To", F.when(is_revisit, _record_name(F.col("refers_to")))),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
            _header("Content-Length", F.octet_length(block)),
            F.lit("\r\n"),
            block,
        ).alias("value")
    ).write.option("lineSep", END).text(path)


def _field(name: str, head: str = "head") -> Column:
    found = F.regexp_extract(F.col(head), rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _parsed(cut: DataFrame) -> DataFrame:
    """Header fields and payload figures of rows that hold a record in `value`."""
    head_bytes, length = F.col("head_bytes"), F.col("block_bytes")
    block = F.expr("substring(cast(value as binary), cast(head_bytes as int) + 1, cast(block_bytes as int))")
    fields = (
        cut.withColumn("head", F.substring_index("value", END, 1))
        .withColumn("head_bytes", (F.octet_length("head") + len(END)).cast("long"))
        .withColumn("block_bytes", _field("Content-Length").try_cast("long"))
        .withColumn("block", F.when((length >= 0) & (head_bytes > 0), block))
        .withColumn("http", F.substring_index(F.col("block").cast("string"), END, 1))
        .withColumn("payload", F.expr("substring(block, octet_length(http) + 5)"))
    )
    revisit = _field("WARC-Type") == "revisit"
    name = r"<urn:record:(.*)>"
    return fields.select(
        *cut.columns,
        "head_bytes",
        "block_bytes",
        F.regexp_extract(_field("WARC-Record-ID"), name, 1).alias("key"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Refers-To"), name, 1).alias("refers_to"),
        F.when(revisit, _field("Content-Length", "http").try_cast("long"))
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(revisit, F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", ""))
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "payload",
    )


RECORD = ("key", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")


def _cut_texts(spark: SparkSession, path: str) -> DataFrame:
    """The archives' texts between possible record starts. Within a split of a file, `id` counts them."""
    texts = spark.read.option("lineSep", CUT).text(path)
    return texts.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        "value",
    )


SPLIT = ["file", "split"]


def _in_split() -> WindowSpec:
    return Window.partitionBy(*SPLIT).orderBy("id")


def _splits(texts: DataFrame, *totals: Column) -> DataFrame:
    """One row for every split that was read, with `n_before`, the number of texts before it in its file."""
    splits = texts.groupBy(*SPLIT).agg(F.min("id").alias("first_id"), F.count("*").alias("texts"), *totals)
    return splits.withColumn("n_before", F.coalesce(F.sum("texts").over(_earlier_splits()), F.lit(0)))


def _earlier_splits() -> WindowSpec:
    return Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)


def _number(text_id: str) -> Column:
    """The number of a text in its file, from 1."""
    return F.col("n_before") + F.col(text_id) - F.col("first_id") + 1


def _candidates(parsed: DataFrame) -> DataFrame:
    """Number the texts of every file and find where each starts, where its successor should, and `run_end`,
    the next text that isn't directly followed by its successor.

    Only sums of whole splits are brought together for a file."""
    follows = F.coalesce(F.col("head_bytes") + F.col("block_bytes") == F.col("size"), F.lit(False))
    parsed = cut_lineage(parsed.withColumn("break_id", F.when(~follows, F.col("id"))))
    splits = _splits(parsed, F.sum(F.col("size") + len(CUT)).alias("length"), F.min("break_id").alias("first_break"))
    later = Window.partitionBy("file").orderBy("split").rowsBetween(1, Window.unboundedFollowing)
    splits = splits.withColumns({
        "length_before": F.coalesce(F.sum("length").over(_earlier_splits()), F.lit(0)),
        "next_break": F.min(_number("first_break")).over(later),
        "last_n": F.sum("texts").over(Window.partitionBy("file")),
    }).drop("texts", "length", "first_break")
    in_split = _in_split()
    lost = F.when(F.col("n") > 1, len(MAGIC)).otherwise(0)  # the cut removes the magic of all but the first
    length_before = F.coalesce(F.sum(F.col("size") + len(CUT)).over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    next_break = F.min(F.when(F.col("break_id").isNotNull(), F.col("n"))).over(in_split.rowsBetween(0, Window.unboundedFollowing))
    return cut_lineage(
        parsed.join(sized(splits), SPLIT)
        .withColumn("n", _number("id"))
        .withColumn("length_before", F.col("length_before") + length_before)
        .withColumn("start", F.col("length_before") - lost)
        .withColumn("successor", F.col("length_before") + F.col("head_bytes") + F.col("block_bytes") + len(END))
        .withColumn("run_end", F.coalesce(next_break, "next_break", "last_n"))
        .drop("size", "break_id", "first_id", "n_before", "length_before", "next_break")
    )


def _judged(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `record`, the number of the record that a text belongs to, and `is_whole` for records in one text."""
    entry = F.when(F.col("entered").isNotNull(), F.struct(F.col("n"), F.col("entered")))
    marked = candidates.join(sized(runs.withColumnRenamed("run_end", "entered")), ["file", "n"], "left").withColumn("entry", entry)
    before = marked.groupBy(*SPLIT).agg(F.max("entry").alias("entry")).select(*SPLIT, F.max("entry").over(_earlier_splits()).alias("entry_before"))
    so_far = F.max("entry").over(_in_split().rowsBetween(Window.unboundedPreceding, 0))
    return (
        marked.join(sized(before), SPLIT)
        .withColumn("run_end", F.coalesce(so_far, "entry_before")["entered"])
        .withColumn("record", F.least("n", "run_end"))
        .withColumn("is_whole", (F.col("n") < F.col("run_end")) | ((F.col("n") == F.col("run_end")) & (F.col("n") == F.col("last_n"))))
    )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in a folder, as RECORD; revisits have the figures of the full payload.

    Without `with_payload` that column is null and no payload is stored or moved, but for those that hold
    what looks like the start of a record.
    """
    parsed = _parsed(_cut_texts(spark, path)).withColumn("size", F.octet_length("value").cast("long")).drop("value", "payload")
    candidates = _candidates(parsed)
    judged = _judged(candidates, _reachable_runs(candidates.select("file", "n", "start", "successor", "run_end")))
    if with_payload:
        return _parsed(_joined_pieces(spark, path, judged.select("file", "n", "record"))).select(*RECORD)
    judged = cut_lineage(judged.withColumn("payload", F.lit(None).cast("binary")).select("file", "n", "record", "is_whole", *RECORD))
    joined = _parsed(_joined_pieces(spark, path, judged.filter("not is_whole").select("file", "n", "record")))
    joined = joined.withColumn("payload", F.lit(None).cast("binary"))
    return judged.filter("is_whole").select(*RECORD).unionByName(joined.select(*RECORD))


def _reachable_runs(candidates: DataFrame) -> DataFrame:
    """First candidate and end of every run that the chain from the start of its file enters."""
    jumps = (
        candidates.filter("n = run_end")
        .select("file", F.col("n").alias("left_at"), F.col("successor").alias("start"))
        .join(candidates.select("file", "start", "n", "run_end"), ["file", "start"])
        .select("file", "left_at", "n", "run_end")
    )
    jumps = cut_lineage(jumps)
    reached = cut_lineage(candidates.filter("n = 1").select("file", "n", "run_end"))
    while True:
        left = reached.select("file", F.col("run_end").alias("left_at"))
        new = cut_lineage(left.join(jumps, ["file", "left_at"]).select("file", "n", "run_end"))
        if new.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(new))
        onward = jumps.select("file", F.col("left_at").alias("run_end"), F.col("n").alias("n2"), F.col("run_end").alias("end2"))
        jumps = cut_lineage(
            jumps.drop("n").join(onward, ["file", "run_end"]).select("file", "left_at", F.col("n2").alias("n"), F.col("end2").alias("run_end"))
        )


def _joined_pieces(spark: SparkSession, path: str, pieces: DataFrame) -> DataFrame:
    """Read the files of these texts again and join the texts of each record.

    The texts are stored first: how files are split may change from one read to the next, and with it `id`."""
    pieces = sized(pieces)
    files = sized(pieces.select("file").distinct())
    folder = new_run_dir(spark, "archive_texts")
    _cut_texts(spark, path).join(files, "file", "left_semi").write.parquet(folder)
    texts = spark.read.schema("file string, split long, id long, value string").parquet(folder)
    numbered = texts.join(sized(_splits(texts)), SPLIT).select("file", _number("id").alias("n"), "value")
    texts_of = F.sort_array(F.collect_list(F.struct("n", "value")))
    return (
        numbered.join(pieces, ["file", "n"])
        .groupBy("file", "record")
        .agg(F.array_join(F.transform(texts_of, lambda x: x["value"]), CUT).alias("value"))
    )
