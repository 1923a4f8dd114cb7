"""The text operators applied to whole tables of a folder, each with its production settings.

Every function takes a session and the folder that holds the tables as Parquet, and returns one row
per document or page, or the rows that its docstring names. Large texts are returned as digests.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, clustering, exact_dedup, licenses, packing, phrases, quality_rules, secrets, sharding, simhash, toxicity, warc
from tripmart.llm.common import read_table
from tripmart.session import new_run_dir


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the token ids and of the text decoded from them."""
    path = vocabulary("word_bpe_49k.json")
    ids = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode_text(F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays and the size of its group."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.copy_groups(documents, digest="text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document, over shingles of three words."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicate_groups(documents, width=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, chosen by their checksum, is never learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(documents, "text", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judge_documents(documents, read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives below the shared folder and list the records read back."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        F.col("key").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"),
        "url",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, for shards of at most 64 MiB of text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    directory = sharding.shard_directory(documents, ["doc_id"])
    return sharding.assign_shards(documents.select("doc_id", F.octet_length("text").alias("text_bytes")), directory, ["doc_id"])


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and wording."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and exact distance of every vector, for 16 clusters after three rounds."""
    return clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document; strings without a known form count if only few owners have them.

    A document's source names its repository, with the owner before the first slash if there is one.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.split_part("source", F.lit("/"), F.lit(1)).alias("owner"), F.col("source").alias("repository")
    )
    found = secrets.scan_secrets(documents)

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != secrets.UNNAMED)
    shown = F.filter("secrets", lambda s: (s["kind"] != secrets.UNNAMED) | s["live"])
    return found.select(
        "doc_id",
        *map(count, secrets.FORMS),
        F.sha2(places(base), 256).alias("base_sha256"),
        places(shown).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language among phrases with at least 100 occurrences."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
