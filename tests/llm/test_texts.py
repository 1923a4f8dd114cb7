"""Text operators against plain Python versions on small rows, odd ones included."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import bpe, common, exact_dedup, licenses, packing, sharding, simhash, warc
from tripmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint_ string"
# Made up for the tests: several languages, odd white space, special tokens and repeated rows.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the Quick brown fox jumps over the lazy dog.",
    "Ärger über Öl, ça va? ΑΣ ς İstanbul 日本語テキスト 👩‍👩‍👧", "a  b\t \nc  \n\n d<|endoftext|> e ", " x\x1cy 　 z \x85 q",
    None, "", " \n ", "word " * 9000, "x" * 5000, "it's I'LL 12345 !!?? <|startoftext|>x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "extra")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding_equal_the_library(docs, no_docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = docs.withColumn("ids", bpe.encode_text(F.col("text"), path))
    for row in rows.withColumn("back", bpe.decode_tokens(F.col("ids"), path)).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.back) == (ids, library.decode(ids, skip_special_tokens=False))
    assert no_docs.withColumn("ids", bpe.encode_text(F.col("text"), path)).count() == 0


def test_speculated_words_are_exact_after_verification():
    codec = bpe.codec(vocabulary("word_bpe_49k.json"))
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("abehinorst"), size=n)).encode() for n in random.integers(1, 30, 3000)]
    found = codec.table.encode(words, codec._merge)
    assert [np.frombuffer(raw, np.int32).tolist() for raw in found] == [codec._merge(word) for word in words]


def test_packing_places_every_token_once(docs, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, size=64).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array(library.encode(TEXTS[doc] or "", add_special_tokens=False).ids + [1], "<u4")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own.itertuples()] == own.ids_crc32.tolist()
    packed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (packed.length.cumsum() - pieces.length == pieces.offset).all() and packed.length.sum().max() <= 64
    assert packing.pack_documents(no_docs, path).count() == 0


def test_packed_histogram_keeps_all_lengths():
    histogram = {length: 1 + length * 7 % 50 for length in range(1, 2049, 3)}
    patterns = packing.pack_histogram(histogram)
    placed = dict.fromkeys(histogram, 0)
    for pattern, count in patterns:
        assert sum(pattern) <= 2048
        for length in pattern:
            placed[length] += count
    assert placed == histogram
    tokens, packs = sum(k * v for k, v in histogram.items()), sum(count for _, count in patterns)
    assert tokens / (2048 * packs) > 0.98


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_copies(docs, no_docs):
    groups = {}
    for i, text in [*enumerate(TEXTS), (3, TEXTS[3])]:
        groups.setdefault(ascii_lower(text), []).append(i)
    for row in exact_dedup.copy_groups(docs).collect():
        group = groups[ascii_lower(TEXTS[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_dedup.copy_groups(no_docs).count() == exact_dedup.drop_copies(no_docs).count() == 0


def test_fingerprints_and_groups(spark, docs, no_docs):
    def expected(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    for row in simhash.near_duplicate_groups(docs).collect():
        assert row.fingerprint % 2**64 == expected(TEXTS[row.doc_id])
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_close_fingerprints_are_all_linked(spark):
    random = np.random.default_rng(3)
    prints = [int(x) for x in random.integers(-(2**63), 2**63, 60)]
    for base in prints[:40]:
        mask = sum(1 << int(bit) for bit in random.choice(63, random.integers(1, 6), replace=False))
        prints.append(base ^ mask)
    rows = spark.createDataFrame([(p, p) for p in set(prints)], "node long, print long")
    found = {frozenset(pair) for pair in simhash.close_pairs(rows).collect()}
    near = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert found == near and near


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(1, 70)] + [(100, i) for i in range(101, 160)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 if i < 100 else 100 for i in [*range(1, 71), *range(100, 160)]}


def test_archives_with_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello"  # made up to mislead a reader
    pages = [(i, f"http://x/{i}", f"é{i}" * 400) for i in range(20)] + [
        (100, "u\r\nX: 1", "a" * 2000), (101, None, "a" * 2000), (102, "u", None), (103, "u", ""), (104, "u", inner),
        (105, "u", f"\r\n\r\n{inner}\r\n\r\n{inner}\r\n\r\nWARC/1.0 junk\r\n\r\n"), (106, "u", f"x\r\n\r\n{inner}" * 40),
    ]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), f"{tmp_path}/w")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in ("128m", "3000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        read = {int(row.key): row for row in warc.read_archives(spark, f"{tmp_path}/w").collect()}
        figures = warc.read_archives(spark, f"{tmp_path}/w", with_payload=False).collect()
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert len(read) == len(pages)
        assert sorted(map(str, figures)) == sorted(str(Row(**row.asDict() | {"payload": None})) for row in read.values())
        assert {page for page, row in read.items() if row.record_type == "revisit"} == {100}
        for page, _, html in pages:
            raw, row = (html or "").encode(), read[page]
            assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
            assert row.refers_to == "101" if page == 100 else bytes(row.payload) == raw


def test_archives_of_no_pages_and_of_repeated_keys(spark, tmp_path):
    columns = "page_id long, url string, html string"
    same = "b" * 1500
    for name, pages in (("none", []), ("repeated", [(7, "u", same), (7, "v", same), (3, "w", same), (None, "x", "c")])):
        warc.write_archives(spark.createDataFrame(pages, columns), f"{tmp_path}/{name}")
        for with_payload in (True, False):
            read = warc.read_archives(spark, f"{tmp_path}/{name}", with_payload).collect()
            found = sorted((row.url, row.key, row.record_type, row.refers_to or None) for row in read)
            # Rows that share the largest key are all stored; a null key is written as an empty name.
            assert found == ([("u", "7", "response", None), ("v", "7", "response", None), ("w", "3", "revisit", "7"),
                              ("x", "", "response", None)] if pages else [])


def test_license_notices():
    text = "Foo. Licensed under the Apache License, Version 1.1. bar Released under the MIT License. " + "All rights reserved. " * 300
    found = licenses.find_notices(text)
    assert [n["license"] for n in found] == ["MIT"] + ["LicenseRef-all-rights-reserved"] * 300
    assert text[found[0]["start"] :][: found[0]["length"]] == "Released under the MIT License"
    assert licenses.find_notices(None) == licenses.find_notices("a license to think") == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
         "by the Free Software Foundation.".format(name), [license])
        for name, license in [("", "GPL"), ("Affero ", "AGPL"), ("Lesser ", "LGPL"), ("Library ", "LGPL"), ("Other ", None)]
    ]
    + [
        ("This work is not licensed under the GNU General Public License, version 3.", [None]),
        ("This work is hereby licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("It has not been released under the MIT License.", [None]),
        ("It is not. Released under the MIT License.", ["MIT"]),
    ],
)
def test_added_words_must_not_change_the_license(text, expected):
    assert [n["license"] for n in licenses.find_notices(text)] == [name for name in expected if name]


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/", "Apache-2.0"),
        ("The tool is licensed under GPLv3, as are its parts.", "GPL-3.0"),
        ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
         "and accompanying documentation covered by this license (the \"Software\") to use", "BSL-1.0"),
        ("Licensed under the EUPL", "EUPL"),
    ],
)
def test_common_statements_are_known(text, license):
    far = "word " * 1000  # no license is mentioned near the notice
    assert [n["license"] for n in licenses.find_notices(far + text + " and more. " + far)] == [license]


def test_compression_chooses_the_notices(monkeypatch):
    text = "Foo. Released under the MIT License. Bar."
    assert len(licenses.find_notices(text)) == 1
    monkeypatch.setattr(licenses.Notice, "compressor", property(lambda self: licenses.unrelated(), lambda self, value: None), raising=False)
    licenses.notices.cache_clear()
    assert licenses.find_notices(text) == []
    monkeypatch.undo()
    licenses.notices.cache_clear()


def test_every_notice_of_a_long_list_is_found():
    # A made-up list of packages, each with its own notice between ordinary sentences of random words.
    known = [(notice.license, notice.text) for notice in licenses.notices()] * 2
    random = np.random.default_rng(7)
    words = ["".join(random.choice(list("abehinorst"), size=n)) for n in random.integers(2, 10, 3000)]
    text = "".join(f"{' '.join(random.choice(words, 50))}. {notice.rstrip('.')}.\n" for _, notice in known)
    found = licenses.find_notices(text)
    assert len(text) > 20_000 and [n["license"] for n in found] == [name for name, _ in known]
    assert all(text[n["start"] :].startswith(notice[: n["length"]]) for n, (_, notice) in zip(found, known))


def test_shards_fit_their_limit(docs, no_docs, spark, tmp_path):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), F.col("id").cast("int") % 90).alias("text"))
    directory = sharding.shard_directory(many, ["doc_id"], most_bytes=9000)
    rows = sharding.assign_shards(many, directory, ["doc_id"]).toPandas()
    sizes = rows.assign(size=rows.text.str.len()).groupby("shard").agg({"size": "sum", "shard_bytes": "first"})
    assert len(rows) == 3000 and (sizes["size"] == sizes.shard_bytes).all() and sizes["size"].max() <= 9000
    assert sharding.assign_shards(docs, sharding.shard_directory(docs, ["doc_id"]), ["doc_id"]).count() == docs.count()
    assert sharding.shard_directory(no_docs, ["doc_id"]).count() == 0
    sharding.write_shards(many, f"{tmp_path}/s", ["doc_id"], most_bytes=9000)
    assert spark.read.parquet(f"{tmp_path}/s").count() == 3000


def test_slices_hold_every_text_and_no_more_than_their_limit():
    texts = ["a" * n for n in (4, 6, 1, 25, 0, 10)] + [None, "é" * 5, "", "b"]
    parts = [part.to_pylist() for part in common.slices(pa.array(texts, pa.string()), 10)]
    assert sum(parts, []) == texts
    assert [len(part) for part in parts] == [2, 1, 1, 3, 2, 1]
    assert list(common.slices(pa.array([], pa.string()), 10)) == []
