"""Results over whole stored tables against plain computations."""

import hashlib
from collections import defaultdict

import pytest

from tripmart.llm import exact_dedup, jobs
from tripmart.llm.common import read_table


def small_letters(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copies_and_digests(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    groups = defaultdict(list)
    for row in read_table(spark, folder, "documents").select("doc_id", "text").collect():
        groups[hashlib.sha256(small_letters(row.text).encode()).hexdigest()].append(row.doc_id)
    expected = sorted((i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids)
    assert sorted(map(tuple, jobs.document_copies(spark, folder).collect())) == expected


def test_copies_beside_columns_with_odd_names(spark):
    df = spark.createDataFrame([(1, "A", "x", 5), (2, "a", "y", 6), (3, None, "z", 7)], "doc_id long, text string, `a.b` string, Keep_ID long")
    found = exact_dedup.copy_groups(df).orderBy("doc_id")
    assert found.columns == ["doc_id", "a.b", "keep_id", "group_size", "kept"]
    assert [tuple(r) for r in found.collect()] == [(1, "x", 2, 2, False), (2, "y", 2, 2, True), (3, "z", 3, 1, True)]
    assert exact_dedup.drop_copies(df).count() == 2


def test_kept_columns(spark):
    df = spark.createDataFrame([(None, "same"), (None, "same"), (4, "other")], "doc_id long, text string")
    assert sorted(map(str, exact_dedup.copy_groups(df).collect())) == sorted(
        ["Row(doc_id=None, keep_id=None, group_size=2, kept=True)"] * 2 + ["Row(doc_id=4, keep_id=4, group_size=1, kept=True)"]
    )
