"""Collocations against a plain count of all phrases, on made-up and stored texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm.common import read_table
from tripmart.llm.phrases import collocations, frequent_phrases


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for length in range(1, 6):
                counts[lang or "und"].update(" ".join(words[i : i + length]) for i in range(len(words) - length + 1))
    return counts


def plain_collocations(rows, least, most):
    result = []
    for lang, f in plain_counts(rows).items():
        n = sum(count for phrase, count in f.items() if " " not in phrase)
        candidates = {p: a for p, a in f.items() if " " in p and a >= least}
        scored = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            if not any(f" {phrase} " in f" {longer} " and longer != phrase and b >= a for longer, b in candidates.items()):
                score, _, left, right = min(cuts)
                scored.append((-score, -a, phrase.encode(), phrase, left, right))
        result += [(lang, rank, phrase, -a, left, right, n, -score)
                   for rank, (score, a, _, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(8)
    vocabulary = ["New", "york", "the", "of", "Ärger", "日本", "x y", "a\tb", "end.", "so,", "\n", "z\x85q"]
    texts = [" ".join(random.choice(vocabulary, size=random.integers(0, 60))) for _ in range(150)]
    rows = [(("en", "fr", None)[i % 3], text) for i, text in enumerate(texts)]
    late = [("en", "rare words come late here")] * 12 + [("fr", "i  o  u " * 400)]
    return rows + late + [("en", None), ("en", ""), (None, " . ")] + rows[:5]


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_a_plain_count(spark, rows, shards):
    df = spark.createDataFrame([(*row, "extra") for row in rows], "lang string, text string, phrase string").repartition(4)
    found = sorted(tuple(r) for r in collocations(df, least=10, most=40, shards=shards).collect())
    assert found == plain_collocations(rows, 10, 40) and len(found) > 60


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counts_of_stored_documents_are_whole(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents")
    expected = {(lang, phrase, n) for lang, f in plain_counts(docs.select("lang", "text").collect()).items() for phrase, n in f.items() if n >= 30}
    found = frequent_phrases(docs, 30).filter(F.col("length") > 0)
    assert {(r.lang, r.phrase, r.n) for r in found.collect()} == expected
