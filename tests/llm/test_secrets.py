"""Secrets against a plain scan of the same texts. All credentials here are made up for the tests."""

import hashlib
import re

import pytest

from tripmart.llm import jobs
from tripmart.llm.common import read_table
from tripmart.llm.secrets import scan_secrets

SCHEMA = "doc_id long, text string, owner string, repository string, secrets string, hash string"
COPIED, OWN = "Xk29fLq0ZpW71mNbR5tY", "Qz81hVd4JsE60cGuA3oP"
KEY, HEX = "AKIA" + "Z7" * 9, "0123456789abcdef" * 2


def plain_base(text):
    """Spans of the three known forms, by pattern as written and a check of length."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [span for _, _, span in sorted(spans)]


@pytest.fixture(scope="module")
def found(spark):
    texts = [
        (0, f'🔑 Password = "hunter22" and {KEY}, {HEX}', "ann", "ann/a"), (1, "password = token: abcdefgh; ſecret=abcdefg", "ann", "ann/b"),
        (2, None, None, None), (3, "", "bob", "bob/a"), (4, f"mine {OWN} here", "bob", "bob/a"), (5, f"again {OWN}", "bob", "bob/b"),
        (6, f"{KEY} " * 3000 + "x" * 100_000, "ann", "ann/a"), (6, "token=" + HEX, "ann", "ann/a"), (6, "token=" + HEX, "ann", "ann/a"),
        *[(10 + i, f"see {COPIED} or token={COPIED}", f"owner{i}", f"owner{i}/docs") for i in range(6)],
    ]
    df = spark.createDataFrame([(*row, "old", "extra") for row in texts], SCHEMA).repartition(4)
    return texts, scan_secrets(df).collect()


def test_known_forms_equal_a_plain_scan(found):
    texts, rows = found
    got = sorted((r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets if s.kind != "random"]) for r in rows)
    assert got == sorted((i, plain_base(text or "")) for i, text, _, _ in texts)
    assert {r.hash for r in rows} == {"extra"}


def test_values_of_many_owners_are_examples(found):
    live = {r.doc_id: [(s.kind, s.live, s.owners, s.repositories) for s in r.secrets] for r in found[1]}
    assert live[4] == live[5] == [("random", True, None, None)]
    assert live[10] == [("random", False, 6, 6), ("assign", False, 6, 6)]


def test_no_rows(spark):
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_digests_of_stored_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expected = []
    for row in read_table(spark, folder, "documents").collect():
        spans = plain_base(row.text or "")
        counts = [sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")]
        expected.append((row.doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    result = jobs.find_secrets(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in result) == sorted(expected)
    assert all(r.spans.count(":") // 2 >= r.n_assign + r.n_access + r.n_hex for r in result)
