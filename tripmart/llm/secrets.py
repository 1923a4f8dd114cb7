"""Secrets in texts, told apart from examples by how many owners have them.

Three forms are always reported: values assigned to a name such as `password`, access key ids, and long
hexadecimal strings. Any other long string that looks random is a candidate. Keys in manuals and tutorials
are copied by many owners, whereas a working credential stays with its own. So the hashes of all found
values are counted over the whole corpus by distinct repositories and owners. A value with few owners is
live; candidates without a known form are worth reporting only then.

A null text has no secrets, a null owner or repository counts as one without a name.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage, fresh_name, sized

# Forms of secrets, in the order in which those that start together are listed: the pattern, the group that
# holds the value, and the fewest characters of a value. Shorter matches use up their text and are dropped.
FORMS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
UNNAMED = "random"
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LEAST_BITS = 3.5  # Shannon entropy of a random string, per character
EXAMPLE_OWNERS = 5  # a value with so many owners is a copied example

FOUND = "array<struct<start:int,end:int,kind:string,hash:binary>>"
SECRETS = "array<struct<start:int,end:int,kind:string,live:boolean,owners:bigint,repositories:bigint>>"


def looks_random(value: str) -> bool:
    """Whether a string mixes capitals, small letters and digits without much repetition."""
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(share * math.log2(share) for share in shares) >= LEAST_BITS


def find_spans(text: str) -> list[tuple[int, int, str, bytes]]:
    """Start, end, form and hash of the value of every candidate, in order."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        found += [(m.start(), rank, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    known = sorted((start, end) for start, _, end, _, _ in found)
    at = 0
    for match in RANDOM.finditer(text):
        while at < len(known) and known[at][1] <= match.start():
            at += 1
        if not (at < len(known) and known[at][0] < match.end()) and looks_random(match[0]):
            found.append((match.start(), len(FORMS), match.end(), UNNAMED, match[0]))
    return [(start, end, kind, hashlib.sha256(value.encode()).digest()[:16]) for start, _, end, kind, value in sorted(found)]


def _candidates(text: Column) -> Column:
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[dict(zip(("start", "end", "kind", "hash"), span)) for span in find_spans(text.as_py() or "")] for text in texts]
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("hash", pa.binary())])
        return pa.array(spans, pa.list_(kind))

    return scan(text)


def _examples(values: DataFrame, example_owners: int) -> DataFrame:
    """Hashes of values that many owners have, with the number of their owners and repositories."""
    owned = values.select("hash", "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count("*").alias("n"))
    counted = owned.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    return counted.filter(F.col("owners") >= example_owners)


def scan_secrets(
    df: DataFrame, text_column: str = "text", owner_column: str = "owner", repository_column: str = "repository",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Every row without its text and with `secrets`, an array in the order of the text.

    Each has `start`, `end` (exclusive, in code points), `kind`, `live`, and for copied examples the number of
    `owners` and `repositories` (null otherwise). A column of `df` named `secrets` is replaced.
    """
    row, others = fresh_name(df, "_row"), [c for c in df.columns if c not in (text_column, "secrets")]
    kept = F.struct(*[F.col(f"`{c}`") for c in others])
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
             ((owner_column, "owner"), (repository_column, "repository"))]
    scanned = cut_lineage(df.select(
        F.monotonically_increasing_id().alias(row), kept.alias("kept"), *named, _candidates(F.col(text_column)).alias("found")
    ))
    values = scanned.select(row, "owner", "repository", F.explode("found").alias("span")).select("*", "span.hash")
    judged = values.join(sized(_examples(values, example_owners)), "hash", "left")
    secret = F.struct("span.start", "span.end", "span.kind", F.col("owners").isNull().alias("live"), "owners", "repositories")
    order = {kind: rank for rank, kind in enumerate([*FORMS, UNNAMED])}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("span.kind")]
    per_row = judged.groupBy(row).agg(F.array_sort(F.collect_list(F.struct("span.start", rank.alias("rank"), secret.alias("secret")))).alias("sorted"))
    found = F.coalesce(F.transform("sorted", lambda s: s["secret"]), F.array().cast(SECRETS)).alias("secrets")
    return scanned.select(row, "kept").join(per_row, row, "left").select("kept.*", found)
