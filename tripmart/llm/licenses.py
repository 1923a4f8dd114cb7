"""License notices in texts, found by how well known notices help to compress them.

Texts that mention a license anywhere are cut into overlapping blocks. Each block is compressed with each
notice that shares words with it as a zstandard dictionary, and once with a dictionary that fits nothing. A
notice that saves too few bytes is out. The others are tried from the one that saves most, and count where
their wording agrees: few words may differ, none of them a name, a version or a "not", nor may one stand before
it. Words of a find are taken out before the next.

A null text has no notices. Whole texts are searched, whatever their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import Match, SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public license notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
            "by the Free Software Foundation"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as "
             "published by the Free Software Foundation"),
    ("AGPL", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
             "published by the Free Software Foundation"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "Licensed under GPLv2."),
    ("GPL-2.0", "Licensed under the GPLv2."),
    ("GPL-3.0", "Licensed under GPLv3."),
    ("GPL-3.0", "Licensed under the GPLv3."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EUPL", "Licensed under the EUPL."),
    ("EUPL", "European Union Public Licence"),
]

# Identifiers that source files name in a tag of their own.
TAGGED = """0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CC-BY-4.0
CC-BY-SA-4.0 EPL-2.0 EUPL-1.2 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 Unlicense Zlib""".split()

# Every notice has one of these.
TERM = re.compile(
    r"licen[sc]e|permission|redistribut|rights reserved|public domain|terms and conditions|\bCC[ -]?(?:BY|0)", re.IGNORECASE
)
BEFORE = 200  # characters before a notice that are searched for a "not"
WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
COMMON = frozenset("a and are as at by for in is of or that the this to under with work you".split())
# Words that may be added to a notice without changing which license it names or whether that applies.
HARMLESS = COMMON | frozenset(
    "above all also any be been below code documentation each either file files following has have hereby herein it "
    "its now our package program project software source such their these your".split()
)
NEGATED = re.compile(r"(?:\b(?:cannot|neither|never|no longer|nor|not)|n['’]t)(?:\s+(?:be|been|being|currently|now|the|yet))*\s+$", re.IGNORECASE)
TOLERATED = 0.1  # share of a notice's words that may differ
LEVEL = 3
BLOCK, OVERLAP = 70, 35  # words; the overlap is longer than any notice, so each is whole in some block
CHARS_PER_BYTE = 12  # a notice must save one byte for so many of its characters


def with_dictionary(text: str) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known)


@dataclass
class Notice:
    license: str
    text: str
    words: list[str] = field(init=False)
    needed: frozenset[str] = field(init=False)
    compressor: zstandard.ZstdCompressor = field(init=False)

    def __post_init__(self):
        self.words = WORD.findall(self.text.lower())
        self.needed = frozenset(self.words) - COMMON
        self.compressor = with_dictionary(" ".join(self.words))

    def shares_words(self, block: set[str]) -> bool:
        """Whether a block has half of the notice's own words, so that compressing it is worth the time."""
        return 2 * len(self.needed & block) >= len(self.needed)


@cache
def notices() -> list[Notice]:
    return [Notice(*row) for row in NOTICES] + [Notice(name, f"SPDX-License-Identifier: {name}") for name in TAGGED]


@cache
def unrelated() -> zstandard.ZstdCompressor:
    """Compresses with a dictionary that no text matches, for a fair comparison."""
    return with_dictionary("#" * 64)


def savings(block: list[str]) -> list[tuple[int, Notice]]:
    """Notices that help to compress a block, with the bytes that they save, most first."""
    present = set(block)
    tried = [notice for notice in notices() if notice.shares_words(present)]
    if not tried:
        return []
    raw = " ".join(block).encode()
    plain = len(unrelated().compress(raw))
    saved = [(plain - len(notice.compressor.compress(raw)), notice) for notice in tried]
    enough = [(gain, notice) for gain, notice in saved if gain >= max(1, len(notice.text) // CHARS_PER_BYTE - 2)]
    return sorted(enough, key=lambda row: -row[0])


def wording(notice: Notice, words: list[str], core: Match) -> tuple[int, int, list[str]] | None:
    """First and end position of a notice around its `core` in `words` and the differing words, if it is there."""
    low = max(0, core.b - core.a - len(notice.words) // 8)
    high = core.b - core.a + len(notice.words) + len(notice.words) // 8
    blocks = [b for b in SequenceMatcher(None, notice.words, words[low:high], autojunk=False).get_matching_blocks() if b.size]
    start, end = low + blocks[0].b, low + blocks[-1].b + blocks[-1].size
    kept = {i for block in blocks for i in range(block.a, block.a + block.size)}
    own = {low + i for block in blocks for i in range(block.b, block.b + block.size)}
    missing = [word for i, word in enumerate(notice.words) if i not in kept]
    added = [word for i, word in enumerate(words[start:end], start) if i not in own]
    few = len(missing) + len(added) <= TOLERATED * len(notice.words)
    return (start, end, missing + added) if few and COMMON.issuperset(missing) and HARMLESS.issuperset(added) else None


def places(notice: Notice, words: list[str]) -> Iterator[tuple[int, int, list[str]]]:
    """Every place of a notice in `words`, as `wording` gives it; the words there are replaced by empty ones."""
    differing = int(TOLERATED * len(notice.words))
    least = (len(notice.words) - differing) / (differing + 1)  # words that agree in a row in any accepted wording
    rest = list(words)
    while (core := SequenceMatcher(None, notice.words, rest, autojunk=False).find_longest_match()).size >= least:
        place = wording(notice, rest, core)
        start, end = place[:2] if place else (core.b, core.b + core.size)
        rest[start:end] = [""] * (end - start)
        if place:
            words[start:end] = rest[start:end]
            yield place


def negated(text: str, start: int) -> bool:
    """Whether the words right before a notice say that it does not apply."""
    return NEGATED.search(text[max(0, start - BEFORE) : start]) is not None


def find_notices(text: str | None) -> list[dict]:
    """License, span, bytes saved and differing words of each notice in a text, in text order."""
    if not text or not TERM.search(text):
        return []
    found = []
    spans = [match.span() for match in WORD.finditer(text)]
    words = [text[first:last].lower() for first, last in spans]
    for low in range(0, max(1, len(words) - OVERLAP), BLOCK - OVERLAP):
        block = words[low : low + BLOCK]
        for gain, notice in savings(block):
            for first, last, differing in places(notice, block):
                at = spans[low + first][0]
                if not negated(text, at):
                    found.append({"license": notice.license, "start": at, "differing": differing,
                                  "length": spans[low + last - 1][1] - at, "saved_bytes": gain})
        words[low : low + BLOCK] = block
    return sorted(found, key=lambda row: row["start"])


FOUND = "array<struct<license:string,start:int,length:int,saved_bytes:int,differing:array<string>>>"


def license_notices(text: Column) -> Column:
    """All notices of a text column; `start` and `length` count characters."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("length", pa.int32()),
                                   ("saved_bytes", pa.int32()), ("differing", pa.list_(pa.string()))]))
        return pa.array([find_notices(text.as_py()) for text in texts], kind)

    return find(text)


def scan_licenses(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice: id, license, span, bytes saved, differing words and the notice as written."""
    found = df.select(id_column, text_column, F.explode(license_notices(F.col(text_column))).alias("_notice"))
    return found.select(
        id_column,
        "_notice.*",
        F.substring(F.col(text_column), F.col("_notice.start") + 1, F.col("_notice.length")).alias("notice"),
    )
