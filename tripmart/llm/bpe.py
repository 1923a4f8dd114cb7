"""Byte-pair encoding and decoding with a published vocabulary.

Words are encoded by speculation: the longest vocabulary entry is taken again and again from the
left. That is the exact result if no two neighbouring tokens would have merged across their border,
which is tested for all new words of a batch at once with array operations. Only the words that fail
the test are merged pair by pair. Encoded words are remembered in a bounded cache.

A null text counts as empty and has no tokens. Strings of special tokens inside a text become those
tokens, as in the library that defines the vocabulary files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.common import slices

NEVER = np.iinfo(np.int32).max
CACHED_CHUNKS = 500_000
SLICE_BYTES = 5 << 20  # text that a task encodes at once


class MergeTable:
    """Vocabulary, ranked merges and a prefix tree of a byte-pair model that marks the ends of words."""

    END = 32  # a blank never occurs inside a word, so it stands for the mark in word bytes

    def __init__(self, model: dict):
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        size = len(ids)
        self.left, self.right = np.zeros(size, np.int32), np.zeros(size, np.int32)
        self.made = np.full(size, -1, np.int32)  # rank of the merge that makes a token
        pairs, ranks = [], []
        for rank, pair in enumerate(model["merges"]):
            first, second = pair.split(" ") if isinstance(pair, str) else pair
            a, b, merged = ids[first], ids[second], ids[first + second]
            pairs.append(a * size + b)
            ranks.append(rank)
            if self.made[merged] < 0:
                self.left[merged], self.right[merged], self.made[merged] = a, b, rank
        order = np.argsort(pairs)
        self._pairs, self._ranks = np.array(pairs, np.int64)[order], np.array(ranks, np.int32)[order]

        steps: dict[int, int] = {}  # node * 256 + byte -> node
        token_at = {0: -1}
        for name, token in ids.items():
            node = 0
            for byte in letters_to_bytes(name.removesuffix(suffix)) + b" " * name.endswith(suffix):
                node = steps.setdefault(node * 256 + byte, len(steps) + 1)
            token_at[node] = token
        self._steps = np.array(sorted(steps), np.int64)
        self._next = np.array([steps[step] for step in self._steps.tolist()], np.int32)
        self._token = np.array([token_at.get(node, -1) for node in range(len(steps) + 1)], np.int32)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbours, whether merging by rank leaves their border in place.

        The history of both tokens is undone, latest merge first. At every moment the two parts at
        the border must have no merge that was due before either was absorbed into a longer part.
        """
        apart = np.ones(len(a), bool)
        rows = np.arange(len(a))
        until_a = np.full(len(a), NEVER, np.int32)
        until_b = until_a.copy()
        while len(rows):
            pairs = a.astype(np.int64) * len(self.made) + b
            at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
            due = np.where(self._pairs[at] == pairs, self._ranks[at], NEVER)
            crossed = (due < until_a) & (due <= until_b)
            apart[rows[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~crossed & ((made_a >= 0) | (made_b >= 0))
            rows, a, b, made_a, made_b = rows[go], a[go], b[go], made_a[go], made_b[go]
            undo_b = made_b >= made_a
            until_a = np.where(undo_b, until_a[go], made_a)
            until_b = np.where(undo_b, made_b, until_b[go])
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return apart

    def propose(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest vocabulary entries from the left, for all words side by side.

        `text` holds the bytes of the words, each followed by a blank. Returns the tokens of all
        words in order, and for each token the position of its word in `starts`.
        """
        word, at = np.arange(len(starts)), starts.copy()
        node, token, resume = np.zeros(len(word), np.int64), np.full(len(word), -1, np.int32), starts.copy()
        tokens, owners = [], []
        while len(word):
            step = node * 256 + text[at]
            found = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
            go = self._steps[found] == step
            node = np.where(go, self._next[found], 0)
            ended = go & (text[at] == self.END)
            at = at + go
            # The last letter belongs to the mark, so no token may end between the two.
            usable = go & (self._token[node] >= 0) & (ended | (text[np.minimum(at, len(text) - 1)] != self.END))
            token, resume = np.where(usable, self._token[node], token), np.where(usable, at, resume)
            stop = ~go | ended
            tokens.append(token[stop])
            owners.append(word[stop])
            at, node = np.where(stop, resume, at), np.where(stop, 0, node)
            if (done := stop & (text[resume - 1] == self.END) & (resume > starts[word])).any():
                word, at, node, token, resume = (x[~done] for x in (word, at, node, token, resume))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(tokens)[order], owner[order]

    def encode(self, words: list[bytes], merge: Callable[[bytes], list[int]]) -> list[bytes]:
        """Token ids of each word as 32-bit integers; `merge` applies a word's merges in order."""
        text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        starts = np.cumsum([0] + [len(word) + 1 for word in words[:-1]])
        tokens, owner = self.propose(text, starts)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        failed = owner[inside[~self.stay_apart(tokens[inside], tokens[inside + 1])]]
        raw = tokens.tobytes()
        ends = (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        found = [raw[a:b] for a, b in zip(ends, ends[1:])]
        for i in np.unique(failed).tolist():
            found[i] = np.array(merge(words[i]), np.int32).tobytes()
        return found


def byte_letters() -> str:
    """The printable letter that stands for each byte value in published byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other values for U+0100 and up.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(value if value in printable else next(others)) for value in range(256))


LETTERS = byte_letters()
TO_LETTER = dict(enumerate(LETTERS))
TO_BYTE = {ord(letter): value for value, letter in enumerate(LETTERS)}


def letters_to_bytes(name: str) -> bytes:
    return name.translate(TO_BYTE).encode("latin-1")


def bytes_to_letters(word: bytes) -> str:
    return word.decode("latin-1").translate(TO_LETTER)


class TokenCache:
    """Remembered token ids of text chunks, which are looked up once for each batch of texts."""

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]], most_chunks: int):
        self._learn, self._most, self._known = learn, most_chunks, {}

    def tokens(self, chunked: pa.ListArray) -> list[np.ndarray]:
        """Token ids of each list of chunks, from the ids of its distinct chunks."""
        coded = chunked.flatten().dictionary_encode()
        chunks = coded.dictionary.to_pylist()
        if len(self._known) > self._most:  # forget all but the words in use, which hold the frequent ones
            self._known = {chunk: self._known[chunk] for chunk in chunks if chunk in self._known}
        new = [chunk for chunk in chunks if chunk not in self._known]
        self._known.update(zip(new, self._learn(new) if new else ()))
        raw = [self._known[chunk] for chunk in chunks]
        ends = np.cumsum([0, *map(len, raw)], dtype=np.int64) // 4
        each = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(raw), np.int32)).take(coded.indices)
        borders = each.offsets.to_numpy()[chunked.offsets.to_numpy() - chunked.offsets[0].as_py()].tolist()
        flat = each.values.to_numpy()
        return [flat[a:b] for a, b in zip(borders, borders[1:])]


class Codec:
    """Encodes texts to token ids and back, as one vocabulary file defines it.

    The file lower-cases texts, drops white space and cuts words into letters, digits and other
    signs. Chunks of Latin letters are cut here; all others by the library that reads the file.
    """

    LATIN = regex.compile(r"[\x21-\x7e\xa1-\u024f]+")
    WORD = regex.compile(r" |'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        self.table = MergeTable(definition["model"])
        self._library = Tokenizer.from_file(path)
        self._special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        names = definition["model"]["vocab"] | self._special
        self._names = np.empty(max(names.values()) + 1, object)
        for name, i in names.items():
            self._names[i] = name
        self._cache = TokenCache(self._learn, CACHED_CHUNKS)

    def _merge(self, word: bytes) -> list[int]:
        return [token.id for token in self._library.model.tokenize(bytes_to_letters(word))]

    def _library_words(self, chunk: str) -> list[bytes]:
        normal = self._library.normalizer.normalize_str(chunk)
        return [letters_to_bytes(word) for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]

    def _learn(self, chunks: list[str]) -> list[bytes]:
        latin = [bool(self.LATIN.fullmatch(chunk)) for chunk in chunks]
        joined = " ".join([chunk for chunk, plain in zip(chunks, latin) if plain]).lower()
        words: list[list[bytes]] = [[]]
        for word in self.WORD.findall(joined):
            if word == " ":
                words.append([])
            else:
                words[-1].append(word.encode())
        plain_words = iter(words)
        words = [next(plain_words) if plain else self._library_words(chunk) for chunk, plain in zip(chunks, latin)]
        distinct = list(set(chain.from_iterable(words)))
        tokens = dict(zip(distinct, self.table.encode(distinct, self._merge))) if distinct else {}
        special = {name: np.int32(i).tobytes() for name, i in self._special.items()}
        return [special.get(chunk) or b"".join([tokens[w] for w in own]) for chunk, own in zip(chunks, words)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text.

        Texts are cut at ASCII white space, which no token crosses, and around special tokens.
        """
        texts = pc.fill_null(texts, "")
        for name in self._special:
            texts = pc.replace_substring(texts, name, f" {name} ")
        return self._cache.tokens(pc.ascii_split_whitespace(texts))

    def decode(self, ids: np.ndarray) -> str:
        """The names of the tokens, joined by blanks: what a vocabulary without a decoder defines."""
        return " ".join(self._names[ids].tolist())


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec for each Python process, so that its cache serves all tasks that run there."""
    return Codec(path)


def encode_text(text: Column, path: str) -> Column:
    """Token ids of a text column as `array<int>`; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found: list[np.ndarray] = []
        for part in slices(texts, SLICE_BYTES):
            found += codec(path).encode(part)
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.array([], np.int32))

    return encode(text)


def decode_tokens(ids: Column, path: str) -> Column:
    """The text of an `array<int>` column of token ids; a null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array(
            ["" if not ids.is_valid else codec(path).decode(ids.values.to_numpy()) for ids in arrays], pa.string()
        )

    return decode(ids)
