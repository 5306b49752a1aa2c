"""Byte-pair encoding and decoding over a trie of distinct words.

The greedy merge result of a word is fixed by one fact per prefix: the last
token of that prefix's encoding. A token may follow another exactly when the
two, joined and encoded, come apart again at the same place. So each trie node
stores only its last token, found from the states above it, and every word
below a node shares them. Words are visited in sorted order, which is the
depth-first order of their trie: the path to the current node is a stack, cut
back to the prefix that the next word shares.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.texts import chunks, documents

# Splits text into the words within which merges happen (byte-level vocabularies of 50,257 ids).
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# The same split for text of ASCII characters only, which is most text and quicker to match.
ASCII_PATTERN = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)

# Words, stretches between spaces and token pairs remembered by one worker; beyond
# these the memory starts afresh.
MAX_WORDS = 1_000_000
MAX_PAIRS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes and decodes texts with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = functools.lru_cache(None)(lambda s: bytes(letters[c] for c in s))
        self.ids = {as_bytes(s): i for s, i in spec["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        # Each pair that merges: its rank, and the id it becomes.
        self.merges = {(self.ids[as_bytes(a)], self.ids[as_bytes(b)]): (r, self.ids[as_bytes(a + b)]) for r, (a, b) in enumerate(merges)}
        self.bytes_of: dict[int, bytes] = {i: b for b, i in self.ids.items()}
        # Every ending of a token, with its id if it is a token itself, else -1.
        self.endings = {b[k:]: -1 for b in self.ids for k in range(1, len(b))} | self.ids
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: s.encode() for s, i in self.special.items()}
        # All token texts in one array, with where each id's text begins and how long it is.
        texts = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array([*map(len, texts), 0])  # the last stands for unknown ids
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}  # what stands between two single spaces, the first included
        self.pairs: dict[tuple[int, int], bool] = {}

    def _merge(self, text: bytes) -> list[int]:
        """Plain greedy merging; used only to learn whether two tokens stay apart."""
        ids = [self.ids[text[i : i + 1]] for i in range(len(text))]
        none, get = (1 << 60, 0), self.merges.get
        while len(ids) > 1:
            found = [get(p, none) for p in zip(ids, ids[1:])]
            first = min(found)
            if first is none:
                break
            at = found.index(first)
            ids[at : at + 2] = [first[1]]
        return ids

    def _apart(self, left: int, right: int) -> bool:
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = known = self._merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return known

    def learn(self, words: Iterable[str]) -> None:
        """Walk the trie of ``words`` depth first and remember each word's encoding."""
        endings, pairs, pack = self.endings.get, self.pairs, struct.pack
        last, start = [-1], [0]  # of each prefix on the path: its last token, and where that begins
        before = b""
        for text, word in sorted([(w.encode(), w) for w in words]):
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], start[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                begin = end - 1
                while True:
                    token = endings(text[begin:end])
                    if token is None:
                        raise ValueError("the vocabulary lacks a byte of the text")
                    if token >= 0:
                        if not begin:
                            break
                        apart = pairs.get((last[begin], token))
                        if apart or apart is None and self._apart(last[begin], token):
                            break
                    begin -= 1
                last.append(token)
                start.append(begin)
            out, end = [], len(text)
            while end:
                out.append(last[end])
                end = start[end]
            out.reverse()
            self.words[word] = pack(f"<{len(out)}I", *out)
            before = text

    def _words(self, text: str) -> list[str]:
        return (ASCII_PATTERN if text.isascii() else WORD_PATTERN).findall(text)

    def _split(self, text: str) -> tuple[list[list[str] | int], list[str]]:
        """Runs of words and the ids of special tokens between them; then stretches that follow single spaces.

        A single space always begins a word, so what follows one is encoded the
        same wherever it stands. Text with runs of spaces or special tokens is
        split into words throughout.
        """
        if self.at_special is not None and self.at_special.search(text):
            return [self.special[p] if p in self.special else self._words(p) for p in self.at_special.split(text)], []
        if "  " in text:
            return [self._words(text)], []
        head, space, rest = text.partition(" ")
        return [self._words(head)], rest.split(" ") if space else []

    def _remember(self, words: set[str], stretches: set[str]) -> None:
        """Learn what of ``words`` is new, and ``stretches``, none of which is known yet."""
        parts = {s: self._words(" " + s) for s in stretches}
        words = words.union(*parts.values())
        if len(self.words) + len(words) > MAX_WORDS:
            self.words.clear()
        self.learn(words - self.words.keys())
        known = self.words.__getitem__
        self.stretches.update({s: b"".join(map(known, p)) for s, p in parts.items()})

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        for part in chunks(texts):
            if len(self.stretches) > MAX_WORDS:
                self.stretches.clear()
            split = [self._split(t) for t in part]
            found = [list(map(self.stretches.get, rest)) for _, rest in split]
            new = {s for (_, rest), ids in zip(split, found) if None in ids for s, i in zip(rest, ids) if i is None}
            self._remember({w for doc, _ in split for run in doc if not isinstance(run, int) for w in run}, new)
            word, stretch = self.words.__getitem__, self.stretches.__getitem__
            for (doc, rest), ids in zip(split, found):
                begun = [struct.pack("<I", run) if isinstance(run, int) else b"".join(map(word, run)) for run in doc]
                yield b"".join(begun) + b"".join(map(stretch, rest) if None in ids else ids)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that form no character become U+FFFD, unknown ids nothing."""
        tokens = np.minimum(np.frombuffer(ids, "<u4"), len(self.lengths) - 1)
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        at = np.repeat(self.begins[tokens] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.letters[at].tobytes().decode("utf-8", "replace")


@functools.lru_cache(2)
def encoder(path: str) -> TrieEncoder:
    """One encoder per worker process and tokenizer file."""
    return TrieEncoder(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Column of packed ids (binary, four little-endian bytes per id) of whole texts.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor
    can read. Null and empty text give no ids.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder(tokenizer)
        for batch in batches:
            yield pd.Series(list(model.encode(batch)), dtype=object)

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """Column of texts for packed ids; null ids give null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder(tokenizer)
        for batch in batches:
            yield pd.Series([None if x is None else model.decode(x) for x in batch], dtype=object)

    return texts(ids)


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts and digests of ids and decoded text, per document.

    Encodes and decodes in one pass, so the ids never leave the task. Null text
    counts as empty; repeated rows each give a row; other columns are ignored.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = encoder(tokenizer)
        for batch in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(model.decode(ids).encode()).hexdigest())
                for ids in model.encode(batch)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return round_trip(documents(spark, data_dir), default_tokenizer())
