"""Packing tokenized documents into training sequences by bounded-space best fit.

Each task packs the documents it reads, chunk by chunk and the longest rest
first, into sequences of a fixed length. A fixed number of sequences is open at
a time, found through a bitset whose bit f says that one with f free places is
open; a piece goes where it leaves the least room, and when another sequence
must open, the fullest one closes. Nothing is shuffled, and a repeated task gives its own sequences again.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.bpe import WORD_PATTERN, byte_letters, default_tokenizer
from reviewloom.llm.texts import chunks, documents

PIECES = "piece int, start long, length long, ids binary, sequence_id long, offset long"


class BestFit:
    """Open sequences by free space; at most ``open_bins`` at once."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free = 0  # bit f: a sequence with f free places is open
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = self.made = 0

    def _take(self, free: int) -> int:
        number = self.at[free].pop()
        if not self.at[free]:
            self.free &= ~(1 << free)
        self.count -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of 1 to ``capacity`` tokens."""
        fits = self.free >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            if size < self.capacity and self.count == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            free, number = self.capacity, self.made
            self.made += 1
        if left := free - size:
            self.at[left].append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.capacity - free


@functools.lru_cache(2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, special tokens included."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in s): i for s, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN.pattern, mergeable_ranks=ranks, special_tokens=special)


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, open_bins: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of every whole text with their place in sequences of ``capacity`` tokens.

    A document is its ids followed by ``end_id``; null or empty text is that id
    alone. Only documents longer than a sequence are cut, into full sequences
    behind a first piece that takes what is left over. Returns the id column
    (null and repeated ids stay), piece (from 0), start (tokens of the document
    before it), length, ids (little-endian unsigned 32-bit), sequence_id and
    offset; pieces fill a sequence from 0 without gaps. Other columns are
    ignored, and no rows give no rows.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(tokenizer_path).encode_to_numpy
        bins = BestFit(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, at = batch["id"], 0
            for part in chunks(batch["text"]):
                tokens = [np.append(encode(text, allowed_special="all"), end_id).astype("<u4") for text in part]
                places = {}
                for row in sorted(range(len(part)), key=lambda r: -((len(tokens[r]) - 1) % capacity)):
                    places[row] = bins.place((len(tokens[row]) - 1) % capacity + 1)
                rows = []
                for row, ids_of in enumerate(tokens):
                    start, end, piece = 0, (len(ids_of) - 1) % capacity + 1, 0
                    while start < len(ids_of):
                        number, offset = places[row] if not piece else bins.place(capacity)
                        rows.append((ids.iat[at + row], piece, start, end - start, ids_of[start:end].tobytes(), first + number, offset))
                        start, end, piece = end, end + capacity, piece + 1
                at += len(part)
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids", "sequence_id", "offset"]).astype({"id": ids.dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(packed, f"id {kind}, {PIECES}")
    return pieces.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = pack(documents(spark, data_dir), default_tokenizer())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
