"""Shared pieces of the text operators: tables, unsigned folds and chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
EMBEDDINGS = "embeddings"

# Characters worked on at once inside a task, whatever the number of rows in a batch.
CHUNK_CHARS = 2_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in order, in lists of about ``CHUNK_CHARS`` characters; null counts as empty.

    One text is never divided, so a single very long text forms its own chunk.
    """
    part: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and size + len(text) > CHUNK_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_ODD = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 16  # bytes hashed at once; longer only where one word is


class _WordHasher:
    """64-bit hashes of words from running sums over the bytes of a text.

    A byte adds its random value times a power that depends on its place; the sum
    over a word, divided by the power at its beginning, is the same anywhere.
    """

    def __init__(self):
        self.bytes = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, np.uint64)
        self.bytes[SPACES] = 0
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        size = max(length, 2 * _SEGMENT)
        steps = np.full(size, _ODD, np.uint64), np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
        for x in steps:
            x[0] = 1
        self.powers, self.inverses = map(np.cumprod, steps)

    def segment(self, raw: np.ndarray) -> np.ndarray:
        if len(raw) >= len(self.powers):
            self._grow(len(raw) + 1)
        inside = ~SPACES[raw]
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begin, end = edge[::2], edge[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.bytes[raw] * self.powers[: len(raw)])])
        h = (sums[end] - sums[begin]) * self.inverses[begin]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


_hasher = _WordHasher()


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words in order: what ASCII white space separates, with A-Z in lower case."""
    raw = np.frombuffer(text.encode().lower(), np.uint8) if isinstance(text, str) else np.zeros(0, np.uint8)
    parts, begin = [], 0
    while begin < len(raw):
        end = begin + _SEGMENT
        if end < len(raw):
            spaces = np.flatnonzero(SPACES[raw[begin:end]])
            if len(spaces):
                end = begin + int(spaces[-1]) + 1
            else:
                after = np.flatnonzero(SPACES[raw[end:]])
                end = end + int(after[0]) if len(after) else len(raw)
        parts.append(_hasher.segment(raw[begin:end]))
        begin = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
