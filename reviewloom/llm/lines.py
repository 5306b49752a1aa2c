"""Line duplicates found by sorting hashes, and dropped through small per-document bitmaps.

Every line becomes a row of hash, document and position. A range partitioning
over all three, unlike one by hash, also spreads the rows of a line that stands
in a large part of all documents. Sorted so, the rows of equal lines follow each
other, and one pass over each partition tells first occurrences from later ones.
Only lines at the borders of partitions need a second look. What comes back is a
bitmap of the lines to keep for each document that loses some; texts stay where
they are until it is applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewloom.llm.texts import documents
from reviewloom.session import ensure_checkpoint_dir

LINE = ["high", "low"]  # halves of a line's hash
ROW = ["doc", "text_key"]
SORTED = [*LINE, *ROW, "position"]


def _row_key() -> list[Column]:
    """The pair of numbers that names a document: its id, and a hash of id and text."""
    doc_id = F.col("doc_id").cast("long")
    return [F.coalesce(doc_id, F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(doc_id, "text").alias("text_key")]


def line_count(text: Column | str) -> Column:
    """Number of lines of a text; null and empty text have one, an empty one."""
    n = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return F.coalesce(n, F.lit(1)).cast("long")


def _line_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        digests, positions, sizes = [], [], []
        for text in batch["text"]:
            lines = text.encode().split(b"\n")
            sizes.append(len(lines))
            # Without arguments, strip() of bytes takes ASCII white space and lower() changes A-Z alone.
            for position, line in enumerate(lines):
                line = line.strip()
                if line:
                    digests.append(xxhash.xxh3_128_digest(line.lower()))
                    positions.append(position)
                else:
                    sizes[-1] -= 1
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        out = {"high": halves[:, 0], "low": halves[:, 1]}
        out |= {c: np.repeat(batch[c].to_numpy(np.int64), sizes) for c in [*ROW, "n_lines"]}
        yield pd.DataFrame(out | {"position": np.array(positions, np.int64)})


class _Runs:
    """Finds the repeated lines of one sorted partition.

    Emits rows to drop (``open`` false) and rows that other partitions decide on
    (``open`` true): those of the first and the last line, or a single one with
    ``enough`` where this partition has documents enough.
    """

    def __init__(self, min_docs: int, keep_first: bool):
        self.min_docs, self.keep_first = min_docs, keep_first
        self.held: pd.DataFrame | None = None  # of the line being read: all rows, or the first if known to repeat
        self.repeats = False
        self.at_border = True  # the line being read is the partition's first

    def _closed(self, is_last: bool) -> list[pd.DataFrame]:
        """What is left to say about the held line once its end is known."""
        held, border = self.held, self.at_border or is_last
        self.held, self.at_border = None, False
        if held is None:
            return []
        if border:
            return [held.assign(open=True, enough=self.repeats)]
        return [held.assign(open=False, enough=True)] if self.repeats and not self.keep_first else []

    def _hold(self, rows: pd.DataFrame, docs: int) -> list[pd.DataFrame]:
        self.held, self.repeats = rows, docs >= self.min_docs
        if not self.repeats:
            return []
        self.held = rows.iloc[:1]
        return [rows.iloc[1:].assign(open=False, enough=True)]

    def read(self, batch: pd.DataFrame) -> list[pd.DataFrame]:
        out = []
        if self.held is not None and self.repeats:
            same = np.logical_and(*(batch[c].to_numpy() == self.held[c].iloc[0] for c in LINE))
            n = int(same.sum())
            out.append(batch.iloc[:n].assign(open=False, enough=True))
            batch = batch.iloc[n:]
            if batch.empty:
                return out
            out += self._closed(False)
        elif self.held is not None:
            batch = pd.concat([self.held, batch], ignore_index=True)
        line, row = (batch[c].to_numpy() for c in (LINE, ROW))
        new_line = np.append(True, (line[1:] != line[:-1]).any(1))
        new_doc = new_line | np.append(True, (row[1:] != row[:-1]).any(1))
        begin = np.flatnonzero(new_line)
        docs = np.add.reduceat(new_doc.astype(np.int64), begin)
        if self.at_border and len(begin) > 1:
            out += self._hold(batch.iloc[: begin[1]], docs[0]) + self._closed(False)
            docs[0] = 0
        inside = np.repeat(docs >= self.min_docs, np.diff(np.append(begin, len(batch))))
        inside[begin[-1] :] = False
        if self.keep_first:
            inside &= ~new_line
        out.append(batch[inside].assign(open=False, enough=True))
        return out + self._hold(batch.iloc[begin[-1] :], docs[-1])

    def end(self) -> list[pd.DataFrame]:
        return self._closed(True)


def _bitmap(n_lines: int, dropped: np.ndarray) -> bytes:
    keep = np.ones(n_lines, np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes(), wbits=-15)


def repeated_lines(docs: DataFrame, min_docs: int = 2, keep_first: bool = True) -> DataFrame:
    """Bitmaps of the lines to keep, once lines found in at least ``min_docs`` documents are dropped.

    Lines are compared without ASCII white space at their ends and with A-Z in lower
    case; blank lines always stay. With ``keep_first`` the first occurrence stays, by
    document id and position. Returns (doc, text_key, n_dropped, keep) for documents
    that lose lines; :func:`without_lines` applies it.

    Null text has no lines. Rows without id count as documents of their own and come
    last; rows equal in id and text count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.length("text") > 0).select(*_row_key(), line_count("text").alias("n_lines"), "text")
    columns = ", ".join(f"{c} long" for c in [*LINE, *ROW, "n_lines", "position"])
    ordered = texts.mapInPandas(_line_rows, columns).repartitionByRange(*SORTED).sortWithinPartitions(*SORTED)

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = _Runs(min_docs, keep_first)
        for batch in batches:
            if len(batch):
                yield from runs.read(batch)
        yield from runs.end()

    found = ordered.mapInPandas(repeated, f"{columns}, open boolean, enough boolean").checkpoint()
    line = Window.partitionBy(*LINE)
    n_docs = F.size(F.collect_set(F.struct(*ROW)).over(line))
    is_first = F.row_number().over(line.orderBy(*ROW, "position")) == 1
    border = found.where("open").withColumns({"repeats": F.max("enough").over(line) | (n_docs >= min_docs), "is_first": is_first})
    border = border.where("repeats and not is_first" if keep_first else "repeats").select(found.columns)

    @F.pandas_udf("binary")
    def bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([_bitmap(n, d) for n, d in zip(n_lines, dropped)], dtype=object)

    dropped = found.where("not open").unionByName(border).groupBy(*ROW).agg(F.first("n_lines").alias("n_lines"), F.collect_set("position").alias("gone"))
    return dropped.select(*ROW, F.size("gone").cast("long").alias("n_dropped"), bitmap("n_lines", "gone").alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """Text with only the lines that ``keep`` marks; without a bitmap, the text as it is."""

    @F.pandas_udf("string")
    def kept(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
        def apply(text: str | None, bits: bytes | None) -> str | None:
            if bits is None:
                return None
            lines = text.split("\n")
            return "\n".join(compress(lines, np.unpackbits(np.frombuffer(zlib.decompress(bits, -15), np.uint8), count=len(lines)).tolist()))

        return pd.Series([apply(t, b) for t, b in zip(texts, bitmaps)], dtype=object)

    # Only texts that change travel to Python.
    return F.coalesce(kept(F.when(keep.isNotNull(), text), keep), text)


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Documents with ``text`` reduced to the lines to keep, and ``n_dropped``."""
    own = [c for c in docs.columns if c not in ("text", "n_dropped")]
    rows = docs.select(*_row_key(), F.struct(*own).alias("own"), "text").join(bitmaps, ROW, "left")
    return rows.select("own.*", kept_lines(F.col("text"), F.col("keep")).alias("text"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after lines found in ten or more documents are gone from all of them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    left = without_lines(docs.withColumn("n_lines", line_count("text")), repeated_lines(docs, min_docs=10, keep_first=False))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
