"""Web archives (WARC): a writer that stores equal payloads once, and a reader that salvages damaged files.

The reader checks every record. Where a check fails it searches for the next
version line, or in compressed files the next member, that begins a valid
record, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.texts import PAGES
from reviewloom.session import run_folder
from reviewloom.sources.tables import read_table

VERSION = re.compile(rb"WARC/1\.\d\r\n")
GZIP = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
PART_BYTES = 1 << 16
RECORDS_PER_FILE = 5_000  # keeps files far below the size that one task can hold


def with_originals(pages: DataFrame, least_bytes: int = 1_000) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to`` for pages of (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id keeps its payload; ``refers_to`` names it on the others. Null
    html is an empty payload. Repeated rows all stay.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("payload"))
    digest = F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload"))
    first = rows.select("page_id", digest.alias("digest")).where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    # Stored first, so that Spark knows its size: if it is small, the payloads need no shuffle.
    stored = run_folder(pages.sparkSession, "originals")
    first.where("n > 1").select("digest", "original").write.parquet(stored)
    # Pages too small to have a digest get keys of their own, which match nothing and spread over all tasks.
    key = F.coalesce(digest, F.concat(F.lit("small "), F.xxhash64("page_id", "url").cast("string")))
    joined = rows.withColumn("digest", key).join(pages.sparkSession.read.parquet(stored), "digest", "left")
    return joined.select("page_id", "url", "payload", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))


def _record() -> Column:
    """One record without its last line break, from the columns that ``with_originals`` gives."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace("url", r"[\r\n]", ""),
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.sha1("payload"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit(END.decode()),
        block,
        F.lit("\r\n"),
    )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page into WARC files in a new ``folder``; Spark commits whole files only."""
    records = with_originals(pages).select(_record().alias("value"))
    records.write.option("lineSep", "\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


@dataclass
class Record:
    """A valid record: where it lies, its header fields in lower case, and its content."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def _digest(value: str) -> bytes | None:
    """The bytes of a SHA-1 digest written in hexadecimal or base 32; None for other kinds."""
    kind, _, text = value.partition(":")
    if kind.lower() != "sha1" or len(text) not in (32, 40):
        return None
    try:
        return bytes.fromhex(text) if len(text) == 40 else base64.b32decode(text.upper())
    except ValueError:
        return b""


def payload_of(fields: dict[str, str], block: bytes) -> tuple[bytes, dict[str, str]]:
    """A record's payload, behind its HTTP header if it has one, and that header's fields."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block, {}
    head, _, payload = block.partition(END)
    return payload, _fields(head)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, colon, v in pairs if colon}


def _parse(data: bytes, at: int) -> Record | str:
    """The record that begins at a place, or what is wrong with it."""
    if not VERSION.match(data, at):
        return "no version line"
    head_end = data.find(END, at)
    if head_end < 0:
        return "header does not end"
    fields = _fields(data[at:head_end])
    if not fields.get("warc-type") or not fields.get("warc-record-id"):
        return "no type or id"
    if not fields.get("content-length", "").isdigit():
        return "no content length"
    begin = head_end + len(END)
    end = begin + int(fields["content-length"])
    if data[end : end + 4] != END:
        return "content length does not fit"
    block = data[begin:end]
    stated = _digest(fields.get("warc-payload-digest", ""))
    if stated is not None and fields.get("warc-type") != "revisit" and hashlib.sha1(payload_of(fields, block)[0]).digest() != stated:
        return "payload differs from its digest"
    return Record(at, end + 4, fields, block)


def _plain(data: bytes) -> Iterator[Record | tuple[int, int, str]]:
    """Records of uncompressed data in order, and gaps as (start, end, reason)."""
    at = 0
    while at < len(data):
        found = _parse(data, at)
        if isinstance(found, Record):
            yield found
            at = found.end
            continue
        start, reason = at, found
        while isinstance(found, str):
            line = VERSION.search(data, at + 1)
            if not line:
                at = len(data)
                break
            at = line.start()
            found = _parse(data, at)
        yield start, at, reason


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What comes out of the compressed member at a place, where reading stopped, and what is wrong with it.

    The file is fed in small parts, so that the work fits the member and not the rest of the file.
    At an error the part is fed again byte by byte, which gives all that precedes the error.
    """
    view, member, out = memoryview(data), zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            return b"".join(out), at, "member is cut off"
        part, before = view[at : at + PART_BYTES], member.copy()
        try:
            out.append(member.decompress(part))
        except zlib.error:
            try:
                for at in range(at, at + len(part)):
                    out.append(before.decompress(view[at : at + 1]))
            except zlib.error:
                pass
            return b"".join(out), at, "damaged member"
        at += len(part)
    return b"".join(out), at - len(member.unused_data), None


def _proven(record: Record) -> bool:
    """Whether the record's own digest was compared with its payload."""
    return record.fields.get("warc-type") != "revisit" and bool(_digest(record.fields.get("warc-payload-digest", "")))


def salvage(data: bytes) -> Iterator[Record | tuple[int, int, str]]:
    """All valid records of a WARC file, plain or compressed by member, and the gaps between them.

    Places are bytes of the file as stored; records of a compressed member all
    have the member's place. A member that is cut off still gives its records
    before the cut. One that fails its check gives those that their own digest
    proves, as wrong bytes may come out before the error shows; each of the others
    is reported as a gap. Then the search goes on for the next member.
    """
    if not data.startswith(GZIP) and (VERSION.search(data) or GZIP not in data):
        yield from _plain(data)
        return
    at, lost, reason = 0, None, "damaged member"
    while at < len(data):
        text, end, wrong = _member(data, at) if data.startswith(GZIP, at) else (b"", at, "damaged member")
        found = list(_plain(text)) if VERSION.match(text) or not wrong else []
        if wrong and found and not isinstance(found[-1], Record):
            found.pop()  # the record that the damage hit lies in the gap reported below
        if lost is not None and (found or not wrong):
            yield lost, at, reason
            lost = None
        for one in found:
            if not isinstance(one, Record):
                yield at, end, one[2]
            elif wrong == "damaged member" and not _proven(one):
                yield at, end, "record without proof in a damaged member"
            else:
                yield Record(at, end, one.fields, one.block)
        if not wrong:
            at = end
            continue
        if lost is None:
            lost, reason = end if found else at, wrong
        at = data.find(GZIP, at + 1)
        at = len(data) if at < 0 else at
        lost = min(lost, at)
    if lost is not None:
        yield lost, at, reason


SCHEMA = (
    "file string, start long, end long, gap string, record_type string, record_id string, uri string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under a path, and the gaps where bytes had to be given up.

    A gap has its reason in ``gap`` and nulls from ``record_type`` on; for records
    ``gap`` is null. ``payload_bytes`` and ``payload_digest`` (SHA-1, lower-case
    hexadecimal) describe the full payload, also for revisits, which carry none.
    Each file is read whole by one task.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for found in salvage(data):
                    if not isinstance(found, Record):
                        rows.append((file, *found, *[None] * 7))
                        continue
                    payload, http = payload_of(found.fields, found.block)
                    kind = found.fields.get("warc-type")
                    size, digest = len(payload), None
                    if kind == "revisit":
                        length = http.get("content-length", "")
                        size = int(length) if length.isdigit() else None
                        digest = _digest(found.fields.get("warc-payload-digest", ""))
                    digest = digest.hex() if digest else None if kind == "revisit" else hashlib.sha1(payload).hexdigest()
                    rows.append(
                        (file, found.start, found.end, None, kind, found.fields.get("warc-record-id"), found.fields.get("warc-target-uri"))
                        + (found.fields.get("warc-refers-to"), payload, size, digest)
                    )
                    if len(rows) == 500:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(read, SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")], dtype=object)
    return frame.astype({"start": "Int64", "end": "Int64", "payload_bytes": "Int64"})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC files and read back from them."""
    folder = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, PAGES), folder)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return (
        read_archives(spark, folder)
        .where("gap is null")
        .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
    )
