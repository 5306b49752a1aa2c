"""Archives survive damage, and the pipeline's stages keep and drop the right documents."""

from __future__ import annotations

import gzip
import hashlib
import time

import corpus_pipeline
from pyspark.sql import functions as F

from reviewloom.llm import warc
from reviewloom.llm.texts import documents
from reviewloom.session import run_folder


def pages(spark):
    body = "<p>same</p>" * 200
    rows = [(1, "http://a", body), (2, "http://b", body), (3, None, None), (4, "http://c", "short"), (5, "http://d", "short"), (6, "http://e", "WARC/1.1\r\n\r\nü")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def stored(spark) -> bytes:
    folder = run_folder(spark, "test-archives")
    warc.write_archives(pages(spark).coalesce(1), folder)
    return b"".join(bytes(r[0]) for r in spark.read.format("binaryFile").load(folder).select("content").collect())


def test_archive_round_trip_stores_equal_payloads_once(spark):
    folder = run_folder(spark, "test-archives")
    warc.write_archives(pages(spark), folder)
    rows = {r["record_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == 6 and all(r["gap"] is None for r in rows.values())
    first, second = rows["<urn:page:1>"], rows["<urn:page:2>"]
    assert (first["record_type"], first["refers_to"], first["payload_bytes"]) == ("revisit", "<urn:page:2>", 2_200)
    assert first["payload_digest"] == second["payload_digest"] and bytes(second["payload"]) == b"<p>same</p>" * 200
    assert rows["<urn:page:3>"]["payload_bytes"] == 0 and bytes(rows["<urn:page:6>"]["payload"]).decode().endswith("ü")


def test_damaged_archives_lose_only_the_damaged_records(spark):
    """The damage is made up for the test."""
    data = stored(spark)
    whole = [r for r in warc.salvage(data)]
    assert len(whole) == 6
    hurt = whole[2]
    broken = data[: hurt.start + 20] + b"\0" * 30 + data[hurt.start + 50 :]
    found = list(warc.salvage(broken))
    assert [r.start for r in found if isinstance(r, warc.Record)] == [r.start for r in whole if r is not hurt]
    assert [r[:2] for r in found if isinstance(r, tuple)] == [(hurt.start, hurt.end)]
    cut = list(warc.salvage(data[: whole[-1].end - 5]))
    assert len(cut) == 6 and cut[-1][:2] == (whole[-1].start, whole[-1].end - 5)

    members = [gzip.compress(data[r.start : r.end]) for r in whole]
    members[1] = members[1][:15] + b"\xff" * 12 + members[1][27:]
    found = list(warc.salvage(b"".join(members)))
    assert sum(isinstance(r, warc.Record) for r in found) == 5
    assert [r[:2] for r in found if isinstance(r, tuple)] == [(len(members[0]), len(members[0]) + len(members[1]))]
    assert list(warc.salvage(b"")) == []


def test_damaged_members_give_their_sound_records(spark):
    """The damage is made up for the test."""
    data = stored(spark) * 40
    n = len(list(warc.salvage(data)))
    packed, after = gzip.compress(data), gzip.compress(data[: len(data) // 40])
    for end in (len(packed) * 9 // 10, len(packed) - 4):
        found = list(warc.salvage(packed[:end]))
        records = [r for r in found if isinstance(r, warc.Record)]
        assert n * 0.5 < len(records) <= n and records[0].block == next(warc.salvage(data)).block
        assert found[-1][1:] == (end, "member is cut off")
    hurt = bytearray(packed)
    hurt[-6] ^= 1  # the member's checksum
    found = list(warc.salvage(bytes(hurt) + after))
    assert sum(isinstance(r, warc.Record) for r in found) == n * 5 // 6 + 6  # revisits of the hurt member prove nothing
    assert sum(r[2].startswith("record without proof") for r in found if isinstance(r, tuple)) == n // 6


def test_reading_many_members_takes_time_in_proportion(spark):
    one = gzip.compress(stored(spark))

    def seconds(copies: int) -> float:
        start = time.process_time()
        assert sum(isinstance(r, warc.Record) for r in warc.salvage(one * copies)) == 6 * copies
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 16 * seconds(2_000)


def test_archives_of_odd_pages(spark):
    """No pages, null and repeated ids, and columns that the writer uses itself."""
    empty, folder = pages(spark).limit(0), run_folder(spark, "test-archives")
    warc.write_archives(empty, folder)
    assert warc.read_archives(spark, folder).count() == 0
    odd = pages(spark).union(pages(spark).where("page_id in (2, 4)")).union(spark.sql("select cast(null as bigint), null, 'x'"))
    odd = odd.withColumn("digest", F.lit("d")).withColumn("payload", F.lit("p")).withColumn("original", F.lit(1))
    folder = run_folder(spark, "test-archives")
    warc.write_archives(odd, folder)
    rows = warc.read_archives(spark, folder).collect()
    assert len(rows) == 9 and all(r["gap"] is None for r in rows)
    assert sorted(r["record_id"] for r in rows if r["record_type"] == "revisit") == ["<urn:page:1>"]


def test_archived_pages_equal_their_source(spark, odd):
    """Sizes, digests and revisits of every page, against plain Python."""
    source = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in source}
    last = {}
    for page in sorted(payloads):
        last[payloads[page]] = page
    want = set()
    for page, payload in payloads.items():
        first = last[payload] if len(payload) >= 1000 else page
        kind = ("response", None) if first == page else ("revisit", first)
        want.add((page, len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    got = [tuple(r) for r in warc.archived_pages(spark, odd).collect()]
    assert len(got) == len(source) and set(got) == want


def test_pipeline_stages(spark, odd):
    docs = documents(spark, odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = run_folder(spark, "test-pipeline")
        stage(spark, docs, odd).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.8 * docs.count(), name
        docs = kept
    assert docs.where("text is null").count() == 0
    assert docs.groupBy("text").count().where("count > 1").count() == 0
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
