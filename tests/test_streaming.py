"""The curation stream on small upload files: order, malformed files, late rows and restarts."""

from __future__ import annotations

import json
import os
import tempfile

from reviewloom.operators import curate as cur
from reviewloom.streaming.curate import category_counts_stream, start_curation

SCHEMA = cur.REVIEW_SCHEMA


def _upload(bucket: str, name: str, rows: list[str], at: float) -> None:
    path = os.path.join(bucket, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(rows) + "\n")
    os.utime(path, (at, at))


def _line(rid, text, date, stars=4.0):
    return json.dumps({"review_id": rid, "user_id": "u", "business_id": "b", "stars": stars, "text": text, "date": date})


def test_stream_merges_each_upload_once_and_survives_restart(spark):
    # Made-up uploads: a first file, a later file that repeats an id with an earlier date,
    # a malformed file, a file outside the inbound prefix and a late (old) review.
    bucket = tempfile.mkdtemp(prefix="bucket-")
    root = tempfile.mkdtemp(prefix="stream-")
    staging, target, ckpt = f"{root}/staging", f"{root}/curated", f"{root}/ckpt"
    _upload(bucket, "elt-inbound/one.json", [_line("r1", "first", "2021-05-01T00:00:00Z"), _line("r2", "  ", "2021-05-01T00:00:00Z")], 1_700_000_000)
    _upload(bucket, "elt-inbound/nested/two.json", [_line("r1", "edited later", "2020-01-01T00:00:00Z"), _line("r3", "ok", "2021-06-01T00:00:00Z")], 1_700_000_100)
    _upload(bucket, "elt-inbound/bad.json", [_line("r4", "fine", "2021-07-01T00:00:00Z"), '{"review_id": "r5", "text": '], 1_700_000_200)
    _upload(bucket, "other/three.json", [_line("r6", "skipped", "2021-08-01T00:00:00Z")], 1_700_000_300)
    start_curation(spark, bucket, SCHEMA, staging, target, ckpt).awaitTermination()
    first = {r["review_id"]: r["text"] for r in cur.read_curated(spark, target).collect()}
    assert first == {"r1": "first", "r3": "ok"}

    _upload(bucket, "elt-inbound/late.json", [_line("r7", "old review", "2006-01-01T00:00:00Z"), _line("r3", "again", "2021-06-01T00:00:00Z")], 1_700_000_400)
    start_curation(spark, bucket, SCHEMA, staging, target, ckpt).awaitTermination()
    second = {r["review_id"]: r["text"] for r in cur.read_curated(spark, target).collect()}
    assert second == {"r1": "first", "r3": "ok", "r7": "old review"}

    start_curation(spark, bucket, SCHEMA, staging, target, ckpt).awaitTermination()
    assert cur.read_curated(spark, target).count() == 3


def test_waiting_uploads_are_merged_together_in_order_of_arrival(spark):
    # Made-up uploads: each repeats an id with an earlier date than the upload before it.
    bucket, root = tempfile.mkdtemp(prefix="bucket-"), tempfile.mkdtemp(prefix="stream-")
    for n in range(4):
        rows = [_line("same", f"upload {n}", f"202{4 - n}-01-01T00:00:00Z"), _line(f"r{n}", "ok", "2021-01-01T00:00:00Z"), _line("late", " " if n < 2 else f"upload {n}", "2021-01-01T00:00:00Z")]
        _upload(bucket, f"elt-inbound/{9 - n}.json", rows, 1_700_000_000 + n)
    start_curation(spark, bucket, SCHEMA, f"{root}/staging", f"{root}/curated", f"{root}/ckpt").awaitTermination()
    found = {r["review_id"]: r["text"] for r in cur.read_curated(spark, f"{root}/curated").collect()}
    assert found == {"same": "upload 0", "late": "upload 2", "r0": "ok", "r1": "ok", "r2": "ok", "r3": "ok"}
    assert os.listdir(f"{root}/staging") == ["batch_id=0"]


def test_counts_follow_a_backlog_without_a_merge_for_each_upload(spark):
    # Made-up uploads: three wait at first, two more come after a restart; each repeats one id.
    bucket, root = tempfile.mkdtemp(prefix="bucket-"), tempfile.mkdtemp(prefix="stream-")
    businesses = spark.createDataFrame([("b", "Food")], "business_id string, general_category string")
    for waiting, expected in ((range(3), 4), (range(3, 5), 6)):
        for n in waiting:
            _upload(bucket, f"elt-inbound/{n}.json", [_line(i, "ok", "2021-01-01T00:00:00Z") for i in ("same", f"r{n}")], 1_700_000_000 + n)
        start_curation(spark, bucket, SCHEMA, f"{root}/staging", f"{root}/curated", f"{root}/ckpt").awaitTermination()
        category_counts_stream(spark, f"{root}/curated", businesses, f"{root}/counts_ckpt", f"{root}/counts").awaitTermination()
        assert [tuple(r) for r in spark.read.parquet(f"{root}/counts").collect()] == [("Food", expected)]
    assert sorted(os.listdir(f"{root}/staging")) == ["batch_id=0", "batch_id=1"]
