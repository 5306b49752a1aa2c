"""Loading uploads, the insert-only merge, samples, shards and file round trips on small built inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from reviewloom.operators import curate as cur
from reviewloom.operators.sampling import sample_exact
from reviewloom.sources.inbound import load_uploads
from reviewloom.sources.layout import shard_of, with_position

UTC = dt.timezone.utc


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _review(rid, text="fine", stars=4.0, date="2020-01-02T03:04:05.123456Z", user="u1", biz="b1"):
    return json.dumps({"review_id": rid, "user_id": user, "business_id": biz, "stars": stars, "text": text, "date": date})


def test_upload_name_test_and_failed_file_isolation(spark):
    # Made-up upload files for the name test and a malformed file.
    bucket = tempfile.mkdtemp(prefix="bucket-")
    _write(f"{bucket}/elt-inbound/a.json", [_review("r1"), _review("r2")])
    _write(f"{bucket}/elt-inbound/x/b.json", [_review("r3")])
    _write(f"{bucket}/other/a.json", [_review("r4")])
    _write(f"{bucket}/elt-inbound/c.JSON", [_review("r5")])
    _write(f"{bucket}/elt-inbound/d.json.gz", ["not really gzip"])
    _write(f"{bucket}/elt-inbound/bad.json", [_review("r6"), '{"review_id": "r7", "text": '])
    staging = tempfile.mkdtemp(prefix="staging-") + "/t"
    schema = cur.REVIEW_SCHEMA
    outcomes = {r["file_name"]: (r["status"], r["rows_loaded"]) for r in load_uploads(spark, bucket, staging, schema).collect()}
    assert outcomes == {
        "elt-inbound/a.json": ("loaded", 2),
        "elt-inbound/x/b.json": ("loaded", 1),
        "elt-inbound/bad.json": ("failed", 0),
    }
    staged = sorted(r["review_id"] for r in spark.read.parquet(staging).collect())
    assert staged == ["r1", "r2", "r3"]


def _staging(spark, rows):
    schema = "review_id string, user_id string, business_id string, stars double, text string, date timestamp, file_name string, line_no bigint"
    return spark.createDataFrame(rows, schema)


def test_merge_is_insert_only_and_repeatable(spark):
    t1 = dt.datetime(2020, 1, 1, tzinfo=UTC)
    t0 = dt.datetime(2001, 1, 1, tzinfo=UTC)
    rows = [
        ("a", "u", "b", 5.0, "same", t1, "elt-inbound/f.json", 1),
        ("a", "u", "b", 5.0, "same", t1, "elt-inbound/f.json", 1),
        ("n", "u", "b", 3.0, "later text", t1, "elt-inbound/f.json", 2),
        ("n", "u", "b", 2.0, "earlier text", t0, "elt-inbound/f.json", 3),
        (None, "u", "b", 4.0, "no id", t1, "elt-inbound/f.json", 4),
        ("blank", "u", "b", 4.0, " \t\r\n", t1, "elt-inbound/f.json", 5),
        ("nostars", "u", "b", None, "x", t1, "elt-inbound/f.json", 6),
        ("nodate", "u", "b", 4.0, "x", None, "elt-inbound/f.json", 7),
        ("odd", "u", "b", 9.0, "  untrimmed  ", t1, "elt-inbound/f.json", 8),
    ]
    target = tempfile.mkdtemp(prefix="curated-") + "/t"
    first = cur.merge_into(spark, _staging(spark, rows), target)
    assert first["inserted"] == 3 and first["invalid"] == 3 and first["null_ids"] == 1
    got = {r["review_id"]: r for r in cur.read_curated(spark, target).collect()}
    assert set(got) == {"a", "n", "odd"}
    assert got["n"]["text"] == "earlier text"
    assert got["odd"]["text"] == "  untrimmed  " and got["odd"]["stars"] == 9.0
    again = cur.merge_into(spark, _staging(spark, rows), target)
    assert again["inserted"] == 0
    changed = [("a", "u", "b", 1.0, "edited", t0, "elt-inbound/g.json", 1)]
    assert cur.merge_into(spark, _staging(spark, changed), target)["inserted"] == 0
    assert cur.read_curated(spark, target).filter("review_id = 'a'").first()["text"] == "same"


def test_exact_sample_is_exact_and_partition_independent(spark):
    df = spark.range(1000).select((F.col("id") % 97).alias("k"), F.lit("x").alias("v"))
    a = sorted(tuple(r) for r in sample_exact(df, 100, seed=42).collect())
    b = sorted(tuple(r) for r in sample_exact(df.repartition(7), 100, seed=42).collect())
    assert len(a) == 100 and a == b
    counts = {}
    for k, _ in a:
        counts[k] = counts.get(k, 0) + 1
    assert all(c <= 11 for c in counts.values())
    assert sample_exact(df, 5000).count() == 1000


def test_shards_take_the_remainder_last(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    pos = with_position(df, [F.col("k")])
    assert sorted(r["position"] for r in pos.collect()) == list(range(1, 11))
    sizes = pos.groupBy(shard_of(F.col("position"), 10, 3).alias("s")).count().collect()
    assert sorted((r["s"], r["count"]) for r in sizes) == [(1, 3), (2, 3), (3, 4)]
    dropped = pos.select(shard_of(F.col("position"), 10, 3, remainder="drop").alias("s")).groupBy("s").count().collect()
    assert sorted((r["s"] or 0, r["count"]) for r in dropped) == [(0, 1), (1, 3), (2, 3), (3, 3)]
    few = spark.range(5).select(shard_of(F.col("id") + 1, 5, 100).alias("s")).distinct().collect()
    assert [r["s"] for r in few] == [100]


def test_sample_tells_rows_apart_by_where_nulls_are(spark):
    rows = [(1, None)] * 3 + [(None, 1)] * 3 + [(i, i) for i in range(4)]
    got = [tuple(r) for r in sample_exact(spark.createDataFrame(rows, "a int, b int"), 9).collect()]
    assert len(got) == 9 and all(got.count(r) <= rows.count(r) for r in got)
