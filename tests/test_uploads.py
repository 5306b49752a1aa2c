"""Uploads kept as raw text: parsing, failure of single files, restarts and the merge."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from reviewloom.operators import uploads as up
from reviewloom.plans import uploads as pu

AT = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def review(**fields) -> str:
    """A review line made up for the test."""
    base = {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 4, "useful": 0, "text": "fine", "date": "2020-01-02 03:04:05"}
    return json.dumps({**base, **fields})


def uploads(spark, *files):
    """Uploads of (generation, name, content), one day apart in order of generation."""
    rows = [(g, name, AT + datetime.timedelta(days=g), content) for g, name, content in files]
    return spark.createDataFrame(rows, up.UPLOAD_SCHEMA)


# Deliberately broken lines, made up for the test.
BROKEN = [
    "{'review_id': 'r'}", "<html>", "[]", "3", review() + review(), review()[:-5], '{"stars": NaN}',
    review(stars="four"), review(stars=True), review(review_id=7), review(useful=1.5), review(useful=10**30),
    review(date="2020-01-02"), review(date="2020-13-02 03:04:05"), '{"text": "\\ud800"}',
]


def test_lines_are_strict_json(spark):
    sound = [review(), review(text=None, stars=None), "{}", " " + review(other=[1]) + "\r", review(stars=1e2)]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(sound + BROKEN)], "i int, line string")
    rows = df.select("i", up.parsed_review("line").alias("r")).select("i", "r.*").orderBy("i").collect()
    assert [r["ok"] for r in rows] == [True] * len(sound) + [False] * len(BROKEN)
    assert rows[0]["stars"] == 4.0 and rows[0]["cool"] is None and rows[0]["date"] == 1577934245
    assert rows[1]["text"] is None and rows[1]["stars"] is None


def test_restarted_stream_loads_each_upload_once(spark, tmp_path):
    source, staging, outcomes, checkpoint = (str(tmp_path / n) for n in ("in", "staging", "outcomes", "checkpoint"))
    name = "elt-inbound/a.json"
    first = uploads(spark, (1, name, review() + "\n \n" + review() + "\n"), (2, name, review() + "\n" + BROKEN[0]), (3, "other/a.json", review()))
    second = uploads(spark, (4, name, review() + "\n \n" + review() + "\n"), (5, name, ""))
    for batch in (first, second, None):
        if batch is not None:
            batch.coalesce(1).write.mode("append").parquet(source)
        up.start_loading(spark, source, staging, outcomes, checkpoint).awaitTermination()
    staged = spark.read.schema(up.STAGING_SCHEMA).parquet(f"{staging}/*")
    assert sorted((r["generation"], r["line_no"]) for r in staged.collect()) == [(1, 1), (1, 3), (4, 1), (4, 3)]
    states = {r["generation"]: (r["status"], r["rows_loaded"]) for r in spark.read.parquet(f"{outcomes}/*").collect()}
    assert states == {1: ("loaded", 2), 2: ("failed", 0), 3: ("skipped", 0), 4: ("loaded", 2), 5: ("loaded", 0)}


def test_merging_again_inserts_nothing(spark, tmp_path):
    name, target = "elt-inbound/a.json", str(tmp_path / "curated")
    lines = up.upload_lines(uploads(spark, (1, name, review(text=" ")), (2, name, review(text="old")), (3, name, review() + "\n" + review(review_id="r2"))))
    for _ in range(2):
        inserted = {r["generation"]: r["rows_inserted"] for r in up.merge_uploads(lines, target).collect()}
        assert inserted == {2: 1, 3: 1}
    assert {r["text"] for r in spark.read.parquet(target).where("review_id = 'r1'").collect()} == {"old"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_log_equals_one_upload_after_the_other(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    seen, want = set(), {}
    raw = spark.read.parquet(f"{data_dir}/raw_uploads.parquet").orderBy("arrived_at", "generation").collect()
    for r in raw:
        lines = [line for line in r["content"].split("\n") if line.strip()]
        want[r["generation"]] = ("skipped", 0, 0)
        if not (r["file_name"].startswith("elt-inbound/") and r["file_name"].endswith(".json")):
            continue
        try:
            rows = [json.loads(line) for line in lines]
            assert not any(isinstance(row.get("stars"), str) or row.get("stars") != row.get("stars") for row in rows)
        except (ValueError, AssertionError):
            want[r["generation"]] = ("failed", 0, 0)
            continue
        valid = [r for r in rows if (r.get("text") or "").strip() and None not in (r.get("review_id"), r.get("stars"), r.get("date"))]
        ids = {row["review_id"] for row in valid}
        want[r["generation"]] = ("loaded", len(rows), len(ids - seen))
        seen |= ids
    got = {r["generation"]: (r["status"], r["rows_loaded"], r["rows_inserted"]) for r in pu.upload_merge_log(spark, data_dir).collect()}
    assert got == want
    staged = pu.stream_raw_uploads(spark, data_dir).groupBy("generation").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r["generation"]: r["n"] for r in staged} == {g: n for g, (_, n, _) in want.items() if n}
