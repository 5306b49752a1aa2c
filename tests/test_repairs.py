"""Old uploads are streamed, single reviews have no neighbours, and questions leave text where it is."""

from __future__ import annotations

import json
import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from reviewloom.functions.json_fields import json_field
from reviewloom.plans import questions, text
from reviewloom.streaming.curate import inbound_stream, upload_schema


def test_stream_reads_files_much_older_than_the_newest(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    os.makedirs(f"{root}/elt-inbound")
    seen = []

    def upload(name: str, age_days: int) -> None:
        path = f"{root}/elt-inbound/{name}.json"
        with open(path, "w") as f:
            f.write(json.dumps({"review_id": name}) + "\n")
        at = time.time() - age_days * 86_400
        os.utime(path, (at, at))

    upload("new", 0)
    schema = upload_schema(spark, root)
    checkpoint = tempfile.mkdtemp(prefix="stream-")
    for old in (None, "old"):
        if old:
            upload(old, 60)
        batches = inbound_stream(spark, root, schema).writeStream.foreachBatch(lambda df, _: seen.extend(r[0] for r in df.select("review_id").collect()))
        batches.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    assert seen == ["new", "old"]


@pytest.mark.parametrize(
    "job",
    [questions.businesses_per_category, questions.reviews_per_category, questions.five_star_share, questions.category_rating, questions.top_businesses_by_state],
)
def test_questions_shuffle_no_text(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate.*\btext#", plan)


def test_json_with_text_behind_it_is_invalid(spark):
    cases = {'{"p": "2"}': "2", '{"p": "2"} xyz': None, '{"p": NaN}': None, "{'p': 1}": None, '{"p": 1}, {"p": 2}': None, '{"p": true} ': "true", "[1]": None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", json_field(F.col("t"), "p").alias("p")).collect()
    assert {r["t"]: r["p"] for r in rows} == cases


def test_json_numbers_keep_their_spelling(spark):
    cases = {
        '{"p":1.50}': "1.50", '{"p": -0.0e+1 ,"q":[1,2]}': "-0.0e+1", '{"p":1234567890123456789012}': "1234567890123456789012",
        '{"q":"a\\"1","p":2}': "2", '{"p":{"a":1.50,"b":["2.0",3]}}': '{"a":1.50,"b":["2.0",3]}', '{"12":1,"p":"x-1"}': "x-1",
        '{"q":"' + "y" * 50_000 + '","p":7.10}': "7.10", '{"p":01}': None, '{"p":1.}': None, '{"p":-}': None, '{1:2,"p":3}': None, '{"p":1 2}': None, "5": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", json_field(F.col("t"), "p").alias("p")).collect()
    assert {r["t"]: r["p"] for r in rows} == cases


def test_approximate_words_are_within_a_hundredth(spark, sf001):
    exact = {r["word"]: r["n"] for r in text.top_words(spark, sf001).collect()}
    found = {r["word"]: r["approx_n"] for r in text.approx_top_words(spark, sf001).collect()}
    assert found == exact
