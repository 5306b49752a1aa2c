"""Sentiment rules, theme naming, report consistency and the approximate questions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reviewloom.plans import enrichment as pe
from reviewloom.plans import questions as pq
from reviewloom.plans import text as pt
from tests.conftest import duck_rows

LEXICON = [
    ("good", 1.9, "word"), ("bad", -2.5, "word"), ("great", 3.1, "word"),
    ("very", 0.293, "booster"), ("slightly", -0.293, "booster"), ("not", -0.74, "negator"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double, kind string")


def _compound(s):
    return round(s / (s * s + 15) ** 0.5, 4)


def test_enrichment_results_cover_the_cleaned_slice(spark, sf001):
    results = pe.enrich_category_reviews(spark, sf001)
    cleaned = {r["review_id"] for r in pt.clean_review_text(spark, sf001).collect()}
    rows = results.collect()
    assert {r["review_id"] for r in rows} == cleaned and len(rows) == len(cleaned)
    assert all(-1.0 <= r["sentiment_score"] <= 1.0 for r in rows)
    assert {r["sentiment"] for r in rows} <= {"Positive", "Neutral", "Negative"}
    assert len({r["cluster_top_terms"] for r in rows}) <= 6
    assert all(r["review_theme"] for r in rows)


def test_approx_reviewers_within_five_percent(spark, sf001):
    exact_sql = pq.GOLDEN_REVIEWS_SQL.replace(
        "SELECT * FROM golden",
        "SELECT g.general_category, count(DISTINCT c.user_id) FROM golden g JOIN curated c USING (review_id) GROUP BY 1",
    )
    _, exact = duck_rows(exact_sql, sf001)
    want = {k: v for k, v in exact}
    got = {r["general_category"]: r["approx_reviewers"] for r in pq.approx_reviewers_per_category(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_text_length_quantiles_within_one_percent_of_rank(spark, sf001):
    lengths = {}
    for r in pq.build_golden_reviews(spark, sf001).select("general_category", F.char_length("text").alias("n")).collect():
        lengths.setdefault(r["general_category"], []).append(r["n"])
    for r in pq.approx_text_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r["general_category"]])
        n = len(values)
        assert r["n_reviews"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for v in values if v < got)
            at_most = sum(1 for v in values if v <= got)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_only_new_reviews_are_enriched(spark, lexicon, tmp_path):
    texts = [(f"r{i}", "good shoes" if i % 2 else "bad soup") for i in range(40)]
    rules = spark.createDataFrame([("shoes", "Shoes"), ("soup", "Food"), (None, "Other")], "cluster_top_terms string, review_theme string")
    runs = []
    for rows in (texts, [*texts, ("new", "great soup")], [("r0", "changed since"), ("new", "great soup")]):
        clean = spark.createDataFrame(rows, "review_id string, clean_text string")
        runs.append({r["review_id"]: r for r in pe.enrich_new(clean, [], rules, lexicon, str(tmp_path)).collect()})
    assert len(runs[0]) == 40 and runs[0]["r0"]["sentiment"] == "Negative" and runs[0]["r1"]["review_theme"] == "Shoes"
    assert runs[1] == runs[2] == {**runs[0], "new": runs[1]["new"]}
    assert runs[1]["new"]["run"] == 2 and runs[1]["new"]["review_theme"] == "Food" and runs[1]["new"]["sentiment"] == "Positive"
