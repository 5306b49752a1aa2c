"""Text jobs against expected-result SQL run in DuckDB, plus hand-worked cleaning cases."""

from __future__ import annotations

import pytest

from reviewloom.functions.text import clean_text, has_text
from reviewloom.operators import terms as tm
from reviewloom.plans import text as pt
from tests.conftest import assert_matches_sql

CASES = [
    (pt.category_slice_reviews, pt.CATEGORY_SLICE_REVIEWS_SQL),
    (pt.clean_review_text, pt.CLEAN_REVIEW_TEXT_SQL),
    (pt.top_words, pt.TOP_WORDS_SQL),
    (pt.slice_kpis, pt.SLICE_KPIS_SQL),
    (pt.tokenize_review_terms, pt.TOKENIZE_REVIEW_TERMS_SQL),
    (pt.build_term_vocabulary, pt.BUILD_TERM_VOCABULARY_SQL),
    (pt.tfidf_weights, pt.TFIDF_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


CLEANING = [
    (None, ""),
    ("### @nobody", ""),
    ("GREAT!!! See https://example.com/a", "great! see"),
    ("<b>Fine</b>... ok!?!?", "fine . ok!?!?"),
    ("me@example.com", "me .com"),
    ("HTTP://A.B", "http a.b"),
    ("Café isn't bad", "caf isn't bad"),
    ("didn’t", "didn t"),
    ("<a\nb>", "a b"),
    ("  tabs\tand\r\nbreaks here  ", "tabs and breaks here"),
    ("emoji \U0001F600 ok", "emoji ok"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_text("t").alias("c")).collect()}
    for i, (_, want) in enumerate(CLEANING):
        assert got[i] == want, (CLEANING[i][0], got[i], want)


def test_blank_text_is_any_unicode_white_space(spark):
    rows = [(" ",), ("\t\r\n",), ("　 ",), ("",), (None,), (" x ",)]
    df = spark.createDataFrame(rows, "t string")
    assert [r["ok"] for r in df.select(has_text("t").alias("ok")).collect()] == [False, False, False, False, False, True]


@pytest.mark.parametrize("local_top", [1000, 20, 3])
def test_threshold_top_words_equal_full_counts(spark, sf001, local_top):
    from reviewloom.operators import terms as tm

    clean = pt.cleaned(spark, sf001).repartition(8)
    stops = pt.stop_words(spark, sf001)
    want = sorted(tuple(r) for r in tm.top_words(clean, stops).collect())
    got = sorted(tuple(r) for r in tm.threshold_top_words(clean, stops, local_top=local_top).collect())
    assert got == want


def test_terms_are_found_once_per_review(spark):
    clean = spark.createDataFrame([(1, "good food good food"), (2, "a the"), (3, "")], "review_id long, clean_text string")
    found = tm.term_counts(clean, ["the"])
    assert {tuple(r) for r in found.collect()} == {(1, "good", 2), (1, "food", 2), (1, "good food", 2), (1, "food good", 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and "array_contains" not in plan


def test_reviews_are_cleaned_once(spark):
    reviews = spark.createDataFrame([(1, "Good_food  here"), (2, "@nobody")], "review_id long, text string")
    cleaned = tm.clean_reviews(reviews)
    assert [tuple(r) for r in cleaned.collect()] == [(1, "good food here")]
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("https?") == 1
