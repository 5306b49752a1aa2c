"""Edge cases of the question and matching operators on small tables the tests build."""

from __future__ import annotations

import pytest

from reviewloom.operators import matching as mat
from reviewloom.operators import questions as q

GOLDEN = "review_id string, business_id string, text string, star_review double, star_business double, state string, general_category string"


def test_top_three_per_state_breaks_ties_by_business_id(spark):
    rows = []
    for b in ["b4", "b2", "b3", "b1"]:
        rows += [(f"{b}-{i}", b, "t", 4.0, 4.0, "PA", "Shopping & Retail") for i in range(2)]
    rows += [("x1", "b9", "t", 4.0, 4.0, None, None)]
    got = q.top_businesses_by_state(spark.createDataFrame(rows, GOLDEN)).collect()
    assert [(r["state"], r["rank_num"], r["business_id"]) for r in got] == [(None, 1, "b9"), ("PA", 1, "b1"), ("PA", 2, "b2"), ("PA", 3, "b3")]


def test_category_rating_threshold_and_review_weighting(spark):
    rows = [(f"a{i}", "big", "t", 5.0, 4.0, "PA", "A") for i in range(75)]
    rows += [(f"b{i}", "small", "t", 5.0, 2.0, "PA", "A") for i in range(25)]
    rows += [(f"c{i}", "other", "t", 5.0, 3.0, "PA", "B") for i in range(99)]
    got = {r["general_category"]: (r["avg_star_business"], r["num_reviews"]) for r in q.category_rating(spark.createDataFrame(rows, GOLDEN)).collect()}
    assert got == {"A": (pytest.approx(3.5), 100)}


def test_five_star_share_is_a_fraction(spark):
    rows = [(f"r{i}", "b", "t", s, 3.0, "PA", "A") for i, s in enumerate([5.0, 5.0, 4.0, 1.0])]
    got = q.five_star_share(spark.createDataFrame(rows, GOLDEN)).first()
    assert got["num_5_star_reviews"] == 0.5


def test_star_distribution_counts_odd_ratings_apart(spark):
    rows = [(f"r{i}", "b", "t", s, 3.0, "PA", None) for i, s in enumerate([1.0, 5.0, 4.5, 0.0, 6.0, 10.0, -1.0, 5.0])]
    got = q.category_star_distribution(spark.createDataFrame(rows, GOLDEN)).first()
    assert (got["stars_1"], got["stars_5"], got["other_stars"]) == (1, 2, 5)


def test_equal_scores_take_the_earlier_label(spark):
    labels = spark.createDataFrame([(2, "xa"), (1, "ya"), (3, "zz")], "position bigint, general_category string")
    businesses = spark.createDataFrame([("x", "a, b")], "business_id string, categories string")
    scores = {r["general_category"]: r["similarity_score"] for r in mat.fuzzy_scores(businesses, labels).collect()}
    assert scores["xa"] == scores["ya"] > scores["zz"] == 0
    best = mat.best_match(businesses, labels).first()
    assert (best["general_category"], best["similarity_score"]) == ("ya", scores["ya"])


def test_tags_keep_empty_pieces_and_null_becomes_nan(spark):
    from reviewloom.functions.tags import render_tags, split_tags

    df = spark.createDataFrame([("Food, ",), ("a,b",), (None,), ("Men's Wear, Books, Mags",)], "c string")
    got = [(r["t"], r["r"]) for r in df.select(split_tags("c").alias("t"), render_tags(split_tags("c")).alias("r")).collect()]
    assert got == [
        (["Food", ""], "['Food', '']"),
        (["a,b"], "['a,b']"),
        (["nan"], "['nan']"),
        (["Men's Wear", "Books", "Mags"], "[\"Men's Wear\", 'Books', 'Mags']"),
    ]


def test_reviews_are_added_up_before_they_meet_businesses(spark):
    reviews = [(f"r{i}", "busy", 5.0 if i % 4 else 1.0) for i in range(200)] + [("x", "twice", 4.0), ("y", "unlisted", 4.0), ("z", None, 4.0)]
    listed = [("busy", 4.5, "PA", "A"), ("twice", 3.0, "PA", "B"), ("twice", 3.0, "PA", "B"), ("unseen", 3.0, "PA", "C")]
    businesses = spark.createDataFrame(listed, "business_id string, stars double, state string, general_category string")
    totals = q.business_totals(spark.createDataFrame(reviews, "review_id string, business_id string, stars double"), businesses)
    assert [(r["business_id"], r["num_reviews"]) for r in q.leading_businesses(totals).collect()] == [("busy", 200), ("twice", 2)]
    assert [tuple(r) for r in q.five_star_share_per_business(totals).collect()] == [("busy", "A", 200, 0.75)]
    assert [r["avg_star_review"] for r in q.high_volume_business_rating(totals).collect()] == [4.0]
    assert {r["general_category"]: r["num_businesses"] for r in q.businesses_per_category(totals).collect()} == {"A": 1, "B": 1}
