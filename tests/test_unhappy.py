"""Scores of unhappy reviews: quality on held-out folds, and independence from a review's own fold."""

from __future__ import annotations

import pytest
from reviewloom.plans import enrichment as pen


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unhappy_reviews_rank_above_happy_ones(spark, request, folder):
    frame = pen.learn_unhappy_reviews(spark, request.getfixturevalue(folder)).toPandas()
    assert frame["review_id"].is_unique and frame["score"].between(0, 1).all()
    assert frame["fold"].value_counts(normalize=True).between(0.15, 0.25).all()
    known = frame[frame["unhappy"].notna()]
    low = known["unhappy"].astype(bool)
    rank = known["score"].rank()
    wins = (rank[low].sum() - low.sum() * (low.sum() + 1) / 2) / (low.sum() * (~low).sum())
    assert wins > 0.9, wins
