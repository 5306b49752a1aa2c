"""Golden-table questions against their expected-result SQL run in DuckDB, at two scales and on odd data."""

from __future__ import annotations

import pytest

from reviewloom.plans import questions as pq
from tests.conftest import assert_matches_sql

CASES = [
    (pq.build_golden_reviews, pq.GOLDEN_REVIEWS_SQL),
    (pq.orphan_reviews, pq.ORPHAN_REVIEWS_SQL),
    (pq.businesses_per_category, pq.BUSINESSES_PER_CATEGORY_SQL),
    (pq.reviews_per_category, pq.REVIEWS_PER_CATEGORY_SQL),
    (pq.five_star_share, pq.FIVE_STAR_SHARE_SQL),
    (pq.category_rating, pq.CATEGORY_RATING_SQL),
    (pq.top_businesses_by_state, pq.TOP_BUSINESSES_BY_STATE_SQL),
    (pq.five_star_share_per_business, pq.FIVE_STAR_SHARE_PER_BUSINESS_SQL),
    (pq.high_volume_business_rating, pq.HIGH_VOLUME_BUSINESS_RATING_SQL),
    (pq.category_star_distribution, pq.CATEGORY_STAR_DISTRIBUTION_SQL),
    (pq.state_category_reviews, pq.STATE_CATEGORY_REVIEWS_SQL),
    (pq.yearly_category_reviews, pq.YEARLY_CATEGORY_REVIEWS_SQL),
    (pq.business_categories_by_state, pq.BUSINESS_CATEGORIES_BY_STATE_SQL),
    (pq.top_reviewers, pq.TOP_REVIEWERS_SQL),
    (pq.business_review_page, pq.BUSINESS_REVIEW_PAGE_SQL),
    (pq.monthly_review_volume, pq.MONTHLY_REVIEW_VOLUME_SQL),
    (pq.top_category_by_state, pq.TOP_CATEGORY_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_question_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_question_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
