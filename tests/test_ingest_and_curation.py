"""Ingest bookkeeping and curation jobs against their expected-result SQL run in DuckDB."""

from __future__ import annotations

import pytest

from reviewloom.plans import curation as pc
from reviewloom.plans import ingest as pi
from tests.conftest import assert_matches_sql

CASES = [
    (pi.load_inbound_files, pi.LOAD_INBOUND_FILES_SQL),
    (pi.ingest_outcomes, pi.INGEST_OUTCOMES_SQL),
    (pi.accepted_inbound_files, pi.ACCEPTED_INBOUND_FILES_SQL),
    (pi.duplicate_file_uploads, pi.DUPLICATE_FILE_UPLOADS_SQL),
    (pi.late_review_arrivals, pi.LATE_REVIEW_ARRIVALS_SQL),
    (pi.inbound_file_summary, pi.INBOUND_FILE_SUMMARY_SQL),
    (pi.profile_feed_columns, pi.PROFILE_FEED_COLUMNS_SQL),
    (pi.duplicate_review_ids, pi.DUPLICATE_REVIEW_IDS_SQL),
    (pi.split_review_dump, pi.SPLIT_REVIEW_DUMP_SQL),
    (pc.merge_curated_reviews, pc.MERGE_CURATED_REVIEWS_SQL),
    (pc.export_reviews_ndjson, pc.EXPORT_REVIEWS_NDJSON_SQL),
    (pc.invalid_review_rows, pc.INVALID_REVIEW_ROWS_SQL),
    (pc.review_version_conflicts, pc.REVIEW_VERSION_CONFLICTS_SQL),
    (pc.write_reviews_by_year, pc.WRITE_REVIEWS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
