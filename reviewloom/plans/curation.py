"""Jobs that curate staged reviews and store or export the curated table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators import curate as cur
from reviewloom.plans import common as c
from reviewloom.plans.common import CURATED_SQL, STAGING_SQL, WS_CLASS_SQL, with_ctes
from reviewloom.session import run_folder
from reviewloom.sources import files

log = logging.getLogger(__name__)


def merge_curated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged reviews into an empty curated table (insert-only) and read the table back."""
    target = run_folder(spark, "curated")
    counts = cur.merge_into(spark, c.staging(spark, data_dir), target)
    log.info("curated merge: %s", counts)
    return cur.read_curated(spark, target)


def invalid_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged rows the merge rejects, with their first failing reason, to a quarantine table."""
    path = run_folder(spark, "quarantine")
    cur.invalid_rows(c.staging(spark, data_dir)).write.mode("overwrite").parquet(path)
    quarantine = spark.read.parquet(path)
    for row in quarantine.groupBy("reason").count().collect():
        log.info("rejected %s rows: %s", row["count"], row["reason"])
    return quarantine


def review_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.version_conflicts(c.staging(spark, data_dir))


def write_reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store curated reviews by UTC year, clustered by business; count rows and businesses per stored year."""
    path = run_folder(spark, "reviews_by_year")
    cur.write_by_year(c.curated(spark, data_dir), path, mode="overwrite")
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("business_id").alias("n_businesses")
    )


def export_reviews_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export curated reviews as JSON lines with explicit nulls and read them back with curated types."""
    path = run_folder(spark, "reviews_ndjson")
    files.write_ndjson(c.curated(spark, data_dir), path)
    return files.read_ndjson(spark, path, schema=cur.REVIEW_SCHEMA)


# Expected-result SQL (DuckDB).
MERGE_CURATED_REVIEWS_SQL = with_ctes([STAGING_SQL, CURATED_SQL], "SELECT * FROM curated")

EXPORT_REVIEWS_NDJSON_SQL = MERGE_CURATED_REVIEWS_SQL

INVALID_REVIEW_ROWS_SQL = with_ctes(
    [STAGING_SQL],
    r"""SELECT file_name, line_no, review_id, reason FROM (
      SELECT *, CASE WHEN text IS NULL OR NOT regexp_matches(text, '[^""" + WS_CLASS_SQL + r"""]') THEN 'blank_text'
                     WHEN stars IS NULL THEN 'null_stars'
                     WHEN date IS NULL THEN 'null_date'
                     WHEN review_id IS NULL THEN 'null_review_id' END AS reason
      FROM staging) WHERE reason IS NOT NULL""",
)

REVIEW_VERSION_CONFLICTS_SQL = with_ctes(
    [STAGING_SQL, CURATED_SQL],
    """SELECT review_id, count(DISTINCT (review_id, user_id, business_id, stars, text, date)) AS n_versions,
         count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
    FROM valid_staging GROUP BY review_id
    HAVING count(DISTINCT (review_id, user_id, business_id, stars, text, date)) >= 2""",
)

WRITE_REVIEWS_BY_YEAR_SQL = with_ctes(
    [STAGING_SQL, CURATED_SQL],
    "SELECT CAST(year(timezone('UTC', date)) AS INTEGER) AS year, count(*) AS n_reviews, "
    "count(DISTINCT business_id) AS n_businesses FROM curated GROUP BY ALL",
)
