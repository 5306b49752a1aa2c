"""Jobs over raw uploads: staging loads, upload outcomes, repeats, lateness, profiles, samples, shards."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators import ingest as ing
from reviewloom.operators.sampling import sample_exact
from reviewloom.plans import common as c
from reviewloom.plans.common import STAGING_SQL, with_ctes
from reviewloom.session import ensure_checkpoint_dir, run_folder
from reviewloom.sources import files
from reviewloom.sources import tables as tb
from reviewloom.sources.layout import shard_of, with_position

log = logging.getLogger(__name__)


def _inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.INBOUND_FILES)


def load_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lines of every accepted upload to a staging table, repeats kept.

    Rows loaded per file are written next to the staging table as a report
    table (one row per file, however many files there are); only totals are logged.
    """
    run = run_folder(spark, "staging")
    c.staging(spark, data_dir).write.mode("append").parquet(f"{run}/staging")
    staged = spark.read.parquet(f"{run}/staging")
    staged.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")).write.mode("overwrite").parquet(f"{run}/loaded_per_file")
    totals = spark.read.parquet(f"{run}/loaded_per_file").agg(F.count(F.lit(1)).alias("files"), F.sum("rows_loaded").alias("rows")).first()
    log.info("staged %s rows from %s files; per-file counts in %s/loaded_per_file", totals["rows"], totals["files"], run)
    return staged


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.ingest_outcomes(_inbound(spark, data_dir), c.feed(spark, data_dir))


def accepted_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.accepted_files(_inbound(spark, data_dir), c.feed(spark, data_dir))


def duplicate_file_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.duplicate_uploads(_inbound(spark, data_dir), c.feed(spark, data_dir))


def late_review_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.late_arrivals(c.feed(spark, data_dir), _inbound(spark, data_dir))


def inbound_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.file_summary(c.feed(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.profile_columns(c.feed(spark, data_dir))


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.duplicate_counts(c.feed(spark, data_dir))


def sample_review_lines(spark: SparkSession, data_dir: str, n: int = 20000, seed: int = 42) -> DataFrame:
    """Draw exactly ``min(n, N)`` raw lines, write them as JSON lines and read them back."""
    feed = c.feed(spark, data_dir)
    path = run_folder(spark, "sample")
    files.write_ndjson(sample_exact(feed, n, seed), path)
    return files.read_ndjson(spark, path, schema=feed.schema)


def split_review_dump(spark: SparkSession, data_dir: str, n_shards: int = 100) -> DataFrame:
    """Cut the raw dump into ``n_shards`` consecutive shards, written one NDJSON folder each."""
    ensure_checkpoint_dir(spark)
    feed = c.feed(spark, data_dir)
    order = [F.asc_nulls_first(col) for col in ["file_name", "line_no"] + [x for x in feed.columns if x not in ("file_name", "line_no")]]
    positioned = with_position(feed, order)
    total = positioned.count()
    sharded = positioned.withColumn("shard", shard_of(F.col("position"), total, n_shards)).drop("position")
    path = run_folder(spark, "shards")
    files.write_ndjson(sharded, path, partition_by=["shard"])
    back = files.read_ndjson(spark, path, schema=feed.schema)
    return back.select(F.col("shard").cast("int"), "file_name", F.col("line_no").cast("bigint"), "review_id")


# Expected-result SQL (DuckDB).
ACCEPTED = "starts_with(file_name, 'elt-inbound/') AND ends_with(file_name, '.json')"

LOAD_INBOUND_FILES_SQL = with_ctes([STAGING_SQL], "SELECT * FROM staging")

INGEST_OUTCOMES_SQL = f"""
SELECT e.generation, e.file_name, e.arrived_at,
  CASE WHEN {ACCEPTED.replace('file_name', 'e.file_name')} THEN 'loaded' ELSE 'skipped' END AS status,
  CASE WHEN {ACCEPTED.replace('file_name', 'e.file_name')} THEN coalesce(l.n_lines, 0) ELSE 0 END AS rows_loaded
FROM (SELECT DISTINCT ON (generation) * FROM inbound_files) e
LEFT JOIN (SELECT file_name, count(DISTINCT line_no) AS n_lines FROM review_feed GROUP BY file_name) l
  ON e.file_name = l.file_name
"""

ACCEPTED_INBOUND_FILES_SQL = f"""
SELECT f.file_name, f.first_arrived_at, f.uploads, coalesce(l.n_lines, 0) AS n_lines
FROM (SELECT file_name, min(arrived_at) AS first_arrived_at, count(DISTINCT generation) AS uploads
      FROM inbound_files WHERE {ACCEPTED} GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(DISTINCT line_no) AS n_lines FROM review_feed GROUP BY file_name) l
  ON f.file_name = l.file_name
"""

DUPLICATE_FILE_UPLOADS_SQL = """
SELECT f.file_name, f.uploads, f.first_arrived_at, f.last_arrived_at, coalesce(r.repeat_rows, 0) AS repeat_rows
FROM (SELECT file_name, count(DISTINCT generation) AS uploads, min(arrived_at) AS first_arrived_at,
             max(arrived_at) AS last_arrived_at FROM inbound_files GROUP BY file_name
      HAVING count(DISTINCT generation) >= 2) f
LEFT JOIN (SELECT file_name, count(*) - count(DISTINCT line_no) AS repeat_rows FROM review_feed GROUP BY file_name) r
  ON f.file_name = r.file_name
"""

LATE_REVIEW_ARRIVALS_SQL = """
SELECT CAST(year(timezone('UTC', r.date)) AS INTEGER) AS review_year, count(*) AS n_rows,
  CAST(max(floor((epoch_us(a.arrival) - epoch_us(r.date)) / 86400000000.0)) AS BIGINT) AS max_delay_days,
  count_if(floor((epoch_us(a.arrival) - epoch_us(r.date)) / 86400000000.0) > 1826) AS n_over_5y
FROM review_feed r JOIN (SELECT file_name, min(arrived_at) AS arrival FROM inbound_files GROUP BY file_name) a
  ON r.file_name = a.file_name
WHERE r.date IS NOT NULL
GROUP BY ALL
"""

INBOUND_FILE_SUMMARY_SQL = """
SELECT file_name, count(DISTINCT line_no) AS n_lines, count(*) AS total_rows,
  count(DISTINCT business_id) + max(CASE WHEN business_id IS NULL THEN 1 ELSE 0 END) AS n_businesses,
  count(DISTINCT review_id) + max(CASE WHEN review_id IS NULL THEN 1 ELSE 0 END) AS n_review_ids
FROM review_feed GROUP BY file_name
"""

PROFILE_FEED_COLUMNS_SQL = """
SELECT column_name, data_type, null_count, n - null_count AS non_null_count FROM (
  SELECT unnest([
    {'column_name': 'review_id', 'data_type': 'string', 'null_count': count_if(review_id IS NULL)},
    {'column_name': 'user_id', 'data_type': 'string', 'null_count': count_if(user_id IS NULL)},
    {'column_name': 'business_id', 'data_type': 'string', 'null_count': count_if(business_id IS NULL)},
    {'column_name': 'stars', 'data_type': 'double', 'null_count': count_if(stars IS NULL)},
    {'column_name': 'useful', 'data_type': 'bigint', 'null_count': count_if(useful IS NULL)},
    {'column_name': 'funny', 'data_type': 'bigint', 'null_count': count_if(funny IS NULL)},
    {'column_name': 'cool', 'data_type': 'bigint', 'null_count': count_if(cool IS NULL)},
    {'column_name': 'text', 'data_type': 'string', 'null_count': count_if(text IS NULL)},
    {'column_name': 'date', 'data_type': 'timestamp', 'null_count': count_if(date IS NULL)},
    {'column_name': 'file_name', 'data_type': 'string', 'null_count': count_if(file_name IS NULL)},
    {'column_name': 'line_no', 'data_type': 'bigint', 'null_count': count_if(line_no IS NULL)}
  ], recursive := true), count(*) AS n
  FROM review_feed)
"""

DUPLICATE_REVIEW_IDS_SQL = """
SELECT n_rows, n_distinct_ids, n_rows - n_distinct_ids AS dup_id_rows, n_distinct_rows,
       n_rows - n_distinct_rows AS exact_dup_rows
FROM (SELECT count(*) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT review_id FROM review_feed)) AS n_distinct_ids,
        (SELECT count(*) FROM (SELECT DISTINCT review_id, user_id, business_id, stars, text, date FROM review_feed)) AS n_distinct_rows
      FROM review_feed)
"""

SPLIT_REVIEW_DUMP_SQL = """
WITH ordered AS (
  SELECT file_name, line_no, review_id,
    row_number() OVER (ORDER BY file_name NULLS FIRST, line_no NULLS FIRST, review_id NULLS FIRST,
      user_id NULLS FIRST, business_id NULLS FIRST, stars NULLS FIRST, useful NULLS FIRST, funny NULLS FIRST,
      cool NULLS FIRST, text NULLS FIRST, date NULLS FIRST) AS pos,
    count(*) OVER () AS n
  FROM review_feed)
SELECT CAST(CASE WHEN n // 100 = 0 THEN 100 ELSE least(CAST(ceil(pos / (n // 100)) AS BIGINT), 100) END AS INTEGER) AS shard,
       file_name, line_no, review_id
FROM ordered
"""
