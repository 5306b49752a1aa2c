"""Shared building blocks of the jobs: staging, curated reviews, mapping, golden table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from reviewloom.operators import curate as cur
from reviewloom.operators import golden as gold
from reviewloom.operators import matching as mat
from reviewloom.sources import tables as tb


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.REVIEW_FEED)


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of accepted uploads, repeats included."""
    return cur.staging_rows(feed(spark, data_dir))


def curated(spark: SparkSession, data_dir: str, with_text: bool = True) -> DataFrame:
    """Curated reviews as the merge into an empty target produces them, if wanted without their text."""
    return cur.curate(staging(spark, data_dir), with_text=with_text)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.BUSINESS_LISTINGS)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.CATEGORY_LABELS)


_MAPPINGS: dict[tuple, DataFrame] = {}


def _version(spark: SparkSession, path: str) -> tuple:
    """Identity of a stored table: its path, size and latest modification time."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    latest = max((s.getModificationTime() for s in fs.listStatus(hpath)), default=0)
    return (path, summary.getLength(), latest)


def category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best general category per distinct tag string.

    Scoring runs Python over every distinct string, so within one session the
    result is computed once per version of the listings and labels tables
    and kept (memory, spilling to disk) for every job that needs it.
    """
    base = data_dir.rstrip("/")
    key = (
        spark.sparkContext.applicationId,
        _version(spark, f"{base}/{tb.BUSINESS_LISTINGS}.parquet"),
        _version(spark, f"{base}/{tb.CATEGORY_LABELS}.parquet"),
    )
    if key not in _MAPPINGS:
        _MAPPINGS[key] = mat.best_match(listings(spark, data_dir), labels(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return _MAPPINGS[key]


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return mat.standardize(listings(spark, data_dir), category_mapping(spark, data_dir))


def golden(spark: SparkSession, data_dir: str, with_text: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    return gold.build_golden(curated(spark, data_dir, with_text), standardized(spark, data_dir), also=also)


# Expected-result SQL (DuckDB dialect) for what the jobs compute, over the tables
# registered as views under their own names. Each fragment is one or more
# common table expressions; ``with_ctes`` joins them in front of a final query.

# Accepted uploads' lines, repeats included.
STAGING_SQL = r"""
staging AS (
  SELECT * FROM review_feed
  WHERE starts_with(file_name, 'elt-inbound/') AND ends_with(file_name, '.json')
)"""

# White space as Python's str.isspace() defines it, for RE2 classes.
WS_CLASS_SQL = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Curated reviews: valid rows with an id, one per id (earliest date, then the other columns, nulls first).
CURATED_SQL = r"""
valid_staging AS (
  SELECT review_id, user_id, business_id, CAST(stars AS DOUBLE) AS stars, text, date
  FROM staging
  WHERE regexp_matches(text, '[^""" + WS_CLASS_SQL + r"""]') AND stars IS NOT NULL AND date IS NOT NULL
    AND review_id IS NOT NULL
),
curated AS (
  SELECT review_id, user_id, business_id, stars, text, date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date, user_id NULLS FIRST,
      business_id NULLS FIRST, stars NULLS FIRST, text NULLS FIRST) AS rn
    FROM valid_staging) WHERE rn = 1
)"""

# Each distinct tag string rendered as the quoted list text that matching scores.
RENDERED_TAGS_SQL = r"""
tag_strings AS (
  SELECT DISTINCT categories FROM business_listings WHERE categories IS NOT NULL
),
rendered AS (
  SELECT categories,
    '[' || array_to_string(list_transform(string_split(categories, ', '), lambda t:
       CASE WHEN contains(t, '''') AND NOT contains(t, '"')
            THEN '"' || replace(replace(replace(replace(t, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"'
            ELSE '''' || replace(replace(replace(replace(replace(t, '\', '\\'), '''', '\'''), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || ''''
       END), ', ') || ']' AS rendered
  FROM tag_strings
)"""

# Gestalt scores of every rendered string against every label. Each recursion
# step finds the longest common block (earliest in a, then in b) of a pending
# segment pair and emits the pairs left and right of it; the matched count M is
# the sum of those block lengths. Needs WITH RECURSIVE.
GESTALT_SCORES_SQL = r"""
pairs AS (
  SELECT r.categories, r.rendered AS a, l.general_category AS b, l.position
  FROM rendered r CROSS JOIN category_labels l
),
segs(categories, position, a, b) AS (
  SELECT categories, position, a, b FROM pairs
  UNION ALL
  SELECT s.categories, s.position, x.a, x.b
  FROM segs s,
  LATERAL (
    SELECT k, ia, jb FROM (
      SELECT len AS k, instr(s.a, substr(s.b, j, len)) AS ia, j AS jb
      FROM range(1, length(s.b) + 1) t1(j), range(1, length(s.b) + 1) t2(len)
      WHERE j + len - 1 <= length(s.b) AND instr(s.a, substr(s.b, j, len)) > 0
    ) ORDER BY k DESC, ia, jb LIMIT 1
  ) m,
  LATERAL (VALUES (substr(s.a, 1, m.ia - 1), substr(s.b, 1, m.jb - 1)),
                  (substr(s.a, m.ia + m.k), substr(s.b, m.jb + m.k))) x(a, b)
  WHERE length(x.a) > 0 AND length(x.b) > 0
),
seg_match AS (
  SELECT s.categories, s.position, coalesce((
      SELECT max(len) FROM range(1, length(s.b) + 1) t1(j), range(1, length(s.b) + 1) t2(len)
      WHERE j + len - 1 <= length(s.b) AND instr(s.a, substr(s.b, j, len)) > 0), 0) AS k
  FROM segs s
),
matches AS (
  SELECT categories, position, sum(k) AS m FROM seg_match GROUP BY ALL
),
scores AS (
  SELECT p.categories, p.b AS general_category, CAST(p.position AS BIGINT) AS position,
    CAST(CASE WHEN 2 * ((200 * m.m) % (length(p.a) + length(p.b))) > length(p.a) + length(p.b)
           OR (2 * ((200 * m.m) % (length(p.a) + length(p.b))) = length(p.a) + length(p.b)
               AND ((200 * m.m) // (length(p.a) + length(p.b))) % 2 = 1)
         THEN (200 * m.m) // (length(p.a) + length(p.b)) + 1
         ELSE (200 * m.m) // (length(p.a) + length(p.b)) END AS INTEGER) AS similarity_score
  FROM pairs p JOIN matches m USING (categories, position)
)"""

# Best label per tag string: highest score, then smallest position.
CATEGORY_MAPPING_SQL = r"""
mapping AS (
  SELECT categories, general_category, similarity_score FROM (
    SELECT *, row_number() OVER (PARTITION BY categories ORDER BY similarity_score DESC, position) AS rn
    FROM scores) WHERE rn = 1
)"""

# Businesses with the category of their exact tag string.
STANDARDIZED_SQL = r"""
standardized AS (
  SELECT b.*, m.general_category FROM business_listings b LEFT JOIN mapping m ON b.categories = m.categories
)"""

# Golden table: curated reviews inner-joined to standardized businesses.
GOLDEN_SQL = r"""
golden AS (
  SELECT r.review_id, r.business_id, r.text, r.stars AS star_review, s.stars AS star_business,
         s.state, s.general_category
  FROM curated r JOIN standardized s ON r.business_id = s.business_id
)"""

MAPPING_CTES = [RENDERED_TAGS_SQL, GESTALT_SCORES_SQL, CATEGORY_MAPPING_SQL]
GOLDEN_CTES = [STAGING_SQL, CURATED_SQL, *MAPPING_CTES, STANDARDIZED_SQL, GOLDEN_SQL]


def with_ctes(fragments: list[str], final: str) -> str:
    """Join CTE fragments in front of a final query (always recursive-capable)."""
    return "WITH RECURSIVE " + ",".join(fragments) + "\n" + final
