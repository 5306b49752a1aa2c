"""Jobs over the review text of one category slice: cleaning, words, terms and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators import terms as tm
from reviewloom.plans import common as c
from reviewloom.plans.common import GOLDEN_CTES, WS_CLASS_SQL, with_ctes
from reviewloom.session import ensure_checkpoint_dir
from reviewloom.sources import tables as tb


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return tm.stop_word_list(tb.read_table(spark, data_dir, tb.STOP_WORDS))


def slice_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.category_slice(c.golden(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of the slice.

    The slice is checkpointed first: otherwise the optimizer pushes the
    "cleaned text is not empty" filter below the golden join and cleans every
    curated review, twice, instead of only the slice's reviews once.
    """
    ensure_checkpoint_dir(spark)
    return tm.clean_reviews(slice_reviews(spark, data_dir).checkpoint())


def category_slice_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return slice_reviews(spark, data_dir)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.top_words(cleaned(spark, data_dir), stop_words(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words with their counts.

    Partitions ship only their leading words; what can still reach the top 100
    is counted exactly, so the estimates are exact too.
    """
    return tm.threshold_top_words(cleaned(spark, data_dir), stop_words(spark, data_dir)).select("word", F.col("n").alias("approx_n"))


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the cleaned slice: reviews, mean review rating, mean business rating."""
    golden = c.golden(spark, data_dir, with_text=False).select("review_id", "star_review", "star_business")
    rows = cleaned(spark, data_dir).select("review_id").join(golden, "review_id")
    return rows.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("star_review").alias("avg_star_review"),
        F.avg("star_business").alias("avg_star_business"),
    )


def tokenize_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.term_counts(cleaned(spark, data_dir), stop_words(spark, data_dir))


def term_tables(spark: SparkSession, data_dir: str, min_df: int = 10, max_df: float = 0.9):
    """Cleaned reviews, term counts, review count and vocabulary, cached for reuse."""
    clean = cleaned(spark, data_dir).persist()
    n = clean.count()
    terms = tm.term_counts(clean, stop_words(spark, data_dir)).persist()
    vocab = tm.vocabulary(terms, n, min_df, max_df).persist()
    return clean, terms, n, vocab


def build_term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, vocab = term_tables(spark, data_dir)
    return vocab


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    _, terms, n, vocab = term_tables(spark, data_dir)
    return tm.tfidf(terms, vocab, n)


# Expected-result SQL (DuckDB).
CLEAN_TEXT_SQL = r"""
slice AS (
  SELECT review_id, text FROM golden WHERE general_category = 'Shopping & Retail' AND text IS NOT NULL
),
cleaning AS (
  SELECT review_id,
    trim(regexp_replace(lower(
      regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(
          replace(
            regexp_replace(
              regexp_replace(
                regexp_replace(
                  regexp_replace(text, '^[WS]+|[WS]+$', '', 'g'),
                  'https?://[^WS]+|www\.[^WS]+', ' ', 'g'),
                '@[\pL\pN_]+', ' ', 'g'),
              '<[^\n>]*>', ' ', 'g'),
            chr(10), ' '),
          '!{2,}', '!', 'g'), '\?{2,}', '?', 'g'), '\.{2,}', '.', 'g'), ',{2,}', ',', 'g'),
        '[^a-zA-Z0-9WS.,!?'']', ' ', 'g')),
      '[WS]+', ' ', 'g')) AS clean_text
  FROM slice
),
clean AS (SELECT review_id, clean_text FROM cleaning WHERE length(clean_text) > 0)""".replace("WS", WS_CLASS_SQL)

TERMS_SQL = r"""
token_lists AS (SELECT review_id, regexp_extract_all(clean_text, '[a-z0-9]{2,}') AS l FROM clean),
token_pos AS (SELECT review_id, unnest(l) AS tok, generate_subscripts(l, 1) AS pos FROM token_lists),
kept AS (SELECT review_id, tok, pos FROM token_pos WHERE tok NOT IN (SELECT word FROM stop_words)),
paired AS (SELECT review_id, tok, lead(tok) OVER (PARTITION BY review_id ORDER BY pos) AS nxt FROM kept),
all_terms AS (
  SELECT review_id, tok AS term FROM paired
  UNION ALL
  SELECT review_id, tok || ' ' || nxt AS term FROM paired WHERE nxt IS NOT NULL
),
terms AS (SELECT review_id, term, count(*) AS tf FROM all_terms GROUP BY review_id, term),
n_reviews AS (SELECT count(*) AS n FROM clean),
vocab AS (
  SELECT term, count(*) AS df FROM terms GROUP BY term
  HAVING count(*) >= 10 AND count(*) <= 0.9 * (SELECT n FROM n_reviews)
),
weights AS (
  SELECT t.review_id, t.term, t.tf * (ln((1.0 + (SELECT n FROM n_reviews)) / (1.0 + v.df)) + 1.0) AS raw
  FROM terms t JOIN vocab v USING (term)
),
tfidf AS (
  SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM weights
)"""

TEXT_CTES = [*GOLDEN_CTES, CLEAN_TEXT_SQL]

CATEGORY_SLICE_REVIEWS_SQL = with_ctes(TEXT_CTES, "SELECT review_id, text FROM slice")

CLEAN_REVIEW_TEXT_SQL = with_ctes(TEXT_CTES, "SELECT review_id, clean_text FROM clean")

TOP_WORDS_SQL = with_ctes(
    TEXT_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank_num, word, n FROM (
      SELECT word, count(*) AS n FROM (
        SELECT unnest(regexp_extract_all(clean_text, '[a-z0-9][a-z0-9'']+')) AS word FROM clean)
      WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word)
    ORDER BY n DESC, word LIMIT 100""",
)

SLICE_KPIS_SQL = with_ctes(
    TEXT_CTES,
    "SELECT count(*) AS n_reviews, avg(g.star_review) AS avg_star_review, avg(g.star_business) AS avg_star_business "
    "FROM clean c JOIN golden g USING (review_id)",
)

TOKENIZE_REVIEW_TERMS_SQL = with_ctes([*TEXT_CTES, TERMS_SQL], "SELECT review_id, term, tf FROM terms")

BUILD_TERM_VOCABULARY_SQL = with_ctes([*TEXT_CTES, TERMS_SQL], "SELECT term, df FROM vocab")

TFIDF_WEIGHTS_SQL = with_ctes([*TEXT_CTES, TERMS_SQL], "SELECT review_id, term, weight FROM tfidf")
