"""Question jobs over the golden review table and curated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators import golden as gold
from reviewloom.operators import questions as q
from reviewloom.plans import common as c
from reviewloom.plans.common import CURATED_SQL, GOLDEN_CTES, STAGING_SQL, with_ctes
from reviewloom.session import run_folder


def build_golden_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the golden table (curated reviews joined to standardized businesses) and read it back."""
    path = run_folder(spark, "golden")
    c.golden(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated reviews whose business is null or unlisted."""
    return gold.orphan_reviews(c.curated(spark, data_dir, with_text=False), c.listings(spark, data_dir))


def _business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.business_totals(c.curated(spark, data_dir, with_text=False), c.standardized(spark, data_dir))


def businesses_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.businesses_per_category(_business_totals(spark, data_dir))


def reviews_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.reviews_per_category(c.golden(spark, data_dir, with_text=False))


def five_star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.five_star_share(c.golden(spark, data_dir, with_text=False))


def category_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.category_rating(c.golden(spark, data_dir, with_text=False))


def top_businesses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.leading_businesses(_business_totals(spark, data_dir))


def five_star_share_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.five_star_share_per_business(_business_totals(spark, data_dir))


def high_volume_business_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.high_volume_business_rating(_business_totals(spark, data_dir))


def category_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.category_star_distribution(c.golden(spark, data_dir, with_text=False))


def state_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.state_category_reviews(c.golden(spark, data_dir, with_text=False))


def yearly_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.yearly_category_reviews(c.golden(spark, data_dir, with_text=False, also=("date",)))


def business_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.business_categories_by_state(c.standardized(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_reviewers(c.curated(spark, data_dir, with_text=False))


def business_review_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.business_review_page(c.curated(spark, data_dir, with_text=False))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated review volume and mean stars per UTC month, for watching ingest volume and rating drift."""
    return q.monthly_review_volume(c.curated(spark, data_dir, with_text=False))


def top_category_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading general category of each state by reviews, with its share of the state's reviews."""
    return q.top_category_by_state(c.golden(spark, data_dir, with_text=False))


def approx_reviewers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct reviewers per category.

    A relative standard error of 0.5% keeps every category's estimate inside a
    5% bound; a sketch is still only 64 KB to merge across partitions.
    """
    golden = c.golden(spark, data_dir, with_text=False, also=("user_id",))
    return golden.groupBy("general_category").agg(F.approx_count_distinct("user_id", 0.005).alias("approx_reviewers"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable-sketch percentiles of text length per category (rank error below 0.1%)."""
    golden = c.golden(spark, data_dir).select("general_category", F.char_length("text").alias("n_chars"))
    pct = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], 10000)
    return (
        golden.groupBy("general_category")
        .agg(F.count(F.lit(1)).alias("n_reviews"), pct.alias("p"))
        .select(
            "general_category",
            "n_reviews",
            F.col("p")[0].cast("double").alias("p50"),
            F.col("p")[1].cast("double").alias("p90"),
            F.col("p")[2].cast("double").alias("p99"),
        )
    )


# Expected-result SQL (DuckDB) for the exact questions.

GOLDEN_REVIEWS_SQL = with_ctes(GOLDEN_CTES, "SELECT * FROM golden")

ORPHAN_REVIEWS_SQL = with_ctes(
    [STAGING_SQL, CURATED_SQL],
    "SELECT review_id, business_id FROM curated r WHERE business_id IS NULL "
    "OR NOT EXISTS (SELECT 1 FROM business_listings b WHERE b.business_id = r.business_id)",
)

BUSINESSES_PER_CATEGORY_SQL = with_ctes(
    GOLDEN_CTES, "SELECT count(DISTINCT business_id) AS num_businesses, general_category FROM golden GROUP BY general_category"
)

REVIEWS_PER_CATEGORY_SQL = with_ctes(
    GOLDEN_CTES, "SELECT count(DISTINCT review_id) AS num_reviews, general_category FROM golden GROUP BY general_category"
)

FIVE_STAR_SHARE_SQL = with_ctes(
    GOLDEN_CTES,
    "SELECT CAST(count_if(star_review = 5) AS DOUBLE) / count(*) AS num_5_star_reviews, general_category "
    "FROM golden GROUP BY general_category",
)

CATEGORY_RATING_SQL = with_ctes(
    GOLDEN_CTES,
    "SELECT avg(star_business) AS avg_star_business, general_category, count(DISTINCT review_id) AS num_reviews "
    "FROM golden GROUP BY general_category HAVING count(DISTINCT review_id) >= 100",
)

TOP_BUSINESSES_BY_STATE_SQL = with_ctes(
    GOLDEN_CTES,
    """SELECT state, CAST(rank_num AS INTEGER) AS rank_num, business_id, general_category, num_reviews FROM (
      SELECT *, row_number() OVER (PARTITION BY state ORDER BY num_reviews DESC, business_id) AS rank_num FROM (
        SELECT state, business_id, general_category, count(DISTINCT review_id) AS num_reviews
        FROM golden GROUP BY state, business_id, general_category))
    WHERE rank_num <= 3""",
)

FIVE_STAR_SHARE_PER_BUSINESS_SQL = with_ctes(
    GOLDEN_CTES,
    "SELECT business_id, any_value(general_category) AS general_category, count(*) AS num_reviews, "
    "CAST(count_if(star_review = 5) AS DOUBLE) / count(*) AS share_5_star FROM golden GROUP BY business_id "
    "HAVING count(*) >= 100",
)

HIGH_VOLUME_BUSINESS_RATING_SQL = with_ctes(
    GOLDEN_CTES,
    "SELECT business_id, any_value(state) AS state, any_value(general_category) AS general_category, "
    "count(*) AS num_reviews, avg(star_review) AS avg_star_review, any_value(star_business) AS star_business "
    "FROM golden GROUP BY business_id HAVING count(*) >= 100",
)

CATEGORY_STAR_DISTRIBUTION_SQL = with_ctes(
    GOLDEN_CTES,
    """SELECT general_category,
      CAST(count_if(star_review = 1) AS BIGINT) AS stars_1, CAST(count_if(star_review = 2) AS BIGINT) AS stars_2,
      CAST(count_if(star_review = 3) AS BIGINT) AS stars_3, CAST(count_if(star_review = 4) AS BIGINT) AS stars_4,
      CAST(count_if(star_review = 5) AS BIGINT) AS stars_5,
      CAST(count_if(star_review IS NULL OR star_review NOT IN (1, 2, 3, 4, 5)) AS BIGINT) AS other_stars
    FROM golden GROUP BY general_category""",
)

STATE_CATEGORY_REVIEWS_SQL = with_ctes(
    GOLDEN_CTES,
    "SELECT state, general_category, count(*) AS num_reviews, avg(star_review) AS avg_star_review "
    "FROM golden GROUP BY state, general_category",
)

YEARLY_CATEGORY_REVIEWS_SQL = with_ctes(
    GOLDEN_CTES,
    "SELECT g.general_category, CAST(year(timezone('UTC', c.date)) AS INTEGER) AS review_year, count(*) AS num_reviews, "
    "avg(g.star_review) AS avg_star_review FROM golden g JOIN curated c USING (review_id) GROUP BY ALL",
)

BUSINESS_CATEGORIES_BY_STATE_SQL = with_ctes(
    GOLDEN_CTES, "SELECT state, general_category, count(*) AS n_businesses FROM standardized GROUP BY ALL"
)

TOP_REVIEWERS_SQL = with_ctes(
    [STAGING_SQL, CURATED_SQL],
    """SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank_num, user_id, n_reviews, avg_stars
    FROM (SELECT user_id, count(*) AS n_reviews, avg(stars) AS avg_stars FROM curated
          WHERE user_id IS NOT NULL GROUP BY user_id)
    ORDER BY n_reviews DESC, user_id LIMIT 100""",
)

BUSINESS_REVIEW_PAGE_SQL = with_ctes(
    [
        STAGING_SQL,
        CURATED_SQL,
        """
busiest AS (SELECT business_id FROM curated WHERE business_id IS NOT NULL
            GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1)""",
        """
page AS (SELECT row_number() OVER (ORDER BY date DESC, review_id) AS row_num, review_id, date, stars
         FROM curated WHERE business_id = (SELECT business_id FROM busiest))""",
    ],
    "SELECT CAST(row_num AS INTEGER) AS row_num, review_id, date, stars FROM page WHERE row_num BETWEEN 41 AND 60",
)

MONTHLY_REVIEW_VOLUME_SQL = with_ctes(
    [STAGING_SQL, CURATED_SQL],
    "SELECT CAST(year(timezone('UTC', date)) AS INTEGER) AS review_year, "
    "CAST(month(timezone('UTC', date)) AS INTEGER) AS review_month, count(*) AS num_reviews, avg(stars) AS avg_stars "
    "FROM curated GROUP BY ALL",
)

TOP_CATEGORY_BY_STATE_SQL = with_ctes(
    GOLDEN_CTES,
    """SELECT state, general_category, num_reviews, share FROM (
      SELECT state, general_category, num_reviews,
        CAST(num_reviews AS DOUBLE) / sum(num_reviews) OVER (PARTITION BY state) AS share,
        row_number() OVER (PARTITION BY state ORDER BY num_reviews DESC, general_category NULLS LAST) AS rn
      FROM (SELECT state, general_category, count(*) AS num_reviews FROM golden GROUP BY ALL))
    WHERE rn = 1""",
)
