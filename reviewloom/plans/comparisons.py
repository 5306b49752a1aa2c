"""Jobs that compare businesses: turning points of their ratings, and rivals that share reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import comparisons as cmp
from reviewloom.plans import common as c
from reviewloom.plans.common import CURATED_SQL, GOLDEN_CTES, STAGING_SQL, with_ctes
from reviewloom.session import ensure_checkpoint_dir


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each business's rating turned, with the means before and after."""
    return cmp.turning_points(c.curated(spark, data_dir, with_text=False))


def competing_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest rivals of each business by shared reviewers, and how those rate both."""
    ensure_checkpoint_dir(spark)
    categories = c.standardized(spark, data_dir).select("business_id", "general_category")
    return cmp.competitors(c.curated(spark, data_dir, with_text=False).join(categories, "business_id"))


RATING_TURNING_POINTS_SQL = with_ctes(
    [
        STAGING_SQL,
        CURATED_SQL,
        """
rated AS (
  SELECT business_id, date, stars FROM curated WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5
),
splits AS (
  SELECT s.business_id, s.date AS turned_at,
    count(*) FILTER (r.date < s.date) AS n_before, count(*) FILTER (r.date >= s.date) AS n_after,
    avg(r.stars) FILTER (r.date < s.date) AS avg_before, avg(r.stars) FILTER (r.date >= s.date) AS avg_after
  FROM (SELECT DISTINCT business_id, date FROM rated) s JOIN rated r USING (business_id) GROUP BY ALL
),
gains AS (
  SELECT *, n_before * n_after / (n_before + n_after) * (avg_before - avg_after) ** 2 AS gain FROM splits WHERE n_before > 0
),
best AS (SELECT business_id, max(gain) AS best FROM gains GROUP BY ALL HAVING max(gain) > 1e-9)""",
    ],
    """SELECT gains.* FROM gains JOIN best USING (business_id) WHERE gain >= best * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY turned_at) = 1""",
)

COMPETING_BUSINESSES_SQL = with_ctes(
    [
        *GOLDEN_CTES,
        """
visits AS (
  SELECT business_id, general_category, user_id, count(star_review) AS n, sum(star_review) AS total
  FROM golden JOIN (SELECT review_id, user_id FROM curated) USING (review_id)
  WHERE user_id IS NOT NULL AND general_category IS NOT NULL GROUP BY ALL
),
rivals AS (
  SELECT a.business_id, b.business_id AS competitor_id, general_category, count(*) AS n_shared,
    sum(a.total) / sum(a.n) AS avg_stars, sum(b.total) / sum(b.n) AS competitor_avg_stars
  FROM visits a JOIN visits b USING (general_category, user_id) WHERE a.business_id != b.business_id GROUP BY ALL
)""",
    ],
    """SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY n_shared DESC, competitor_id) AS INTEGER) AS rank_num,
  competitor_id, general_category, n_shared, avg_stars, competitor_avg_stars
FROM rivals QUALIFY rank_num <= 5""",
)
