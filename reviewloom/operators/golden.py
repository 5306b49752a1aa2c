"""The golden review table: curated reviews joined to standardized businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOLDEN_COLUMNS = ["review_id", "business_id", "text", "star_review", "star_business", "state", "general_category"]


def build_golden(reviews: DataFrame, businesses: DataFrame, how: str = "inner", also: tuple[str, ...] = ()) -> DataFrame:
    """One row per curated review whose business is listed, with both ratings side by side.

    Reviews without a text column give rows without one. ``also`` names further review columns to keep.

    The join is planned by adaptive execution: a broadcast when the measured
    business side is small, otherwise a sort-merge join whose skewed
    partitions (a hot business) are split.
    """
    b = businesses.select(
        "business_id", F.col("stars").alias("star_business"), "state", "general_category"
    )
    r = reviews.withColumnRenamed("stars", "star_review")
    return r.join(b, "business_id", how).select(*(c for c in GOLDEN_COLUMNS if c != "text" or c in reviews.columns), *also)


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Curated reviews the golden join drops: null or unlisted business."""
    listed = businesses.select("business_id")
    return reviews.join(listed, "business_id", "left_anti").select("review_id", "business_id")
