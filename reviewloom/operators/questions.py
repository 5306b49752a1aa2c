"""Ranking and rating questions over the golden table and curated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.dates import utc_date, utc_year

CATEGORY = "general_category"


def businesses_per_category(reviewed: DataFrame) -> DataFrame:
    """Distinct businesses reviewed per category (null is a group), largest first.

    ``reviewed``: the golden table or, with far fewer rows, :func:`business_totals`.
    """
    return (
        reviewed.groupBy(CATEGORY)
        .agg(F.count_distinct("business_id").alias("num_businesses"))
        .select("num_businesses", CATEGORY)
        .orderBy(F.desc("num_businesses"), F.asc_nulls_last(CATEGORY))
    )


def reviews_per_category(golden: DataFrame) -> DataFrame:
    """Reviews per category, largest first. The golden table holds one row per review id,
    so a plain count equals the distinct count without a second exchange."""
    return (
        golden.groupBy(CATEGORY)
        .agg(F.count("review_id").alias("num_reviews"))
        .select("num_reviews", CATEGORY)
        .orderBy(F.desc("num_reviews"), F.asc_nulls_last(CATEGORY))
    )


def five_star_share(golden: DataFrame) -> DataFrame:
    """Share of rows rated exactly 5 per category, highest first (a fraction, despite the name)."""
    return (
        golden.groupBy(CATEGORY)
        .agg((F.count_if(F.col("star_review") == 5.0) / F.count(F.lit(1))).alias("num_5_star_reviews"))
        .select("num_5_star_reviews", CATEGORY)
        .orderBy(F.desc("num_5_star_reviews"), F.asc_nulls_last(CATEGORY))
    )


def category_rating(golden: DataFrame, min_reviews: int = 100) -> DataFrame:
    """Mean business rating over review rows per category with at least ``min_reviews`` reviews."""
    return (
        golden.groupBy(CATEGORY)
        .agg(F.avg("star_business").alias("avg_star_business"), F.count("review_id").alias("num_reviews"))
        .filter(F.col("num_reviews") >= min_reviews)
        .select("avg_star_business", CATEGORY, "num_reviews")
        .orderBy(F.desc("avg_star_business"), F.asc_nulls_last(CATEGORY))
    )


def business_totals(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review count, five-star count and sum of stars per reviewed business, with its listing facts.

    Reviews are added up before they meet the listings, partly on each partition, so the busiest
    business costs the shuffle one row per partition. A business listed twice has two rows, as it
    has each review twice in the golden table.
    """
    totals = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.count_if(F.col("stars") == 5.0).alias("num_5_star"),
        F.sum("stars").alias("sum_stars"),
    )
    facts = businesses.select("business_id", F.col("stars").alias("star_business"), "state", CATEGORY)
    return totals.join(facts, "business_id")


def leading_businesses(totals: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-reviewed businesses per state, ties to the smaller business id.

    The rank filter becomes a window group limit that trims each state to
    ``n`` rows on both sides of the shuffle.
    """
    counts = totals.groupBy("state", "business_id", CATEGORY).agg(F.sum("num_reviews").alias("num_reviews"))
    w = Window.partitionBy("state").orderBy(F.desc("num_reviews"), F.asc("business_id"))
    return (
        counts.withColumn("rank_num", F.row_number().over(w))
        .filter(F.col("rank_num") <= n)
        .select("state", "rank_num", "business_id", CATEGORY, "num_reviews")
        .orderBy(F.asc_nulls_first("state"), "rank_num")
    )


def top_businesses_by_state(golden: DataFrame, n: int = 3) -> DataFrame:
    """:func:`leading_businesses` of a golden table that is already at hand."""
    return leading_businesses(golden.withColumn("num_reviews", F.lit(1)), n)


def per_business(totals: DataFrame) -> DataFrame:
    """Review rows, five-star share, mean review rating and listing facts per business."""
    n = F.sum("num_reviews")
    return totals.groupBy("business_id").agg(
        n.alias("num_reviews"),
        (F.sum("num_5_star") / n).alias("share_5_star"),
        (F.sum("sum_stars") / n).alias("avg_star_review"),
        F.first("star_business").alias("star_business"),
        F.first("state").alias("state"),
        F.first(CATEGORY).alias(CATEGORY),
    )


def five_star_share_per_business(totals: DataFrame, min_reviews: int = 100) -> DataFrame:
    return (
        per_business(totals)
        .filter(F.col("num_reviews") >= min_reviews)
        .select("business_id", CATEGORY, "num_reviews", "share_5_star")
    )


def high_volume_business_rating(totals: DataFrame, min_reviews: int = 100) -> DataFrame:
    return (
        per_business(totals)
        .filter(F.col("num_reviews") >= min_reviews)
        .select("business_id", "state", CATEGORY, "num_reviews", "avg_star_review", "star_business")
    )


def category_star_distribution(golden: DataFrame) -> DataFrame:
    """Category by star-rating matrix: exact 1..5 counts and everything else."""
    s = F.col("star_review")
    counts = [F.count_if(s == float(k)).alias(f"stars_{k}") for k in range(1, 6)]
    other = F.count_if(s.isNull() | ~s.isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("other_stars")
    return golden.groupBy(CATEGORY).agg(*counts, other)


def state_category_reviews(golden: DataFrame) -> DataFrame:
    return golden.groupBy("state", CATEGORY).agg(
        F.count(F.lit(1)).alias("num_reviews"), F.avg("star_review").alias("avg_star_review")
    )


def business_categories_by_state(businesses: DataFrame) -> DataFrame:
    return businesses.groupBy("state", CATEGORY).agg(F.count(F.lit(1)).alias("n_businesses"))


def yearly_category_reviews(dated: DataFrame) -> DataFrame:
    """Review volume and mean rating per category and UTC year of the review date, which ``dated`` has beside the golden columns."""
    return dated.groupBy(CATEGORY, utc_year("date").alias("review_year")).agg(
        F.count(F.lit(1)).alias("num_reviews"), F.avg("star_review").alias("avg_star_review")
    )


def top_reviewers(reviews: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with most curated reviews (ties to the smaller id), with mean stars."""
    per_user = (
        reviews.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))
    )
    top = per_user.orderBy(F.desc("n_reviews"), F.asc("user_id")).limit(n)
    w = Window.orderBy(F.desc("n_reviews"), F.asc("user_id"))
    return top.select(F.row_number().over(w).alias("rank_num"), "user_id", "n_reviews", "avg_stars")


def business_review_page(reviews: DataFrame, page: int = 3, page_size: int = 20) -> DataFrame:
    """One page of the busiest business's reviews, newest first.

    The busiest business comes from a partial aggregate plus a top-1; the
    page is a bounded top-k (sort with offset and limit), so a hot business
    is never gathered into a single task.
    """
    counts = reviews.filter(F.col("business_id").isNotNull()).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    busiest = counts.orderBy(F.desc("n"), F.asc("business_id")).limit(1).select("business_id")
    offset = (page - 1) * page_size
    rows = (
        reviews.join(F.broadcast(busiest), "business_id", "left_semi")
        .orderBy(F.desc("date"), F.asc("review_id"))
        .offset(offset)
        .limit(page_size)
    )
    w = Window.orderBy(F.desc("date"), F.asc("review_id"))
    return rows.select((F.row_number().over(w) + F.lit(offset)).cast("int").alias("row_num"), "review_id", "date", "stars")


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Curated reviews and mean stars per UTC calendar month of the review date."""
    day = utc_date("date")
    return reviews.groupBy(F.year(day).alias("review_year"), F.month(day).alias("review_month")).agg(
        F.count(F.lit(1)).alias("num_reviews"), F.avg("stars").alias("avg_stars")
    )


def top_category_by_state(golden: DataFrame) -> DataFrame:
    """The most-reviewed general category of each state (ties to the smaller name) and its share of the state's reviews."""
    counts = golden.groupBy("state", CATEGORY).agg(F.count(F.lit(1)).alias("num_reviews"))
    w = Window.partitionBy("state").orderBy(F.desc("num_reviews"), F.asc_nulls_last(CATEGORY))
    total = F.sum("num_reviews").over(Window.partitionBy("state"))
    ranked = counts.withColumn("share", F.col("num_reviews") / total).withColumn("rank_num", F.row_number().over(w))
    return ranked.filter(F.col("rank_num") == 1).select("state", CATEGORY, "num_reviews", "share")
