"""Comparisons of businesses: with their own past, and with rivals that share their reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIE = 1e-9  # relative difference below which two gains count as equal


def turning_points(reviews: DataFrame) -> DataFrame:
    """The date that best separates each business's earlier from its later ratings.

    Takes (business_id, stars, date). A split at a date puts reviews before it in one group and the
    rest in the other; its gain is the sum of squares between the two groups. The greatest gain
    wins, the earliest date among equals. Businesses without any change have no row. Rows with a
    null id or date, and stars outside 1 to 5, take no part.

    Running sums go over the days of a business, then over the instants of a day, so that a much
    reviewed business is spread over many tasks.
    """
    rated = reviews.where("business_id is not null and date is not null and stars between 1 and 5")
    instants = rated.groupBy("business_id", F.to_date("date").alias("day"), "date").agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
    days = instants.groupBy("business_id", "day").agg(F.sum("n").alias("day_n"), F.sum("total").alias("day_total"))
    earlier = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("business_id")
    days = days.select(
        "business_id", "day",
        F.coalesce(F.sum("day_n").over(earlier), F.lit(0)).alias("days_n"), F.coalesce(F.sum("day_total").over(earlier), F.lit(0.0)).alias("days_total"),
        F.sum("day_n").over(whole).alias("all_n"), F.sum("day_total").over(whole).alias("all_total"),
    )
    before = Window.partitionBy("business_id", "day").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    n_before = F.col("days_n") + F.coalesce(F.sum("n").over(before), F.lit(0))
    total_before = F.col("days_total") + F.coalesce(F.sum("total").over(before), F.lit(0.0))
    splits = (
        instants.join(days, ["business_id", "day"])
        .select("business_id", "date", "all_n", "all_total", n_before.alias("n_before"), total_before.alias("total_before"))
        .where("n_before > 0")
        .withColumn("n_after", F.expr("all_n - n_before"))
        .withColumn("avg_before", F.expr("total_before / n_before"))
        .withColumn("avg_after", F.expr("(all_total - total_before) / n_after"))
        .withColumn("gain", F.expr("double(n_before) * n_after / all_n * pow(avg_before - avg_after, 2)"))
    )
    best = splits.groupBy("business_id").agg(F.max("gain").alias("best")).where(F.col("best") > 1e-9)
    found = F.struct(F.col("date").alias("turned_at"), "n_before", "n_after", "avg_before", "avg_after", "gain")
    equal = splits.join(best, "business_id").where(F.col("gain") >= F.col("best") * (1 - TIE))
    return equal.groupBy("business_id").agg(F.min(found).alias("found")).select("business_id", "found.*")


def _pairs(left: DataFrame, keys: list[str], item: str) -> DataFrame:
    """How many keys two different or equal items share: (category, a, b, shared), in both orders."""
    a, b = left.select(*keys, F.col(item).alias("a")), left.select(*keys, F.col(item).alias("b"))
    return a.join(b, keys).groupBy("general_category", "a", "b").agg(F.count("*").alias("shared"))


def competitors(reviews: DataFrame, n: int = 5, most_visits: int = 100) -> DataFrame:
    """The ``n`` businesses of the same category that share the most reviewers with each business.

    Takes (business_id, general_category, user_id, stars); rows with a null among the first three
    take no part. Ties go to the smaller id. ``avg_stars`` and ``competitor_avg_stars`` are the means
    of all reviews that the shared reviewers wrote of either.

    Pairs of businesses are listed for reviewers of at most ``most_visits`` businesses in a
    category. Listing them for the others would grow with the square of their visits. So businesses
    with the same set of very active reviewers form a class, and only classes are paired: of the
    businesses that share nobody else with a given one, just the first few of its class's ranking
    can be among its leading ``n``. The result is exact. Work stays quadratic only in the number of
    different classes that one very active reviewer belongs to.
    """
    user = ["general_category", "user_id"]
    known = reviews.where("business_id is not null and general_category is not null and user_id is not null")
    visits = known.groupBy(*user, "business_id").agg(F.count("stars").alias("n"), F.sum("stars").alias("total")).checkpoint()
    counts = visits.groupBy(*user).agg(F.count("*").alias("n_visited")).where("n_visited > 1")
    rated = visits.select(*user, "business_id").join(counts, user)
    usual = _pairs(rated.where(F.col("n_visited") <= most_visits), user, "business_id").where("a != b")

    active = rated.where(F.col("n_visited") > most_visits).select(*user, "business_id").checkpoint()
    marks = [F.bit_xor(F.xxhash64("user_id", F.lit(seed))).alias(f"mark{seed}") for seed in (1, 2)]
    marked = active.groupBy("general_category", "business_id").agg(F.count("*").alias("n_active"), *marks)
    alike = Window.partitionBy("general_category", "n_active", "mark1", "mark2")
    ranked = marked.select(
        "general_category", "business_id", F.min("business_id").over(alike).alias("class"), F.row_number().over(alike.orderBy("business_id")).alias("place")
    ).checkpoint()
    of_class = active.join(ranked.where("business_id = class").select("business_id"), "business_id", "left_semi")
    classes = _pairs(of_class, user, "business_id").checkpoint()

    # The leading businesses for each class, one more than asked for, as a business may meet itself.
    first = ranked.where(F.col("place") <= n + 1).select(F.col("class").alias("b"), F.col("business_id").alias("competitor_id"))
    order = Window.partitionBy("a").orderBy(F.desc("shared"), "competitor_id")
    leading = classes.join(first, "b").withColumn("place", F.row_number().over(order)).where(F.col("place") <= n + 1)
    by_class = ranked.select("business_id", F.col("class").alias("a")).join(leading.select("a", "competitor_id", "shared"), "a")

    class_of = ranked.select("business_id", "class")
    both = (
        usual.join(class_of.select(F.col("business_id").alias("a"), F.col("class").alias("class_a")), "a", "left")
        .join(class_of.select(F.col("business_id").alias("b"), F.col("class").alias("class_b")), "b", "left")
        .join(classes.select(F.col("a").alias("class_a"), F.col("b").alias("class_b"), F.col("shared").alias("more")), ["class_a", "class_b"], "left")
        .select(F.col("a").alias("business_id"), F.col("b").alias("competitor_id"), (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared"))
    )
    candidates = both.unionByName(by_class.select("business_id", "competitor_id", "shared")).where("business_id != competitor_id")
    # A pair that comes both ways is complete in the row that counts more reviewers.
    totals = candidates.groupBy("business_id", "competitor_id").agg(F.max("shared").alias("n_shared"))
    place = F.row_number().over(Window.partitionBy("business_id").orderBy(F.desc("n_shared"), "competitor_id"))
    kept = totals.withColumn("rank_num", place).where(F.col("rank_num") <= n)

    own = visits.select("business_id", "general_category", "user_id", "n", "total")
    other = visits.select(F.col("business_id").alias("competitor_id"), "user_id", F.col("n").alias("other_n"), F.col("total").alias("other_total"))
    shared = kept.join(own, "business_id").join(other, ["competitor_id", "user_id"])
    return shared.groupBy("business_id", "rank_num", "competitor_id", "general_category", "n_shared").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("avg_stars"), F.try_divide(F.sum("other_total"), F.sum("other_n")).alias("competitor_avg_stars")
    )
