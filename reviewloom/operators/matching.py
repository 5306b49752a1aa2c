"""Mapping free-form business tag strings onto the general categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.gestalt import label_scores
from reviewloom.functions.tags import render_tags, split_tags
from reviewloom.sources.tables import bounded_rows

MAX_LABELS = 1000


def category_labels(labels: DataFrame) -> list[tuple[int, str]]:
    """The (position, label) pairs in tie-break order; a small, bounded lookup."""
    rows = bounded_rows(labels.select("position", "general_category"), MAX_LABELS, "category labels")
    return sorted((int(r["position"]), r["general_category"]) for r in rows)


def distinct_tag_strings(businesses: DataFrame) -> DataFrame:
    """Each distinct non-null tag string once, so it is scored once."""
    return businesses.select("categories").filter(F.col("categories").isNotNull()).distinct()


def rendered_tag_lists(businesses: DataFrame) -> DataFrame:
    """Distinct tag strings with the rendered list text that matching scores."""
    return distinct_tag_strings(businesses).withColumn("rendered", render_tags(split_tags("categories")))


def _scored(businesses: DataFrame, labels: list[tuple[int, str]]) -> DataFrame:
    """Distinct tag strings with their label scores.

    The distinct strings are hash-spread over the cluster's cores before the
    Python scorer runs, so scoring is parallel however few files the
    listings came in. They are spread by a hash of their own: by the string
    itself they already are after the de-duplication, so Spark would leave this
    step out and join its small partitions into one.
    """
    spark = businesses.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = rendered_tag_lists(businesses).repartition(n, F.xxhash64("categories"))
    return spread.withColumn("scores", label_scores("rendered", [lab for _, lab in labels]))


def _labels_array(labels: list[tuple[int, str]]):
    return F.array(*[F.struct(F.lit(p).cast("bigint").alias("position"), F.lit(lab).alias("general_category")) for p, lab in labels])


def fuzzy_scores(businesses: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Score every distinct tag string against every label: one row per (string, label)."""
    labels = category_labels(labels_df)
    scored = _scored(businesses, labels)
    zipped = F.arrays_zip(_labels_array(labels).alias("label"), F.col("scores").alias("score"))
    return scored.select("categories", F.explode(zipped).alias("z")).select(
        "categories",
        F.col("z.label.general_category").alias("general_category"),
        F.col("z.label.position").alias("position"),
        F.col("z.score").alias("similarity_score"),
    )


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Number the labels of each tag string by score descending, then position."""
    w = Window.partitionBy("categories").orderBy(F.desc("similarity_score"), F.asc("position"))
    return scores.select(
        "categories", "general_category", F.row_number().over(w).alias("rank_num"), "similarity_score"
    )


def best_match(businesses: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Best label and score per distinct tag string; the earliest label wins ties, no minimum score."""
    labels = category_labels(labels_df)
    scored = _scored(businesses, labels)
    best = F.array_max("scores")
    idx = F.array_position(F.col("scores"), best).cast("int")
    return scored.select(
        "categories",
        F.element_at(_labels_array(labels), idx).getField("general_category").alias("general_category"),
        best.alias("similarity_score"),
    )


def standardize(businesses: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every business with the general category of its exact tag string; null tags give null."""
    return businesses.join(mapping.select("categories", "general_category"), "categories", "left").select(
        *businesses.columns, "general_category"
    )


def mapping_counts(mapping: DataFrame) -> DataFrame:
    """How many distinct tag strings map to each general category."""
    return mapping.groupBy("general_category").agg(F.countDistinct("categories").alias("n_strings"))


def tag_counts(businesses: DataFrame) -> DataFrame:
    """Businesses carrying each individual tag; a tag repeated in one business counts once."""
    tags = businesses.filter(F.col("categories").isNotNull()).select(
        "business_id", F.explode(F.array_distinct(split_tags("categories"))).alias("tag")
    )
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_businesses"))


def duplicate_categories(businesses: DataFrame) -> DataFrame:
    """Rows, distinct tag strings (null is one value), repeats and nulls among businesses."""
    return businesses.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("categories")).alias("n_distinct"),
        F.count_if(F.col("categories").isNull()).alias("n_null"),
    ).select("n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("dup_rows"), "n_null")
