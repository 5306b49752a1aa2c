"""K-means themes that start from given term lists, so that they keep their names between runs.

While the centroids fit into a task, each step reads the packed reviews once and moves none of them.
Beyond that, weights and centroids are tables that each step joins on the term, so the vocabulary
may grow without limit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.operators import packed_kmeans as pk
from reviewloom.sources.tables import bounded_rows

MAX_THEMES = 1_000
TIE = 1e-9


@dataclass
class Centroids:
    """``table`` holds (term, center), one weight per theme in ``center``; ``squares`` their squared lengths.

    A theme that no review ever started in has no square and takes no part.
    """

    themes: list[str]
    table: DataFrame
    squares: list[float | None]


def theme_terms(rules: DataFrame) -> tuple[list[str], DataFrame, int]:
    """Theme names in order, their distinct (term, theme number) rows and the number of the fallback theme.

    The fallback is the theme without terms, or the first one if all have terms.
    """
    rows = bounded_rows(rules.select("review_theme", "cluster_top_terms").distinct(), MAX_THEMES, "theme rules")
    if not rows:
        raise ValueError("there are no theme rules to start from")
    themes = sorted({r["review_theme"] for r in rows})
    bare = sorted(r["review_theme"] for r in rows if r["cluster_top_terms"] is None)
    terms = {(t, themes.index(r["review_theme"])) for r in rows for t in (r["cluster_top_terms"] or "").split(", ") if t}
    table = rules.sparkSession.createDataFrame(sorted(terms), "term string, theme int")
    return themes, table, themes.index(bare[0]) if bare else 0


def _first_within(values: Column, best: Column, distance: float) -> Column:
    """Position from 0 of the first value no further than ``distance`` from ``best``; nulls are passed over."""
    return (F.array_position(F.transform(values, lambda v: F.abs(v - best) <= distance), True) - 1).cast("int")


def start_themes(reviews: DataFrame, weights: DataFrame, terms: DataFrame, n_themes: int, fallback: int) -> DataFrame:
    """(review_id, theme): the theme whose listed terms weigh most in the review, or the fallback if none occurs."""
    sums = [F.sum(F.when(F.col("theme") == i, F.col("weight")).otherwise(0.0)) for i in range(n_themes)]
    scores = weights.join(terms, "term").groupBy("review_id").agg(F.array(*sums).alias("scores"))
    best = F.array_max("scores")
    theme = F.when(best > TIE, _first_within(F.col("scores"), best, TIE)).otherwise(fallback)
    return reviews.select("review_id").join(scores, "review_id", "left").select("review_id", theme.alias("theme"))


def nearest(reviews: DataFrame, weights: DataFrame, centroids: Centroids) -> DataFrame:
    """``reviews`` with the number of their nearest centroid as ``nearest``; reviews without terms lie at zero.

    A review's own length is the same for every centroid, so it is left out of the comparison.
    """
    dots = [F.sum(F.col("weight") * F.col("center")[i]) for i in range(len(centroids.themes))]
    near = weights.join(centroids.table, "term").groupBy("review_id").agg(F.array(*dots).alias("dots"))
    gaps = F.array(*[F.lit(s).cast("double") - 2 * F.coalesce(F.col("dots")[i], F.lit(0.0)) for i, s in enumerate(centroids.squares)])
    compared = reviews.join(near, "review_id", "left").withColumn("gaps", gaps)
    return compared.withColumn("nearest", _first_within(F.col("gaps"), F.array_min("gaps"), TIE)).drop("dots", "gaps")


def _means(assigned: DataFrame, weights: DataFrame, themes: list[str], before: Centroids | None, path: str) -> Centroids:
    """Mean weights of each theme's reviews, written to ``path``; a theme that lost all its reviews keeps its centroid."""
    spark, numbers = assigned.sparkSession, range(len(themes))
    sizes = {r["theme"]: r["count"] for r in assigned.groupBy("theme").count().collect()}
    sums = [F.sum(F.when(F.col("theme") == i, F.col("weight")).otherwise(0.0)) / F.lit(float(sizes.get(i, 1))) for i in numbers]
    table = weights.join(assigned.select("review_id", "theme"), "review_id").groupBy("term").agg(F.array(*sums).alias("center"))
    kept = [i for i in numbers if i not in sizes and before and before.squares[i] is not None]
    if kept:
        table = table.join(before.table.withColumnRenamed("center", "old"), "term", "full")
        center = [F.coalesce(F.col("old" if i in kept else "center")[i], F.lit(0.0)) for i in numbers]
        table = table.select("term", F.array(*center).alias("center"))
    table.write.parquet(path)
    table = spark.read.parquet(path)
    squares = table.agg(*[F.coalesce(F.sum(F.col("center")[i] * F.col("center")[i]), F.lit(0.0)) for i in numbers]).first()
    return Centroids(themes, table, [squares[i] if i in sizes or i in kept else None for i in numbers])


def _packed_themes(reviews: pk.Packed, themes: list[str], folder: str) -> tuple[DataFrame, Centroids]:
    """``seeded_themes`` of packed reviews with the number of the theme they start in."""
    spark, before = reviews.rows.sparkSession, None
    totals = pk.totals(reviews, None, None)
    while True:
        after = pk.means(reviews, totals, before)
        totals, before = pk.totals(reviews, before, after), after
        if not totals.moves.any():
            break
    pk.assigned(reviews, after, "start").select(F.col("id").alias("review_id"), "start", F.col("cluster").alias("theme")).write.parquet(f"{folder}/themes")
    pk.center_table(reviews, after).select("term", "center").write.parquet(f"{folder}/centroids")
    squares = [float(s) if np.isfinite(s) else None for s in after.squares[0]] if reviews.groups else [None] * len(themes)
    return spark.read.parquet(f"{folder}/themes"), Centroids(themes, spark.read.parquet(f"{folder}/centroids"), squares)


def seeded_themes(reviews: DataFrame, weights: DataFrame, rules: DataFrame, folder: str) -> tuple[DataFrame, Centroids]:
    """K-means from the themes of ``rules``, repeated until no review moves.

    Returns (review_id, start, theme), themes by number, and the final centroids. Packed reviews, or else every
    step, are written below ``folder``, so a lost executor costs one step and plans stay short.
    """
    spark = reviews.sparkSession
    themes, terms, fallback = theme_terms(rules)
    start = start_themes(reviews, weights, terms, len(themes), fallback)
    start.withColumn("start", F.col("theme")).write.parquet(f"{folder}/themes-0")
    group, started = F.lit("").alias("grp"), spark.read.parquet(f"{folder}/themes-0")
    packed = pk.pack(started.select(group, F.col("review_id").alias("id"), "start"), weights.select(group, F.col("review_id").alias("id"), "term", "weight"), len(themes), folder)
    if packed:
        return _packed_themes(packed, themes, folder)
    step, centroids, moved = 0, None, True
    while moved:
        assigned = spark.read.parquet(f"{folder}/themes-{step}")
        centroids = _means(assigned, weights, themes, centroids, f"{folder}/centroids-{step}")
        step += 1
        after = nearest(assigned, weights, centroids)
        after.select("review_id", "start", F.col("theme").alias("before"), F.col("nearest").alias("theme")).write.parquet(f"{folder}/themes-{step}")
        moved = not spark.read.parquet(f"{folder}/themes-{step}").where("theme != before").isEmpty()
    return spark.read.parquet(f"{folder}/themes-{step}").drop("before"), centroids


def theme_name(themes: list[str], number: Column | str) -> Column:
    """The name of a theme given by number."""
    return F.element_at(F.array(*[F.lit(t) for t in themes]), (F.col(number) if isinstance(number, str) else number) + 1)
