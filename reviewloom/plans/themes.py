"""Jobs on themes that last: seeded clusters, themes for new reviews, stability, and terms of unhappy reviews."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewloom.functions.text import clean_text, drop_words, term_tokens, with_bigrams
from reviewloom.operators import clustering as cl
from reviewloom.operators import terms as tm
from reviewloom.operators import themes as th
from reviewloom.operators.curate import path_exists
from reviewloom.plans import common as c
from reviewloom.plans import text as pt
from reviewloom.plans.common import GOLDEN_CTES, with_ctes
from reviewloom.plans.text import CLEAN_TEXT_SQL
from reviewloom.session import ensure_checkpoint_dir, run_folder
from reviewloom.sources import tables as tb

SEEDS = (42, 43, 44, 45, 46)
NEW_FROM = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_themes(clean: DataFrame, stop_words: list[str], rules: DataFrame, folder: str) -> tuple[DataFrame, th.Centroids]:
    """Seeded themes of cleaned reviews; vocabulary, weights and every step are kept below ``folder``."""
    clean = _stored(clean, f"{folder}/clean")
    n = clean.count()
    terms = _stored(tm.term_counts(clean, stop_words), f"{folder}/terms")
    vocabulary = _stored(tm.vocabulary(terms, n), f"{folder}/vocabulary")
    weights = _stored(tm.tfidf(terms, vocabulary, n), f"{folder}/weights")
    return th.seeded_themes(clean.select("review_id"), weights, rules, folder)


def theme_seeded_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's theme before and after k-means that starts from the theme rules."""
    rules = tb.read_table(spark, data_dir, tb.THEME_RULES)
    found, model = fit_themes(pt.cleaned(spark, data_dir), pt.stop_words(spark, data_dir), rules, run_folder(spark, "themes"))
    start, last = (th.theme_name(model.themes, number) for number in ("start", "theme"))
    return found.select("review_id", start.alias("start_theme"), last.alias("review_theme"))


def add_themes(clean: DataFrame, stop_words: list[str], rules: DataFrame, folder: str) -> DataFrame:
    """Give reviews without a result a theme and append them to the results in ``folder``.

    The first run fits the themes and saves the model there. Later runs only apply it, so earlier
    results never change and a new review's theme does not depend on what arrives with it.
    Returns all results: (review_id, run, review_theme).
    """
    spark = clean.sparkSession
    model_path, results_path = f"{folder}/model", f"{folder}/results"
    if not path_exists(spark, f"{results_path}/_SUCCESS"):
        fit_folder = f"{folder}/{run_folder(spark, 'fit').rsplit('/', 1)[1]}"
        found, model = fit_themes(clean, stop_words, rules, fit_folder)
        n = spark.read.parquet(f"{fit_folder}/clean").count()
        saved = json.dumps({"themes": model.themes, "squares": model.squares, "reviews": n})
        spark.createDataFrame([(saved,)], "value string").coalesce(1).write.mode("overwrite").text(f"{model_path}/summary")
        model.table.write.mode("overwrite").parquet(f"{model_path}/centroids")
        spark.read.parquet(f"{fit_folder}/vocabulary").write.mode("overwrite").parquet(f"{model_path}/vocabulary")
        run, number = 1, "theme"
    else:
        saved = json.loads(spark.read.text(f"{model_path}/summary").first()["value"])
        model = th.Centroids(saved["themes"], spark.read.parquet(f"{model_path}/centroids"), saved["squares"])
        done = spark.read.parquet(results_path)
        run, number = done.agg(F.max("run")).first()[0] or 0, "nearest"
        run += 1
        new = clean.join(done.select("review_id"), "review_id", "left_anti")
        weights = tm.tfidf(tm.term_counts(new, stop_words), spark.read.parquet(f"{model_path}/vocabulary"), saved["reviews"])
        found = th.nearest(new.select("review_id"), weights, model)
    results = found.select("review_id", F.lit(run).alias("run"), th.theme_name(model.themes, number).alias("review_theme"))
    results.write.mode("append").parquet(results_path)
    return spark.read.parquet(results_path)


def theme_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes fitted on the reviews before 2020, then given to later ones as new arrivals."""
    folder, rules = run_folder(spark, "lasting_themes"), tb.read_table(spark, data_dir, tb.THEME_RULES)
    dates = c.curated(spark, data_dir, with_text=False).select("review_id", "date")
    clean = _stored(pt.cleaned(spark, data_dir).join(dates, "review_id"), f"{folder}/dated")
    stop_words = pt.stop_words(spark, data_dir)
    add_themes(clean.where(F.col("date") < F.lit(NEW_FROM)).drop("date"), stop_words, rules, folder)
    return add_themes(clean.drop("date"), stop_words, rules, folder)


def pair_agreement(labels: DataFrame, fits: dict[int, str]) -> DataFrame:
    """Shared reviews of every two clusters of two fits, with the adjusted Rand index of the fits.

    ``fits`` names the label column of each seed. Reviews are counted once for all pairs of fits.
    """
    seeds = sorted(fits)
    pairs = [
        F.struct(F.lit(a).alias("seed_a"), F.lit(b).alias("seed_b"), F.col(fits[a]).alias("cluster_a"), F.col(fits[b]).alias("cluster_b"))
        for i, a in enumerate(seeds) for b in seeds[i + 1 :]
    ]
    shared = labels.select(F.inline(F.array(*pairs))).groupBy("seed_a", "seed_b", "cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n_shared"))

    def couples(n):
        return n * (n - 1) / 2

    fit_pair = ["seed_a", "seed_b"]
    sized = shared
    for side in ("a", "b"):
        cluster = Window.partitionBy(*fit_pair, f"cluster_{side}")
        # A cluster's couples, spread over its rows so that summing all rows counts them once.
        sized = sized.withColumn(f"size_{side}", couples(F.sum("n_shared").over(cluster)) / F.count(F.lit(1)).over(cluster))
    sums = sized.groupBy(*fit_pair).agg(
        F.sum(couples(F.col("n_shared"))).alias("s"), F.sum("size_a").alias("a"), F.sum("size_b").alias("b"), couples(F.sum("n_shared")).alias("all")
    )
    expected = F.coalesce(F.try_divide(F.col("a") * F.col("b"), F.col("all")), F.lit(0.0))
    room = (F.col("a") + F.col("b")) / 2 - expected
    index = F.when(F.abs(room) <= 1e-9 * F.greatest("all", F.lit(1.0)), 1.0).otherwise(F.try_divide(F.col("s") - expected, room))
    return shared.join(sums.select(*fit_pair, index.alias("agreement")), fit_pair)


def theme_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far six k-means themes agree between five random seeds."""
    ensure_checkpoint_dir(spark)
    clean, terms, n, vocabulary = pt.term_tables(spark, data_dir)
    vectors = cl.review_vectors(clean, pt.stop_words(spark, data_dir), cl.Vocabulary.from_table(vocabulary, n)).checkpoint()
    labels = vectors
    for seed in SEEDS:
        labels = cl.fit_kmeans(vectors, seed=seed).setPredictionCol(f"fit_{seed}").transform(labels)
    return pair_agreement(labels, {seed: f"fit_{seed}" for seed in SEEDS})


def dissatisfaction_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` terms per general category whose share among low-star reviews most exceeds that among high-star ones."""
    ensure_checkpoint_dir(spark)
    stars = F.col("star_review")
    rated = c.golden(spark, data_dir).where((stars <= 2) | (stars >= 4)).select("general_category", (stars <= 2).alias("low"), "text")
    # Stored before the test for empty text, which would otherwise clean every text again.
    clean = rated.select("general_category", "low", clean_text("text").alias("clean_text")).checkpoint().where("clean_text != ''")
    counts = [F.count_if("low").alias("n_low"), F.count_if(~F.col("low")).alias("n_high")]
    totals = clean.groupBy(F.col("general_category").alias("category")).agg(counts[0].alias("all_low"), counts[1].alias("all_high"))
    # A column of its own, as pairs of words refer to the tokens several times.
    tokens = clean.select("general_category", "low", drop_words(term_tokens("clean_text"), pt.stop_words(spark, data_dir)).alias("tokens"))
    terms = F.explode(F.array_distinct(with_bigrams(F.col("tokens")))).alias("term")
    per_term = tokens.select("general_category", "low", terms).groupBy("general_category", "term").agg(*counts)
    both = totals.where("all_low > 0 and all_high > 0")
    gap = F.round(F.col("n_low") / F.col("all_low") - F.col("n_high") / F.col("all_high"), 12)
    compared = per_term.join(both, F.col("general_category").eqNullSafe(F.col("category"))).withColumn("gap", gap)
    order = Window.partitionBy("general_category").orderBy(F.desc("gap"), "term")
    ranked = compared.where("gap > 0").withColumn("rank_num", F.row_number().over(order))
    return ranked.where(F.col("rank_num") <= n).select("general_category", "rank_num", "term", "n_low", "n_high", "gap")


# Expected-result SQL (DuckDB).
DISSATISFACTION_TERMS_SQL = with_ctes(
    [
        *GOLDEN_CTES,
        CLEAN_TEXT_SQL.replace("general_category = 'Shopping & Retail' AND text IS NOT NULL", "star_review <= 2 OR star_review >= 4"),
        """
rated AS (
  SELECT g.general_category AS category, g.star_review <= 2 AS low, c.review_id, regexp_extract_all(clean_text, '[a-z0-9]{2,}') AS l
  FROM clean c JOIN golden g USING (review_id)
),
totals AS (SELECT category, count(*) FILTER (low) AS all_low, count(*) FILTER (NOT low) AS all_high FROM rated GROUP BY category),
tokens AS (SELECT category, low, review_id, unnest(l) AS tok, generate_subscripts(l, 1) AS pos FROM rated),
kept AS (
  SELECT *, lead(tok) OVER (PARTITION BY review_id ORDER BY pos) AS nxt FROM tokens WHERE tok NOT IN (SELECT word FROM stop_words)
),
all_terms AS (
  SELECT category, low, review_id, tok AS term FROM kept
  UNION SELECT category, low, review_id, tok || ' ' || nxt FROM kept WHERE nxt IS NOT NULL
),
per_term AS (
  SELECT category, term, count(*) FILTER (low) AS n_low, count(*) FILTER (NOT low) AS n_high FROM all_terms GROUP BY category, term
),
gaps AS (
  SELECT p.*, round(n_low / all_low - n_high / all_high, 12) AS gap
  FROM per_term p JOIN totals t ON p.category IS NOT DISTINCT FROM t.category WHERE all_low > 0 AND all_high > 0
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY gap DESC, term) AS INTEGER) AS rank_num FROM gaps WHERE gap > 0)""",
    ],
    "SELECT category AS general_category, rank_num, term, n_low, n_high, gap FROM ranked WHERE rank_num <= 20",
)
