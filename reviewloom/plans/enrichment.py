"""The enrichment job and its parts: sentiment, k-means themes, theme names, results and reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reviewloom.functions.text import clean_text
from reviewloom.operators import clustering as cl
from reviewloom.operators import grouped_kmeans as gk
from reviewloom.operators import reports as rp
from reviewloom.operators.silhouettes import silhouette
from reviewloom.operators import terms as tm
from reviewloom.operators.curate import path_exists
from reviewloom.operators.sentiment import explain_sentiment, score_sentiment
from reviewloom.operators.unhappy import score_unhappy
from reviewloom.plans import common as c
from reviewloom.plans import text as pt
from reviewloom.plans.themes import add_themes
from reviewloom.session import ensure_checkpoint_dir, run_folder
from reviewloom.sources import tables as tb

log = logging.getLogger(__name__)

N_CLUSTERS = 6
TOP_N_TERMS = 8


@dataclass
class ThemeModel:
    clean: DataFrame
    vocab: cl.Vocabulary
    vectors: DataFrame
    model: KMeansModel
    assigned: DataFrame
    top_terms: DataFrame


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.SENTIMENT_LEXICON)


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_table(spark, data_dir, tb.THEME_RULES)


def theme_model(spark: SparkSession, clean: DataFrame, stop_words: list[str], k: int = N_CLUSTERS, seed: int = 42) -> ThemeModel:
    """Fit k-means themes on the TF-IDF vectors of ``clean``.

    The vectors are checkpointed to the shared folder before the iterative
    fit, so a lost executor re-reads them instead of recomputing the whole
    lineage back to the raw feed.
    """
    ensure_checkpoint_dir(spark)
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    n = clean.count()
    terms = tm.term_counts(clean, stop_words)
    vocab = cl.Vocabulary.from_table(tm.vocabulary(terms, n), n)
    vectors = cl.review_vectors(clean, stop_words, vocab).checkpoint()
    model = cl.fit_kmeans(vectors, k=k, seed=seed)
    assigned = cl.assign_clusters(model, vectors)
    top = cl.top_terms(cl.centroid_table(spark, model, vocab), TOP_N_TERMS)
    return ThemeModel(clean, vocab, vectors, model, assigned, top)


def themes_of(spark: SparkSession, data_dir: str) -> ThemeModel:
    return theme_model(spark, pt.cleaned(spark, data_dir), pt.stop_words(spark, data_dir))


def enrich(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Result rows for cleaned reviews: sentiment, score, cluster terms and theme name."""
    clean = clean if clean is not None else pt.cleaned(spark, data_dir)
    tmodel = theme_model(spark, clean, pt.stop_words(spark, data_dir))
    scored = score_sentiment(tmodel.clean, _lexicon(spark, data_dir)).select("review_id", "sentiment", "sentiment_score")
    themed = cl.name_themes(cl.attach_top_terms(tmodel.assigned.select("review_id", "cluster_id"), tmodel.top_terms), _rules(spark, data_dir))
    return rp.project_results(scored.join(themed, "review_id"))


def write_results(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace the result table, or append to it for chunked or incremental runs."""
    df.write.mode(mode).parquet(path)


def score_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_sentiment(pt.cleaned(spark, data_dir), _lexicon(spark, data_dir)).select(
        "review_id", "sentiment_score", "sentiment"
    )


def explain_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words and rules behind each review's sentiment score."""
    ensure_checkpoint_dir(spark)
    explained = explain_sentiment(pt.cleaned(spark, data_dir).checkpoint(), _lexicon(spark, data_dir))
    return explained.select("review_id", "sentiment_score", "emphasis", "parts")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_sentiment(pt.cleaned(spark, data_dir), _lexicon(spark, data_dir))
    return scored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_reviews"))


def cluster_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster id per review (kind = review), plus one row per centroid (kind = centroid) with its term weights."""
    tmodel = themes_of(spark, data_dir)
    reviews = tmodel.assigned.select(
        F.lit("review").alias("kind"), F.col("review_id").alias("id"), "cluster_id",
        F.lit(None).cast("map<string,double>").alias("centroid"),
    )
    centers = cl.centroid_table(spark, tmodel.model, tmodel.vocab).groupBy("cluster_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("centroid")
    )
    centroids = centers.select(F.lit("centroid").alias("kind"), F.col("cluster_id").cast("string").alias("id"), "cluster_id", "centroid")
    return reviews.unionByName(centroids)


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes_of(spark, data_dir).top_terms


def name_review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    tmodel = themes_of(spark, data_dir)
    attached = cl.attach_top_terms(tmodel.assigned.select("review_id", "cluster_id"), tmodel.top_terms)
    return cl.name_themes(attached, _rules(spark, data_dir)).select("review_id", "cluster_id", "cluster_top_terms", "review_theme")


def enrich_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice, clean, score, cluster, name themes and write one result row per review; read the table back."""
    path = run_folder(spark, "results")
    write_results(enrich(spark, data_dir), path, mode="overwrite")
    return spark.read.parquet(path)


def enrich_new(clean: DataFrame, stop_words: list[str], rules: DataFrame, lexicon: DataFrame, folder: str) -> DataFrame:
    """Enrich the reviews that have no result in ``folder`` yet, append them and return all results.

    The first run fits the themes and saves their model in ``folder``. Later runs apply it and score
    new reviews only, so earlier results stay as they are. A run cut short is completed by the next.
    """
    spark, path = clean.sparkSession, f"{folder}/results"
    themes = add_themes(clean, stop_words, rules, f"{folder}/themes")
    if path_exists(spark, path):
        themes = themes.join(spark.read.parquet(path).select("review_id"), "review_id", "left_anti")
    scored = score_sentiment(clean.join(themes.select("review_id"), "review_id", "left_semi"), lexicon)
    results = scored.select("review_id", "sentiment", "sentiment_score").join(themes, "review_id")
    write_results(results, path, mode="append")
    return spark.read.parquet(path)


def group_weights(clean: DataFrame, stop_words: list[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """TF-IDF weights (grp, id, term, weight) and vocabularies (grp, term, df) of reviews (grp, id, clean_text).

    Review and document counts are those of each group.
    """
    terms = tm.term_counts(clean.select(F.struct("grp", "id").alias("review_id"), "clean_text"), stop_words)
    # Stored, as finding the terms of a text takes longer than reading them twice.
    terms.select("review_id.*", "term", "tf").write.parquet(f"{folder}/terms")
    terms = clean.sparkSession.read.parquet(f"{folder}/terms")
    sizes = clean.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    df = terms.groupBy("grp", "term").agg(F.count(F.lit(1)).alias("df")).join(F.broadcast(sizes), "grp")
    df.where((F.col("df") >= 10) & (F.col("df") <= 0.9 * F.col("n"))).write.parquet(f"{folder}/vocabulary")
    vocabulary = clean.sparkSession.read.parquet(f"{folder}/vocabulary")
    idf = F.log((1.0 + F.col("n")) / (1.0 + F.col("df"))) + 1.0
    raw = terms.join(vocabulary, ["grp", "term"]).select("grp", "id", "term", (F.col("tf") * idf).alias("raw"))
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("grp", "id")))
    raw.select("grp", "id", "term", (F.col("raw") / length).alias("weight")).write.parquet(f"{folder}/weights")
    return clean.sparkSession.read.parquet(f"{folder}/weights"), vocabulary


def enrich_groups(reviews: DataFrame, stop_words: list[str], lexicon: DataFrame, folder: str, k: int = N_CLUSTERS) -> DataFrame:
    """Sentiment and themes of cleaned reviews (review_id, general_category, clean_text), themes within each category.

    All categories are fitted together. A null category is a group of its own.
    """
    group = F.coalesce(F.concat(F.lit("="), "general_category"), F.lit(""))
    clean = reviews.select(group.alias("grp"), F.col("review_id").alias("id"), "clean_text")
    weights, vocabulary = group_weights(clean, stop_words, folder)
    clusters = gk.fit_groups(clean.select("grp", "id", F.lit(k).alias("k")), weights, folder, k)
    terms = gk.top_terms(clusters, weights, vocabulary.select("grp", "term"), k, TOP_N_TERMS)
    themed = clusters.join(F.broadcast(terms), ["grp", "cluster"]).select(F.col("id").alias("review_id"), F.col("cluster").alias("cluster_id"), "cluster_top_terms")
    scored = score_sentiment(reviews, lexicon).drop("clean_text").join(themed, "review_id")
    return scored.select("review_id", "general_category", "sentiment", "sentiment_score", "cluster_id", "cluster_top_terms")


def enrich_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the reviews of every general category, write the result table and read it back."""
    folder = run_folder(spark, "all_results")
    golden = c.golden(spark, data_dir).select("review_id", "general_category", "text")
    # Dealt out over more files than cores, as the steps that follow compute much per text.
    parts = 4 * spark.sparkContext.defaultParallelism
    tm.clean_reviews(golden, "general_category").repartition(parts).write.parquet(f"{folder}/clean")
    results = enrich_groups(spark.read.parquet(f"{folder}/clean"), pt.stop_words(spark, data_dir), _lexicon(spark, data_dir), folder)
    write_results(results, f"{folder}/results")
    return spark.read.parquet(f"{folder}/results")


def learn_unhappy_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each review's author is unhappy, judged by its text, to find ratings that contradict it."""
    ensure_checkpoint_dir(spark)
    golden = c.golden(spark, data_dir).select("review_id", F.col("star_review").alias("stars"), "text")
    # Stored before the test for empty text, which would otherwise clean every text again.
    clean = golden.select("review_id", "stars", clean_text("text").alias("clean_text")).checkpoint()
    return score_unhappy(clean.where("clean_text != ''"))


def incremental_enrichment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Add results for new reviews to those kept in ``folder``; by default a new folder is started."""
    clean, stop_words = pt.cleaned(spark, data_dir), pt.stop_words(spark, data_dir)
    return enrich_new(clean, stop_words, _rules(spark, data_dir), _lexicon(spark, data_dir), folder or run_folder(spark, "enrichment"))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the themes, its standard error, and how many reviews were compared with all."""
    score = silhouette(themes_of(spark, data_dir).assigned)
    return spark.createDataFrame([(N_CLUSTERS, *score)], "k int, silhouette double, standard_error double, n_compared long")


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette for k = 5..8; ``chosen`` marks the best, the earliest winning ties."""
    ensure_checkpoint_dir(spark)
    clean = pt.cleaned(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    n = clean.count()
    stops = pt.stop_words(spark, data_dir)
    vocab = cl.Vocabulary.from_table(tm.vocabulary(tm.term_counts(clean, stops), n), n)
    vectors = cl.review_vectors(clean, stops, vocab).checkpoint()
    scores = cl.choose_k(vectors)
    found = [(k, s.mean) for k, s in scores if s.mean is not None]
    best = max(found, key=lambda ks: (ks[1], -ks[0]))[0] if found else None
    return spark.createDataFrame([(k, s.mean, k == best) for k, s in scores], "k int, silhouette double, chosen boolean")


def _report(spark: SparkSession, data_dir: str, sentiments: list[str] | None = None) -> DataFrame:
    results = enrich(spark, data_dir)
    return rp.build_report(results, c.golden(spark, data_dir, with_text=False), sentiments)


def theme_report(spark: SparkSession, data_dir: str, sentiments: list[str] | None = None) -> DataFrame:
    return _report(spark, data_dir, sentiments)


def sentiment_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.sentiment_by_theme(_report(spark, data_dir))


def stars_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.stars_by_theme(_report(spark, data_dir))
