"""Category slice, cleaned text, word counts, term counts, vocabulary and TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.text import clean_text, cloud_words, drop_words, term_tokens, with_bigrams
from reviewloom.sources.tables import bounded_rows

DEFAULT_CATEGORY = "Shopping & Retail"
MAX_STOP_WORDS = 100_000


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The stop words as a list; a bounded lookup that travels inside expressions."""
    return [r["word"] for r in bounded_rows(stop_words.select("word"), MAX_STOP_WORDS, "stop words")]


def category_slice(golden: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Reviews of one general category with non-null text, unchanged."""
    return golden.filter((F.col("general_category") == category) & F.col("text").isNotNull()).select("review_id", "text")


def clean_reviews(slice_df: DataFrame, *also: str) -> DataFrame:
    """Cleaned text per review, with the columns named in ``also``; reviews left empty are dropped.

    The text comes out of ``explode``, as a filter on a plain column would move below the select and
    clean every text a second time.
    """
    cleaned = slice_df.select("review_id", *also, F.explode(F.array(clean_text("text"))).alias("clean_text"))
    return cleaned.filter(F.length("clean_text") > 0)


def word_counts(clean: DataFrame, stop_words: list[str]) -> DataFrame:
    """Occurrences of each word-cloud word over all reviews, stop words left out."""
    words = clean.select(F.explode(drop_words(cloud_words("clean_text"), stop_words)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(clean: DataFrame, stop_words: list[str], n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties to the smaller word, numbered from 1."""
    top = word_counts(clean, stop_words).orderBy(F.desc("n"), F.asc("word")).limit(n)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank_num"), "word", "n")


def _local_top_words(local_top: int):
    def local(batches):
        import pandas as pd
        from pyspark import TaskContext

        counts = None
        for batch in batches:
            vc = batch["word"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or counts.empty:
            return
        counts = counts.sort_values(ascending=False, kind="stable")
        bound = int(counts.iloc[local_top]) if len(counts) > local_top else 0
        top = counts.iloc[:local_top]
        pid = TaskContext.get().partitionId()
        yield pd.DataFrame({"pid": pid, "word": top.index.astype(str), "n": top.to_numpy().astype("int64"), "bound": bound})

    return local


def threshold_top_words(clean: DataFrame, stop_words: list[str], n: int = 100, local_top: int = 1000) -> DataFrame:
    """The ``n`` most frequent words with exact counts, shuffling far less than a full count.

    Each partition counts its words and ships only its ``local_top`` most
    frequent ones, with its ``local_top``-th count as a bound on every word it
    left out. Summed, each shipped word gets a lower bound (its shipped
    counts) and an upper bound (plus the bounds of partitions that left it
    out). Only words whose upper bound reaches the ``n``-th largest lower
    bound are counted exactly. If a word that no partition shipped could
    still reach the top ``n``, every word is counted instead, so the answer
    is always exact.
    """
    words = clean.select(F.explode(drop_words(cloud_words("clean_text"), stop_words)).alias("word"))
    shipped = words.mapInPandas(_local_top_words(local_top), "pid int, word string, n bigint, bound bigint").persist()
    total_bound = shipped.select("pid", "bound").distinct().agg(F.coalesce(F.sum("bound"), F.lit(0))).first()[0]
    per_word = shipped.groupBy("word").agg(F.sum("n").alias("low"), F.sum("bound").alias("present"))
    nth = per_word.orderBy(F.desc("low")).limit(n).agg(F.min("low"), F.count(F.lit(1))).first()
    if nth[1] < n or total_bound >= nth[0]:
        shipped.unpersist()
        return top_words(clean, stop_words, n)
    upper = F.col("low") + F.lit(total_bound) - F.col("present")
    candidates = per_word.filter(upper >= F.lit(nth[0])).select("word")
    exact = words.join(candidates, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = exact.orderBy(F.desc("n"), F.asc("word")).limit(n)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank_num"), "word", "n")


def review_tokens(clean: DataFrame, stop_words: list[str]) -> DataFrame:
    """Per review, the term tokens left after stop-word removal, in order."""
    return clean.select("review_id", drop_words(term_tokens("clean_text"), stop_words).alias("tokens"))


def term_counts(clean: DataFrame, stop_words: list[str]) -> DataFrame:
    """(review_id, term, tf) for unigrams and bigrams; bigrams may span removed stop words.

    All terms of a review sit in one row, so they are counted in place: the
    term array is sorted, run starts are flagged against the previous element,
    and run lengths are differences of start positions. Only aligned arrays
    are zipped (no per-element lookups), so the work stays linear after the
    sort, and no shuffle is needed before the (review, term) rows are emitted.
    Reviews without terms leave at the end: a filter on the terms would move
    below the selects and find them again for each of its references.
    """
    terms = review_tokens(clean, stop_words).select("review_id", with_bigrams(F.col("tokens")).alias("terms"))
    staged = terms.select("review_id", F.array_sort("terms").alias("_s"))
    staged = staged.select(
        "review_id",
        "_s",
        F.concat(F.array(F.lit(None).cast("string")), F.slice("_s", 1, F.greatest(F.size("_s") - 1, F.lit(0)))).alias("_prev"),
    )
    staged = staged.select(
        "review_id",
        "_s",
        F.zip_with("_s", "_prev", lambda a, b: b.isNull() | (a != b)).alias("_flag"),
    )
    staged = staged.select(
        "review_id",
        F.filter(F.zip_with("_s", "_flag", lambda t, f: F.when(f, t)), lambda x: x.isNotNull()).alias("_terms"),
        F.filter(
            F.zip_with(F.sequence(F.lit(1), F.size("_s")), "_flag", lambda i, f: F.when(f, i)), lambda x: x.isNotNull()
        ).alias("_starts"),
        F.size("_s").alias("_n"),
    )
    staged = staged.select(
        "review_id",
        "_terms",
        F.zip_with(
            "_starts",
            F.concat(F.slice("_starts", 2, F.size("_starts") - 1), F.array(F.col("_n") + 1)),
            lambda a, b: (b - a).cast("bigint"),
        ).alias("_tf"),
    )
    return staged.select("review_id", F.inline(F.arrays_zip(F.col("_terms").alias("term"), F.col("_tf").alias("tf")))).where("term is not null")


def vocabulary(terms: DataFrame, n_reviews: int, min_df: int = 10, max_df: float = 0.9) -> DataFrame:
    """Terms found in at least ``min_df`` reviews and at most ``max_df * n_reviews``."""
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_reviews)))


def tfidf(terms: DataFrame, vocab: DataFrame, n_reviews: int) -> DataFrame:
    """Smoothed TF-IDF, ``tf * (ln((1+N)/(1+df)) + 1)``, scaled so each review has unit length."""
    idf = F.log(F.lit(1.0 + n_reviews) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    raw = terms.join(vocab, "term").select("review_id", "term", (F.col("tf") * idf).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("review_id")))
    return raw.select("review_id", "term", (F.col("raw") / norm).alias("weight"))


def idf_values(vocab: DataFrame, n_reviews: int) -> DataFrame:
    """The inverse document frequency of each vocabulary term."""
    return vocab.select("term", (F.log(F.lit(1.0 + n_reviews) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))

