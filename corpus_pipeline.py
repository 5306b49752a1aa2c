"""Turns the documents table into packed training sequences.

Toxic documents go first, then those in no language that can be told, then all
but one of each group of near copies. Secrets in what remains are blanked, and
the texts are tokenized and packed. Each stage is a function of (spark, docs,
data folder) whose result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm import bpe, jaccard, language, packing, secrets, toxicity
from reviewloom.llm.texts import documents
from reviewloom.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the limit; labels of the data folder teach what is toxic.

    Null and empty texts are harmless and stay.
    """
    score = toxicity.train_on_tables(spark, data_dir).column(F.col("text"))
    return docs.where(score < toxicity.REJECT_FROM)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is told with enough certainty; the documents' own ``lang`` teaches it.

    Texts that are null or have no letter go. Without any labelled language nothing can be told, and all stay.
    """
    model = language.train(docs)
    return docs.where(model.column(F.col("text"))["accepted"]) if model.languages else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group that shares four in five of its five-word shingles.

    An id names one document, so rows that repeat an id stay or go together.
    """
    copies = jaccard.linked(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts and correct ``n_chars``; every document stays."""
    found = secrets.find_secrets(docs)
    text = secrets.redacted(F.col("text"), F.col("secret_spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in pieces, each with its place in a sequence of 1,024 tokens."""
    return packing.pack(docs, bpe.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    folder, docs = run_folder(spark, "pipeline"), documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
