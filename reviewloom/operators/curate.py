"""Staging, validation, de-duplication and the insert-only merge into curated reviews."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewloom.functions.dates import utc_year
from reviewloom.functions.inbound import is_accepted_file
from reviewloom.functions.text import has_text

log = logging.getLogger(__name__)

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "text", "date"]
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
)

# The stored curated table: the six columns plus the year partition.
CURATED_FILE_SCHEMA = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("year", T.IntegerType())])

# Validation outcomes, in the order they are tested.
BLANK_TEXT = "blank_text"
NULL_STARS = "null_stars"
NULL_DATE = "null_date"
NULL_REVIEW_ID = "null_review_id"


def staging_rows(feed: DataFrame) -> DataFrame:
    """Lines of accepted uploads, every repeat kept (the append-only staging table)."""
    return feed.filter(is_accepted_file("file_name"))


def cast_reviews(df: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The six curated columns with their curated types, and those named in ``also`` as they are."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields], *also)


def row_problem(include_null_id: bool = True) -> Column:
    """First failing validation rule of a staged row, or null when it passes."""
    out = (
        F.when(~has_text("text"), F.lit(BLANK_TEXT))
        .when(F.col("stars").isNull(), F.lit(NULL_STARS))
        .when(F.col("date").isNull(), F.lit(NULL_DATE))
    )
    if include_null_id:
        out = out.when(F.col("review_id").isNull(), F.lit(NULL_REVIEW_ID))
    return out


def is_valid_row() -> Column:
    """Non-blank text, non-null stars and date. Stars are not range-checked; text stays untrimmed."""
    return has_text("text") & F.col("stars").isNotNull() & F.col("date").isNotNull()


def invalid_rows(staging: DataFrame) -> DataFrame:
    """Staged rows the merge rejects, with the first failing reason; repeats kept."""
    return (
        staging.withColumn("reason", row_problem())
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "review_id", "reason")
    )


def valid_reviews(staging: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Valid staged rows with a review id, cast to the curated types."""
    return cast_reviews(staging.filter(is_valid_row() & F.col("review_id").isNotNull()), also)


def one_per_review(reviews: DataFrame, with_text: bool = True, upload_order: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per review id: earliest date, then smallest user, business, stars, text.

    A single ``min`` over a struct: the aggregate runs partially on each
    partition before the shuffle, so a hot id costs one row per partition.
    Struct comparison puts nulls first, as the rule wants. Text only decides
    between rows that are otherwise equal, so without it (``with_text=False``)
    the other columns stay the same and no text is shuffled.

    Rows of several uploads are told apart by ``upload_order``: the first upload
    that holds an id wins, as if the uploads were merged one after another.
    """
    ranked = [*upload_order, "date", "user_id", "business_id", "stars", *(["text"] if with_text else [])]
    keep = F.min(F.struct(*ranked)).alias("keep")
    return reviews.groupBy("review_id").agg(keep).select("review_id", *[F.col(f"keep.{c}").alias(c) for c in REVIEW_COLUMNS[1:] if c in ranked])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Whole-row de-duplication only: a new id with two different rows keeps both."""
    return reviews.distinct()


def curate(staging: DataFrame, unique_keys: bool = True, with_text: bool = True, upload_order: tuple[str, ...] = ()) -> DataFrame:
    """Validated, typed and de-duplicated reviews, one row per review id by default."""
    if unique_keys:
        return one_per_review(valid_reviews(staging, upload_order), with_text, upload_order)
    return distinct_reviews(valid_reviews(staging))


def merge_new(source: DataFrame, target: DataFrame, key: str = "review_id") -> DataFrame:
    """Rows of ``source`` whose key is absent from ``target``: an insert-only merge, never an update."""
    return source.join(target.select(key), key, "left_anti")


def version_conflicts(staging: DataFrame) -> DataFrame:
    """Review ids arriving with more than one distinct valid version."""
    valid = staging.filter(is_valid_row() & F.col("review_id").isNotNull())
    per_version = valid.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.sum("n").cast("bigint").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated table at ``path``; empty when it has not been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return spark.read.schema(CURATED_FILE_SCHEMA).parquet(path).select(*REVIEW_COLUMNS)


def write_by_year(df: DataFrame, path: str, mode: str = "append", observation: Observation | None = None) -> None:
    """Store reviews partitioned by UTC year of ``date``, a business's rows together in each year.

    Range partitioning on (year, business, review) keeps each business
    contiguous while letting a hot business spread over several tasks. An
    ``observation`` counts the rows written; it sits above the range
    exchange so the boundary-sampling job does not count rows too.
    """
    laid = (
        df.withColumn("year", utc_year("date"))
        .repartitionByRange("year", "business_id", "review_id")
        .sortWithinPartitions("year", "business_id", "review_id")
    )
    if observation is not None:
        laid = laid.observe(observation, F.count(F.lit(1)).alias("inserted"))
    laid.write.mode(mode).partitionBy("year").parquet(path)


def merge_into(
    spark: SparkSession, staging: DataFrame, target_path: str, unique_keys: bool = True, upload_order: tuple[str, ...] = ()
) -> dict:
    """Validate, de-duplicate and insert unseen review ids from ``staging`` into ``target_path``.

    Returns the counts logged by the run: staged rows, invalid rows, rejected
    null ids and rows inserted. Running it again on the same staging inserts nothing.
    Columns named in ``upload_order`` put the uploads of ``staging`` in order: each is merged before the next.
    """
    problem = row_problem(include_null_id=False)
    stats = staging.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(problem.isNotNull()).alias("invalid"),
        F.count_if(problem.isNull() & F.col("review_id").isNull()).alias("null_ids"),
    ).first()
    source = curate(staging, unique_keys, upload_order=upload_order)
    inserts = merge_new(source, read_curated(spark, target_path))
    written = Observation("inserted")
    write_by_year(inserts, target_path, mode="append", observation=written)
    counts = {**stats.asDict(), **written.get}
    log.info("merge into %s: %s", target_path, counts)
    return counts
