"""Upload bookkeeping: outcomes per upload, accepted files, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.dates import whole_days_between, utc_year
from reviewloom.functions.inbound import is_accepted_file

LOADED = "loaded"
SKIPPED = "skipped"


def upload_events(inbound: DataFrame) -> DataFrame:
    """One row per upload: a repeated delivery of one event (same generation) counts once."""
    return inbound.dropDuplicates(["generation"])


def lines_per_file(feed: DataFrame) -> DataFrame:
    """Distinct line positions per file: what one upload of the file lands."""
    return feed.groupBy("file_name").agg(F.count_distinct("line_no").alias("n_lines"))


def ingest_outcomes(inbound: DataFrame, feed: DataFrame) -> DataFrame:
    """Per upload: loaded or skipped by the name test, and the lines it added to staging."""
    events = upload_events(inbound).select("generation", "file_name", "arrived_at")
    accepted = is_accepted_file("file_name")
    return events.join(lines_per_file(feed), "file_name", "left").select(
        "generation",
        "file_name",
        "arrived_at",
        F.when(accepted, F.lit(LOADED)).otherwise(F.lit(SKIPPED)).alias("status"),
        F.when(accepted, F.coalesce(F.col("n_lines"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def accepted_files(inbound: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct accepted files with first arrival, upload count and line count."""
    files = (
        inbound.filter(is_accepted_file("file_name"))
        .groupBy("file_name")
        .agg(F.min("arrived_at").alias("first_arrived_at"), F.count_distinct("generation").alias("uploads"))
    )
    lines = lines_per_file(feed.filter(is_accepted_file("file_name")))
    return files.join(lines, "file_name", "left").select(
        "file_name", "first_arrived_at", "uploads", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")
    )


def duplicate_uploads(inbound: DataFrame, feed: DataFrame) -> DataFrame:
    """Files uploaded two or more times and the extra staging rows their repeats add."""
    files = (
        inbound.groupBy("file_name")
        .agg(
            F.count_distinct("generation").alias("uploads"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("uploads") >= 2)
    )
    repeats = feed.groupBy("file_name").agg((F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeat_rows"))
    return files.join(repeats, "file_name", "left").select(
        "file_name", "uploads", "first_arrived_at", "last_arrived_at",
        F.coalesce("repeat_rows", F.lit(0)).cast("bigint").alias("repeat_rows"),
    )


def late_arrivals(feed: DataFrame, inbound: DataFrame, over_days: int = 1826) -> DataFrame:
    """Per UTC review year: rows, greatest delay from writing to first upload, and rows later than ``over_days``."""
    arrival = inbound.groupBy("file_name").agg(F.min("arrived_at").alias("arrival"))
    rows = feed.filter(F.col("date").isNotNull()).select("file_name", "date").join(arrival, "file_name")
    delay = whole_days_between("date", "arrival")
    return (
        rows.select(utc_year("date").alias("review_year"), delay.alias("delay_days"))
        .groupBy("review_year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max("delay_days").alias("max_delay_days"),
            F.count_if(F.col("delay_days") > over_days).alias("n_over_5y"),
        )
    )


def file_summary(feed: DataFrame) -> DataFrame:
    """Per file: distinct lines, all rows, distinct businesses and review ids (null counts as one value)."""
    return feed.groupBy("file_name").agg(
        F.count_distinct("line_no").alias("n_lines"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct("business_id")).alias("n_businesses"),
        F.count_distinct(F.struct("review_id")).alias("n_review_ids"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, null count and non-null count of every column, from one aggregate pass."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"n_{f.name}").alias("nulls"))
        for f in df.schema.fields
    ]
    return totals.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.data_type").alias("data_type"),
        F.col("e.nulls").alias("null_count"),
        (F.col("_rows") - F.col("e.nulls")).alias("non_null_count"),
    )


def duplicate_counts(feed: DataFrame) -> DataFrame:
    """Rows beyond the first per review id and exact repeated rows (nulls equal to each other).

    Equal rows are counted first, then ids among them. Texts are compared by
    their SHA-256, so that none is shuffled.
    """
    row = [F.col(c) for c in ("review_id", "user_id", "business_id", "stars", "date")]
    rows = feed.groupBy(*row, F.sha2("text", 256).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    ids = rows.groupBy("review_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    n_rows, versions = F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("versions"), F.lit(0))
    return ids.agg(n_rows.alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_ids"), versions.alias("n_distinct_rows")).select(
        "n_rows",
        "n_distinct_ids",
        (F.col("n_rows") - F.col("n_distinct_ids")).alias("dup_id_rows"),
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("exact_dup_rows"),
    )
