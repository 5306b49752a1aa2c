"""Named Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_FEED = "review_feed"
INBOUND_FILES = "inbound_files"
RAW_UPLOADS = "raw_uploads"
BUSINESS_LISTINGS = "business_listings"
BUSINESS_UPDATES = "business_updates"
CATEGORY_LABELS = "category_labels"
THEME_RULES = "theme_rules"
SENTIMENT_LEXICON = "sentiment_lexicon"
STOP_WORDS = "stop_words"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a lookup table only after proving it is small.

    Used for the fixed lookups (category labels, stop words, lexicon, theme
    rules) that travel to tasks inside expressions or broadcasts.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to ship it to every task")
    return rows
