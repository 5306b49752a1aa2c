"""Small table helpers: ordering, positional slices, summaries and duplicate counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Order rows by the given keys (use ``F.desc`` for a measure, largest first)."""
    return df.orderBy(*keys)


def slice_rows(df: DataFrame, order_by: list[Column | str], n: int = 5, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` in the given order, as a bounded top-k (no global window)."""
    return df.orderBy(*order_by).offset(offset).limit(n)


def sample_summary(df: DataFrame, key: str = "business_id") -> DataFrame:
    """Row count and distinct values of ``key``, a missing value counting as one more value."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(key)).alias(f"n_distinct_{key}"))


def duplicate_count(df: DataFrame, column: str) -> DataFrame:
    """Rows beyond the first of each value of ``column`` (nulls equal each other)."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(column))).alias("duplicates"))
