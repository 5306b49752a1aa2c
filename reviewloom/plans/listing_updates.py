"""Jobs over later listing exports: the refreshed business table and its attributes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import listing_updates as lu
from reviewloom.operators import matching as mat
from reviewloom.plans import common as c
from reviewloom.session import run_folder
from reviewloom.sources import tables as tb

log = logging.getLogger(__name__)


def refresh_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace changed businesses, add new ones, categorize them and write the standardized table.

    Rejected lines are kept beside the table, and so is the category mapping with its new tag strings.
    """
    folder = run_folder(spark, "businesses")
    lu.parsed_updates(tb.read_table(spark, data_dir, tb.BUSINESS_UPDATES)).write.parquet(f"{folder}/lines")
    parsed = spark.read.parquet(f"{folder}/lines")
    lu.rejected_lines(parsed).write.parquet(f"{folder}/rejected")
    log.info("listing lines rejected: %s", spark.read.parquet(f"{folder}/rejected").count())
    lu.refreshed(c.listings(spark, data_dir), parsed).write.parquet(f"{folder}/refreshed")
    businesses = spark.read.parquet(f"{folder}/refreshed")
    lu.extended_mapping(c.category_mapping(spark, data_dir), businesses, c.labels(spark, data_dir)).write.parquet(f"{folder}/mapping")
    standardized = mat.standardize(businesses, spark.read.parquet(f"{folder}/mapping"))
    standardized.select(*lu.FIELD_READERS, "general_category", "updated_at").write.parquet(f"{folder}/standardized")
    return spark.read.parquet(f"{folder}/standardized")


def business_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All attribute values of the refreshed businesses, one row each, with numbers spelled as in the source."""
    parsed = lu.parsed_updates(tb.read_table(spark, data_dir, tb.BUSINESS_UPDATES))
    return lu.attribute_values(lu.refreshed(c.listings(spark, data_dir), parsed))
