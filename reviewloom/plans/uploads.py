"""Jobs over uploads kept as raw text: streaming load, merge log and schema report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators import uploads as up
from reviewloom.session import run_folder
from reviewloom.sources import tables as tb

log = logging.getLogger(__name__)


def _log_totals(outcomes: DataFrame) -> None:
    for r in outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("files"), F.sum("rows_loaded").alias("rows")).collect():
        log.info("uploads %s: %s files, %s rows", r["status"], r["files"], r["rows"])


def stream_raw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging as the upload stream fills it, repeat uploads included; broken files are left out whole."""
    run = run_folder(spark, "raw_uploads")
    staging, outcomes = f"{run}/staging", f"{run}/outcomes"
    # As a pattern, the path may name one file as well as a folder of files.
    source = f"{data_dir.rstrip('/')}/{tb.RAW_UPLOADS}[.]parquet"
    up.start_loading(spark, source, staging, outcomes, f"{run}/checkpoint").awaitTermination()
    _log_totals(spark.read.schema(up.OUTCOME_SCHEMA).parquet(f"{outcomes}/*"))
    return spark.read.schema(up.STAGING_SCHEMA).parquet(f"{staging}/*").drop("arrived_at")


def upload_merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every upload loaded into staging and inserted into the curated reviews."""
    run = run_folder(spark, "upload_merge")
    up.load(tb.read_table(spark, data_dir, tb.RAW_UPLOADS), f"{run}/staging", f"{run}/outcomes")
    outcomes = spark.read.schema(up.OUTCOME_SCHEMA).parquet(f"{run}/outcomes")
    _log_totals(outcomes)
    inserted = up.merge_uploads(spark.read.schema(up.STAGING_SCHEMA).parquet(f"{run}/staging"), f"{run}/curated")
    return outcomes.join(inserted, "generation", "left").withColumn("rows_inserted", F.coalesce("rows_inserted", F.lit(0)))


def validate_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to mend in each uploaded review file: every breach of the review schema by line and field."""
    return up.schema_breaches(tb.read_table(spark, data_dir, tb.RAW_UPLOADS))
