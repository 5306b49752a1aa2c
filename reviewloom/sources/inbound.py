"""Batch loading of uploaded review files into the append-only staging table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewloom.functions.inbound import INBOUND_PREFIX, INBOUND_SUFFIX

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"
LOADED = "loaded"
FAILED = "failed"


def read_uploads(spark: SparkSession, bucket_root: str, schema: T.StructType | None = None, prefix: str = INBOUND_PREFIX, suffix: str = INBOUND_SUFFIX) -> DataFrame:
    """Lines of the files under ``bucket_root/prefix`` (nested folders included) whose names end with ``suffix``.

    The schema is inferred once, before loading, unless given. Malformed
    lines are kept in ``_corrupt_record`` so one bad file can be set aside
    without failing the others. ``file_name`` is the path relative to the bucket.
    """
    root = f"{bucket_root.rstrip('/')}/{prefix.rstrip('/')}"
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
    if schema is None:
        inferred = reader.option("inferTimestamp", "true").option("mode", "DROPMALFORMED").json(root).schema
        schema = T.StructType([f for f in inferred.fields if f.name != CORRUPT])
    full = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    lines = reader.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).json(root)
    path = F.col("_metadata.file_path")
    return lines.withColumn("file_name", F.substring(path, F.instr(path, F.lit("/" + prefix)) + 1, 1 << 30))


def load_uploads(
    spark: SparkSession, bucket_root: str, staging_path: str, schema: T.StructType | None = None, report_path: str | None = None
) -> DataFrame:
    """Append every accepted upload's lines to staging; a file with a malformed line is skipped alone.

    Returns one outcome row per file: ``file_name``, ``status`` and
    ``rows_loaded``; with ``report_path`` the outcomes are also stored there.
    Only totals are logged, so the driver never holds one line per file.
    """
    lines = read_uploads(spark, bucket_root, schema).persist()
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"), F.count(CORRUPT).alias("bad")
    )
    failed = per_file.filter(F.col("bad") > 0).select("file_name")
    good = lines.join(failed, "file_name", "left_anti").drop(CORRUPT)
    good.write.mode("append").parquet(staging_path)
    outcomes = per_file.select(
        "file_name",
        F.when(F.col("bad") > 0, F.lit(FAILED)).otherwise(F.lit(LOADED)).alias("status"),
        F.when(F.col("bad") > 0, F.lit(0)).otherwise(F.col("n")).cast("bigint").alias("rows_loaded"),
    )
    if report_path:
        outcomes.write.mode("overwrite").parquet(report_path)
        outcomes = spark.read.parquet(report_path)
        lines.unpersist()
    totals = outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("files"), F.sum("rows_loaded").alias("rows")).collect()
    for r in totals:
        log.info("uploads %s: %s files, %s rows", r["status"], r["files"], r["rows"])
    return outcomes
