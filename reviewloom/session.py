"""Spark session helpers and the shared working folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "reviewloom") -> SparkSession:
    """Session for local runs and tests: UTC clock, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs write their tables.

    The cluster names it in ``spark.checkpoint.dir`` (or through
    ``SparkContext.setCheckpointDir``); when neither is set the session's
    warehouse folder is used, which is shared storage on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        if opt.isDefined():
            root = opt.get()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/reviewloom/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Give ``checkpoint()`` a home: reuse the cluster's setting, else the shared root."""
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    folder = f"{shared_root(spark)}/reviewloom/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Suggested settings for a large cluster reading about ``input_bytes`` of review data.

    Shuffles start with enough partitions for ``target_partition_bytes`` each
    and adaptive execution coalesces the small ones, splits skewed join
    partitions (a hot business or category) and turns joins whose measured
    side is small into broadcasts.
    """
    shuffle_partitions = max(200, input_bytes // target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5000",
    }
