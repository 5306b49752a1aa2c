"""Stream uploaded review files into staging and merge each upload into curated reviews.

One checkpointed file stream watches the inbound folder. A micro-batch takes
the uploads that wait, oldest first. One merge inserts what merging them one
after another would: an id keeps the row of the first upload that holds it.
So an upload that comes alone is merged at once, and a backlog of small
uploads does not cost several Spark jobs for each.

``foreachBatch`` overwrites one staging folder per batch id and runs the
insert-only merge; a batch replayed after a crash rewrites the same staging
folder and the merge inserts nothing twice. There is no watermark: old
reviews are kept however late they arrive.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewloom.functions.inbound import INBOUND_PREFIX, INBOUND_SUFFIX
from reviewloom.operators import curate as cur

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"
# Files are new however old they are beside the newest one; by default a stream drops those over a week older.
MAX_FILE_AGE = "36500d"
# Uploads of one micro-batch at most; more that wait go to the next.
UPLOADS_PER_BATCH = 1000
UPLOAD_ORDER = ("uploaded_at", "file_name")


def upload_schema(spark: SparkSession, sample_path: str) -> T.StructType:
    """Infer the upload schema once, before the stream starts, from files already present."""
    return spark.read.option("inferTimestamp", "true").option("recursiveFileLookup", "true").json(sample_path).schema


def inbound_stream(spark: SparkSession, bucket_root: str, schema: T.StructType, prefix: str = INBOUND_PREFIX, suffix: str = INBOUND_SUFFIX) -> DataFrame:
    """New files under ``bucket_root/prefix`` whose names end with ``suffix`` (case-sensitive), oldest first.

    Each row carries ``file_name``, its object path relative to the bucket root, and ``uploaded_at``,
    the time at which the file was last written.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    root = bucket_root.rstrip("/")
    stream = (
        spark.readStream.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .option("maxFilesPerTrigger", UPLOADS_PER_BATCH)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
        .json(f"{root}/{prefix.rstrip('/')}")
    )
    path = F.col("_metadata.file_path")
    relative = F.substring(path, F.instr(path, F.lit("/" + prefix)) + 1, 1 << 30)
    return stream.withColumns({"file_name": relative, "uploaded_at": F.col("_metadata.file_modification_time")})


class CurationBatch:
    """The per-batch work: stage the uploads, isolate malformed files, merge insert-only."""

    def __init__(self, staging_path: str, target_path: str):
        self.staging_path = staging_path.rstrip("/")
        self.target_path = target_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bad_files = [r["file_name"] for r in batch.filter(F.col(CORRUPT).isNotNull()).select("file_name").distinct().collect()]
        for name in bad_files:
            log.warning("upload %s holds malformed lines; its load is skipped", name)
        good = batch.filter(~F.col("file_name").isin(bad_files)) if bad_files else batch
        staged_path = f"{self.staging_path}/batch_id={batch_id}"
        good.drop(CORRUPT).write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        counts = cur.merge_into(spark, staged, self.target_path, upload_order=UPLOAD_ORDER)
        log.info("batch %s: %s", batch_id, counts)


def start_curation(
    spark: SparkSession,
    bucket_root: str,
    schema: T.StructType,
    staging_path: str,
    target_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the curation stream; by default it drains everything present and stops."""
    writer = inbound_stream(spark, bucket_root, schema).writeStream.foreachBatch(CurationBatch(staging_path, target_path))
    writer = writer.option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def category_counts_stream(
    spark: SparkSession,
    target_path: str,
    businesses: DataFrame,
    checkpoint_path: str,
    output_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep reviews-per-category counts current as curated reviews are appended.

    A second stream reads the curated table's new files, joins each review to
    its standardized business (stream-static inner join) and counts per
    category in checkpointed state; every batch rewrites the full counts table.
    """
    inserted = spark.readStream.schema(cur.CURATED_FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(target_path).select("review_id", "business_id")
    cats = businesses.select("business_id", "general_category")
    counts = inserted.join(cats, "business_id").groupBy("general_category").agg(F.count(F.lit(1)).alias("num_reviews"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _make_folder(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def start_live(
    spark: SparkSession,
    bucket_root: str,
    schema: T.StructType,
    businesses: DataFrame,
    root: str,
    interval: str = "1 minute",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run curation and live category counts side by side on processing-time triggers.

    Everything lives under ``root`` (a shared folder): staging, the curated
    table, counts and both checkpoints. The inbound and curated folders are
    created up front so both streams can watch them before the first upload.
    """
    base = root.rstrip("/")
    target = f"{base}/curated"
    for folder in (target, f"{bucket_root.rstrip('/')}/{INBOUND_PREFIX.rstrip('/')}"):
        _make_folder(spark, folder)
    curation = start_curation(
        spark, bucket_root, schema, f"{base}/staging", target, f"{base}/checkpoints/curation", processing_time=interval
    )
    counts = category_counts_stream(
        spark, target, businesses, f"{base}/checkpoints/counts", f"{base}/category_counts", processing_time=interval
    )
    return curation, counts
