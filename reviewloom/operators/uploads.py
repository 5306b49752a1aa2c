"""Loads uploads that arrive as raw text, one row per file, and merges them into curated reviews.

A file is newline-delimited JSON. One line that breaks the format fails its
whole file and no other, so a half-written upload never reaches staging.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from reviewloom.functions import strict_json as sj
from reviewloom.functions.inbound import is_accepted_file
from reviewloom.functions.text import has_text
from reviewloom.operators import curate as cur

UPLOAD_SCHEMA = "generation bigint, file_name string, arrived_at timestamp, content string"
REVIEW_FIELDS = (
    "review_id string, user_id string, business_id string, stars double, "
    "useful bigint, funny bigint, cool bigint, text string, date timestamp"
)
STAGING_SCHEMA = f"generation bigint, line_no bigint, file_name string, arrived_at timestamp, {REVIEW_FIELDS}"
OUTCOME_SCHEMA = "generation bigint, file_name string, arrived_at timestamp, status string, rows_loaded bigint"
BREACH_SCHEMA = "generation bigint, file_name string, line_no bigint, field string, problem string, found string"

LOADED, FAILED, SKIPPED = "loaded", "failed", "skipped"
NOT_JSON, WRONG_TYPE, UNKNOWN_NAME = "not_json", "wrong_type", "unknown_name"


def _seconds(value) -> int:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", sj.string(value)):
        raise ValueError("not a date")
    return int(datetime.fromisoformat(value).replace(tzinfo=timezone.utc).timestamp())


# How each field of a review is read, in the order of REVIEW_FIELDS.
FIELD_READERS = {
    "review_id": sj.string, "user_id": sj.string, "business_id": sj.string, "stars": sj.number,
    "useful": sj.whole, "funny": sj.whole, "cool": sj.whole, "text": sj.string, "date": _seconds,
}


def parsed_review(line: Column | str) -> Column:
    """The review in one line of strict JSON, with ``ok`` false when the line breaks the format.

    Ids and text must be strings, stars a number, votes whole numbers and the
    date ``yyyy-MM-dd HH:mm:ss`` in UTC. Missing keys and JSON nulls give null,
    other keys are ignored. Spark's own reader turns wrong types into text or
    null silently, so lines are parsed in Python, a batch at a time.
    """
    schema = T.StructType.fromDDL("ok boolean, " + REVIEW_FIELDS.replace("date timestamp", "date bigint"))

    def review(line: str) -> list:
        fields = sj.parse_object(line)
        try:
            if fields is None:
                raise ValueError("not an object")
            values = [fields.get(name) for name in FIELD_READERS]
            return [True, *(None if v is None else read(v) for read, v in zip(FIELD_READERS.values(), values))]
        except ValueError:
            return [False] + [None] * len(FIELD_READERS)

    def parse(lines: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([review(line) for line in lines], columns=schema.fieldNames(), dtype=object)
        return rows.astype({"ok": "bool", "stars": "Float64", "useful": "Int64", "funny": "Int64", "cool": "Int64", "date": "Int64"})

    # Non-deterministic, so that the optimizer never parses a line once per field.
    return F.pandas_udf(parse, schema).asNondeterministic()(line)


def _accepted_lines(uploads: DataFrame) -> DataFrame:
    """Each line with text of the accepted uploads; ``position`` counts all lines of the file from 0."""
    lines = uploads.where(is_accepted_file("file_name")).select(
        "generation", "file_name", "arrived_at", F.posexplode(F.split("content", "\n")).alias("position", "line")
    )
    return lines.where(has_text("line"))


def _breaches(line: str) -> list[tuple[str, str, str | None]]:
    """(field, problem, found) for everything in a line that breaks the review schema."""
    fields = sj.parse_object(line)
    if fields is None:
        return [("", NOT_JSON, None)]
    found = []
    for name, value in fields.items():
        if name not in FIELD_READERS:
            found.append((sj.storable(name), UNKNOWN_NAME, sj.kind_of(value)))
        elif value is not None:
            try:
                FIELD_READERS[name](value)
            except ValueError:
                found.append((name, WRONG_TYPE, sj.kind_of(value)))
    return found


def schema_breaches(uploads: DataFrame) -> DataFrame:
    """Every breach of the review schema in accepted uploads, one row per line and field.

    A line that is no strict JSON object has one row, with an empty ``field``. Otherwise there
    is a row for each value of a wrong type and for each key that the schema lacks, with the
    kind of its value in ``found``. A file loads exactly if it has ``unknown_name`` rows at most.
    """

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = zip(batch["generation"], batch["file_name"], batch["line_no"], batch["line"])
            rows = [(g, name, no, *breach) for g, name, no, line in keys for breach in _breaches(line)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in BREACH_SCHEMA.split(", ")])

    line_no = (F.col("position") + 1).cast("bigint").alias("line_no")
    return _accepted_lines(uploads).select("generation", "file_name", line_no, "line").mapInPandas(check, BREACH_SCHEMA)


def upload_lines(uploads: DataFrame) -> DataFrame:
    """Each line with text of the accepted uploads, parsed; ``line_no`` counts all lines of the file from 1."""
    parsed = _accepted_lines(uploads).withColumn("review", parsed_review("line"))
    fields = [F.col(f"review.{name}") for name in T.StructType.fromDDL(REVIEW_FIELDS).fieldNames()[:-1]]
    return parsed.select(
        "generation", (F.col("position") + 1).cast("bigint").alias("line_no"), "file_name", "arrived_at",
        *fields, F.timestamp_seconds("review.date").alias("date"), "review.ok",
    )


def load(uploads: DataFrame, staging_path: str, outcomes_path: str) -> None:
    """Write the lines of sound uploads to one staging folder and an outcome per upload to another.

    Both folders belong to this batch of uploads alone: loading the same batch again replaces them.
    """
    spark = uploads.sparkSession
    lines = upload_lines(uploads).persist(StorageLevel.MEMORY_AND_DISK)
    broken = lines.where(~F.col("ok")).select("generation").distinct()
    lines.join(broken, "generation", "left_anti").drop("ok").write.mode("overwrite").parquet(staging_path)
    staged = spark.read.schema(STAGING_SCHEMA).parquet(staging_path)
    counts = staged.groupBy("generation").agg(F.count(F.lit(1)).alias("rows_loaded"))
    status = F.when(~is_accepted_file("file_name"), SKIPPED).when(F.col("broken"), FAILED).otherwise(LOADED)
    (
        uploads.select("generation", "file_name", "arrived_at")
        .join(broken.withColumn("broken", F.lit(True)), "generation", "left")
        .join(counts, "generation", "left")
        .select("generation", "file_name", "arrived_at", status.alias("status"), F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))
        .write.mode("overwrite").parquet(outcomes_path)
    )
    lines.unpersist()


def merge_uploads(staged: DataFrame, target_path: str) -> DataFrame:
    """Insert each new review id from its first upload that holds a valid row; return inserts per upload.

    Merging uploads one after the other, oldest first, gives the same table. A single aggregate
    does it for all of them at once, and names the upload that each review came from.
    """
    spark = staged.sparkSession
    valid = staged.where(cur.is_valid_row() & F.col("review_id").isNotNull())
    order = ["arrived_at", "generation", "date", "user_id", "business_id", "stars", "text"]
    first = valid.groupBy("review_id").agg(F.min(F.struct(*order)).alias("first")).select("review_id", "first.*")
    new = cur.merge_new(first, cur.read_curated(spark, target_path))
    cur.write_by_year(new.select(*cur.REVIEW_COLUMNS, "generation"), target_path)
    stored = T.StructType([*cur.CURATED_FILE_SCHEMA.fields, T.StructField("generation", T.LongType())])
    curated = spark.read.schema(stored).parquet(target_path)
    return curated.groupBy("generation").agg(F.count(F.lit(1)).alias("rows_inserted"))


def start_loading(spark: SparkSession, uploads_path: str, staging_path: str, outcomes_path: str, checkpoint_path: str):
    """Load uploads as they arrive at ``uploads_path``, drain what is there and stop.

    Every batch has its own folders, named by its number. A batch repeated after a crash replaces
    them, so that no upload is lost or loaded twice.
    """

    def load_batch(batch: DataFrame, number: int) -> None:
        load(batch, f"{staging_path}/batch={number}", f"{outcomes_path}/batch={number}")

    # Files count as new however old they are beside the newest one.
    uploads = spark.readStream.schema(UPLOAD_SCHEMA).option("maxFileAge", "36500d").parquet(uploads_path)
    writer = uploads.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_path)
    return writer.trigger(availableNow=True).start()
