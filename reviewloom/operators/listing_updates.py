"""Brings the business table up to date from later listing exports, which land as raw JSON lines."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions import strict_json as sj
from reviewloom.operators import matching as mat

# How each field of a listing is read. ``attributes`` keeps its text.
FIELD_READERS = {
    "business_id": sj.string, "name": sj.string, "city": sj.string, "state": sj.string, "postal_code": sj.string,
    "latitude": sj.number, "longitude": sj.number, "stars": sj.number,
    "review_count": sj.plain_whole, "is_open": sj.plain_whole, "attributes": None, "categories": sj.string,
}
BUSINESS_SCHEMA = (
    "business_id string, name string, city string, state string, postal_code string, latitude double, longitude double, "
    "stars double, review_count bigint, is_open bigint, attributes string, categories string"
)
VALUE_SCHEMA = "business_id string, path string, kind string, value string"


def _business(line: str) -> list | None:
    """The fields of one listing line, or None if the line breaks the format."""
    fields = sj.parse_object(line)
    if fields is None or fields.get("business_id") is None:
        return None
    values = []
    try:
        for name, read in FIELD_READERS.items():
            value = fields.get(name)
            if value is not None and read is None:
                if not isinstance(value, dict):
                    return None
                value = sj.storable(sj.member_texts(line)[name])
            elif value is not None:
                value = read(value)
            values.append(value)
    except ValueError:
        return None
    return values


def parsed_business(line: Column | str) -> Column:
    """The business in one line of strict JSON, with a null ``business_id`` when the line is rejected.

    A line needs a business_id; other fields may be missing or null. Texts must be strings,
    coordinates and stars numbers, counts and flags whole numbers without point or exponent, and
    attributes an object, which stays as it is written. Other keys are ignored.
    """

    def parse(lines: pd.Series) -> pd.DataFrame:
        rows = [_business(text) or [None] * len(FIELD_READERS) for text in lines]
        frame = pd.DataFrame(rows, columns=list(FIELD_READERS), dtype=object)
        doubles = dict.fromkeys(["latitude", "longitude", "stars"], "Float64")
        return frame.astype({**doubles, "review_count": "Int64", "is_open": "Int64"})

    # Non-deterministic, so that the optimizer never parses a line once per field.
    return F.pandas_udf(parse, BUSINESS_SCHEMA).asNondeterministic()(line)


def parsed_updates(updates: DataFrame) -> DataFrame:
    """Export lines (line_id, file_name, exported_at, line) with the ``business`` that each holds."""
    return updates.select("line_id", "file_name", "exported_at", "line", parsed_business("line").alias("business"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The export lines that hold no valid business, as they landed."""
    return parsed.where("business.business_id is null").drop("business")


def refreshed(businesses: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per business: its latest valid line, or its present row where no line is as new.

    ``businesses`` are listings, or the result of an earlier refresh, whose ``updated_at`` says how
    new a row is; applying the same lines again changes nothing. Of lines exported at the same time
    the greatest ``line_id`` wins. A single aggregate decides, combined before the shuffle, so
    that neither a much-updated business nor the size of either side matters.
    """
    known = F.col("updated_at") if "updated_at" in businesses.columns else F.lit(None).cast("timestamp")
    row = F.struct(*list(FIELD_READERS)[1:])
    present = businesses.select("business_id", known.alias("at"), F.lit(None).cast("bigint").alias("line_id"), row.alias("row"))
    lines = parsed.where("business.business_id is not null").select("exported_at", "line_id", "business.*")
    updated = lines.select("business_id", F.col("exported_at").alias("at"), "line_id", row.alias("row"))
    latest = present.unionByName(updated).groupBy("business_id").agg(F.max(F.struct("at", "line_id", "row")).alias("latest"))
    return latest.select("business_id", "latest.row.*", F.col("latest.at").alias("updated_at"))


def extended_mapping(mapping: DataFrame, businesses: DataFrame, labels: DataFrame) -> DataFrame:
    """The category mapping with the tag strings that it lacks; only those are scored."""
    new = businesses.select("categories").join(mapping.select("categories"), "categories", "left_anti")
    return mapping.unionByName(mat.best_match(new, labels))


def attribute_values(businesses: DataFrame) -> DataFrame:
    """Each string, number, boolean and null within the attributes, numbers as they are written.

    ``path`` leads to the value, with a ``/`` before every key or array position. Attributes that
    are not one strict JSON object give no rows.
    """

    def flatten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = zip(batch["business_id"], batch["attributes"])
            rows = [(key, *leaf) for key, text in pairs for leaf in sj.leaves(sj.parse_object(text) or {})]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in VALUE_SCHEMA.split(", ")])

    return businesses.where("attributes is not null").select("business_id", "attributes").mapInPandas(flatten, VALUE_SCHEMA)
