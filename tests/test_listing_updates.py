"""Listing exports: strict lines, the refreshed table, attribute values, and the schema report of uploads."""

from __future__ import annotations

import datetime
import json

import pytest

from reviewloom.functions import strict_json as sj
from reviewloom.operators import listing_updates as lu
from reviewloom.operators import uploads as up
from reviewloom.plans import listing_updates as pl
from reviewloom.plans import uploads as pu

LINES = "line_id long, file_name string, exported_at timestamp, line string"


def at(day: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, day, tzinfo=datetime.timezone.utc)


def updates(spark, *lines):
    """Export lines of (day, text), made up for the test."""
    return spark.createDataFrame([(i, "f", at(day), line) for i, (day, line) in enumerate(lines)], LINES)


def test_member_texts_and_leaves_keep_the_spelling():
    line = ' { "a" : {"x": 1.50, "x":2.50E+1} ,"b\\"":[ -1.0, {"~/": null}, true, "\\u00e9"],"a2":{}} '
    assert sj.member_texts(line) == {"a": '{"x": 1.50, "x":2.50E+1}', 'b"': '[ -1.0, {"~/": null}, true, "\\u00e9"]', "a2": "{}"}
    want = [('/a/x', "number", "2.50E+1"), ('/b"/0', "number", "-1.0"), ('/b"/1/~0~1', "null", None), ('/b"/2', "boolean", "true"), ('/b"/3', "string", "é")]
    assert sorted(sj.leaves(sj.parse_object(line))) == want
    assert sj.member_texts("{}") == {} and sj.parse_object("{'a': 1}") is None and sj.parse_object("[1]") is None and sj.parse_object('{"a": NaN}') is None


def test_latest_valid_line_wins_and_applying_again_changes_nothing(spark):
    """The lines are made up for the test, some broken on purpose."""
    business = spark.createDataFrame([("a", "old"), ("b", "stays")], "business_id string, name string")
    for field in lu.BUSINESS_SCHEMA.split(", ")[2:]:
        name, kind = field.split()
        business = business.selectExpr("*", f"cast(null as {kind}) {name}")
    bad = ["", "{}", '{"business_id": null}', '{"business_id": "a", "is_open": 1.0}', '{"business_id": "a", "attributes": "{}"}', '{"business_id": "a", "stars": "4"}', '{"business_id": "a"} {}']
    lines = updates(
        spark, (3, '{"business_id": "a", "name": "new", "attributes": {"fee": 1.50}, "more": []}'), (2, '{"business_id": "a", "name": "late"}'),
        (1, '{"business_id": "c", "name": "first"}'), (1, '{"business_id": "c", "name": "second", "review_count": 7}'), *((9, line) for line in bad),
    )
    parsed = lu.parsed_updates(lines)
    assert lu.rejected_lines(parsed).count() == len(bad)
    once = lu.refreshed(business, parsed)
    rows = {r["business_id"]: r for r in once.collect()}
    assert {k: r["name"] for k, r in rows.items()} == {"a": "new", "b": "stays", "c": "second"}
    assert rows["a"]["attributes"] == '{"fee": 1.50}' and rows["b"]["updated_at"] is None and rows["c"]["review_count"] == 7
    assert sorted(lu.refreshed(once, parsed).collect()) == sorted(once.collect())
    assert [tuple(r) for r in lu.attribute_values(once).collect()] == [("a", "/fee", "number", "1.50")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_table_equals_lines_applied_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {r["business_id"]: (r["name"], r["categories"], r["review_count"]) for r in spark.read.parquet(f"{data_dir}/business_listings.parquet").collect()}
    for r in spark.read.parquet(f"{data_dir}/business_updates.parquet").orderBy("exported_at", "line_id").collect():
        if lu._business(r["line"]):
            fields = json.loads(r["line"])
            want[fields["business_id"]] = (fields.get("name"), fields.get("categories"), fields.get("review_count"))
    got = pl.refresh_businesses(spark, data_dir)
    assert got.columns == [*lu.FIELD_READERS, "general_category", "updated_at"]
    rows = got.collect()
    assert len(rows) == len(want) and {r["business_id"]: (r["name"], r["categories"], r["review_count"]) for r in rows} == want
    assert all((r["general_category"] is None) == (r["categories"] is None) for r in rows)
    values = pl.business_attribute_values(spark, data_dir)
    assert values.count() == values.select("business_id", "path").distinct().count() > 0
    assert values.where("kind = 'number' and value like '%.%0'").count() > 0


def test_breaches_name_line_and_field(spark):
    """The lines are made up for the test."""
    content = '{"stars": "4", "Stars": 4, "text": null}\n\n{"useful": 1.5, "x": {}}\n<html>\n{"useful": 2.0}'
    rows = [(1, "elt-inbound/a.json", at(1), content), (2, "other/a.json", at(1), "<html>")]
    got = [tuple(r)[2:] for r in up.schema_breaches(spark.createDataFrame(rows, up.UPLOAD_SCHEMA)).collect()]
    assert len(got) == 5 and set(got) == {
        (1, "stars", "wrong_type", "string"), (1, "Stars", "unknown_name", "number"), (3, "useful", "wrong_type", "number"),
        (3, "x", "unknown_name", "object"), (4, "", "not_json", None),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_uploads_with_breaches_are_those_that_fail(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    breaches = pu.validate_upload_schema(spark, data_dir).where("problem != 'unknown_name'")
    failed = {r["generation"] for r in pu.upload_merge_log(spark, data_dir).where("status = 'failed'").collect()}
    assert {r["generation"] for r in breaches.collect()} == failed and failed
