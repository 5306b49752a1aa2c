"""Plan shapes: filters reach the scans, and cleaning and sentiment run without Python."""

from __future__ import annotations
from reviewloom.plans import common as c


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_inbound_name_test_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(c.staging(spark, sf001).select("review_id"))
    assert "StringStartsWith(file_name,elt-inbound/)" in plan


def test_projection_prunes_unused_columns(spark, sf001):
    plan = _plan(c.curated(spark, sf001).select("review_id"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "useful" not in scan and "funny" not in scan and "cool" not in scan


def test_only_distinct_tag_strings_reach_python(spark, sf001):
    plan = c.category_mapping(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    python_at = plan.find("ArrowEvalPython")
    aggregate_at = plan.find("Aggregate", python_at)
    assert python_at >= 0 and aggregate_at > python_at
