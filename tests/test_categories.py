"""Tag and category-mapping jobs against their expected-result SQL run in DuckDB."""

from __future__ import annotations

import difflib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewloom.functions.gestalt import gestalt_matches, similarity_score
from reviewloom.operators import matching as mat


def test_exact_label_scores_below_100_when_bracketed():
    # Brackets and quotes count toward the lengths: 10 matches over 14 + 10 characters.
    assert similarity_score("['Automotive']", "Automotive") == 83


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc' ,&[]", max_size=30), st.text(alphabet="abc &", max_size=15))
def test_gestalt_count_equals_standard_library(a, b):
    want = sum(m.size for m in difflib.SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
    assert gestalt_matches(a, b) == want


def test_tag_strings_are_scored_in_many_tasks(spark):
    businesses = spark.range(400).selectExpr("concat('Food, Place ', id) AS categories")
    labels = spark.createDataFrame([(1, "Food"), (2, "Travel")], "position int, general_category string")
    matched = mat.best_match(businesses, labels)
    assert matched.groupBy("general_category").count().collect() == [("Food", 400)]
    assert matched.rdd.getNumPartitions() >= 8
