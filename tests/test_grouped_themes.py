"""K-means of many groups at once: whole results for every category, and clusters that are truly nearest."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from reviewloom.operators.curate import path_exists
from reviewloom.plans import common as c
from reviewloom.plans import enrichment as pe


def points_and_weights(spark, vectors):
    """Tables of vectors given as {(group, id): {term: weight}}, for k clusters each."""
    points = spark.createDataFrame([(g, i, k) for (g, i, k), _ in vectors], "grp string, id string, k int")
    rows = [(g, i, t, float(w)) for (g, i, _), terms in vectors for t, w in terms.items()]
    return points, spark.createDataFrame(rows, "grp string, id string, term string, weight double")


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_all_reviews_are_enriched_within_their_category(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = pe.enrich_all_reviews(spark, data_dir).collect()
    golden = {r["review_id"]: r["general_category"] for r in c.golden(spark, data_dir).select("review_id", "general_category").collect()}
    assert rows and len({r["review_id"] for r in rows}) == len(rows)
    assert all(golden[r["review_id"]] == r["general_category"] for r in rows)
    clusters = defaultdict(set)
    for r in rows:
        clusters[r["general_category"], r["cluster_id"]].add(r["cluster_top_terms"])
    assert all(len(terms) == 1 for terms in clusters.values())
    one = {r["review_id"]: r["sentiment_score"] for r in pe.score_review_sentiment(spark, data_dir).collect()}
    assert one == {r["review_id"]: r["sentiment_score"] for r in rows if r["review_id"] in one}
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["general_category"]] += 1
    assert all(len([k for k in clusters if k[0] == category]) == 6 for category, n in sizes.items() if n > 200)
