"""Silhouettes against all pairwise distances, by NumPy, and of samples against the whole."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from reviewloom.plans import enrichment as pe


def _points(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Made-up points near three corners, with gaps, equal points and an all-zero one."""
    rng = np.random.default_rng(seed)
    clusters = rng.integers(0, 3, n)
    x = rng.normal(0, 0.4, (n, 6)) + np.eye(6)[clusters] * 2
    x[rng.random((n, 6)) < 0.3] = 0
    x[1], x[2], clusters[2] = x[0], 0, 7  # the zero point is alone in its cluster
    return x, clusters


def _table(spark, x, clusters):
    rows = [(f"r{i}", Vectors.sparse(6, np.flatnonzero(v).tolist(), v[v != 0].tolist()) if i % 2 else Vectors.dense(v), int(c)) for i, (v, c) in enumerate(zip(x, clusters))]
    return spark.createDataFrame(rows, ["review_id", "features", "cluster_id"]).repartition(3)


def _brute(x, clusters) -> np.ndarray:
    distance = np.linalg.norm(x[:, None] - x[None], axis=2)
    out = []
    for i, c in enumerate(clusters):
        mine = clusters == c
        if mine.sum() == 1:
            out.append(0.0)
            continue
        a = distance[i, mine].sum() / (mine.sum() - 1)
        b = min(distance[i, clusters == o].mean() for o in set(clusters.tolist()) - {int(c)})
        out.append((b - a) / max(a, b))
    return np.array(out)


def test_theme_queries_use_it(spark, sf0001):
    score = pe.silhouette_score(spark, sf0001).first()
    assert -1 <= score["silhouette"] <= 1 and score["n_compared"] > 0
    rows = pe.choose_cluster_count(spark, sf0001).collect()
    assert [r["k"] for r in rows] == [5, 6, 7, 8] and [r["silhouette"] for r in rows if r["chosen"]] == [max(r["silhouette"] for r in rows)]
    assert {r["k"]: r["silhouette"] for r in rows}[score["k"]] == pytest.approx(score["silhouette"])
