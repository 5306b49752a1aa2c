"""Seeded themes against NumPy, themes of new reviews, agreement of fits, and terms of unhappy reviews."""

from __future__ import annotations

import numpy as np
import pytest

from reviewloom.operators import themes as th
from reviewloom.plans import text as pt
from reviewloom.plans import themes as pth
from tests.conftest import assert_matches_sql


def by_hand(ids, weights, rules):
    """Seeded k-means over dense rows; returns start and last theme per review."""
    terms = {t: j for j, t in enumerate(sorted({t for _, t, _ in weights}))}
    x = np.zeros((len(ids), len(terms)))
    rows = {r: i for i, r in enumerate(ids)}
    for review, term, weight in weights:
        x[rows[review], terms[term]] = weight
    themes = sorted(rules)
    listed = [set((rules[t] or "").split(", ")) for t in themes]
    scores = np.array([[sum(row[j] for t, j in terms.items() if t in names) for names in listed] for row in x])
    best = scores.max(axis=1)
    fallback = next(i for i, t in enumerate(themes) if rules[t] is None)
    theme = np.where(best > 1e-9, (scores >= best[:, None] - 1e-9).argmax(axis=1), fallback)
    start, centers = theme, np.full((len(themes), x.shape[1]), np.inf)
    while True:
        for i in set(theme):
            centers[i] = x[theme == i].mean(axis=0)
        gaps = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)
        after = (gaps <= gaps.min(axis=1)[:, None] + 1e-9).argmax(axis=1)
        if (after == theme).all():
            return {r: (themes[s], themes[t]) for r, s, t in zip(ids, start, theme)}
        theme = after


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_seeded_themes_equal_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ids = [r[0] for r in pt.cleaned(spark, data_dir).select("review_id").collect()]
    weights = [tuple(r) for r in pt.tfidf_weights(spark, data_dir).select("review_id", "term", "weight").collect()]
    rules = {r["review_theme"]: r["cluster_top_terms"] for r in spark.read.parquet(f"{data_dir}/theme_rules.parquet").collect()}
    got = {r["review_id"]: (r["start_theme"], r["review_theme"]) for r in pth.theme_seeded_clusters(spark, data_dir).collect()}
    assert got == by_hand(ids, weights, rules)


def test_a_theme_that_loses_its_reviews_keeps_its_centroid(spark, tmp_path):
    weights = spark.createDataFrame([("r1", "a", 1.0), ("r2", "b", 1.0)], "review_id string, term string, weight double")
    before = th.Centroids(["x", "y", "z"], spark.createDataFrame([("c", [0.0, 0.5, 0.0])], "term string, center array<double>"), [0.0, 0.25, None])
    assigned = spark.createDataFrame([("r1", 0), ("r2", 0)], "review_id string, theme int")
    after = th._means(assigned, weights, before.themes, before, str(tmp_path / "c"))
    assert after.squares == [0.5, 0.25, None]
    assert {r["term"]: r["center"][:2] for r in after.table.collect()} == {"a": [0.5, 0.0], "b": [0.5, 0.0], "c": [0.0, 0.5]}


def test_new_reviews_leave_earlier_themes_alone(spark, tmp_path):
    texts = [(f"r{i}", "red shoes" if i % 2 else "warm soup") for i in range(40)]
    clean = spark.createDataFrame([*texts, ("r40", "warm soup again"), ("r41", "nothing known")], "review_id string, clean_text string")
    rules = spark.createDataFrame([("shoes", "Shoes"), ("soup", "Food"), (None, "Other")], "cluster_top_terms string, review_theme string")
    old = clean.where("review_id not in ('r40', 'r41')")
    first = {tuple(r) for r in pth.add_themes(old, [], rules, str(tmp_path)).collect()}
    assert {r[2] for r in first} == {"Shoes", "Food"} and len(first) == 40
    for _ in range(2):
        every = {tuple(r) for r in pth.add_themes(clean, [], rules, str(tmp_path)).collect()}
        assert first < every and len(every) == 42 and ("r40", 2, "Food") in every


def test_agreement_is_the_adjusted_rand_index(spark):
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (1, 0, 1), (1, 0, 0)], "a int, b int, c int")
    rows = pth.pair_agreement(labels, {1: "a", 2: "b", 3: "c"}).collect()
    assert {(r["seed_a"], r["seed_b"]): round(r["agreement"], 9) for r in rows} == {(1, 2): 1.0, (1, 3): 0.0, (2, 3): 0.0}
    assert sum(r["n_shared"] for r in rows) == 12


def test_stability_counts_every_review(spark, sf001):
    rows = pth.theme_stability(spark, sf001).collect()
    n = pt.cleaned(spark, sf001).count()
    assert sum(r["n_shared"] for r in rows) == 10 * n and all(-1 <= r["agreement"] <= 1 for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dissatisfaction_terms(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(pth.dissatisfaction_terms(spark, data_dir), pth.DISSATISFACTION_TERMS_SQL, data_dir)


def test_packed_reviews_get_the_themes_of_tables(spark, tmp_path, monkeypatch):
    weights = [(f"r{i}", t, 0.6 if t in "ab" else 0.8) for i in range(12) for t in ("ab"[i % 2], "cd"[i % 3 == 0])]
    weights = spark.createDataFrame(weights, "review_id string, term string, weight double")
    rules = spark.createDataFrame([("a", "A"), ("d", "D"), (None, "Other")], "cluster_top_terms string, review_theme string")
    found, model = th.seeded_themes(weights.select("review_id").distinct(), weights, rules, str(tmp_path / "packed"))
    assert not (tmp_path / "packed" / "themes-1").exists()
    monkeypatch.setattr(th.pk, "MAX_NUMBERS", 1)
    same, tables = th.seeded_themes(weights.select("review_id").distinct(), weights, rules, str(tmp_path / "tables"))
    columns = ["review_id", "start", "theme"]
    assert {tuple(r) for r in found.select(columns).collect()} == {tuple(r) for r in same.select(columns).collect()}
    assert model.squares == pytest.approx(tables.squares)
