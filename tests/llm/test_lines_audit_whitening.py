"""Line duplicates, whitening and the filter audit against brute force, on stored tables and on rows made up here."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewloom.llm import audit, lines, whitening
from reviewloom.llm.texts import documents
from reviewloom.sources.tables import read_table

DOCS = "doc_id long, text string"


def line_key(line: str) -> bytes:
    return line.encode().strip(b" \t\n\x0b\x0c\r").lower()


def brute_lines(rows, min_docs: int, keep_first: bool) -> dict:
    """Expected kept text of distinct (doc_id, text) rows."""
    rows = sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0))
    found = defaultdict(set)
    for i, (_, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            found[line_key(line)].add(i)
    seen, out = set(), {}
    for doc_id, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            key = line_key(line)
            if not key or len(found[key]) < min_docs or (keep_first and key not in seen):
                kept.append(line)
            seen.add(key)
        out[doc_id, text] = "\n".join(kept) if text is not None else None
    return out


MADE_UP = [
    (1, "Menu\nfirst text\n\n  menu \nend"), (2, "MENU\t\nsecond text\n\x85menu"), (3, "menu"), (4, None), (5, ""), (None, "menu\nno id"),
    (None, "menu\nno id"), (7, "first text\nmenu \nÄ"), (8, "ä\nmenu\r\nend"), (8, "ä\nmenu\r\nend"), (8, "same id\nmenu"), (9, "\n" * 50 + "x\n" * 300),
]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("min_docs", [2, 4])
def test_lines_of_odd_documents(spark, min_docs, keep_first):
    docs = spark.createDataFrame(MADE_UP, DOCS).withColumns({"doc": F.lit("own"), "keep": F.lit(5), "high": F.lit(1)})
    left = lines.without_lines(docs, lines.repeated_lines(docs, min_docs, keep_first)).collect()
    want = brute_lines(MADE_UP, min_docs, keep_first)
    assert len(left) == len(MADE_UP) and all(r["doc"] == "own" and r["keep"] == 5 for r in left)
    assert {(r["doc_id"], r["text"]) for r in left} == {(i, kept) for (i, _), kept in want.items()}


@pytest.mark.parametrize("keep_first", [True, False])
def test_one_very_common_line_crosses_partitions(spark, keep_first):
    rows = [(i, f"common\nown {i}\nshared by {i // 7}") for i in range(3_000)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        left = lines.without_lines(docs, lines.repeated_lines(docs, 7, keep_first)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = brute_lines(rows, 7, keep_first)
    assert {(r["doc_id"], r["text"]) for r in left} == {(i, kept) for (i, _), kept in want.items()}


def test_line_runs_do_not_depend_on_batches():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 40))
        table = pd.DataFrame({"high": rng.integers(0, 3, n), "low": 0, "doc": rng.integers(0, 5, n), "text_key": 0, "n_lines": 99})
        table = table.sort_values(["high", "doc"], ignore_index=True).assign(position=range(n))
        for keep_first in (True, False):
            results = []
            for cuts in (range(n), rng.integers(0, n, 3), []):
                runs, edges = lines._Runs(3, keep_first), sorted({0, n, *map(int, cuts)})
                parts = [p for a, b in zip(edges, edges[1:]) for p in runs.read(table.iloc[a:b])] + runs.end()
                results.append(sorted(pd.concat(parts)[["position", "open", "enough"]].itertuples(index=False, name=None)))
            assert results[0] == results[1] == results[2]


def test_common_lines_of_stored_documents(spark, odd):
    rows = [tuple(r) for r in documents(spark, odd).select("doc_id", "text").collect()]
    want = brute_lines(rows, 10, False)
    got = {r["doc_id"]: r for r in lines.documents_without_common_lines(spark, odd).collect()}
    assert len(got) == len(rows) and sum(r["n_dropped"] for r in got.values()) > 0
    for (doc_id, text), kept in want.items():
        n_lines = (text or "").count("\n") + 1
        assert got[doc_id]["n_lines"] == n_lines
        assert got[doc_id]["kept_sha256"] == hashlib.sha256((kept or "").encode()).hexdigest()


def brute_audit(rows, good, toxic):
    """Expected rows of the audit of (doc_id, source, text), one document and order at a time."""
    first = {}
    for doc_id, _, text in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc_id)
    out = defaultdict(lambda: np.zeros(7, np.int64))
    shapley = defaultdict(int)
    for doc_id, source, text in rows:
        part, text = source or "", text or ""
        words = text.encode().split()
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": first[text] != doc_id,
        }
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                now = fails[name] and not gone
                alone = fails[name] and sum(fails.values()) == 1
                redundant, gone = fails[name] and gone, gone or fails[name]
                out[part, order, step] += np.array([not gone, now, redundant, alone, now and doc_id in good, now and doc_id in toxic, 0])
                shapley[part, name] += now
    return {k: (*map(int, v[:6]), shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_against_brute_force(spark, odd):
    docs = [tuple(r) for r in documents(spark, odd).select("doc_id", "source", "text").collect()]
    marks = read_table(spark, odd, "labels").collect()
    want = brute_audit(docs, {r["doc_id"] for r in marks if r["quality"] == 1}, {r["doc_id"] for r in marks if r["toxic"] == 1})
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit.filter_interactions(spark, odd).collect()}
    assert got == want


def test_filter_audit_of_odd_documents(spark):
    rows = [(1, None, ""), (2, "", None), (None, "a", "x"), (None, "a", "x"), (5, "a", "x"), (5, "a", "x"), (6, "b", "ok " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"part": F.lit(1), "good": F.lit("own")})
    labels = spark.createDataFrame([(5, 1, None), (5, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r["part"], r["failed"]): (r["n"], r["good"], r["toxic"]) for r in audit.failure_patterns(docs, labels).where("n > 0").collect()}
    assert found == {("", 1): (1, 0, 0), ("", 17): (1, 0, 0), ("a", 1): (1, 1, 1), ("a", 17): (3, 1, 1), ("b", 2): (1, 0, 0)}
    assert audit.interactions(audit.failure_patterns(docs.limit(0), labels), "ABCDE").count() == 0


def test_whitening_against_numpy(spark, odd):
    rows = [r for r in read_table(spark, odd, "embeddings").collect() if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    x = np.floor(1024 * np.array([r["embedding"] for r in rows], np.float64)) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    want = centred @ vectors / np.sqrt(values)
    got = whitening.whitened_embeddings(spark, odd).toPandas()
    ids = [r["vec_id"] for r in rows]
    assert len(got) == 8 * n and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-4
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    have, expected = table.to_numpy(), pd.DataFrame(want, index=ids).groupby(level=0).first().loc[table.index].to_numpy()
    assert np.allclose(have * np.sign((have * expected).sum(0)), expected, atol=1e-8)
    exact = {i: sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for i, row in zip(ids, x)}
    assert dict(zip(got["vec_id"], got["deviation"])) == exact
    shares = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_whitening_of_odd_vectors(spark):
    made = [(1, [1.0, 2.0, 5.0]), (2, [2.0, 1.0, 5.0]), (2, [2.0, 1.0, 5.0]), (None, [0.0, 0.0, 5.0]), (5, None), (6, []), (7, [1.0]), (8, [1.0, None, 2.0]), (9, [1.0, float("nan"), 0.0])]
    vectors = spark.createDataFrame(made, "vec_id long, embedding array<double>").withColumns({"index": F.lit("own"), "id": F.lit(0)})
    found = whitening.whiten(vectors, 5)
    rows = found.rows.collect()
    assert found.n == len(rows) == 4 and len(found.explained) == 2 and found.explained.sum() == pytest.approx(1)
    assert found.identity_error < 1e-9 and np.allclose(np.cov(np.array([r["whitened"] for r in rows]).T, bias=True), np.eye(2))
    assert whitening.whiten(vectors.where("vec_id = 5"), 5) is None
    same = whitening.whiten(vectors.where("vec_id = 2"), 5)
    assert same.n == 2 and all(r["whitened"] == [] for r in same.rows.collect())
