"""How quality filters interact: what each removes, repeats or misses under every order of them.

A document leaves at the first filter that it fails. With a matrix of masks (zero
where a pattern of failures holds a filter, else infinite) and one of positions
(where each order has each filter), that step is their min-plus product. Documents
are first counted by pattern, so this small product serves a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.texts import LABELS, documents
from reviewloom.session import ensure_checkpoint_dir
from reviewloom.sources.tables import read_table

MAX_FILTERS = 7
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
REPORT = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step at which each pattern of failures leaves in each.

    Patterns are numbers whose bit f stands for filter f. Steps count from 0; a pattern
    without failures stays and gets ``n_filters``.
    """
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1)  # the inverse permutation: where each filter stands
    fails = (np.arange(1 << n_filters)[:, None] >> np.arange(n_filters)) & 1
    masks = np.where(fails, 0, n_filters)
    return orders, (masks[:, None, :] + positions).min(2).clip(max=n_filters)


def interactions(patterns: DataFrame, filters: str) -> DataFrame:
    """Effects of every filter at every step of every order, for each part of a corpus.

    ``patterns`` has rows (part, failed, n, good, toxic): how many documents of a part fail
    exactly the filters whose bits ``failed`` holds, and how many of them are labelled good
    and toxic. ``filters`` names each filter by a letter. Returns one row per part, order and
    step: documents kept after it and removed by it, documents that fail its filter but left
    before, documents that fail its filter alone, good and toxic ones removed, and the
    documents that the filter removes summed over all orders. A part without rows has none.
    """
    n = len(filters)
    if not 0 < n <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be put in every order, not {n}")
    counts = patterns.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders, steps = removal_steps(n)
        names = np.repeat(["".join(filters[f] for f in order) for order in orders], n)
        for batch in batches:
            for part, rows in zip(batch["part"], batch["counts"]):
                failed, *weights = np.array([[r["failed"], r["n"], r["good"], r["toxic"]] for r in rows], np.int64).T
                left = steps[failed]  # pattern x order
                lost = np.zeros((3, len(orders), n + 1), np.int64)
                for sums, weight in zip(lost, weights):
                    np.add.at(sums, (np.arange(len(orders)), left), weight[:, None])
                removed = lost[0, :, :n]
                fails = np.array([weights[0][failed >> f & 1 == 1].sum() for f in range(n)])
                alone = np.array([weights[0][failed == 1 << f].sum() for f in range(n)])
                total = np.zeros(n, np.int64)
                np.add.at(total, orders, removed)
                report = {
                    "kept": weights[0].sum() - removed.cumsum(1), "removed": removed, "redundant": fails[orders] - removed,
                    "unique_fails": alone[orders], "good_lost": lost[1, :, :n], "toxic_lost": lost[2, :, :n], "shapley": total[orders],
                }
                steps_from_1 = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
                yield pd.DataFrame({"part": part, "filter_order": names, "step": steps_from_1} | {k: v.ravel() for k, v in report.items()})

    return parts.mapInPandas(effects, f"part string, filter_order string, step int, {REPORT}")


def own_failures(text: str | None) -> int:
    """Bits of the filters A to D that a text fails by itself; null counts as empty.

    A: few words; B: few distinct words among them; C: many capitals; D: markup characters.
    """
    text = text if isinstance(text, str) else ""
    raw = text.encode()
    words = raw.split()  # bytes are split at ASCII white space alone
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    fails = [
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text),
        len(raw.translate(None, MARKUP)) < len(raw),
    ]
    return sum(fail << f for f, fail in enumerate(fails))


def failure_patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source and the filters that they fail; copies of a text fail filter E.

    Equal texts fail the same other filters, so copies are counted per text before they meet,
    and the one of smallest id is taken off. Null text is empty, a null source the empty string.
    Ids that are null come after all others, and of rows that share id and text one is the first.
    Ids may repeat in ``labels``; a document is good or toxic if any of its labels says so.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("failed int, text_key binary")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            keys = [xxhash.xxh3_128_digest(t if isinstance(t, str) else "") for t in texts]
            yield pd.DataFrame({"failed": [own_failures(t) for t in texts], "text_key": keys})

    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), checked("text").alias("checked"))
    # Rows without id match no label; the second key keeps them from meeting in one task.
    rows = rows.select("doc_id", "part", "checked.*").withColumn("spread", F.when(F.col("doc_id").isNull(), F.hash("text_key", "part")).otherwise(0))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")).withColumn("spread", F.lit(0))
    flags = {c: F.coalesce(c, F.lit(False)).cast("long") for c in ("good", "toxic")}
    kind = ["part", "failed", "good", "toxic"]
    texts = rows.join(marks, ["doc_id", "spread"], "left").withColumns(flags).groupBy("text_key", *kind)
    texts = texts.agg(F.count(F.lit(1)).alias("n"), F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("first")).checkpoint()
    firsts = texts.groupBy("text_key").agg(F.min(F.struct("first", *kind)).alias("f")).select(*[f"f.{c}" for c in kind], F.lit(1).alias("n"))
    copy = F.col("failed").bitwiseOR(1 << FILTERS.index("E")).alias("failed")
    counted = firsts.select("part", "failed", "good", "toxic", "n")
    counted = counted.unionByName(texts.select("part", copy, "good", "toxic", "n"))
    counted = counted.unionByName(firsts.select("part", copy, "good", "toxic", (-F.col("n")).alias("n")))
    weighted = [F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")]
    return counted.groupBy("part", "failed").agg(*weighted)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of five quality filters on the documents of every source, in all 120 orders."""
    return interactions(failure_patterns(documents(spark, data_dir), read_table(spark, data_dir, LABELS)), FILTERS)
