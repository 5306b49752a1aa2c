"""Toxicity of whole texts by multiple-instance learning over their sentences.

Labels say whether a document is toxic, not which sentence makes it so. Each
sentence gets a probability from its words, and a document is toxic unless all
its sentences are harmless (noisy-or). Trained through that rule from document
labels alone, the sentence scores then point at the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.texts import LABELS, documents, fold
from reviewloom.sources.tables import read_table

# A word, or what ends a sentence.
TOKENS = re.compile(r"[^\W\d_]+|[.!?\n]+")
ENDS = frozenset(".!?\n")
STEMS = (4, 5, 6)  # letters of a word's beginning that count beside the word, so that its inflections share weight
MAX_WORDS = 500_000  # remembered by one worker
REJECT_FROM = 0.3


def words_and_sentences(text: str) -> tuple[list[str], np.ndarray]:
    """Lower-case words of a text, and the sentence number of each."""
    tokens = TOKENS.findall(text.lower())
    ends = np.fromiter((t[0] in ENDS for t in tokens), bool, len(tokens))
    return [t for t in tokens if t[0] not in ENDS], np.cumsum(ends)[~ends]


def parts_of(word: str, buckets: int) -> list[int]:
    """Hashes below ``buckets`` of a word and of its longer beginnings."""
    return [crc32(word.encode()) % buckets, *(crc32(b"^" + word[:n].encode()) % buckets for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of the word and stem hashes that have one, and the bias of a sentence."""

    weights: dict[int, float]
    buckets: int
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)  # what each word met so far adds

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _added(self, tokens: list[str]) -> np.ndarray:
        """What each token adds to its sentence; not a number where it ends one."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        found = list(map(self.known.get, tokens))
        if None in found:
            weight = self.weights.get
            for t in {t for t, x in zip(tokens, found) if x is None}:
                self.known[t] = np.nan if t[0] in ENDS else sum(weight(i, 0.0) for i in parts_of(t, self.buckets))
            found = list(map(self.known.__getitem__, tokens))
        return np.array(found)

    def sentences(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Numbers and toxic probabilities of the sentences with a weighted word, and how many others have words.

        A word counts once in a sentence, however often it stands there.
        """
        tokens = TOKENS.findall(text.lower())
        if not tokens:
            return np.zeros(0, int), np.zeros(0), 0
        added = self._added(tokens)
        word = ~np.isnan(added)
        sentence = np.cumsum(~word)
        with_words = int(word[0]) + int((word[1:] & ~word[:-1]).sum())
        at = np.flatnonzero(word & (added != 0))
        once = {(s, tokens[i]): a for i, s, a in zip(at.tolist(), sentence[at].tolist(), added[at].tolist())}
        sums: dict[int, float] = {}
        for (s, _), a in once.items():
            sums[s] = sums.get(s, self.bias) + a
        z = np.fromiter(sums.values(), float, len(sums))
        return np.fromiter(sums, int, len(sums)), 1 / (1 + np.exp(-np.clip(z, -40, 40))), with_words - len(sums)

    def score(self, text: str | None) -> float:
        """Noisy-or over all sentences; 0 for null, empty or wordless text."""
        _, p, others = self.sentences(text if isinstance(text, str) else "")
        return float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum() - others * np.log1p(np.exp(self.bias))))

    def column(self, text: Column) -> Column:
        """Score (0 to 1) of whole texts."""
        model = self

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([model.score(t) for t in batch], dtype=float)

        return scores(text)

    def offending(self, text: Column, at_least: float = 0.2) -> Column:
        """Sentences that are toxic with a probability of ``at_least``, as (start, end, score), in order.

        Positions count code points; the sentence's end mark is left out.
        """
        model = self

        @F.pandas_udf("array<struct<start:int,end:int,score:double>>")
        def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([model.locate(t, at_least) if isinstance(t, str) else [] for t in batch], dtype=object)

        return spans(text)

    def locate(self, text: str, at_least: float) -> list[tuple[int, int, float]]:
        """Start, end and score of each offending sentence of one text."""
        marks = list(re.finditer(r"[.!?\n]+", text))
        bounds = list(zip([0, *(m.end() for m in marks)], [*(m.start() for m in marks), len(text)]))
        numbers, scores, _ = self.sentences(text)
        return [(*bounds[s], float(p)) for s, p in zip(numbers, scores) if p >= at_least]


def _sample(labelled: DataFrame, docs: DataFrame, max_docs: int, buckets: int) -> pd.DataFrame:
    """Word hashes and sentence numbers of up to ``max_docs`` labelled documents, chosen by hash of their ids."""
    labels = labelled.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_docs)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, toxic, text in zip(batch["doc_id"], batch["toxic"], batch["text"]):
                words, sentence = words_and_sentences(text if isinstance(text, str) else "")
                parts = [parts_of(w, buckets) for w in words]
                ids = np.array([i for p in parts for i in p], "<u4")
                rows.append((doc_id, toxic, ids.tobytes(), np.repeat(sentence, list(map(len, parts))).astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "toxic", "ids", "sentence"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.mapInPandas(hashed, "doc_id long, toxic int, ids binary, sentence binary").toPandas()


def train(
    labelled: DataFrame, docs: DataFrame, max_docs: int = 4_000, buckets: int = 1 << 20, least_docs: int = 4, epochs: int = 25, shrink: float = 2e-4, seed: int = 7
) -> ToxicityModel:
    """Fit sentence weights from document labels (doc_id, toxic) and texts (doc_id, text).

    At most ``max_docs`` labelled documents are used; words in fewer than
    ``least_docs`` of them get no weight. Rows without id or label teach nothing,
    and without labelled rows every score is 0.
    """
    return fit(_sample(labelled, docs, max_docs, buckets), buckets, least_docs, epochs, shrink, seed)


def fit(rows: pd.DataFrame, buckets: int, least_docs: int, epochs: int, shrink: float, seed: int) -> ToxicityModel:
    """Descend the log loss of document labels, in small batches with a step size per weight."""
    rows = rows.sort_values(["doc_id", "toxic", "ids"], ignore_index=True)
    toxic = rows["toxic"].to_numpy() > 0
    if not toxic.any():
        return ToxicityModel({}, buckets, -40.0)
    ids = [np.frombuffer(b, "<u4") for b in rows["ids"]]
    seen = np.zeros(buckets, np.int32)
    for x in ids:
        seen[np.unique(x)] += 1
    used = np.flatnonzero(seen >= least_docs)
    weights = np.zeros(len(used))
    docs_of, sentences = [], []
    for x, s in zip(ids, rows["sentence"]):
        keep = seen[x] >= least_docs
        # Each word or stem counts once in a sentence.
        pairs = np.unique(np.frombuffer(s, "<u4").astype(np.int64)[keep] * buckets + x[keep])
        docs_of.append(np.searchsorted(used, pairs % buckets).astype(np.int32))
        sentences.append((pairs // buckets).astype(np.int32))

    random = np.random.default_rng(seed)
    bias, square, square_bias = -4.0, np.full(len(used), 1e-8), 1e-8
    for epoch in range(epochs):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 256)):
            word = np.concatenate([docs_of[r] for r in batch])
            if not len(word):
                continue
            doc = np.repeat(np.arange(len(batch)), [len(docs_of[r]) for r in batch])
            first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(np.concatenate([sentences[r] for r in batch]), prepend=-1) != 0))
            size = np.diff(first, append=len(word))
            z = np.add.reduceat(weights[word], first) + bias
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            harmless = np.exp(np.bincount(doc[first], np.log1p(-np.minimum(p, 1 - 1e-9)), len(batch)))
            # Slope of the log loss: each sentence shares its document's blame.
            slope = p * np.where(toxic[batch], -harmless / np.maximum(1 - harmless, 1e-4), 1.0)[doc[first]] / len(batch)
            grad = np.bincount(word, np.repeat(slope, size), len(used))
            touched = np.flatnonzero(grad)
            square[touched] += grad[touched] ** 2
            rate = 0.3 / np.sqrt(square[touched])
            moved = weights[touched] - rate * grad[touched]
            weights[touched] = np.sign(moved) * np.maximum(np.abs(moved) - rate * shrink, 0)
            square_bias += slope.sum() ** 2
            bias -= 0.3 / np.sqrt(square_bias) * slope.sum()
    kept = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(used[kept].tolist(), weights[kept].tolist())), buckets, float(bias))


def train_on_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Model learnt from the labelled documents of three of four folds."""
    labels = read_table(spark, data_dir, LABELS)
    return train(labels.where(fold(F.col("doc_id"), 4) != 2), documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; those scored 0.3 or more are predicted toxic."""
    model = train_on_tables(spark, data_dir)
    scored = documents(spark, data_dir).select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
