"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its letter n-grams, each found by hash,
followed by a linear softmax over the languages. Training is stochastic
gradient descent in numpy on a bounded sample of labelled texts. Since both
steps are linear, a trained model keeps one row of language scores per hash,
and predicting is a lookup and a mean.

Texts held back from training set a temperature, so that the score is a
probability that can be trusted, and the score below which a prediction is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewloom.llm.texts import documents, fold

UNDETERMINED = "und"
SIZES = (2, 3, 4)  # letters (bytes of UTF-8) per n-gram
# Everything that is no letter becomes a space; bytes of non-ASCII characters stay.
LETTERS = bytes(c if chr(c).isalpha() or c >= 0x80 else 0x20 for c in range(256))


def subwords(text: str, buckets: int) -> np.ndarray:
    """Hashes below ``buckets`` (a power of two) of all n-grams of a text, in order, repeats included."""
    raw = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    out, key = [], raw * np.uint32(0x9E3779B1)
    for size in range(2, SIZES[-1] + 1):
        key = (key[:-1] ^ (key[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + raw[size - 1 :] * np.uint32(0xC2B2AE35)
        out.append((key ^ (key >> np.uint32(16))) & np.uint32(buckets - 1))
    return np.concatenate(out)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Trained scores per n-gram hash, and how to read them."""

    languages: list[str]
    scores: np.ndarray  # n-gram hash x language
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, text: str) -> np.ndarray:
        z = (self.scores[subwords(text, len(self.scores))].mean(0) + self.bias) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()

    def column(self, text: Column) -> Column:
        """Struct of lang_pred, score (0 to 1) and accepted for whole texts.

        Text that is null or has no letter gives ``und``, 0 and false.
        """
        model = self

        @F.pandas_udf("lang_pred string, score double, accepted boolean")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for t in batch:
                    if not model.languages or not isinstance(t, str) or not has_letter(t):
                        rows.append((UNDETERMINED, 0.0, False))
                        continue
                    p = model.probabilities(t)
                    best = int(p.argmax())
                    rows.append((model.languages[best], float(p[best]), bool(p[best] >= model.reject_below)))
                yield pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

        return predict(text)


def _sample(labelled: DataFrame, per_language: int, buckets: int) -> pd.DataFrame:
    """Counted n-grams of up to ``per_language`` texts of each language, whole and as one short stretch.

    The rows with the smallest hashes of their ids are taken, found without
    reading the texts. Texts stay on the executors; only n-gram counts return.
    """
    keys = labelled.select("doc_id", "lang").where("lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = keys.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for place, lang, text in zip(batch["place"], batch["lang"], batch["text"]):
                if not isinstance(text, str) or not has_letter(text):
                    continue
                words = text.split()
                length = 2 + place % 30
                begin = place * 7919 % max(1, len(words) - length)
                for part in (text, " ".join(words[begin : begin + length])):
                    if has_letter(part):
                        ids, counts = np.unique(subwords(part, buckets), return_counts=True)
                        rows.append((place, lang, ids.astype("<u4").tobytes(), counts.astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["place", "lang", "ids", "counts"])

    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    return texts.select("place", "lang", "text").mapInPandas(counted, "place long, lang string, ids binary, counts binary").toPandas()


def train(
    labelled: DataFrame, per_language: int = 400, buckets: int = 1 << 15, width: int = 12, epochs: int = 6, rejected: float = 0.001, seed: int = 7
) -> LanguageModel:
    """Fit on rows of doc_id, text and lang; null languages teach nothing.

    The sample is bounded by ``per_language`` texts of each language. A fifth of
    it sets the temperature and the score that all but a share ``rejected`` of
    rightly recognised texts reach. Without labelled rows the model calls every
    text undetermined.
    """
    rows = _sample(labelled, per_language, buckets).sort_values(["place", "lang", "ids"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0, np.float32))
    label = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    ids = [np.frombuffer(b, "<u4") for b in rows["ids"]]
    share = [(c := np.frombuffer(b, "<u4").astype(np.float32)) / c.sum() for b in rows["counts"]]
    held = (rows["place"] % 5 == 0).to_numpy()

    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (buckets, width)).astype(np.float32)
    out = np.zeros((width, len(languages)), np.float32)
    out += random.normal(0, 0.1, out.shape)
    bias = np.zeros(len(languages), np.float32)
    learn = np.flatnonzero(~held)
    for epoch in range(epochs):
        rate = 1.0 - epoch / epochs
        for row in random.permutation(learn):
            mean = share[row] @ embed[ids[row]]
            z = mean @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[label[row]] -= 1
            back = out @ p
            out -= rate * np.outer(mean, p)
            bias -= 0.01 * rate * p
            embed[ids[row]] -= (rate * 20) * share[row][:, None] * back
    model = LanguageModel(languages, embed @ out, bias)

    check = np.flatnonzero(held) if held.any() else learn
    z = np.array([share[r] @ model.scores[ids[r]] + bias for r in check])

    def probabilities(temperature: float) -> np.ndarray:
        e = np.exp((z - z.max(1, keepdims=True)) / temperature)
        return e / e.sum(1, keepdims=True)

    def loss(temperature: float) -> float:
        return -np.log(probabilities(temperature)[np.arange(len(check)), label[check]] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.2, 5, 33).tolist(), key=loss)
    p = probabilities(model.temperature)
    right = p.argmax(1) == label[check]
    if right.any():
        # A little below the quantile, since the sample is small and clean texts must stay.
        model.reject_below = 0.85 * float(np.quantile(p.max(1)[right], rejected))
    return model


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two of three folds."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")
