"""Language-model scores of documents by masked pseudo-likelihood.

A small window network predicts each word from the two words on either side; a
document's score is the sum of the logarithms of these conditional
probabilities. The network walks down a binary tree of words, frequent words by
short paths, and decides each turn by the words around. Words outside the
vocabulary are spelt, each letter predicted from the letter before and the words
around, so that every possible word has a probability that depends on its context.

The vocabulary holds the most frequent words of the corpus, counted exactly.
Training goes over every word: in each round every task starts from the same
network, learns from its own documents, and Spark averages what the tasks
learnt. The rounds mask different words and together all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.texts import documents, word_hashes

VOCABULARY = 57_000  # numbers of words and of turns stay below 2**16
BEYOND, SPELT = 0, 1  # numbers of places outside the text and of words outside the vocabulary
KNOWN = 2  # first number of the vocabulary
WIDTH = 8  # numbers per word
WINDOW = (-2, -1, 1, 2)
INPUTS = len(WINDOW) * WIDTH + 1
STATES = 32  # of the letter before, the last five bits count
UPPER = 256  # turns next to the root, which most words pass, are computed for all words at once
BATCH = 2_048
COUNTED = 1 << 21  # words counted at once in a task
LEARNT = 1 << 22  # words that a task learns from at least, as each sends a whole network to be averaged


def contexts(ids: np.ndarray) -> np.ndarray:
    """Word numbers around each place, ``BEYOND`` past the ends."""
    padded = np.concatenate([[BEYOND] * 2, ids, [BEYOND] * 2])
    return np.stack([padded[2 + d : 2 + d + len(ids)] for d in WINDOW], 1)


def letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the words, each with the letter before as ``state * 256 + letter``, and their word's place.

    A space ends each word.
    """
    raw = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.int64)
    ends = raw == 32
    return np.concatenate([[32], raw[:-1]])[: len(raw)] % STATES * 256 + raw, np.cumsum(ends) - ends


@dataclass
class Paths:
    """For each leaf, the turns from a binary tree's root: the inner nodes passed (the root is 0) and the sides taken."""

    begin: np.ndarray
    length: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Paths:
        """Huffman's tree."""
        n = len(counts)
        above, side = np.full(2 * n - 1, -1), np.zeros(2 * n - 1, np.float32)
        heap = [(c, i) for i, c in enumerate(counts.tolist())]
        heapq.heapify(heap)
        for new in range(n, 2 * n - 1):
            (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
            above[[i, j]], side[i], side[j] = new, 1, -1
            heapq.heappush(heap, (a + b, new))
        nodes, sides, at = [], [], np.arange(n)
        while (above[at] >= 0).any():
            nodes.append(np.where(above[at] >= 0, 2 * n - 2 - above[at], -1))
            sides.append(side[at])
            at = np.where(above[at] >= 0, above[at], at)
        nodes, sides = np.array(nodes, int).reshape(-1, n).T, np.array(sides, np.float32).reshape(-1, n).T
        length = (nodes >= 0).sum(1)
        return cls(np.cumsum(length) - length, length, nodes[nodes >= 0], sides[nodes >= 0])

    def leanings(self, counts: np.ndarray) -> np.ndarray:
        """For each inner node, the logarithm of how much more often one side is taken than the other."""
        n = np.repeat(counts, self.length)
        one, other = (np.bincount(self.nodes, n * (self.sides == s), len(self.length) - 1) for s in (1, -1))
        return np.log((one + 0.5) / (other + 0.5))


def _descend(table: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """Move rows of the table against the sum of their slopes; for rows met often, against the mean."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    met = np.diff(first, append=len(rows))
    table[rows[first]] -= np.add.reduceat(slopes.take(order, 0), first) * (rate / np.maximum(met, 10))[:, None].astype(np.float32)


@dataclass
class WindowModel:
    """Vocabulary (sorted hashes and their numbers), paths of its words, and the network.

    ``words`` has the numbers that stand for a word in a context, ``turns`` the weights of
    each inner node, ``spelling`` those of each letter, and ``after`` what the letter before adds.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    paths: Paths
    words: np.ndarray
    turns: np.ndarray
    spelling: np.ndarray
    after: np.ndarray

    def tables(self) -> tuple[np.ndarray, ...]:
        return self.words, self.turns, self.spelling, self.after

    def copy(self) -> WindowModel:
        return replace(self, words=self.words.copy(), turns=self.turns.copy(), spelling=self.spelling.copy(), after=self.after.copy())

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of a text; then the letters of its spelt words, and for each which of them it is in."""
        hashes = word_hashes(text)
        ids = np.full(len(hashes), SPELT)
        if len(self.hashes) and len(hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            ids = np.where(self.hashes[at] == hashes, self.numbers[at], SPELT)
        spelt = np.flatnonzero(ids == SPELT)
        words = text.encode().lower().split() if len(spelt) else []
        return ids, *letters([words[i] for i in spelt])

    def _inputs(self, around: np.ndarray) -> np.ndarray:
        x = np.ones((len(around), INPUTS), np.float32)
        x[:, :-1] = self.words.take(around.ravel(), 0).reshape(len(around), -1)
        return x

    def _walk(self, x: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each turn on the way to the words: row, node, side, and the network's sum for that side."""
        length = self.paths.length[ids - SPELT]
        row = np.repeat(np.arange(len(ids)), length)
        at = np.arange(len(row)) + np.repeat(self.paths.begin[ids - SPELT] - np.cumsum(length) + length, length)
        node, side = self.paths.nodes[at], self.paths.sides[at]
        upper = x @ self.turns[:UPPER].T
        z = np.empty(len(row), np.float32)
        high = node < UPPER
        z[high] = upper[row[high], node[high]]
        z[~high] = np.einsum("ij,ij->i", x.take(row[~high], 0), self.turns.take(node[~high], 0))
        return row, node, side, z * side

    def _spell(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word and letter, what the context adds; what the letter before multiplies; and their sums over letters."""
        z = x @ self.spelling.T
        z -= z.max(1, keepdims=True)
        before = np.exp(self.after.T)
        return z, before, np.exp(z) @ before.T

    def learn_words(self, around: np.ndarray, ids: np.ndarray, rate: float) -> np.ndarray:
        """One step down the log loss of the words; returns the nodes passed."""
        x = self._inputs(around)
        row, node, side, z = self._walk(x, ids)
        slope = -side / (1 + np.exp(np.minimum(z, 80)))
        high = node < UPPER
        top = self.turns[:UPPER]
        upper = np.zeros((len(x), len(top)), np.float32)
        upper[row[high], node[high]] = slope[high]
        back = upper @ top
        met = np.bincount(node[high], minlength=len(top))
        top -= upper.T @ x * (rate / np.maximum(met, 10))[:, None].astype(np.float32)
        if not high.all():
            row, low, slope = row[~high], node[~high], slope[~high, None]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            back[row[first]] += np.add.reduceat(slope * self.turns.take(low, 0), first)
            _descend(self.turns, low, slope * x.take(row, 0), rate)
        _descend(self.words, around.ravel(), back[:, :-1].reshape(-1, WIDTH), rate)
        return node

    def learn_letters(self, around: np.ndarray, spelling: np.ndarray, word: np.ndarray, rate: float) -> None:
        """One step down the log loss of the letters of words in these contexts."""
        x, n = self._inputs(around), len(around)
        z, before, sums = self._spell(x)
        met = np.bincount(word * STATES + spelling // 256, minlength=n * STATES).reshape(n, STATES)
        share, odds = (met / sums).astype(np.float32), np.exp(z)
        slope = odds * (share @ before) - np.bincount(word * 256 + spelling % 256, minlength=n * 256).reshape(n, 256)
        of_state = before * (share.T @ odds) - np.bincount(spelling, minlength=STATES * 256).reshape(STATES, 256)
        self.spelling -= (rate / len(spelling) * (slope.T @ x)).astype(np.float32)
        self.after -= (of_state.T * (rate / np.maximum(met.sum(0), 10))).astype(np.float32)

    def log_likelihood(self, text: str | None) -> np.ndarray:
        """Logarithm of each word's probability given the words around it."""
        ids, spelling, word = self.read(text)
        around, total = contexts(ids), np.zeros(len(ids))
        for i in range(0, len(ids), BATCH):
            part = slice(i, i + BATCH)
            row, *_, z = self._walk(self._inputs(around[part]), ids[part])
            total[part] -= np.bincount(row, np.log1p(np.exp(-np.maximum(z, -80))), len(ids[part]))
        spelt = np.flatnonzero(ids == SPELT)
        for i in range(0, len(spelt), BATCH):
            places = spelt[i : i + BATCH]
            part = slice(*np.searchsorted(word, [i, i + len(places)]))
            z, _, sums = self._spell(self._inputs(around[places]))
            at, before, letter = word[part] - i, spelling[part] // 256, spelling[part] % 256
            total[places] += np.bincount(at, z[at, letter] + self.after[letter, before] - np.log(sums)[at, before])
        return total

    def column(self, text: Column) -> Column:
        """Struct of n_words, log_likelihood and mean (per word) for whole texts.

        Null, empty and blank texts have no words, a log-likelihood of 0 and no mean.
        """
        model = self

        @F.pandas_udf("n_words long, log_likelihood double, mean double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for text in batch:
                    words = model.log_likelihood(text)
                    total = float(words.sum())
                    rows.append((len(words), total, total / len(words) if len(words) else None))
                yield pd.DataFrame(rows, columns=["n_words", "log_likelihood", "mean"])

        return scores(text)


def untrained(docs: DataFrame, vocabulary: int = VOCABULARY) -> tuple[WindowModel, int]:
    """A model that knows only how often words, and letters after letters, stand in all texts; and the number of words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, waiting, size, words = np.zeros(STATES * 256, np.int64), [], 0, 0

        def counted() -> pd.DataFrame:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pd.DataFrame({"kind": 0, "key": found.view(np.int64), "n": n})

        for batch in batches:
            for text in batch["text"].dropna():
                waiting.append(word_hashes(text))
                size += len(waiting[-1])
                words += len(waiting[-1])
                pairs += np.bincount(letters(text.encode().lower().split())[0], minlength=len(pairs))
                if size >= COUNTED:
                    yield counted()
                    waiting, size = [], 0
        if size:
            yield counted()
        yield pd.DataFrame({"kind": 1, "key": np.arange(len(pairs) + 1), "n": [*pairs, words]})

    counts = docs.select("text").mapInPandas(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    fixed = STATES * 256 + 1
    top = counts.orderBy(F.desc("kind"), F.desc("n"), "key").limit(fixed + vocabulary).toPandas()
    other, known = top[top["kind"] == 1], top[top["kind"] == 0]
    pairs = np.zeros(fixed, np.int64)
    pairs[other["key"]] = other["n"]
    total = int(pairs[-1])
    of_words = np.array([max(1, total - known["n"].sum()), *known["n"]])
    pairs = pairs[:-1].reshape(STATES, 256) + 0.5
    paths = Paths.of(of_words)
    turns = np.zeros((len(of_words) - 1, INPUTS), np.float32)
    turns[:, -1] = paths.leanings(of_words)
    hashes = known["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    words = np.random.default_rng(3).normal(0, 0.3, (KNOWN + len(hashes), WIDTH)).astype(np.float32)
    after = np.log(pairs / pairs.sum(1, keepdims=True)).T.astype(np.float32)
    return WindowModel(hashes[order], order + KNOWN, paths, words, turns, np.zeros((256, INPUTS), np.float32), after), total


def masked(length: int, turn: int, rounds: int) -> np.ndarray:
    """Which places of a text a round masks; all rounds together mask each place once."""
    return np.arange(length) % rounds == turn


def _round(docs: DataFrame, model: WindowModel, turn: int, rounds: int, rate: float) -> WindowModel:
    """Let every task learn from its own documents, and average their networks by how often they met each row."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = model.copy()
        met = [np.zeros(len(table), np.int64) for table in own.tables()]
        words, spelt, waiting = [], [], 0

        def step():
            nonlocal words, spelt, waiting
            around, ids = (np.concatenate(x) for x in zip(*words))
            # Mixed, so that a step learns from many places.
            order = np.random.default_rng(len(ids)).permutation(len(ids))
            for i in range(0, len(ids), BATCH):
                part = order[i : i + BATCH]
                met[1] += np.bincount(own.learn_words(around[part], ids[part], rate), minlength=len(met[1]))
            met[0] += np.bincount(around.ravel(), minlength=len(met[0]))
            for around, spelling, word in spelt:
                own.learn_letters(around, spelling, word, rate)
                met[2] += len(spelling)
                met[3] += len(spelling)
            words, spelt, waiting = [], [], 0

        for batch in batches:
            for text in batch["text"].dropna():
                ids, spelling, word = own.read(text)
                now = masked(len(ids), turn, rounds)
                around = contexts(ids)
                words.append((around[now], ids[now]))
                waiting += int(now.sum())
                places = np.flatnonzero(ids == SPELT)
                for i in range(0, len(places), BATCH):
                    part = now[places[i : i + BATCH]]
                    if part.any():
                        of = slice(*np.searchsorted(word, [i, i + len(part)]))
                        kept = part[word[of] - i]
                        spelt.append((around[places[i : i + BATCH][part]], spelling[of][kept], (np.cumsum(part) - 1)[word[of][kept] - i]))
                if waiting >= 32 * BATCH:
                    step()
        if waiting:
            step()
        for kind, (table, n) in enumerate(zip(own.tables(), met)):
            used = np.flatnonzero(n)
            if len(used):
                yield pd.DataFrame({"kind": kind, "row": used, "weight": n[used], "values": list(table[used])})

    learnt = docs.select("text").mapInPandas(learn, "kind int, row int, weight long, values array<float>")
    mean = [(F.sum(F.get("values", F.lit(i)) * F.col("weight")) / F.sum("weight")).cast("float").alias(f"v{i}") for i in range(INPUTS)]
    rows = learnt.groupBy("kind", "row").agg(*mean).toPandas()
    values = rows[[f"v{i}" for i in range(INPUTS)]].to_numpy(np.float32)
    new = model.copy()
    for kind, table in enumerate(new.tables()):
        of = (rows["kind"] == kind).to_numpy()
        table[rows["row"][of]] = values[of, : table.shape[1]]
    return new


def train(docs: DataFrame, rounds: int = 2, rate: float = 1.0, vocabulary: int = VOCABULARY) -> WindowModel:
    """Fit on the column ``text`` of all rows; without any words the model stays untrained."""
    model, total = untrained(docs, vocabulary)
    # Fewer, larger tasks where the input comes in many small parts; never fewer than can run at once.
    docs = docs.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, total // LEARNT + 1))
    for turn in range(rounds):
        model = _round(docs, model, turn, rounds, rate / (turn + 1))
    return model


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the whole corpus."""
    docs = documents(spark, data_dir)
    return docs.select("doc_id", train(docs).column(F.col("text")).alias("s")).select("doc_id", "s.*")
