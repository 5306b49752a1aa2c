"""Document fingerprints by consistent weighted sampling.

A text is the set of its lower-case words, weighted by how often each stands in
it. For every slot of the signature each weighted word has its own draw, and the
word with the smallest one is the slot's sample. Two texts share a slot's
sample with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over that of the larger.

A draw takes two gamma values and a uniform one. A word's hash picks them, slot
by slot, from a fixed pool, which spares computing logarithms for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.texts import word_hashes

SLOTS = 64
POOL = 1 << 18
ROWS = 4_096  # words of one text looked at together


class Sampler:
    """Signatures of texts with a given number of slots."""

    def __init__(self, slots: int = SLOTS):
        self.slots = np.arange(slots)
        self.steps = self.slots.astype(np.uint32)[:, None]

    @cached_property
    def pool(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Gamma values r and log c, uniform values b, and the log draw of a word that stands once."""
        random = np.random.Generator(np.random.PCG64(20))
        r, c, b = random.gamma(2, size=POOL), np.log(random.gamma(2, size=POOL)), random.random(POOL)
        return tuple(x.astype(np.float32) for x in (r, c, b, c - r * (1 - b)))

    def signature(self, text: str | None) -> str:
        """Four hexadecimal digits per slot; empty for text without words."""
        keys, weights = np.unique(word_hashes(text), return_counts=True)
        if not len(keys):
            return ""
        weights = weights.astype(np.float32)
        parts = [self._least(keys[i : i + ROWS], weights[i : i + ROWS]) for i in range(0, len(keys), ROWS)]
        draws, names = (np.array(x) for x in zip(*parts))
        return names[draws.argmin(0), self.slots].astype(">u2").tobytes().hex()

    def _least(self, keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest log draw of each slot, and 16 bits that name its word and the step of its weight."""
        r, c, b, once = self.pool
        mixed = keys * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        begin, stride = (mixed >> np.uint64(40)).astype(np.uint32), (mixed >> np.uint64(8)).astype(np.uint32) | np.uint32(1)
        at = (begin + stride * self.steps) & np.uint32(POOL - 1)  # slot x word
        draws = once.take(at)
        often = np.flatnonzero(weights > 1)
        own = at[:, often]
        r_own, b_own = r.take(own), b.take(own)
        draws[:, often] = c.take(own) - r_own * (np.floor(np.log(weights[often]) / r_own + b_own) - b_own + 1)
        best = draws.argmin(1)
        won = at[self.slots, best]
        step = np.floor(np.log(weights[best]) / r[won] + b[won]).astype(np.uint64)
        name = (mixed[best] ^ (step * np.uint64(0x94D049BB133111EB))) * np.uint64(0xD6E8FEB86659FD93)
        return draws[self.slots, best], (name >> np.uint64(48)).astype(np.uint16)


def fingerprints(*texts: Column, slots: int = SLOTS) -> Column:
    """Fingerprints of several whole texts of a row, as an array.

    Equal texts have equal ones, and null or wordless text an empty one. A text that
    stands in the row before as well is not sampled again.
    """

    @F.pandas_udf("array<string>")
    def signatures(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        sampler, known = Sampler(slots), {}
        for batch in batches:
            out = []
            for row in zip(*batch) if isinstance(batch, tuple) else zip(batch):
                known = {t: known[t] if t in known else sampler.signature(t) for t in row}
                out.append([known[t] for t in row])
            yield pd.Series(out, dtype=object)

    return signatures(*texts)


def fingerprint(text: Column, slots: int = SLOTS) -> Column:
    """Fingerprint of a whole text."""
    return fingerprints(text, slots=slots)[0]


def likeness(a: Column, b: Column, slots: int = SLOTS) -> Column:
    """Share of equal slots, an estimate of the texts' generalised Jaccard similarity.

    Two empty fingerprints are alike (1), an empty one and another are not (0).
    """
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(slots - 1)),
        F.lit(0),
        lambda n, i: n + (F.substr(a, i * 4 + 1, F.lit(4)) == F.substr(b, i * 4 + 1, F.lit(4))).cast("int"),
    )
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same / slots)


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts beside those of edited ones, and how like they are to these and to the next texts.

    ``rows`` has (doc_id, text, edited, next_text); null text counts as empty, and ids may be null or repeat.
    Ordered rows save work, as a text is often the next one of the row before.
    """
    text, edited, following = (F.coalesce(c, F.lit("")) for c in ("text", "edited", "next_text"))
    made = rows.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        fingerprints(text, edited, following).alias("f"),
    )
    own, other, after = (F.col("f")[i] for i in range(3))
    return made.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        own.alias("fingerprint"),
        other.alias("edited_fingerprint"),
        likeness(own, other).alias("near_edited"),
        likeness(own, after).alias("near_next"),
    )
