"""Gestalt (Ratcliff/Obershelp) string similarity, scored in Arrow batches on executors."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the function so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _longest_match(a: str, b: str) -> tuple[int, int, int]:
    """Longest common block of ``a`` and ``b``; earliest in ``a``, then in ``b``.

    One pass over the (short) label: a place where not even a block of the length reached so far starts
    costs a single string search.
    """
    best, at, size = 0, 0, 0
    for j in range(len(b)):
        if j + size > len(b):
            break
        i = a.find(b[j : j + size]) if size else len(a)
        if i < 0:
            continue
        if i < best:
            best, at = i, j
        while j + size < len(b) and (i := a.find(b[j : j + size + 1])) >= 0:
            best, at, size = i, j, size + 1
    return best, at, size


def gestalt_matches(a: str, b: str) -> int:
    """Characters matched by the Ratcliff/Obershelp procedure.

    Take the longest common block (earliest in ``a``, then in ``b``), count it,
    and repeat on the parts to its left and to its right.
    """
    total = 0
    pending = [(a, b)]
    while pending:
        a, b = pending.pop()
        i, j, k = _longest_match(a, b)
        if k:
            total += k
            if i and j:
                pending.append((a[:i], b[:j]))
            if i + k < len(a) and j + k < len(b):
                pending.append((a[i + k :], b[j + k :]))
    return total


def indel_matches(a: str, b: str) -> int:
    """Length of the longest common subsequence (the matched count of an insert/delete distance)."""
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, bj in enumerate(b):
            cur.append(prev[j] + 1 if ch == bj else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


MATCHERS = {"gestalt": gestalt_matches, "indel": indel_matches}


def similarity_score(a: str, b: str, scorer: str = "gestalt") -> int:
    """``100 * 2M / (len(a) + len(b))`` rounded half to even, in exact integer arithmetic."""
    total = len(a) + len(b)
    if total == 0:
        return 0
    num = 200 * MATCHERS[scorer](a, b)
    q, r = divmod(num, total)
    if 2 * r > total or (2 * r == total and q % 2 == 1):
        q += 1
    return q


def label_scores(rendered: Column | str, labels: list[str], scorer: str = "gestalt") -> Column:
    """Array of scores of ``rendered`` against each label, in the order given.

    ``labels`` is a small, bounded lookup that travels inside the function;
    only distinct strings should reach this expression.
    """
    label_list = list(labels)

    @pandas_udf("array<int>")
    def _scores(values: pd.Series) -> pd.Series:
        return pd.Series([[similarity_score(v, lab, scorer) for lab in label_list] for v in values])

    col = F.col(rendered) if isinstance(rendered, str) else rendered
    # Marked non-deterministic so the optimizer keeps it above the de-duplication
    # and never pushes filters on its result below it or evaluates it twice.
    return _scores.asNondeterministic()(col)
