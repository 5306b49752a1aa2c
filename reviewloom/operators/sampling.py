"""Exact-size, seeded, partition-independent uniform sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = float(2**63)


def sample_exact(df: DataFrame, n: int, seed: int = 42, allow_fewer: bool = True, oversample: float = 1.2) -> DataFrame:
    """Exactly ``min(n, N)`` rows, each ``n``-subset of input positions equally likely.

    Every row copy gets a pseudo-random key from the seed, a 128-bit hash of
    its values and its copy number among identical rows, so the draw does not
    depend on partitioning. The ``n`` smallest keys win. Only hashes are
    shuffled; the winners' rows are fetched at the end. To avoid ranking
    everything, keys above a threshold chosen to leave about ``oversample * n``
    are filtered first; if that leaves too few, all are ranked.
    """
    total = df.count()
    if total < n and not allow_fewer:
        raise ValueError(f"asked for {n} rows but the input has {total}")
    if total <= n:
        return df
    # The hash passes over nulls, so where they are is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in df.columns])
    row = ["_first", "_second"]
    hashed = df.select("*", *[F.xxhash64(F.lit(i), nulls, *df.columns).alias(name) for i, name in enumerate(row)])
    copies = hashed.groupBy(*row).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = copies.select(*row, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    keyed = keyed.withColumn("_key", F.xxhash64(F.lit(seed), *row, "_copy"))
    threshold = int(-UNIT + min(1.0, oversample * n / total + 1e-3) * 2 * UNIT)
    candidates = keyed.filter(F.col("_key") < F.lit(min(threshold, 2**63 - 1))).persist()
    ranked = candidates if candidates.count() >= n else keyed
    drawn = ranked.orderBy("_key", *row, "_copy").limit(n).groupBy(*row).agg(F.count(F.lit(1)).alias("_drawn"))
    found = hashed.join(drawn, row).dropDuplicates(row)
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_drawn")))).select(*df.columns)
