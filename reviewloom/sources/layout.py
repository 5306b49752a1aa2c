"""Global positions and numbered consecutive shards of an ordered table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PARTITIONS = 1_000_000


def with_position(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Add ``position`` (1-based) in the given total order without a single-partition window.

    A range-partitioned sort is materialized once (checkpoint), each partition
    counts its rows, and prefix sums over the per-partition counts (one row
    per partition) give each partition's starting offset.
    """
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    positioned = ordered.join(F.broadcast(offsets), "_pid")
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return positioned.withColumn("position", pos.cast("bigint")).drop("_pid", "_mid", "_first", "_offset")


def shard_of(position: Column, total: Column | int, n_shards: int = 100, remainder: str = "last") -> Column:
    """Shard number (1..n) of a 1-based position: ``n`` runs of ``total // n`` rows.

    With ``remainder="last"`` the final shard also takes the leftover rows;
    with ``"drop"`` they get a null shard.
    """
    total_col = total if isinstance(total, Column) else F.lit(total)
    q = F.floor(total_col / F.lit(n_shards))
    raw = F.ceil(position / q)
    if remainder == "drop":
        return F.when((q > 0) & (position <= q * n_shards), raw.cast("int"))
    return F.when(q == 0, F.lit(n_shards)).otherwise(F.least(raw, F.lit(n_shards))).cast("int")
