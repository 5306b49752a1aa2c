"""Nearest neighbours over randomly rotated one-bit codes.

Every vector is centred, brought to unit length and turned by one random
rotation; the signs of its coordinates are its code, one bit each. With two
scalars per vector, its length and how well the code represents it, the code
gives an estimate of the distance to a query and a bound on the estimate's
error. Only vectors whose bound allows them among the nearest are measured
exactly.

Queries and vectors meet in blocks, so no task holds all of either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewloom.llm.texts import EMBEDDINGS
from reviewloom.session import ensure_checkpoint_dir
from reviewloom.sources.tables import read_table

BLOCK = 4_096  # vectors
QUERY_BLOCK = 1_024
# Width of the error bound in standard deviations of the estimate.
SIGMAS = 3.0


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows of id and vector that can be compared: known, finite, not all zero, of the usual length."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    length = rows.select(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length))


def _blocks(rows: DataFrame, size: int, center: np.ndarray, turn: np.ndarray) -> DataFrame:
    """Rows gathered into blocks of up to ``size`` vectors with their codes, lengths and fits."""

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), size):
                part = batch.iloc[begin : begin + size]
                vectors = np.array(part["vector"].tolist(), np.float64)
                turned = (vectors - center) @ turn
                length = np.linalg.norm(turned, axis=1)
                fit = np.abs(turned).sum(1) / np.maximum(length, 1e-300) / math.sqrt(len(center))
                yield pd.DataFrame(
                    {
                        "ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "vectors": [vectors.tobytes()],
                        "codes": [np.packbits(turned > 0, axis=1).tobytes()],
                        "lengths": [length.tobytes()],
                        "fits": [fit.tobytes()],
                    }
                )

    return rows.mapInPandas(gathered, "ids binary, vectors binary, codes binary, lengths binary, fits binary")


def nearest_in_block(block: dict[str, bytes], queries: dict[str, bytes], center: np.ndarray, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one block to each query of another, measured exactly."""
    size = len(center)
    ids, q_ids = np.frombuffer(block["ids"], np.int64), np.frombuffer(queries["ids"], np.int64)
    vectors, asked = np.frombuffer(block["vectors"]).reshape(-1, size), np.frombuffer(queries["vectors"]).reshape(-1, size)
    bits = np.unpackbits(np.frombuffer(block["codes"], np.uint8).reshape(len(ids), -1), axis=1, count=size)
    signs = (bits.astype(np.float32) * 2 - 1) / math.sqrt(size)
    length, fit = np.frombuffer(block["lengths"]), np.maximum(np.frombuffer(block["fits"]), 1e-6)
    slack = np.sqrt(np.maximum(1 - fit**2, 0)) / fit * SIGMAS / math.sqrt(max(size - 1, 1))
    out = []
    for i, turned in enumerate((asked - center) @ turn):
        own = np.linalg.norm(turned)
        squares = length**2 + own**2 - 2 * length * (signs @ turned.astype(np.float32)) / fit
        error = 2 * length * own * slack + 1e-5 * (length**2 + own**2)
        others = np.flatnonzero(ids != q_ids[i])
        if len(others) > k:
            reach = np.partition((squares + error)[others], k - 1)[k - 1]
            others = others[(squares - error)[others] <= reach]
        exact = np.sqrt(((vectors[others] - asked[i]) ** 2).sum(1))
        best = np.lexsort((ids[others], exact))[:k]
        out.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[others][best], "score": exact[best]}))
    return pd.concat(out, ignore_index=True)


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", sample: int = 10_000, seed: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries`` by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score, the exact distance; equal
    distances go to the smaller id, and a row is never its own neighbour. Rows
    without id, and vectors that are null, zero, not finite or of another length
    than most, take no part. The centre is the mean of at most ``sample`` vectors.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = usable(vectors, id_col, vector_col)
    seen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    if seen.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    center = np.array(seen["vector"].tolist()).mean(0)
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(center),) * 2))[0]
    asked = usable(queries, id_col, vector_col).where(F.size("vector") == len(center))
    index = _blocks(rows, BLOCK, center, turn).checkpoint()
    asked = _blocks(asked.repartition(max(1, -(-asked.count() // QUERY_BLOCK))), QUERY_BLOCK, center, turn).checkpoint()
    pairs = index.crossJoin(asked.select("ids", "vectors").toDF("q_ids", "q_vectors"))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.to_dict("records"):
                yield nearest_in_block(pair, {"ids": pair["q_ids"], "vectors": pair["q_vectors"]}, center, turn, k)

    near = pairs.mapInPandas(found, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth embedding, by id."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return search(vectors, vectors.where(F.col("vec_id") % 100 == 0))
