"""Whitening of embedding vectors with distributed block matrices.

Rows are numbered, centred and cut into the blocks of a BlockMatrix. Its transpose
times itself is the scatter matrix, as wide as a vector is long; the driver takes
its eigenvectors. A second product, with the whitening matrix, projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reviewloom.llm.texts import EMBEDDINGS
from reviewloom.session import ensure_checkpoint_dir
from reviewloom.sources.layout import with_position
from reviewloom.sources.tables import read_table

BLOCK = 1_024
MAX_DIMENSIONS = 8_192  # the scatter matrix goes to the driver
# Components with less than this share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitened:
    """``rows`` has (id, vector, whitened): the vector as given and its coordinates, largest variance first.

    ``sums`` are the sums of each dimension over the ``n`` rows, ``explained`` the share of
    the variance that each component holds, and ``identity_error`` the largest difference of
    the coordinates' covariance from the identity.
    """

    rows: DataFrame
    n: int
    sums: list
    explained: np.ndarray
    identity_error: float


def finite(vector: Column) -> Column:
    """Whether a vector is known, not empty, and holds only finite numbers."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(known & (F.size(vector) > 0), F.lit(False))


def _scatter(centred: BlockMatrix, tasks: int) -> np.ndarray:
    """Transpose times matrix, with the long inner dimension divided over ``tasks``."""
    wrapper = centred.transpose()._java_matrix_wrapper
    product = wrapper.call("multiply", centred._java_matrix_wrapper._java_model, max(1, min(tasks, centred.numRowBlocks)))
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def _whitening_matrix(scatter: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvectors over the roots of their variances, and each one's share of all variance."""
    values, vectors = np.linalg.eigh(scatter / n)
    order = np.argsort(-values)[:k]
    order = order[values[order] > LEAST_VARIANCE * max(values.max(), 0)]
    return vectors[:, order] / np.sqrt(values[order]), values[order] / max(np.trace(scatter) / n, 1e-300)


def whiten(vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitened | None:
    """Project vectors on their ``k`` leading principal components, each scaled to variance 1.

    Vectors that are null, empty or hold null or non-finite numbers, and those of another
    length than most, take no part; rows may repeat and ids may be null. There are fewer
    components where fewer have any variance. Without any usable vector there is no result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(finite(F.col("vector")))
    length = rows.select(F.mode(F.size("vector"), True)).first()[0]
    if length is None:
        return None
    if length > MAX_DIMENSIONS:
        raise ValueError(f"vectors of {length} dimensions are longer than {MAX_DIMENSIONS}")
    rows = with_position(rows.where(F.size("vector") == length), ["id"]).withColumn("index", F.col("position") - 1)
    n = rows.count()
    sums = [r[1] for r in rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x")).orderBy("at").collect()]
    means = F.array(*[F.lit(s / n) for s in sums])
    centred = rows.select("index", array_to_vector(F.zip_with(F.col("vector").cast("array<double>"), means, lambda x, m: x - m)).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, length).toBlockMatrix(BLOCK, BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
    matrix, explained = _whitening_matrix(_scatter(blocks, rows.rdd.getNumPartitions()), n, k)
    kept = matrix.shape[1]
    if not kept:
        return Whitened(rows.select("id", "vector", F.array().cast("array<double>").alias("whitened")), n, sums, explained, 0.0)
    pieces = [((i // BLOCK, 0), Matrices.dense(len(p), kept, p.ravel("F"))) for i in range(0, length, BLOCK) for p in [matrix[i : i + BLOCK]]]
    projected = blocks.multiply(BlockMatrix(vectors.sparkSession.sparkContext.parallelize(pieces, 1), BLOCK, kept, length, kept))
    coordinates = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    coordinates = coordinates.select("index", vector_to_array("vector").alias("whitened")).checkpoint()
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    covariances = coordinates.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    return Whitened(rows.join(coordinates, "index").select("id", "vector", "whitened"), n, sums, explained, error)


def squared_deviation(vector: Column, n: int, sums: list[int]) -> Column:
    """Sum over dimensions of (n * x - sum)^2 for whole numbers x, exact; null where it is no 64-bit number."""

    @F.pandas_udf("long")
    def deviation(vectors: pd.Series) -> pd.Series:
        gaps = np.stack(vectors.to_list()) * np.int64(n) - np.array(sums, np.int64)
        # Whole numbers wrap around, so a sum that fits is exact; the rounded one tells whether it does.
        fits = (gaps.astype(np.float64) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
        return pd.Series((gaps * gaps).sum(1)).astype("Int64").where(fits)

    return deviation(vector)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight whitened coordinates of every usable embedding, one row each, from entries rounded to 1/1024."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS).where(finite(F.col("embedding")))
    # Entries beyond 2^42 count as that, so that no whole number overflows.
    whole = F.transform("embedding", lambda c: F.floor(1024 * F.greatest(F.least(c.cast("double"), F.lit(2.0**42)), F.lit(-(2.0**42)))) + 100_000)
    found = whiten(embeddings.select("vec_id", whole.alias("embedding")), 8)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None or not len(found.explained):
        return spark.createDataFrame([], columns)
    deviation = squared_deviation(F.col("vector"), found.n, found.sums)
    rows = found.rows.select(F.col("id").alias("vec_id"), deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in found.explained])
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(float(found.identity_error)).alias("identity_error"),
    )
