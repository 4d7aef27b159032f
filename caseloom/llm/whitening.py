"""PCA whitening: rotate and scale embeddings so that their covariance is the identity matrix.

Vectors are deduplicated first, so even a heavily repeated vector is multiplied only once. Each
distinct vector is weighted by its row count, or by one if duplicates should not bias the principal
axes. Each task centres its vectors and computes their weighted scatter matrix by matrix
multiplication, and Spark sums the partial results. The vectors are never collected to the driver.

The distinct vectors are then whitened and joined back to the input rows on a 128-bit hash.
"""

from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import broadcast_model
from caseloom.llm.frames import temp_column_name, store

# The covariance matrix is decomposed on the driver, where it takes 128 MB at this size.
MAX_DIMENSIONS = 4096
# Vectors in more than 1 / COMMON_VECTORS of the rows are hot keys; at most this many are broadcast.
COMMON_VECTORS = 1024
HASH_HALVES = ("high", "low")


class WhiteningModel(NamedTuple):
    """A fitted whitening transform that maps x to ``(x - sums / weight) @ projection``.

    ``variances`` holds the components' eigenvalues in descending order, and ``explained`` their
    explained variance ratios. ``rows`` is the input row count. ``vectors`` holds the ``digest``,
    row count (``copies``) and ``whitened`` value of each distinct vector. ``identity_error`` is the
    largest absolute difference between the whitened vectors' covariance and the identity matrix.
    """

    rows: int
    weight: int
    sums: np.ndarray
    projection: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float
    vectors: DataFrame


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and all its elements are finite. Never returns null."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & all_finite, F.lit(False))


def fit_whitening(
    embeddings: DataFrame,
    components: int | None = None,
    count_copies: bool = False,
    column: str = "embedding",
) -> WhiteningModel:
    """Fit a whitening transform to the vectors in ``column`` and apply it to each distinct one.

    Each distinct vector has weight one, or its row count if ``count_copies`` is set. The covariance
    is normalised by the total weight. At most ``components`` components are kept, excluding any
    with zero variance. Each component's sign is chosen so its largest-magnitude entry is positive.

    Vectors that are null or empty, or contain a null or non-finite element, are excluded. So are
    vectors whose dimension is not the most frequent one, with ties going to the larger dimension.
    Empty input or a single distinct vector yields no components. Other columns are ignored.
    """
    if components is not None and components < 1:
        raise ValueError("components must be positive")
    vector_counts = embeddings.groupBy(F.col(column).alias("vector")).agg(
        F.count("*").alias("copies")
    )
    dim = F.when(is_valid_vector(F.col("vector")), F.size("vector")).otherwise(0)
    distinct = store(
        vector_counts.withColumn("length", F.least(dim, F.lit(MAX_DIMENSIONS + 1)))
    )
    dim_counts = (
        distinct.groupBy("length")
        .agg(F.sum("copies").alias("rows"), F.count("*"))
        .collect()
    )
    valid_dim_counts = [row for row in dim_counts if row.length] or [(0, 0, 0)]
    dim, n_rows, n_distinct = max(valid_dim_counts, key=itemgetter(1, 0))
    if dim > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} entries")
    has_expected_dim = F.col("length") == (dim or -1)
    weight_col, total_weight = (
        (F.col("copies"), n_rows) if count_copies else (F.lit(1), n_distinct)
    )

    sums, covariance = _compute_moments(
        distinct.filter(has_expected_dim).select("vector", weight_col),
        dim,
        total_weight,
    )
    mean = sums / max(total_weight, 1)
    variances, axes = _principal_axes(covariance, mean, components)
    projection = axes / np.sqrt(variances)
    projected = distinct.filter(has_expected_dim).withColumn(
        "whitened", _project_vectors(distinct, mean, projection)
    )
    vectors = projected.unionByName(
        distinct.filter(~has_expected_dim), allowMissingColumns=True
    )
    vectors = store(
        vectors.select(_vector_digest("vector").alias("digest"), "copies", "whitened")
    )

    whitened = vectors.filter("whitened is not null").select("whitened", weight_col)
    _, whitened_covariance = _compute_moments(whitened, len(variances), total_weight)
    return WhiteningModel(
        rows=sum(row.rows for row in dim_counts),
        weight=total_weight,
        sums=sums,
        projection=projection,
        variances=variances,
        explained=variances / (covariance.trace() or 1),
        identity_error=float(
            np.abs(whitened_covariance - np.eye(len(variances))).max(initial=0)
        ),
        vectors=vectors,
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array, with one value per component, to the rows used to fit the model.

    All rows are preserved, including duplicates. Rows whose vector was not in the fit get null.
    """
    key_col, salt_col, copies_col, hot_result_col, cold_result_col = (
        temp_column_name() for _ in range(5)
    )
    is_hot_key = F.col("copies") > max(model.rows / COMMON_VECTORS, 1)
    hot_vectors = model.vectors.filter(is_hot_key).toDF(
        key_col, copies_col, hot_result_col
    )
    cold_vectors = model.vectors.filter(~is_hot_key).select(
        "digest", "digest.low", "whitened"
    )
    # Hot keys are resolved by the broadcast join, so salt them to avoid skew in the second join.
    hot_key_salt = F.when(
        F.col(copies_col).isNotNull(), F.monotonically_increasing_id()
    )
    return (
        embeddings.withColumn(key_col, _vector_digest(column))
        .join(F.broadcast(hot_vectors), key_col, "left")
        .withColumn(salt_col, F.coalesce(hot_key_salt, F.col(key_col)["low"]))
        .join(
            cold_vectors.toDF(key_col, salt_col, cold_result_col),
            [key_col, salt_col],
            "left",
        )
        .withColumn("whitened", F.coalesce(hot_result_col, cold_result_col))
        .drop(key_col, salt_col, copies_col, hot_result_col, cold_result_col)
    )


def _vector_digest(column: str) -> Column:
    # Spark's hash skips nulls, so include the array size to distinguish [1, null] from [1].
    halves = (
        F.xxhash64(F.lit(half), F.array_size(column), column).alias(half)
        for half in HASH_HALVES
    )
    return F.struct(*halves)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim).astype(np.float64)


def _compute_moments(
    weighted_vectors: DataFrame, dim: int, total_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weighted sums and covariance of (vector, weight) rows, in one pass each."""
    if not dim:
        return np.empty(0), np.empty((0, 0))
    sums = _sum_over_batches(
        weighted_vectors, dim, lambda vectors, weights: weights @ vectors, dim
    )
    mean = sums / total_weight
    tril_mask = np.tri(dim, dtype=bool)

    def compute_scatter(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        scaled = (vectors - mean) * np.sqrt(weights)[:, None]
        return (scaled.T @ scaled)[tril_mask]

    lower_triangle = np.zeros((dim, dim))
    lower_triangle[tril_mask] = _sum_over_batches(
        weighted_vectors, dim, compute_scatter, tril_mask.sum()
    )
    return sums, (lower_triangle + np.tril(lower_triangle, -1).T) / total_weight


def _sum_over_batches(
    weighted_vectors: DataFrame, dim: int, batch_fn: Callable, output_size: int
) -> np.ndarray:
    """Sum ``batch_fn(vectors, weights)``, an array of ``output_size`` values, over all batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(output_size)
        for batch in batches:
            total += batch_fn(
                _to_matrix(batch[0], dim), batch[1].to_numpy().astype(np.float64)
            )
        yield pa.record_batch({"place": np.flatnonzero(total), "x": total[total != 0]})

    partial_sums = weighted_vectors.toDF("vector", "weight").mapInArrow(
        sum_partition, "place long, x double"
    )
    indices, values = (
        store(partial_sums.groupBy("place").agg(F.sum("x").alias("x")))
        .toArrow()
        .columns
    )
    return np.bincount(indices.to_numpy(), values.to_numpy(), output_size).astype(
        np.float64
    )


def _principal_axes(
    covariance: np.ndarray, mean: np.ndarray, max_components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above rounding error, largest first, and their unit eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    rtol = 16 * np.finfo(np.float64).eps
    noise_floor = rtol * len(eigenvalues) * eigenvalues.max(initial=0) + rtol**2 * (
        mean @ mean
    )
    top_indices = np.flatnonzero(eigenvalues > noise_floor)[::-1][:max_components]
    signs = [
        np.sign(eigenvectors[np.abs(eigenvectors[:, i]).argmax(), i])
        for i in top_indices
    ]
    return eigenvalues[top_indices], eigenvectors[:, top_indices] * signs


def _project_vectors(
    vectors: DataFrame, mean: np.ndarray, projection: np.ndarray
) -> Column:
    broadcast_projection = broadcast_model(vectors.sparkSession, projection)

    def project(batch: pa.Array) -> pa.Array:
        projected = (_to_matrix(batch, len(mean)) - mean) @ broadcast_projection.value
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * projected.shape[1]
        return pa.ListArray.from_arrays(offsets, projected.ravel())

    return F.arrow_udf(project, "array<double>")("vector")
