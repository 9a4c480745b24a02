"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance is computed in two passes (the mean, then the centred outer products) to avoid losing precision when
the mean is large. Each task emits one partial matrix regardless of input size, and the matrices are summed row by
row after a shuffle. Only the covariance is collected and only the projection is broadcast; ``MAX_DIMENSIONS``
bounds the size of both.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.arrays import as_lists, as_matrix, iter_slices
from metrolens.llm.support.eigen import EPSILON, leading_eigenpairs
from metrolens.llm.support.frames import column, with_kernel_columns

MAX_DIMENSIONS = 4096
_PARTIAL_SUMS_SCHEMA = "key long, vectors long, sums array<double>"


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors.

    The mean is stored as an approximate ``origin`` plus a small ``remainder``, for more precision than one double.
    """

    count: int
    origin: np.ndarray
    remainder: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-length principal ``components`` (one per column) and their ``variances``, in descending order."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def dimensions(self) -> int:
        """Dimensionality of the vectors the model was fitted on."""
        return len(self.components)

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def fit_whitening(
    vectors: DataFrame, num_components: int = 32, *, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top principal components on all valid vectors, including duplicates.

    Vectors that are null, empty, or contain a null or non-finite value are skipped. Of the rest, only those with
    the most common length are used, with ties going to the greater length. Zero-variance directions cannot be
    whitened and are dropped, so empty, single-row or constant input yields no components. Components with equal
    variance form an arbitrary orthonormal basis of their eigenspace. Other columns are ignored.
    """
    if num_components < 1:
        raise ValueError("components must be at least 1")
    moments = compute_centred_moments(
        vectors, _approximate_mean(vectors, vector_col), vector_col=vector_col
    )
    if not moments.count:
        return WhiteningModel(moments, np.zeros(0), np.zeros((0, 0)))
    variances, eigenvectors = leading_eigenpairs(moments.covariance, num_components)
    tolerance = (
        (variances[0] + moments.remainder @ moments.remainder)
        * 8
        * len(eigenvectors)
        * EPSILON
    )
    return WhiteningModel(
        moments,
        variances[variances > tolerance],
        eigenvectors[:, variances > tolerance],
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, *, vector_col: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with each vector centred, projected onto the components and scaled to unit variance.

    The result is null for vectors that the fit would have skipped. Requires no shuffle. All rows (including
    duplicates) and other columns are preserved; an existing ``whitened`` column is overwritten. Empty input returns
    an empty DataFrame.
    """
    params = (
        model.moments.origin,
        model.moments.remainder,
        model.components / np.sqrt(model.variances),
    )
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(params)
    schema = "whitened array<double>"
    return with_kernel_columns(
        vectors,
        _as_double_vector(vector_col),
        lambda: partial(_project, *broadcast_params.value),
        schema,
    )


def identity_error(
    vectors: DataFrame, model: WhiteningModel, *, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This measures numerical error on the training vectors and drift on new ones. Returns 0 if the model has no
    components.
    """
    num_components = len(model.variances)
    moments = compute_centred_moments(
        whiten(vectors, model, vector_col=vector_col),
        np.zeros(num_components),
        vector_col="whitened",
    )
    return float(np.abs(moments.covariance - np.eye(num_components)).max(initial=0))


def compute_centred_moments(
    vectors: DataFrame, origin: np.ndarray, *, vector_col: str = "embedding"
) -> Moments:
    """Compute the moments of finite vectors with the same length as ``origin``, which should approximate their mean."""
    dim = len(origin)
    partial_sums = vectors.select(_as_double_vector(vector_col)).mapInArrow(
        partial(_centred_products, origin), _PARTIAL_SUMS_SCHEMA
    )
    totals = _merge_partial_sums(partial_sums).toArrow().sort_by("key")
    if not totals.num_rows:
        return Moments(0, origin, np.zeros(dim), np.zeros((dim, dim)))
    count = totals["vectors"][0].as_py()
    means = as_matrix(totals["sums"], dim) / count
    if not np.isfinite(means).all():
        raise OverflowError(
            "The covariance of these vectors is too large for doubles; scale them down."
        )
    return Moments(
        count, origin, means[-1], means[:-1] - np.outer(means[-1], means[-1])
    )


def _approximate_mean(vectors: DataFrame, vector_col: str) -> np.ndarray:
    """Estimate the mean of the finite vectors with the most common length, using naive floating-point summation."""
    by_length = _merge_partial_sums(
        vectors.select(_as_double_vector(vector_col)).mapInArrow(
            _sums_by_length, _PARTIAL_SUMS_SCHEMA
        )
    )
    most_common = by_length.orderBy(F.desc("vectors"), F.desc("key")).first()
    if most_common and most_common.key > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} dimensions at most, but these have {most_common.key}."
        )
    return (
        np.array(most_common.sums) / most_common.vectors if most_common else np.zeros(0)
    )


def _as_double_vector(vector_col: str) -> Column:
    return column(vector_col).cast("array<double>").alias("vector")


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Reduce partial sums to one row per key. Rows are streamed, so memory use does not grow with rows per key."""

    def sum_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = Counter(), defaultdict(float)
        for batch in batches:
            for key, count, row in zip(*batch.columns, strict=True):
                counts[key.as_py()] += count.as_py()
                sums[key.as_py()] += row.values.to_numpy()
        yield from _as_batches(counts, sums)

    return partial_sums.repartition("key").mapInArrow(sum_by_key, _PARTIAL_SUMS_SCHEMA)


def _as_batches(
    counts: dict[int, int], sums: dict[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    if keys := [key for key, count in counts.items() if count]:
        rows = pa.array([sums[key] for key in keys], pa.list_(pa.float64()))
        yield pa.record_batch(
            {"key": keys, "vectors": [counts[key] for key in keys], "sums": rows}
        )


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite vectors of length ``dim`` as matrix rows, and a boolean mask of their input positions."""
    valid_mask = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dim) & (
        dim > 0
    )
    matrix = (
        pc.list_flatten(vectors.filter(valid_mask))
        .to_numpy(False)
        .reshape(np.count_nonzero(valid_mask), dim)
    )
    valid_mask[valid_mask] = is_finite = np.isfinite(matrix).all(axis=1)
    return matrix[is_finite], valid_mask


def _sums_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, sums = Counter(), defaultdict(float)
    for vectors in (vectors for batch in batches for vectors in iter_slices(batch[0])):
        for dim in pc.list_value_length(vectors).drop_null().unique().to_pylist():
            matrix, _ = _filter_valid_vectors(vectors, dim)
            counts[dim] += len(matrix)
            sums[dim] += matrix.sum(axis=0)
    yield from _as_batches(counts, sums)


def _centred_products(
    origin: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the summed outer products of the centred vectors, one row per dimension, then a row with their sum."""
    count = 0
    sums = np.zeros((len(origin) + 1, len(origin)))
    for vectors in (vectors for batch in batches for vectors in iter_slices(batch[0])):
        centred = _filter_valid_vectors(vectors, len(origin))[0] - origin
        count += len(centred)
        sums[:-1] += centred.T @ centred
        sums[-1] += centred.sum(axis=0)
    yield from _as_batches(
        dict.fromkeys(range(len(sums)), count), dict(enumerate(sums))
    )


def _project(
    origin: np.ndarray, remainder: np.ndarray, scaled: np.ndarray, vectors: pa.Array
) -> dict[str, pa.Array]:
    matrix, valid_mask = _filter_valid_vectors(vectors, len(origin))
    whitened = (matrix - origin - remainder) @ scaled
    return {
        "whitened": as_lists(
            whitened.ravel(), valid_mask * scaled.shape[1], pa.array(~valid_mask)
        )
    }
