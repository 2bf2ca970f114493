"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

The covariance of all rows is aggregated on the executors, so only one d x d matrix is collected, where d is the
embedding dimension. Its eigenvectors are computed in single precision and refined to double precision.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.errors import DataQualityError
from funnelcast.llm.batches import lengths_to_offsets, slices, sum_arrays
from funnelcast.llm.eigenvectors import compute_refined_eigenpairs
from funnelcast.llm.vectors import to_matrix
from funnelcast.runtime import Batches, enable_pickle_by_value

# The covariance is collected and the axes are broadcast. Each matrix takes 128 MB at this limit.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted to ``n`` vectors and centred on their ``mean``.

    The columns of ``axes`` are unit vectors, sorted by descending ``variances``.
    """

    n: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    @property
    def transform(self) -> np.ndarray:
        """The whitening matrix to apply to mean-centred rows."""
        return self.axes / np.sqrt(self.variances)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has only finite entries."""
    return F.coalesce(
        F.forall(vector, lambda entry: F.abs(entry.cast("double")) < float("inf")),
        F.lit(False),
    )


def compute_moments(df: DataFrame, vector_column: str = "embedding") -> Moments:
    """Compute the moments of all finite vectors with the most common dimension, choosing the largest on ties.

    Vectors are centred before multiplication to avoid losing precision when the mean is far from zero.
    """
    vectors = _select_finite_vectors(df, vector_column)
    dimension_counts = (
        vectors.groupBy(F.size("vector").alias("length")).count().filter("length > 0")
    )
    n_dims, n = dimension_counts.orderBy(F.desc("count"), F.desc("length")).first() or (
        0,
        0,
    )
    if not n:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    if n_dims > MAX_DIMENSIONS:
        raise DataQualityError(
            f"the vectors have {n_dims} dimensions, over {MAX_DIMENSIONS}"
        )
    vectors = vectors.filter(F.size("vector") == n_dims)

    def sum_vectors(batches: Batches) -> np.ndarray:
        return sum(
            (
                to_matrix(batch["vector"]).sum(axis=0)
                for batch in slices(batches, "vector")
            ),
            np.zeros(n_dims),
        )

    initial_mean = sum_arrays(vectors, sum_vectors, n_dims, np.float64) / n
    centred_moments = _compute_centred_moments(
        vectors, lambda block: block - initial_mean, n_dims
    )
    # Add the residual mean of the centred vectors to correct for rounding error in the first pass.
    return Moments(n, initial_mean + centred_moments.mean, centred_moments.covariance)


def fit_whitening(
    df: DataFrame, vector_column: str = "embedding", n_components: int | None = None
) -> Whitening:
    """Fit PCA whitening on all rows, keeping the top ``n_components`` principal axes (all by default).

    Ignores vectors that are null or empty, contain null or non-finite entries, or do not have the most common
    dimension. Rows are not deduplicated. Zero-variance axes cannot be scaled and are dropped, so empty or constant
    input produces no axes. Axes with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    moments = compute_moments(df, vector_column)
    if not moments.covariance.any():
        return Whitening(
            moments.n, moments.mean, np.zeros((len(moments.mean), 0)), np.zeros(0), 0.0
        )
    variances, axes = compute_refined_eigenpairs(moments.covariance)
    tolerance = len(variances) * np.finfo(np.float64).eps * variances.sum()
    axis_indices = np.flatnonzero(variances > tolerance)[:n_components]
    return Whitening(
        moments.n,
        moments.mean,
        axes[:, axis_indices],
        variances[axis_indices],
        float(np.trace(moments.covariance)),
    )


def with_whitened_vectors(
    df: DataFrame,
    whitening: Whitening,
    vector_column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Set ``output_column`` to each vector's whitened coordinates, without a shuffle.

    The result is null for vectors that would be excluded from the fit. All rows and other columns are preserved.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (whitening.mean, whitening.transform)
    )

    def project(vectors: pa.Array) -> pa.Array:
        mean, transform = broadcast_model.value
        coordinates = (
            vectors.flatten().to_numpy().reshape(len(vectors.drop_null()), len(mean))
            - mean
        ) @ transform
        offsets = (
            lengths_to_offsets(vectors.is_valid().to_numpy(zero_copy_only=False))
            * transform.shape[1]
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), coordinates.ravel(), mask=vectors.is_null()
        )

    enable_pickle_by_value()
    vector = F.col(vector_column).cast("array<double>")
    is_valid = (
        is_finite(vector)
        & (F.size(vector) == max(len(whitening.mean), 1))
        & F.lit(whitening.n > 0)
    )
    return df.withColumn(
        output_column, F.arrow_udf(project, "array<double>")(F.when(is_valid, vector))
    )


def identity_error(
    df: DataFrame, whitening: Whitening, vector_column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    Returns 0 if there are no axes or valid vectors. Whitening centres the rows, so the projection and covariance
    are computed in a single pass.
    """
    if not (n_components := len(whitening.variances)):
        return 0.0
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (whitening.mean, whitening.transform)
    )
    vectors = _select_finite_vectors(df, vector_column).filter(
        F.size("vector") == len(whitening.mean)
    )
    moments = _compute_centred_moments(
        vectors,
        lambda block: (block - broadcast_model.value[0]) @ broadcast_model.value[1],
        n_components,
    )
    return (
        float(np.abs(moments.covariance - np.eye(n_components)).max())
        if moments.n
        else 0.0
    )


def _select_finite_vectors(df: DataFrame, vector_column: str) -> DataFrame:
    return df.select(F.col(vector_column).cast("array<double>").alias("vector")).filter(
        is_finite(F.col("vector"))
    )


def _compute_centred_moments(
    vectors: DataFrame, centre_fn: Callable[[np.ndarray], np.ndarray], n_dims: int
) -> Moments:
    """Apply ``centre_fn`` to each block and compute the moments of its ``n_dims``-dimensional output in one pass."""

    def compute_gram_matrix(batches: Batches) -> np.ndarray:
        partial_gram = np.zeros((n_dims + 1, n_dims + 1))
        for batch in slices(batches, "vector"):
            # Append a column of ones so the same matrix product also gives the sums and the row count.
            centred = np.c_[centre_fn(to_matrix(batch["vector"])), np.ones(len(batch))]
            partial_gram += centred.T @ centred
        return partial_gram.ravel()

    gram = sum_arrays(
        vectors, compute_gram_matrix, (n_dims + 1) ** 2, np.float64
    ).reshape(n_dims + 1, -1)
    if not np.isfinite(gram).all():
        raise DataQualityError(
            "the vectors are too large for their covariance to fit double precision"
        )
    n = int(gram[n_dims, n_dims])
    means = gram[:, :n_dims] / max(n, 1)
    return Moments(
        n, means[n_dims], means[:n_dims] - np.outer(means[n_dims], means[n_dims])
    )
