"""Utilities for validating and sampling embedding columns and converting them to matrices."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.batches import runs, slices
from funnelcast.runtime import Batches


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, nonzero and has only finite components."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def sample_by_dimension(
    df: DataFrame, sample_size: int, seed: int
) -> dict[int, np.ndarray]:
    """Sample up to ``sample_size`` total values of ``vector`` by hash and return one matrix per dimension."""
    vectors_by_dimension = defaultdict(list)
    for (vector,) in (
        df.select("vector")
        .orderBy(F.xxhash64(F.lit(seed), "vector"))
        .limit(sample_size)
        .collect()
    ):
        vectors_by_dimension[len(vector)].append(vector)
    return {
        dimension: np.array(vectors, np.float64)
        for dimension, vectors in vectors_by_dimension.items()
    }


def group_by_dimension(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sub-batches of rows with the same ``vector`` dimension, each paired with its vectors as a matrix."""
    for batch in slices(batches, "vector"):
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        order = np.argsort(dimensions, kind="stable")
        for start, end in runs(dimensions[order]):
            group = batch.take(order[start:end])
            yield group, to_matrix(group["vector"])


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D NumPy array."""
    return (
        pc.list_flatten(column)
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(column), -1)
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by a power of two to avoid overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
