"""Utilities for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.runtime import (
    Batches,
    Result,
    map_batches,
    enable_pickle_by_value,
    session_setting,
)

SLICE_BYTES = 2 << 20
_CHUNK_CELLS = 1 << 16


def in_small_batches(operator: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate an operator so that its jobs send Arrow batches of about ``SLICE_BYTES`` to Python.

    Each batch is held both off-heap by the JVM and by the Python worker, and both retain that memory for later tasks.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> Result:
        with session_setting(
            SparkSession.active(),
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(SLICE_BYTES),
        ):
            return operator(*args, **kwargs)

    return wrapper


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    return pairwise(
        np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]).tolist()
        if len(values)
        else []
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. The array must not contain nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def slices(batches: Batches, column: str = "text") -> Batches:
    """Split batches into slices holding about ``SLICE_BYTES`` of a string or list column. Rows are never split."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_list(values.type)
        lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
        row_bytes = (lengths.fill_null(0).to_numpy().astype(np.int64) + 1) * (
            8 if is_list else 1
        )
        for start, end in runs(lengths_to_offsets(row_bytes)[:-1] // SLICE_BYTES):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks and would otherwise retain this slice's Arrow memory in later jobs.
            pa.default_memory_pool().release_unused()


def groups(batches: Batches, column: str) -> Iterator[Batches]:
    """Group batches by ``column``. The partition must be sorted by that column, which must not contain nulls."""

    def split_by_key():
        for batch in batches:
            keys = batch[column].to_numpy(zero_copy_only=False)
            for start, end in runs(keys):
                yield keys[start], batch.slice(start, end - start)

    return (
        map(itemgetter(1), group) for _, group in groupby(split_by_key(), itemgetter(0))
    )


def apply_text_udf(
    metric_fn: Callable[[pa.Array], np.ndarray], text: Column, result_type: str
) -> Column:
    """Compute one number per text with an Arrow UDF that applies ``metric_fn`` to one slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    metric_fn(batch["text"])
                    for batch in slices([pa.record_batch({"text": texts})])
                ]
            )
        )

    enable_pickle_by_value()
    return F.arrow_udf(apply, result_type)(text)


def sum_arrays(
    df: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    size: int,
    dtype: type,
    finalize_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Return the element-wise sum of the arrays of length ``size`` that ``partition_fn`` produces per partition.

    Executors sum the arrays chunk by chunk in partition order and apply ``finalize_fn`` to each summed chunk. Only
    one array is collected regardless of the partition count, and floating-point rounding is deterministic. Integers
    are summed in 64 bits.
    """
    zero = np.int64(0) if np.issubdtype(dtype, np.integer) else 0

    def emit_chunks(batches: Batches) -> Batches:
        values = partition_fn(batches).astype(dtype, copy=False)
        partition_id = TaskContext.get().partitionId()
        for start in range(0, size, _CHUNK_CELLS):
            compressed = pa.compress(
                values[start : start + _CHUNK_CELLS].tobytes(), "zstd", asbytes=True
            )
            yield pa.record_batch(
                {"start": [start], "partition": [partition_id], "cells": [compressed]}
            )

    def sum_chunks(batches: Batches) -> Batches:
        for chunk_batches in groups(batches, "start"):
            total = zero
            for row in (row for batch in chunk_batches for row in batch.to_pylist()):
                n_bytes = (
                    min(_CHUNK_CELLS, size - row["start"]) * np.dtype(dtype).itemsize
                )
                total = total + np.frombuffer(
                    pa.decompress(row["cells"], n_bytes, "zstd"), dtype
                )
            yield pa.record_batch(
                {"start": [row["start"]], "cells": [finalize_fn(total).tobytes()]}
            )

    chunks_df = map_batches(
        df, emit_chunks, "start bigint, partition bigint, cells binary"
    )
    sorted_df = chunks_df.repartition("start").sortWithinPartitions(
        "start", "partition"
    )
    result = finalize_fn(zero + np.zeros(1, dtype)).repeat(size)
    for start, chunk_bytes in map_batches(
        sorted_df, sum_chunks, "start bigint, cells binary"
    ).collect():
        result[start : start + _CHUNK_CELLS] = np.frombuffer(chunk_bytes, result.dtype)
    return result
