"""Nearest neighbour search using binary quantization (RaBitQ; Gao and Long, 2024).

Each vector is centred, randomly rotated and quantized to its sign bits. Two correction factors are stored with it:
its distance from the centre and its alignment with the sign vector. Together they give an unbiased estimate of any
inner product, with a known error. The exact distance is computed only when the error bound cannot rule the vector
out of the top k.

The index is never shuffled. Queries are broadcast in blocks of bounded size, and each task tracks a distance
threshold per query across all its rows, so pruning improves as the scan proceeds.
"""

from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.errors import SettingsError
from funnelcast.llm.lookups import get_column_type
from funnelcast.llm.vectors import (
    group_by_dimension,
    is_valid_vector,
    to_matrix,
    sample_by_dimension,
)
from funnelcast.operators.ordering import with_running_totals
from funnelcast.runtime import Batches, map_batches, stored, stores_result, union_all

# Maximum number of vector elements per query block. A block may exceed this by one query.
_BLOCK_CELLS = 1 << 23
# Number of groups per query used to pre-aggregate the per-task results before the final merge.
_MERGE_GROUPS = 1024
_QUERY_BATCH_SIZE = 64
# Estimates use single precision; this fraction of the squared norms covers the rounding error.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class Quantizer:
    """A centre and a random rotation matrix for each vector dimension."""

    centres: dict[int, np.ndarray]
    min_bits: int
    seed: int
    _rotations: dict[int, np.ndarray] = field(default_factory=dict)

    def rotation(self, dimension: int) -> np.ndarray:
        """Return the cached rotation matrix, which also pads short vectors to ``min_bits`` for tighter bounds."""
        if dimension not in self._rotations:
            n_bits = 8 * ceil(max(dimension, self.min_bits) / 8)
            rng = np.random.default_rng([self.seed, dimension])
            self._rotations[dimension] = np.linalg.qr(
                rng.normal(size=(n_bits, dimension))
            ).Q.T
        return self._rotations[dimension]

    def polar(
        self, vectors: np.ndarray, rotation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distance and rotated unit direction from the centre."""
        centred = vectors - self.centres.get(vectors.shape[1], 0.0)
        radii = np.linalg.norm(centred, axis=1)
        return radii, (centred / np.where(radii > 0, radii, 1)[:, None]) @ rotation


@dataclass(frozen=True)
class CodeIndex:
    """Materialized rows of ``id``, ``vector``, ``code``, ``radius`` and ``alignment``, with their quantizer."""

    codes: DataFrame
    quantizer: Quantizer


def build_code_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_bits: int = 256,
    sample_size: int = 4096,
    seed: int = 0,
) -> CodeIndex:
    """Build an index of binary codes. Only the centre is fitted, on at most ``sample_size`` vectors.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component.
    Duplicate rows are kept, and other columns are ignored.
    """
    vectors_df = _select_valid_vectors(df, id_column, vector_column)
    samples = sample_by_dimension(vectors_df, sample_size, seed)
    quantizer = Quantizer(
        {dim: np.median(sample, axis=0) for dim, sample in samples.items()},
        min_bits,
        seed,
    )

    def encode(batches: Batches) -> Batches:
        for batch, vectors in group_by_dimension(batches):
            radii, directions = quantizer.polar(
                vectors, quantizer.rotation(vectors.shape[1])
            )
            alignments = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "vector": batch["vector"],
                    "code": [
                        code.tobytes() for code in np.packbits(directions > 0, axis=1)
                    ],
                    "radius": radii,
                    "alignment": np.where(alignments > 0, np.minimum(alignments, 1), 1),
                }
            )

    base_schema = f"id {get_column_type(vectors_df, 'id')}, vector {get_column_type(vectors_df, 'vector')}"
    codes_df = map_batches(
        vectors_df,
        encode,
        f"{base_schema}, code binary, radius double, alignment double",
    )
    return CodeIndex(stored(codes_df), quantizer)


@stores_result
def nearest_neighbours(
    index: CodeIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    error_margin: float = 3.0,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, a 1-based ``rank``, the id column and the exact Euclidean ``distance``.

    ``error_margin`` is the width of the bounds in standard errors; at 3, about one borderline neighbour in a
    thousand is missed. Ties go to the smaller id. A query never matches rows with the same id or a different
    dimension, and returns fewer than ``k`` rows only if no more are eligible. Queries are validated like indexed
    rows and deduplicated by id, keeping the vector that sorts first. The result is empty if either input is empty.
    """
    if k < 1:
        raise SettingsError("k must be at least 1")
    quantizer = index.quantizer
    id_type = get_column_type(index.codes, "id")
    query_df = _select_valid_vectors(queries, id_column, vector_column).withColumn(
        "id", F.col("id").cast(id_type)
    )
    query_df = stored(query_df.groupBy("id").agg(F.min("vector").alias("vector")))
    size_sql = f"greatest(size(vector), {quantizer.min_bits})"
    cumulative_df = with_running_totals(query_df, [], ["id"], {"up_to": size_sql})
    blocks_df = stored(
        cumulative_df.selectExpr(
            "id", "vector", f"(up_to - {size_sql}) DIV {_BLOCK_CELLS} AS block"
        )
    )
    block_ids = range(blocks_df.selectExpr("coalesce(max(block), 0) + 1").first()[0])
    query_blocks = (
        blocks_df.filter(F.col("block") == block_id).drop("block")
        for block_id in block_ids
    )
    neighbours_df = union_all(
        *(
            _top_k_per_partition(index, block_df, k, error_margin)
            for block_df in query_blocks
        )
    )
    for partition_by in (f"query_id, xxhash64(id) % {_MERGE_GROUPS}", "query_id"):
        rank = F.expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, id)"
        )
        neighbours_df = neighbours_df.withColumn("rank", rank).filter(
            F.col("rank") <= k
        )
    return neighbours_df.select(
        "query_id", "rank", F.col("id").alias(id_column), "distance"
    )


def estimate_squared_distances(
    signs: np.ndarray,
    radii: np.ndarray,
    alignments: np.ndarray,
    query_radii: np.ndarray,
    directions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated squared distance and its standard error for every query-code pair."""
    n_bits = signs.shape[1]
    cosines = (directions.astype(np.float32) @ signs.T) / (alignments * np.sqrt(n_bits))
    scale = 2 * np.outer(query_radii, radii)
    std_errors = scale * np.sqrt((1 / alignments**2 - 1) / (n_bits - 1))
    squared_norm_sums = np.add.outer(query_radii**2, radii**2)
    return (
        squared_norm_sums - scale * cosines,
        std_errors + _ROUNDING_TOLERANCE * squared_norm_sums,
    )


def _top_k_per_partition(
    index: CodeIndex, block_df: DataFrame, k: int, error_margin: float
) -> DataFrame:
    """Broadcast a block of queries and materialize their ``k`` nearest neighbours in each index partition."""
    broadcast_queries = block_df.sparkSession.sparkContext.broadcast(block_df.toArrow())
    quantizer = index.quantizer

    def scan_partition(batches: Batches) -> Batches:
        query_table, top_k = broadcast_queries.value, []
        thresholds = np.full(len(query_table), np.inf)
        for codes, _ in group_by_dimension(batches):
            top_k.append(
                _search_tile(
                    pa.table(codes).sort_by("id"),
                    query_table,
                    thresholds,
                    quantizer,
                    k,
                    error_margin,
                )
            )
            ranked = pa.concat_tables(top_k).sort_by(
                [(name, "ascending") for name in ("query", "distance", "id")]
            )
            query_indices = ranked["query"].to_numpy()
            ranks = np.arange(len(ranked)) - np.searchsorted(
                query_indices, query_indices
            )
            thresholds[query_indices[ranks == k - 1]] = ranked["distance"].to_numpy()[
                ranks == k - 1
            ]
            top_k = [ranked.filter(ranks < k)]
        for table in top_k:
            yield from table.set_column(
                0, "query_id", query_table["id"].take(table["query"])
            ).to_batches()

    id_type = get_column_type(index.codes, "id")
    top_k_df = stored(
        map_batches(
            index.codes,
            scan_partition,
            f"query_id {id_type}, id {id_type}, distance double",
        )
    )
    broadcast_queries.unpersist()
    return top_k_df


def _search_tile(
    codes: pa.Table,
    queries: pa.Table,
    thresholds: np.ndarray,
    quantizer: Quantizer,
    k: int,
    error_margin: float,
) -> pa.Table:
    """Return each query's ``k`` nearest rows among those that may be within its distance threshold.

    The rows of ``codes`` must have the same dimension and be sorted by id.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    vectors = to_matrix(codes["vector"])
    packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    signs = np.array([-1, 1], np.float32)[np.unpackbits(packed, axis=1)]
    corrections = codes["radius"].to_numpy(), codes["alignment"].to_numpy()
    ids, query_ids = (
        pc.index_in(table["id"], codes["id"]).fill_null(-1).to_numpy()
        for table in (codes, queries)
    )
    eligible_queries = np.flatnonzero(
        pc.list_value_length(queries["vector"]).to_numpy() == vectors.shape[1]
    )
    for start in range(0, len(eligible_queries), _QUERY_BATCH_SIZE):
        query_indices = eligible_queries[start : start + _QUERY_BATCH_SIZE]
        query_vectors = to_matrix(queries["vector"].take(query_indices))
        polar = quantizer.polar(query_vectors, quantizer.rotation(vectors.shape[1]))
        estimates, errors = estimate_squared_distances(signs, *corrections, *polar)
        for query_idx, query_vector, lower_bounds in zip(
            query_indices, query_vectors, estimates - error_margin * errors
        ):
            candidates = np.flatnonzero(
                (ids != query_ids[query_idx])
                & ~(lower_bounds > thresholds[query_idx] ** 2)
            )
            row_indices, distances = _rerank(
                vectors, query_vector, candidates, lower_bounds, k
            )
            results.append(
                (np.full(len(row_indices), query_idx), row_indices, distances)
            )
    query_indices, row_indices, distances = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query": query_indices,
            "id": codes["id"].take(row_indices),
            "distance": distances,
        }
    )


def _rerank(
    vectors: np.ndarray,
    query_vector: np.ndarray,
    candidates: np.ndarray,
    lower_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of the ``k`` nearest candidates.

    The ``2 * k`` candidates with the smallest lower bounds on squared distance are scored first to prune the rest.
    """
    if len(candidates) > 2 * k:
        shortlist = candidates[
            np.argpartition(lower_bounds[candidates], 2 * k)[: 2 * k]
        ]
        threshold = np.sort(np.square(vectors[shortlist] - query_vector).sum(axis=1))[
            k - 1
        ]
        candidates = np.union1d(
            shortlist, candidates[~(lower_bounds[candidates] > threshold)]
        )
    distances = np.sqrt(np.square(vectors[candidates] - query_vector).sum(axis=1))
    nearest = np.argsort(distances, kind="stable")[:k]
    return candidates[nearest], distances[nearest]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors_df.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))
