"""Find near-duplicate embeddings with a pivot-permutation index (Chávez et al., 2008; Tellez et al., 2013).

A vector's signature lists its nearest reference points (pivots), nearest first. Similar vectors have nearly identical
signatures. Each pair of pivots has a posting list of the vectors that have both among their top few pivots. Vectors
in the same list that share enough pivots are candidates, and vectors are fetched and cosine similarity is computed
only for candidates.

Identical vectors are indexed once. Long posting lists are split into blocks, and each pair of blocks forms a tile of
bounded size. A tile emits one row per linked vector rather than one per pair.
"""

from dataclasses import dataclass, replace
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.sql import aliased_columns
from funnelcast.llm.batches import groups, to_list_array
from funnelcast.llm.components import find_connected_components, with_component_ids
from funnelcast.llm.lookups import fingerprint
from funnelcast.llm.vectors import (
    group_by_dimension,
    is_valid_vector,
    to_matrix,
    sample_by_dimension,
    normalize_rows,
)
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import Batches, map_batches, stored, stores_result


@dataclass(frozen=True)
class PivotIndex:
    """Parameters of the pivot index.

    The number of pivots grows with the square root of the input size, which keeps posting lists short. Only the pivots
    are broadcast. How well the signatures of similar vectors match depends on the data: if all vectors share a
    direction, the pivots are almost equidistant. To tune for this, up to ``n_probes`` extra vectors are sampled and
    each is paired with a synthetic neighbor at the similarity threshold. Vectors are then indexed under more pivots,
    and fewer shared pivots are required, until the index reaches the target ``recall`` on those pairs.
    """

    min_pivots: int = 1024
    max_pivots: int = 8192
    described_by: int = 16
    posted_under: int = 6
    min_shared: int = 7
    n_probes: int = 1024
    recall: float = 0.97
    block_size: int = 512
    seed: int = 0


@stores_result
def embedding_groups(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    threshold: float = 0.98,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, and find connected components.

    Returns one row per input row: the id, ``n_links`` (the number of other rows directly linked), ``component_id``
    (the smallest id in its component) and ``kept`` (whether the row has that id). The index may miss links, but
    produces no false positives.

    If ``label_column`` is set, only rows with the same label are compared. A row has no links if its label is null,
    or its vector is null, zero or contains a null or non-finite value. Vectors of different dimensions are never
    linked. Duplicate rows are linked to each other. Rows with a null id are never marked ``kept``. Other columns are
    ignored. Empty input yields empty output.
    """
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    keyed_df = rows.select(
        F.col(id_column).alias("id"),
        F.when(
            is_valid_vector(vector) & label.isNotNull(), fingerprint(label, vector)
        ).alias("key"),
        fingerprint(label, F.size(vector)).alias("scope"),
        vector.alias("vector"),
    )
    distinct_df = stored(
        keyed_df.filter("key IS NOT NULL")
        .groupBy("key", "scope")
        .agg(*aliased_columns(vector="first(vector)", copies="count(*)"))
    )
    signatures_df, index = _assign_pivots(distinct_df, threshold, index)
    postings_df = _build_tiled_postings(signatures_df, index)
    candidates_df = map_batches(
        _partition_by_tile(postings_df),
        lambda batches: _filter_candidate_postings(batches, index),
        postings_df.schema,
    )
    vectors_df = _partition_by_tile(
        candidates_df.join(distinct_df.drop("scope"), "key")
    )
    links_df = stored(
        map_batches(
            vectors_df,
            lambda batches: _verify_candidates(batches, threshold, index),
            "key binary, root binary, n_links bigint",
        )
    )
    link_counts_df = links_df.select("key", "n_links").union(
        distinct_df.selectExpr("key", "copies - 1").filter("copies > 1")
    )
    components_df = with_component_ids(
        stored(keyed_df.select("id", "key")),
        find_connected_components(links_df.select("key", "root")),
    )
    return join_lookup(
        components_df,
        link_counts_df.groupBy("key").agg(F.sum("n_links").alias("n_links")),
        ["key"],
    ).select(
        F.col("id").alias(id_column),
        *aliased_columns(
            n_links="coalesce(n_links, 0)",
            component_id="component_id",
            kept="coalesce(id = component_id, false)",
        ),
    )


def _assign_pivots(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> tuple[DataFrame, PivotIndex]:
    """Return each vector's ``pivots``, nearest first, and the index parameters tuned on the probes.

    Pivots are sampled from the data, excluding near-duplicates of one another because their relative order would be
    unstable. The set is padded with random directions to the required size.
    """
    n_pivots = min(
        max(isqrt(distinct_df.count() // 4), index.min_pivots), index.max_pivots
    )
    sampled_pivots = {}
    sample_size = n_pivots + index.n_probes
    for dimension, sample in sample_by_dimension(
        distinct_df, sample_size, index.seed
    ).items():
        probes, pivot_candidates = np.split(
            normalize_rows(sample), [len(sample) * index.n_probes // sample_size]
        )
        sampled_pivots[dimension] = _select_dissimilar_rows(
            pivot_candidates, 2 * threshold**2 - 1
        )
        if len(probes) and dimension > 1:
            index = _tune_for_recall(
                index,
                probes,
                _pad_pivots(sampled_pivots[dimension], n_pivots, index.seed),
                threshold,
            )
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(sampled_pivots)

    def compute_signatures(batches: Batches) -> Batches:
        @cache
        def get_pivots(dimension: int) -> np.ndarray:
            return _pad_pivots(
                broadcast_pivots.value.get(dimension, np.empty((0, dimension))),
                n_pivots,
                index.seed,
            )

        for batch, vectors in group_by_dimension(batches):
            pivots = get_pivots(vectors.shape[1])
            chunks = np.array_split(normalize_rows(vectors), -(-len(vectors) // 256))
            nearest = np.vstack(
                [
                    _smallest_k_indices(-chunk @ pivots, index.described_by)
                    for chunk in chunks
                ]
            )
            signatures = to_list_array(
                nearest.astype(np.int32).ravel(),
                np.arange(len(nearest) + 1) * index.described_by,
            )
            yield batch.select(["key", "scope"]).append_column("pivots", signatures)

    return (
        stored(
            map_batches(
                distinct_df.drop("copies"),
                compute_signatures,
                "key binary, scope binary, pivots array<int>",
            )
        ),
        index,
    )


def _pad_pivots(sampled_pivots: np.ndarray, n_pivots: int, seed: int) -> np.ndarray:
    """Pad the sampled pivots with random unit vectors, and return a matrix with one pivot per column."""
    dimension = sampled_pivots.shape[1]
    directions = normalize_rows(
        np.random.default_rng([seed, dimension]).normal(size=(n_pivots, dimension))
    )
    return np.vstack([sampled_pivots, directions[len(sampled_pivots) :]]).T


def _tune_for_recall(
    index: PivotIndex, probes: np.ndarray, pivots: np.ndarray, threshold: float
) -> PivotIndex:
    """Tune the index so the posting lists and the shared-pivot filter each use at most half the allowed miss rate.

    Synthetic neighbors are offset along directions in which the data varies, which perturbs the pivot order more than
    random noise would.
    """
    rng = np.random.default_rng(index.seed)
    max_miss_rate = (1 - index.recall) / 2
    perturbations = (
        rng.permutation(probes)
        - rng.permutation(probes)
        + 1e-6 * rng.normal(size=probes.shape)
    )
    orthogonal = normalize_rows(
        perturbations - (perturbations * probes).sum(axis=1, keepdims=True) * probes
    )
    neighbors = threshold * probes + np.sqrt(max(1 - threshold**2, 0)) * orthogonal
    # For each pair and pivot, the minimum signature length at which both vectors include that pivot.
    max_ranks = 1 + np.maximum(
        *(
            (-vectors @ pivots).argsort(axis=1).argsort(axis=1)
            for vectors in (probes, neighbors)
        )
    )
    prefix_length = np.quantile(
        np.partition(max_ranks, 1)[:, 1], 1 - max_miss_rate, method="higher"
    )
    n_indexed = max(int(prefix_length), index.posted_under)
    signature_length = min(
        n_indexed * index.described_by // index.posted_under, pivots.shape[1]
    )
    min_shared = min(
        int(
            np.quantile(
                (max_ranks <= signature_length).sum(axis=1),
                max_miss_rate,
                method="lower",
            )
        ),
        index.min_shared,
    )
    return replace(
        index,
        described_by=signature_length,
        posted_under=n_indexed,
        min_shared=min_shared,
    )


def _build_tiled_postings(signatures_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Return one row per vector and ``tile``, for every posting list with at least two vectors."""
    top_pivots = f"explode(slice(pivots, 1, {index.posted_under}))"
    postings_df = (
        signatures_df.selectExpr("*", f"{top_pivots} AS low")
        .selectExpr("*", f"{top_pivots} AS high")
        .filter("low < high")
    )
    list_keys = ["scope", "low", "high"]
    list_sizes_df = postings_df.groupBy(*list_keys).count().filter("count > 1")
    n_blocks = f"ceil(count / {index.block_size})"
    block_pairs_df = join_lookup(
        postings_df, list_sizes_df, list_keys, "inner"
    ).selectExpr(
        "*",
        f"pmod(xxhash64(key), {n_blocks}) AS block",
        f"explode(sequence(0, {n_blocks} - 1)) AS other_block",
    )
    tile_key = fingerprint(
        *list_keys, F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    return block_pairs_df.select(
        tile_key.alias("tile"),
        "high",
        "key",
        "pivots",
        F.expr("int(sign(block - other_block)) AS side"),
    )


def _partition_by_tile(postings_df: DataFrame) -> DataFrame:
    return postings_df.repartition("tile").sortWithinPartitions("tile", "key")


def _filter_candidate_postings(batches: Batches, index: PivotIndex) -> Batches:
    """Keep only postings that belong to a candidate pair in their tile."""
    for tile_batches in groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        if len(candidate_indices := np.union1d(*_find_candidate_pairs(tile, index))):
            yield tile.take(candidate_indices)


def _verify_candidates(
    batches: Batches, threshold: float, index: PivotIndex
) -> Batches:
    """Check exact similarity and yield each linked vector's link count and smallest reachable key within the tile."""
    for tile_batches in groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        first, second = _find_candidate_pairs(tile, index)
        unit_vectors = normalize_rows(to_matrix(tile["vector"]))
        is_match = (unit_vectors @ unit_vectors.T)[first, second] >= threshold
        src = np.r_[first[is_match], second[is_match]]
        dst = np.r_[second[is_match], first[is_match]]
        n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
            np.int64
        )
        roots = np.arange(len(tile))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        links = pa.record_batch(
            {"key": tile["key"], "root": tile["key"].take(roots), "n_links": n_links}
        )
        yield links.filter(n_links > 0)


def _find_candidate_pairs(
    tile: pa.RecordBatch, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that share enough pivots. A pair counts only in its first common posting list."""
    pivots = to_matrix(tile["pivots"], np.int32)
    side = tile["side"].to_numpy()
    unique_pivots, columns = np.unique(pivots, return_inverse=True)
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)

    def count_shared_pivots(mask: np.ndarray | bool) -> np.ndarray:
        membership = np.zeros((len(pivots), len(unique_pivots)), np.float32)
        membership[np.arange(len(pivots))[:, None], columns.reshape(pivots.shape)] = (
            mask
        )
        return membership[left] @ membership[right].T

    is_candidate = (count_shared_pivots(True) >= index.min_shared) & (
        side.any() | (left[:, None] < right)
    )
    if is_candidate.any():
        is_indexed = np.arange(index.described_by) < index.posted_under
        is_candidate &= (
            count_shared_pivots(is_indexed & (pivots < tile["high"][0].as_py())) == 1
        )
    first, second = np.nonzero(is_candidate)
    return left[first], right[second]


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest values in each row, smallest first."""
    columns = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        columns, np.argsort(np.take_along_axis(values, columns, axis=1), axis=1), axis=1
    )


def _select_dissimilar_rows(unit_vectors: np.ndarray, max_cosine: float) -> np.ndarray:
    """Return the rows whose cosine similarity to every earlier row is below ``max_cosine``."""
    return unit_vectors[
        [
            not (unit_vectors[:row] @ unit_vectors[row] >= max_cosine).any()
            for row in range(len(unit_vectors))
        ]
    ]
