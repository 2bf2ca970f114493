"""Prefix join for high-frequency shingles, tiled to avoid materializing candidate pairs as rows.

These shingles tend to co-occur: a cluster of near-duplicates shares dozens. All sets whose prefixes contain a
shingle dominated by the same component form one dense group (the ``crowd`` column), in which each set appears once.
Only sets outside the dominant component probe the group, one block of probes against one block of members. Once a
probe matches a component, it skips that component's remaining members.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.sql import aliased_columns
from funnelcast.llm.batches import flatten_list_array, groups, spans
from funnelcast.llm.lookups import fingerprint
from funnelcast.llm.shingles import verified_overlap
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import Batches, map_batches

# A block holds about a million shingles, or 512 sets if they are short.
_BLOCK_SHARE = f"greatest(size(grams), 2048) / {1 << 20}"
_EDGE_SCHEMA = pa.schema(
    {"left_key": pa.binary(), "right_key": pa.binary(), "similarity": pa.float64()}
)


def assign_dense_groups(postings_df: DataFrame) -> DataFrame:
    """Return the dense groups (``crowds``) of each ``key`` and ``root``, identified by their dominant components."""
    by_gram = postings_df.groupBy("gram", "root").count().groupBy("gram")
    dominant_df = by_gram.agg(*aliased_columns(crowd="max(struct(count, root)).root"))
    return (
        join_lookup(postings_df, dominant_df, ["gram"])
        .groupBy("key", "root")
        .agg(*aliased_columns(crowds="collect_set(crowd)"))
    )


def find_dense_group_edges(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges between similar sets with different roots, one per probe and matched component in each tile."""
    members_df = sets_df.selectExpr("*", "explode(crowds) AS crowd")
    block_counts_df = members_df.groupBy("crowd").agg(
        *aliased_columns(
            n_blocks=f"ceil(sum({_BLOCK_SHARE}))",
            n_probe_blocks=f"ceil(sum(if(root = crowd, 0, {_BLOCK_SHARE})))",
        )
    )
    replicate_sql = """inline(concat(
        transform(sequence(1, n_probe_blocks), other -> struct(false AS probes, other AS row, own_block AS column)),
        transform(
            if(root = crowd, array(), sequence(1, n_blocks)),
            other -> struct(true AS probes, own_probe_block AS row, other AS column)
        )
    ))"""
    blocks_df = join_lookup(members_df, block_counts_df, ["crowd"]).selectExpr(
        "*",
        "root = crowd AS is_native",
        "filter(crowds, other -> other < crowd) AS earlier",
        "pmod(hash(key), n_blocks) + 1 AS own_block",
        "pmod(hash(key), n_probe_blocks) + 1 AS own_probe_block",
    )
    tile_key = fingerprint("crowd", "row", "column").alias("tile")
    tiles_df = blocks_df.selectExpr("*", replicate_sql).select(
        tile_key, "probes", "key", "root", "is_native", "earlier", "grams"
    )

    def join_tiles(batches: Batches) -> Batches:
        for tile_batches in groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            edges = _join_tile(
                tile.filter(tile["probes"]),
                tile.filter(pc.invert(tile["probes"])),
                threshold,
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_EDGE_SCHEMA.names, edge)) for edge in edges], _EDGE_SCHEMA
            )

    partitioned_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "key")
    edges_df = map_batches(
        partitioned_df,
        join_tiles,
        "left_key binary, right_key binary, similarity double",
    )
    return edges_df.withColumn("linked", F.lit(True))


def _join_tile(
    probes: pa.RecordBatch, members: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[bytes, bytes, float]]:
    """Probe an inverted index of member prefixes and verify candidates that pass the length and positional filters."""
    values, offsets = flatten_list_array(members["grams"])
    member_sets = np.split(values, offsets[1:-1])
    sizes = np.diff(offsets)
    member_metadata = members.drop_columns("grams").to_pylist()
    suffix_lengths = _ceil_multiply(threshold, sizes) - 1
    positions = spans(offsets[:-1], sizes - suffix_lengths)
    positions = positions[np.argsort(values[positions])]
    index_grams = values[positions]
    index_rows = np.searchsorted(offsets, positions, "right") - 1

    probe_values, probe_offsets = flatten_list_array(probes["grams"])
    for probe, grams in zip(
        probes.drop_columns("grams").to_pylist(),
        np.split(probe_values, probe_offsets[1:-1]),
    ):
        suffix_length = _ceil_multiply(threshold, len(grams)) - 1
        starts, ends = (
            index_grams.searchsorted(grams[: len(grams) - suffix_length], side)
            for side in ("left", "right")
        )
        hits = spans(starts, ends - starts)
        hit_rows, (probe_pos, member_pos) = index_rows[hits], np.zeros(
            (2, len(members)), np.int64
        )
        np.maximum.at(
            probe_pos, hit_rows, np.repeat(np.arange(len(starts)) + 1, ends - starts)
        )
        np.maximum.at(member_pos, hit_rows, positions[hits] - offsets[hit_rows] + 1)
        max_remaining = np.minimum.reduce(
            [
                len(grams) - probe_pos,
                sizes - member_pos,
                np.maximum(suffix_length, suffix_lengths),
            ]
        )
        min_overlap = _ceil_multiply(threshold / (1 + threshold), len(grams) + sizes)
        connected_roots = {probe["root"]}
        earlier_groups = set(probe["earlier"])
        for row in np.flatnonzero(
            (member_pos > 0)
            & (
                np.bincount(hit_rows, minlength=len(members)) + max_remaining
                >= min_overlap
            )
        ):
            member = member_metadata[row]
            # Verify each pair once: non-dominant sets probe each other, and two sets may share several groups.
            is_canonical = (
                member["is_native"] or probe["key"] < member["key"]
            ) and earlier_groups.isdisjoint(member["earlier"])
            if is_canonical and member["root"] not in connected_roots:
                overlap = verified_overlap(
                    grams,
                    member_sets[row],
                    probe_pos[row],
                    member_pos[row],
                    min_overlap[row],
                )
                if overlap >= min_overlap[row]:
                    connected_roots.add(member["root"])
                    yield probe["key"], member["key"], overlap / (
                        len(grams) + sizes[row] - overlap
                    )


def _ceil_multiply(factor: Fraction, integers: np.ndarray | int) -> np.ndarray | int:
    return -(-factor.numerator * integers // factor.denominator)
