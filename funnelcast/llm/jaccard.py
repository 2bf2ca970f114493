"""Exact Jaccard self-join on word shingles, using prefix filtering (PPJoin+; Xiao et al., 2008).

With every set sorted by ascending shingle frequency, two similar sets must share a shingle in their prefixes.
Only those prefixes are shuffled and joined. Length, positional and suffix filters prune the candidate pairs,
and each remaining pair is verified once against its full sets.

Documents with identical sets collapse into one node, so exact duplicates are never paired. Near-duplicates would
still produce a quadratic number of pairs, so grouping takes two passes. First, every set is compared with one
anchor per shingle, which connects a cluster of near-duplicates in linear time. Then the full join runs, but only
between sets in different connected components.
"""

from collections.abc import Callable
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.errors import SettingsError
from funnelcast.functions.sql import aliased_columns
from funnelcast.llm.batches import (
    flatten_list_array,
    in_small_batches,
    to_list_array,
    lengths_to_offsets,
    slices,
)
from funnelcast.llm.components import (
    find_connected_components,
    with_component_ids,
    with_roots,
)
from funnelcast.llm.crowds import assign_dense_groups, find_dense_group_edges
from funnelcast.llm.lookups import unused_column_name, split_by_filter, get_column_type
from funnelcast.llm.postings import build_members_and_postings
from funnelcast.llm.shingles import (
    choose_counter_bits,
    compute_frequency_levels,
    build_shingle_sets,
    verified_overlap,
)
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import Batches, map_batches, stored, stores_result, union_all

# Shingles that appear in at least this many prefixes are joined within dense groups.
_DENSE_GROUP_THRESHOLD = 24
_PAIR_COLUMNS = ["left_key", "right_key"]


@in_small_batches
@stores_result
def jaccard_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.75,
    width: int = 5,
    counter_bits: int | None = None,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id in its group.
    Other columns are ignored, and empty input gives an empty result. Only A-Z is lowercased, and texts are never
    truncated. A text with fewer than ``width`` words is one shingle; a null or blank text has none and matches
    nothing. The threshold is inclusive. Repeated rows are treated as exact duplicates.
    Ids only label groups: rows that share an id are grouped independently by their text, and ``component_id`` is
    null only if the group has no non-null id.

    ``counter_bits`` sizes the frequency table, which is broadcast at one byte per counter. It does not affect
    results. By default it scales with the corpus, up to 27, to keep moderately common passages out of the prefixes.
    """
    join = _PrefixJoin(docs, id_column, text_column, threshold, width, counter_bits)
    anchor_pairs = join.compare_with_anchors()
    components = find_connected_components(
        anchor_pairs.filter("linked").select(*_PAIR_COLUMNS)
    )
    remaining_edges = join.links_between(components, compared=anchor_pairs)
    if not remaining_edges.isEmpty():
        components = find_connected_components(
            components.union(remaining_edges.select(*_PAIR_COLUMNS))
        )
    return with_component_ids(join.members, components).select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id"
    )


@in_small_batches
def jaccard_pairs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.75,
    width: int = 5,
    counter_bits: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each document to its set.

    Pairs have ``left_id``, ``right_id`` and ``similarity``, with each set represented by its smallest id. The second
    DataFrame maps each row's id to that ``representative_id``. Edge cases are handled as in ``jaccard_groups``.
    Use that function instead when a cluster of near-duplicates is too large to enumerate its pairs.
    """
    join = _PrefixJoin(docs, id_column, text_column, threshold, width, counter_bits)
    empty_components = join.members.selectExpr("key AS node", "key AS root").limit(0)
    members = stored(with_component_ids(join.members, empty_components))
    edges = join.links_between(
        empty_components, compared=empty_components.toDF(*_PAIR_COLUMNS)
    )
    for side in ("left", "right"):
        representative_ids = members.selectExpr(
            f"key AS {side}_key", f"component_id AS {side}_id"
        ).distinct()
        edges = join_lookup(edges, representative_ids, [f"{side}_key"])
    return (
        edges.selectExpr(
            "least(left_id, right_id) left_id",
            "greatest(left_id, right_id) right_id",
            "similarity",
        ),
        members.select(
            F.col("id").alias(id_column),
            F.col("component_id").alias("representative_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.75,
    width: int = 5,
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_groups`` group, preserving all columns.

    Exactly one row per group is kept, even with duplicate or null ids. Texts without words match nothing, so they
    are not deduplicated across ids. Only rows that may belong to a multi-row group are shuffled.
    """
    doc_id = F.col(id_column)
    row_key = F.struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("text"),
    )
    groups = jaccard_groups(
        docs.select(row_key, text_column).toDF("id", "text"),
        "id",
        "text",
        threshold,
        width,
    )
    key_stats = groups.groupBy("id").agg(
        *aliased_columns(stays="bool_or(id = component_id)", n_rows="count(*)")
    )
    affected = stored(key_stats.filter("NOT stays OR n_rows > 1"))
    candidates, unaffected = split_by_filter(docs, row_key, affected.select("id"))
    key_column = unused_column_name(docs, "_leaving")
    retained = candidates.join(
        affected.filter("NOT stays").select("id").toDF(key_column),
        row_key == F.col(key_column),
        "left_anti",
    )
    return unaffected.union(retained.dropDuplicates([id_column, text_column]))


class _PrefixJoin:
    """Materializes a corpus's shingle prefixes, then generates and verifies candidate pairs from them.

    ``members`` holds each row's ``id`` and the ``key`` and ``size`` of its set. ``postings`` holds the ``gram`` at
    each ``position`` of each distinct set's prefix, excluding rare shingles that appear in no other prefix.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        threshold: float,
        width: int,
        counter_bits: int | None,
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise SettingsError(
                "the threshold must lie in (0, 1] and shingles need at least one word"
            )
        self._docs = docs.select(
            F.col(id_column).alias("id"),
            F.col(text_column).cast("string").alias("text"),
        )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._width = width
        # A word and its trailing space take at least two bytes.
        max_prefix_length = f"ceil((octet_length(text) + 1) / 2 * {1 - threshold}d) + 1"
        totals = self._docs.selectExpr(
            f"sum({max_prefix_length})", "sum(octet_length(text))"
        ).first()
        max_postings, text_bytes = (total or 0 for total in totals)
        levels = compute_frequency_levels(
            self._docs, width, counter_bits or choose_counter_bits(text_bytes)
        )
        self._levels = docs.sparkSession.sparkContext.broadcast(levels)
        self.members, self.postings = build_members_and_postings(
            self._docs, self._describer(prefix_only=True), max_postings
        )

    def compare_with_anchors(self) -> DataFrame:
        """Verify sets against each shingle's anchor: the set in which it has the lowest relative position."""
        anchors = self.postings.groupBy("gram").agg(
            *aliased_columns(
                b="min(struct(position / size AS share, key, size, position))",
                n_sets="count(*)",
            )
        )
        sets = self.postings.selectExpr("gram", "struct(key, size, position) AS a")
        matches = join_lookup(
            sets, anchors.filter("n_sets > 1"), ["gram"], "inner"
        ).filter("a.key != b.key")
        pairs = stored(self._candidates(matches))
        return stored(
            _verify_pairs(
                _with_shingle_sets(
                    pairs, self._whole_sets(_explode_pair_keys(pairs).distinct())
                )
            )
        )

    def links_between(self, components: DataFrame, compared: DataFrame) -> DataFrame:
        """Find edges between different ``components``. Pairs in ``compared`` do not need to be verified again.

        Shingles with few postings are joined pairwise, and the rest within dense groups. The pairwise join therefore
        only has to be correct for pairs that share no dense group, and for those it sees every match.
        """
        postings = with_roots(self.postings, components)
        gram_stats = postings.groupBy("gram").agg(
            *aliased_columns(n_sets="count(*)", divided="min(root) < max(root)")
        )
        shared_postings = stored(
            join_lookup(
                postings,
                gram_stats.filter("divided").drop("divided"),
                ["gram"],
                "inner",
            ).selectExpr(
                "*",
                "size - min(position) OVER (PARTITION BY key) AS reach",
                "count(*) OVER (PARTITION BY key) AS n_contested",
            )
        )
        # Positional filter: use an upper bound on the overlap to keep pairs below the threshold out of the join output.
        max_overlap = f"least(a.reach, b.reach, least(a.n_contested, b.n_contested) + {self._longer_suffix()})"
        a, b = (
            shared_postings.filter(f"n_sets < {_DENSE_GROUP_THRESHOLD}").selectExpr(
                "gram", f"struct(*) AS {side}"
            )
            for side in "ab"
        )
        matches = a.join(b, "gram").filter(
            f"a.key < b.key AND a.root != b.root AND {max_overlap} >= {self._needed()}"
        )
        pairs = stored(
            self._candidates(matches).join(compared, _PAIR_COLUMNS, "left_anti")
        )
        set_keys = union_all(
            assign_dense_groups(
                shared_postings.filter(f"n_sets >= {_DENSE_GROUP_THRESHOLD}")
            ),
            _explode_pair_keys(pairs),
        )
        sets = self._whole_sets(
            set_keys.groupBy("key").agg(
                *aliased_columns(root="max(root)", crowds="max(crowds)")
            )
        )
        sparse_pairs = _with_shingle_sets(pairs, sets).filter(
            "arrays_overlap(left_crowds, right_crowds) IS NOT TRUE"
        )
        return stored(
            union_all(
                _verify_pairs(sparse_pairs),
                find_dense_group_edges(sets, self._threshold),
            ).filter("linked")
        )

    def _whole_sets(self, set_keys: DataFrame) -> DataFrame:
        """Add the full ``grams`` for each ``key``. Sets are larger than their texts, so only these are materialized."""
        set_keys = stored(
            set_keys.join(
                self.members.groupBy("key").agg(F.min("id").alias("id")), "key"
            )
        )
        docs, _ = split_by_filter(self._docs, F.col("id"), set_keys.select("id"))
        schema = f"id {get_column_type(docs, 'id')}, key binary, size bigint, grams array<bigint>"
        sets = map_batches(docs, self._describer(prefix_only=False), schema).select(
            "key", "grams"
        )
        return stored(set_keys.drop("id").join(sets.dropDuplicates(["key"]), "key"))

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Aggregate matched postings ``a`` and ``b`` into one row per pair of sets that passes the filters."""
        min_overlap = self._needed()
        # Length filter: the smaller set must be at least as large as the required overlap.
        ordered = matches.filter(f"least(a.size, b.size) >= {min_overlap}").selectExpr(
            "least(a.key, b.key) AS left_key",
            "greatest(a.key, b.key) AS right_key",
            "if(a.key < b.key, a.position, b.position) + 1 AS left_cut",
            "if(a.key < b.key, b.position, a.position) + 1 AS right_cut",
            f"{min_overlap} AS needed",
            "least(a.size - a.position, b.size - b.position) - 1 AS behind",
            f"{self._longer_suffix()} AS longer_suffix",
        )
        # Positional filter: any other shared shingle comes after the last match and is outside one of the prefixes.
        max_overlap = "count(*) + min(least(behind, longer_suffix))"
        pairs = ordered.groupBy(*_PAIR_COLUMNS, "needed").agg(
            *aliased_columns(
                left_cut="max(left_cut)", right_cut="max(right_cut)", bound=max_overlap
            )
        )
        return pairs.filter("bound >= needed").drop("bound")

    def _needed(self) -> str:
        """Return SQL for the minimum overlap that ``a`` and ``b`` need to meet the threshold."""
        return _ceil_multiply(
            self._threshold / (1 + self._threshold), "a.size + b.size"
        )

    def _longer_suffix(self) -> str:
        """Return SQL for the larger suffix length (shingles after the prefix) of ``a`` and ``b``."""
        return f"({_ceil_multiply(self._threshold, 'greatest(a.size, b.size)')} - 1)"

    def _describer(self, prefix_only: bool) -> Callable[[Batches], Batches]:
        """Build a batch mapper that emits each row's ``id`` and its set's ``key``, ``size`` and sorted ``grams``.

        The key is null for texts without words.
        """
        levels = self._levels
        threshold = self._threshold
        width = self._width

        def shingle_batches(batches: Batches) -> Batches:
            for batch in slices(batches):
                sets = build_shingle_sets(batch["text"], width, levels.value)
                keys = pa.array(
                    [
                        xxhash.xxh3_128_digest(grams) if len(grams) else None
                        for grams in sets
                    ],
                    pa.binary(),
                )
                sizes = [len(grams) for grams in sets]
                if prefix_only:
                    sets = [
                        grams[: size - ceil(threshold * size) + 1]
                        for grams, size in zip(sets, sizes)
                    ]
                grams = to_list_array(
                    np.concatenate(sets),
                    lengths_to_offsets([len(grams) for grams in sets]),
                )
                yield pa.record_batch(
                    {"id": batch["id"], "key": keys, "size": sizes, "grams": grams}
                )

        return shingle_batches


def _ceil_multiply(factor: Fraction, int_expr: str) -> str:
    """Return SQL for ``ceil(factor * int_expr)`` using exact integer arithmetic."""
    return f"(({factor.numerator} * ({int_expr}) + {factor.denominator - 1}) DIV {factor.denominator})"


def _explode_pair_keys(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(left_key, right_key)) AS key")


def _with_shingle_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        pairs = join_lookup(
            pairs,
            sets.toDF(*(f"{side}_{name}" for name in sets.columns)),
            [f"{side}_key"],
            "inner",
        )
    return pairs


def _verify_pairs(pairs: DataFrame) -> DataFrame:
    """Verify pairs against their full sets. ``linked`` flags matches, and ``similarity`` is only valid for those."""
    return map_batches(
        pairs,
        _verify_batches,
        "left_key binary, right_key binary, linked boolean, similarity double",
    )


def _verify_batches(batches: Batches) -> Batches:
    for batch in slices(batches, "left_grams"):
        (left, left_offsets), (right, right_offsets) = flatten_list_array(
            batch["left_grams"]
        ), flatten_list_array(batch["right_grams"])
        sets = np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
        limits = (
            batch[name].to_pylist() for name in ("left_cut", "right_cut", "needed")
        )
        overlaps = np.fromiter(map(verified_overlap, *sets, *limits), np.int64)
        yield pa.record_batch(
            {
                "left_key": batch["left_key"],
                "right_key": batch["right_key"],
                "linked": overlaps >= batch["needed"].to_numpy(),
                "similarity": overlaps
                / (np.diff(left_offsets) + np.diff(right_offsets) - overlaps),
            }
        )
