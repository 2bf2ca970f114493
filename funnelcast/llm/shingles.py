"""Word shingle sets ordered by ascending frequency, and exact overlap computation between two sets.

A shingle is encoded as a positive 64-bit integer: its frequency level in the high bits, followed by 57 bits of its
hash. Sorting these integers puts rare shingles first, in the same order for every document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelcast.llm.batches import slices, sum_arrays
from funnelcast.llm.words import hash_ngrams, hash_strings, split_words
from funnelcast.runtime import Batches

HASH_BITS = 57
_SUFFIX_FILTER_DEPTH = 2
# At a higher load factor, collisions mask passages shared by a few dozen documents, which all become candidate pairs.
_TEXT_BYTES_PER_COUNTER = 512
_MIN_COUNTER_BITS, _MAX_COUNTER_BITS = 22, 27


def choose_counter_bits(text_bytes: int) -> int:
    """Return the number of index bits that keeps the frequency table's load factor steady as the corpus grows."""
    return min(
        max((text_bytes // _TEXT_BYTES_PER_COUNTER).bit_length(), _MIN_COUNTER_BITS),
        _MAX_COUNTER_BITS,
    )


def compute_frequency_levels(
    docs: DataFrame, width: int, counter_bits: int
) -> np.ndarray:
    """Estimate shingle document frequencies with hashed counters and return each counter's frequency level.

    The level is the log2 of the count above the collision noise. Any fixed ordering yields the same matches, so
    collisions affect performance but not correctness. The same holds for per-task counters saturating at 16 bits.
    """
    n_counters = 1 << counter_bits

    def count_shingles(batches: Batches) -> np.ndarray:
        counters = np.zeros(n_counters, np.uint16)
        for batch in slices(batches):
            shingles = np.concatenate(build_shingle_sets(batch["text"], width))
            indices, counts = np.unique(
                (shingles & (n_counters - 1)).astype(np.min_scalar_type(n_counters)),
                return_counts=True,
            )
            counters[indices] = np.minimum(
                counters[indices] + counts, np.iinfo(np.uint16).max
            )
        return counters

    def compute_levels(counters: np.ndarray) -> np.ndarray:
        median_count = np.median(counters)
        return np.ceil(
            np.log2(
                np.maximum(counters - int(median_count + 3 * np.sqrt(median_count)), 1)
            )
        ).astype(np.uint8)

    return sum_arrays(
        docs.select("text"), count_shingles, n_counters, np.uint16, compute_levels
    )


def build_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles of lowercased words, rarest first if ``levels`` is given."""
    words = split_words(texts, lower=True)
    hashes, offsets = hash_ngrams(
        hash_strings(words.vocabulary)[words.codes], words.offsets, width
    )
    shingles = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    if levels is not None:
        shingles |= levels[shingles & (len(levels) - 1)].astype(np.int64) << HASH_BITS
    is_text_start = np.zeros(len(shingles) + 1, bool)
    is_text_start[offsets] = True
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = np.flatnonzero(
        is_text_start[:-1] | (shingles != np.roll(shingles, 1))
    )
    return np.split(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets[1:-1])
    )


def verified_overlap(
    left: np.ndarray, right: np.ndarray, left_cut: int, right_cut: int, needed: int
) -> int:
    """Return the intersection size of two sorted sets, or 0 if the suffix filter proves it is below ``needed``.

    ``left_cut`` and ``right_cut`` must point just past a shingle common to both sets.
    """
    prefix_overlap = _intersection_size(left[:left_cut], right[:right_cut])
    left, right = left[left_cut:], right[right_cut:]
    if prefix_overlap + _overlap_bound(left, right, _SUFFIX_FILTER_DEPTH) < needed:
        return 0
    return prefix_overlap + _intersection_size(left, right)


def _overlap_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound: split at the median of ``right`` and sum each side's smaller size."""
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    right_mid = len(right) // 2
    left_split = int(left.searchsorted(right[right_mid]))
    pivot_match = int(left_split < len(left) and left[left_split] == right[right_mid])
    bound_below_pivot = _overlap_bound(left[:left_split], right[:right_mid], depth - 1)
    return (
        bound_below_pivot
        + pivot_match
        + _overlap_bound(
            left[left_split + pivot_match :], right[right_mid + 1 :], depth - 1
        )
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))
