"""Co-locate all occurrences of each n-gram, for all n-gram lengths at once and at a fixed cost per token.

A window is a token plus the tokens preceding it, so its suffixes are the n-grams ending at that token. Windows are
bucketed by their shortest suffix that is not a hot key, so all occurrences of that suffix, and of any longer one,
land in the same bucket. The shorter suffixes are the few hot keys, whose windows are spread over many buckets.

Windows are packed for the shuffle, with frequent tokens encoded by rank, at about seven bytes per four tokens.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.batches import groups, runs
from funnelcast.llm.packed import pack, unpack
from funnelcast.llm.words import hash_strings, mix64, split_words
from funnelcast.runtime import Batches, map_batches

# Every text is followed by END and BREAK. BREAK is a separator, not a token, and stops n-grams from spanning texts.
END, BREAK = 0, 1
ROUTING_HASH_MASK = (1 << 31) - 1
MAX_RANKED_TOKENS = 15 * (1 << 16) - 2

# A symbol is encoded as a lead byte plus trailing bytes. Maps the start of each lead byte range to the trailing size.
_TRAILING_BYTES_BY_LEAD = {0: 0, 192: 1, 240: 2, 255: 8}

_WINDOWS_IN_MEMORY = 1 << 19
# Hashing and lookups need several times the memory of the windows themselves, so they run in chunks of about this size.
_WINDOWS_AT_ONCE = 1 << 15
# A task partitions its windows into at most this many rows at a time. More buckets require extra shuffle stages.
_FAN_OUT = 4096


class Windows(NamedTuple):
    """Token windows. ``symbols[k, i]`` is ``k`` positions before the end of window ``i``, from text ``rows[i]``."""

    symbols: np.ndarray
    rows: np.ndarray


def longer_keys(keys: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Return the 64-bit keys of the n-grams with one token prepended. A unigram's key is its token hash."""
    return mix64(mix64(~keys.view(np.uint64)) + earlier.view(np.uint64)).view(np.int64)


def compute_suffix_keys(tokens: np.ndarray) -> list[np.ndarray]:
    """Return the key of each window's suffix, for every suffix length starting at 1."""
    return list(accumulate(tokens, longer_keys))


class Router:
    """Routes windows to buckets using frequency-ranked token hashes and hot n-gram keys. Neither affects results.

    A symbol is a token's rank if it has one, otherwise its hash.
    """

    def __init__(
        self, ranked_hashes: np.ndarray, crowded: np.ndarray, width: int
    ) -> None:
        self._ranked = np.r_[END, BREAK, ranked_hashes[ranked_hashes != END]]
        self.crowded = pd.Index(crowded)
        self.width = width

    def windows(self, texts: pa.Array, row_ids: np.ndarray) -> Windows:
        """Build one window per ASCII-lowercased word and one per end-of-text token."""
        words = split_words(texts, lower=True)
        hashes = hash_strings(words.vocabulary).view(np.int64)
        # Arrow's pool would otherwise retain the memory used for tokenizing, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        symbols = self._symbols_of(hashes)[words.codes]
        stream = np.insert(
            symbols, np.repeat(words.offsets[1:], 2), np.tile([END, BREAK], len(texts))
        )
        padded = np.r_[np.full(self.width, BREAK), stream]
        is_token = stream != BREAK
        shifted = np.empty((self.width, np.count_nonzero(is_token)), np.int64)
        for lag in range(self.width):
            shifted[lag] = padded[self.width - lag : len(padded) - lag][is_token]
        return Windows(shifted, np.repeat(row_ids, np.diff(words.offsets) + 1))

    def tokens(self, symbols: np.ndarray) -> np.ndarray:
        """Decode symbols to token hashes."""
        return np.where(
            symbols.view(np.uint64) < len(self._ranked),
            self._ranked.take(symbols, mode="clip"),
            symbols,
        )

    def is_crowded(self, keys: np.ndarray) -> np.ndarray:
        return self.crowded.get_indexer(keys) >= 0

    def homes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the routing hash that determines each window's bucket, or -1 if all its suffixes are hot keys."""
        keys = self.tokens(symbols[0])
        routing_hashes = keys & ROUTING_HASH_MASK
        pending = np.arange(len(keys))
        for preceding in symbols[1:]:
            hot_indices = np.flatnonzero(self.is_crowded(keys))
            pending = pending[hot_indices]
            keys = longer_keys(keys[hot_indices], self.tokens(preceding[pending]))
            routing_hashes[pending] = keys & ROUTING_HASH_MASK
        routing_hashes[pending[self.is_crowded(keys)]] = -1
        return routing_hashes

    def deal(self, parts: Iterable[Windows], n_buckets: int, reach: int) -> Batches:
        """Partition and pack ``windows`` by ``bucket``, the index of a range of ``reach`` consecutive buckets."""
        # Unlike a loop, ``map`` releases each batch before the next one is built.
        return map(
            partial(self._deal_lot, n_buckets=n_buckets, reach=reach),
            _rebatch_windows(parts, _WINDOWS_IN_MEMORY),
        )

    def unpack(self, column: pa.Array) -> Iterator[Windows]:
        """Yield the decoded windows of each non-empty packed row."""
        for row in column.filter(is_non_empty(column)):
            packed_row_deltas, packed_leads, *trailing_buffers = row.as_py()
            leads = unpack(packed_leads, np.uint8)
            symbols = leads.astype(np.int64)
            for (first_lead, size, indices), buffer in zip(
                _find_multibyte_symbols(leads), trailing_buffers
            ):
                symbols[indices] = (
                    symbols[indices] - first_lead << 8 * size
                ) + np.frombuffer(buffer, f"<u{size}").astype(int)
            yield Windows(
                symbols.reshape(self.width, -1), unpack(packed_row_deltas).cumsum()
            )

    def symbols(self, columns: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the symbols of all packed windows in bounded chunks, regardless of the size of each packed row."""
        for batch in _rebatch_windows(
            (windows for column in columns for windows in self.unpack(column)),
            _WINDOWS_AT_ONCE,
        ):
            yield from split_into_chunks(batch.symbols)

    def _symbols_of(self, hashes: np.ndarray) -> np.ndarray:
        """Encode hashes as symbols. Binary search needs a third of a hash table's memory and is fast on sorted input."""
        (sorted_hashes, ranks), order, symbols = (
            self._by_hash,
            np.argsort(hashes),
            hashes.copy(),
        )
        indices = np.minimum(
            sorted_hashes.searchsorted(hashes[order]), len(sorted_hashes) - 1
        )
        is_ranked = sorted_hashes[indices] == hashes[order]
        symbols[order[is_ranked]] = ranks[indices[is_ranked]]
        return symbols

    def _deal_lot(self, batch: Windows, n_buckets: int, reach: int) -> pa.RecordBatch:
        buckets = self._buckets(batch.symbols, n_buckets, reach)
        order = np.argsort(buckets, kind="stable")
        indices_by_bucket = [order[start:end] for start, end in runs(buckets[order])]
        packed = [
            self._pack(batch.symbols.take(indices, axis=1).ravel(), batch.rows[indices])
            for indices in indices_by_bucket
        ]
        return pa.record_batch(
            {
                "bucket": [int(buckets[indices[0]]) for indices in indices_by_bucket],
                "windows": packed,
            }
        )

    def _buckets(self, symbols: np.ndarray, n_buckets: int, reach: int) -> np.ndarray:
        routing_hashes = np.concatenate(
            [self.homes(chunk) for chunk in split_into_chunks(symbols)]
        )
        unrouted = np.flatnonzero(routing_hashes < 0)
        routing_hashes[unrouted] = routing_hashes.max() + np.arange(len(unrouted))
        return (routing_hashes % n_buckets // reach).astype(
            np.min_scalar_type(n_buckets)
        )

    def _pack(self, symbols: np.ndarray, row_ids: np.ndarray) -> list[bytes]:
        leads = self._leads.take(
            np.minimum(symbols.view(np.uint64), len(self._ranked)).view(np.int64)
        )
        trailing_buffers = (
            symbols[indices].astype(f"<u{size}").tobytes()
            for _, size, indices in _find_multibyte_symbols(leads)
        )
        return [pack(np.diff(row_ids, prepend=0)), pack(leads), *trailing_buffers]

    @cached_property
    def _leads(self) -> np.ndarray:
        """The lead byte of each rank's shortest encoding, followed by the lead byte for a raw hash."""
        ranks = np.arange(len(self._ranked), dtype=np.int32)
        limits = list(_TRAILING_BYTES_BY_LEAD)[1:]
        leads = [
            first_lead + (ranks >> 8 * size)
            for first_lead, size in _TRAILING_BYTES_BY_LEAD.items()
        ][:-1]
        return np.r_[
            np.select(list(map(np.less, leads, limits)), leads), limits[-1]
        ].astype(np.uint8)

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """The ranked hashes in ascending order, and their ranks."""
        ranks = np.argsort(self._ranked)
        return self._ranked[ranks], ranks.astype(np.int32)


def get_bucket_spans(n_buckets: int) -> list[int]:
    """Return the number of buckets per row after the initial partitioning and each shuffle stage; the last is 1."""
    return (
        [1]
        if n_buckets <= _FAN_OUT
        else [
            *(_FAN_OUT * span for span in get_bucket_spans(-(-n_buckets // _FAN_OUT))),
            1,
        ]
    )


def shuffle_to_buckets(
    packed_df: DataFrame, get_router: Callable[[], Router], n_buckets: int
) -> DataFrame:
    """Repartition until each row covers one bucket. Other columns are null except in pass-through rows without windows."""
    current_span, *remaining_spans = get_bucket_spans(n_buckets)
    for span in remaining_spans:

        def rebucket(batches: Batches, reach: int = span) -> Batches:
            for parts in groups(batches, "bucket"):
                passthrough = []

                def extract_windows(part: pa.RecordBatch) -> Iterator[Windows]:
                    passthrough.append(part.filter(part["windows"].is_null()))
                    return get_router().unpack(part["windows"])

                for batch in get_router().deal(
                    (windows for part in parts for windows in extract_windows(part)),
                    n_buckets,
                    reach,
                ):
                    yield align_to_schema(batch, passthrough[0].schema)
                yield from passthrough

        salted_df = packed_df.withColumn(
            "lane", F.pmod(F.xxhash64("windows"), F.lit(current_span))
        ).repartition("bucket", "lane")
        packed_df = map_batches(
            salted_df.sortWithinPartitions("bucket").drop("lane"),
            rebucket,
            packed_df.schema,
        )
        current_span = span
    return packed_df


def split_into_chunks(windows: np.ndarray) -> list[np.ndarray]:
    """Split an array with one column or element per window into views small enough for hashing and lookups."""
    return np.array_split(
        windows, max(windows.shape[-1] // _WINDOWS_AT_ONCE, 1), axis=-1
    )


def is_non_empty(column: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the non-empty lists."""
    return np.diff(column.offsets.to_numpy()) > 0


def align_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Project the batch onto ``schema``, filling missing columns with nulls."""
    columns = dict(zip(batch.schema.names, batch.columns))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(len(batch), field.type)) for field in schema],
        schema,
    )


def _find_multibyte_symbols(leads: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the first lead byte, trailing byte count and matching indices for each multibyte encoding."""
    for start, end in pairwise([*list(_TRAILING_BYTES_BY_LEAD)[1:], 256]):
        yield start, _TRAILING_BYTES_BY_LEAD[start], np.flatnonzero(
            (leads >= start) & (leads < end)
        )


def _rebatch_windows(parts: Iterable[Windows], min_windows: int) -> Iterator[Windows]:
    """Yield batches of at least ``min_windows`` (except the last), keeping no reference to a yielded batch."""
    remaining = iter(parts)

    def read_next_batch() -> Windows | None:
        buffered, n_buffered = [], 0
        for part in remaining:
            buffered.append(part)
            if (n_buffered := n_buffered + len(part.rows)) >= min_windows:
                break
        return Windows(*map(np.hstack, zip(*buffered))) if n_buffered else None

    return iter(read_next_batch, None)
