"""Merge the suffix arrays of a host's shards, so that classification uses host-wide counts at any host size.

Each shard also acts as the reducer for one range of the host's keys. A shard sends its sorted keys and their counts
to the reducers and receives host-wide totals in the same order. It can then send updated counts without resending the
keys. All payloads are packed, and no task holds more than about one shard's worth of data.

Most text occurs only once. An initial exchange of short anchors filters out most of that text, so only the remainder
needs its suffixes sorted and its keys shuffled.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from funnelcast.llm.batches import lengths_to_offsets, runs
from funnelcast.llm.html_blocks import ColumnarPage, deserialize_pages
from funnelcast.llm.packed import pack, unpack
from funnelcast.llm.repeats import (
    BoilerplateRules,
    ShardSummary,
    TokenStream,
    BlockRepeatStats,
)
from funnelcast.runtime import enable_pickle_by_value

# Columns of a message to a shard. ``site`` is a hash of the host, and ``size_bits`` is the log of its size in bytes.
_HOST_COLUMNS = ["site", "n_shards", "size_bits"]
_MESSAGE_SCHEMA = "site binary, n_shards bigint, size_bits int, shard bigint, sender bigint, arrays array<binary>"
# Sentinel sender id for state that a shard saves for its own later steps.
_SELF_SENDER_ID = -1
# Key bits in addition to ``size_bits``. Anchor collisions only cost time; about one run in 2^24 collides.
_ANCHOR_BITS, _RUN_BITS = 1, 21
_SLOT_KEY_BITS = 33


class ShardPages(NamedTuple):
    """A shard's distinct pages in deterministic order, whether each is counted here, and each row's page index."""

    pages: list[ColumnarPage]
    is_counted: np.ndarray
    of_rows: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "ShardPages":
        _, first_indices, page_indices = np.unique(
            rows["page"].to_numpy(False), return_index=True, return_inverse=True
        )
        is_counted = np.bincount(page_indices, rows["is_counted"].to_numpy(False)) > 0
        return cls(
            deserialize_pages(rows["content"].take(first_indices).to_pylist()),
            is_counted,
            page_indices,
        )


def classify_shards(
    pages_df: DataFrame,
    rules: BoilerplateRules,
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Classify blocks using host-wide counts, then apply ``finalize`` to each shard's rows and block labels.

    Labels follow the block order of the shard's ``ShardPages``. All steps form a single plan in which Spark
    shuffles the pages once and reads that shuffle three times.
    """

    def emit_anchor_counts(rows: pa.Table) -> pa.Table:
        n_bits = _key_bits(rows, _ANCHOR_BITS)
        anchors, _ = TokenStream(*ShardPages.of(rows)[:2], rules.min_run).anchors(
            n_bits
        )
        return _build_count_messages(
            rows, *np.unique(anchors, return_counts=True), n_bits
        )

    def emit_run_counts(rows: pa.Table, replies: pa.Table) -> pa.Table:
        stream = TokenStream(*ShardPages.of(rows)[:2], rules.min_run)
        n_bits = _key_bits(rows, _RUN_BITS)
        anchors, n_runs = stream.anchors(_key_bits(rows, _ANCHOR_BITS))
        may_repeat = np.repeat(
            _concat_payloads(replies)[np.unique(anchors, return_inverse=True)[1]] > 1,
            n_runs,
        )
        keys, summary = stream.keyed(stream.outline(may_repeat), n_bits)
        return _build_count_messages(
            rows, keys, summary.holders(), n_bits, kept=summary
        )

    def recount_originals(state: pa.Table, replies: pa.Table) -> pa.Table:
        summary = ShardSummary(*_unpack_shard_state(state))
        return _build_replies(
            replies,
            summary.holders(summary.originals(_concat_payloads(replies), rules)),
        )

    def emit_slot_counts(state: pa.Table, replies: pa.Table) -> pa.Table:
        repeat_stats = ShardSummary(*_unpack_shard_state(state)).verdicts(
            _concat_payloads(replies), rules
        )
        return _build_count_messages(
            state, *repeat_stats.slot_words(), _SLOT_KEY_BITS, kept=repeat_stats
        )

    def classify_blocks(state: pa.Table, replies: pa.Table) -> pa.Table:
        labels = BlockRepeatStats(*_unpack_shard_state(state)).kinds(
            _concat_payloads(replies), rules
        )
        return _build_messages(
            state, [state["shard"][0].as_py()], [[labels]], _SELF_SENDER_ID
        )

    enable_pickle_by_value()
    runs_df = _apply_per_shard(
        emit_run_counts,
        pages_df,
        _apply_per_shard(_sum_counts, _apply_per_shard(emit_anchor_counts, pages_df)),
    )
    recounts_df = _apply_to_shard_state(
        recount_originals, runs_df, _apply_per_shard(_sum_counts, runs_df)
    )
    slots_df = _apply_to_shard_state(
        emit_slot_counts,
        runs_df,
        _apply_per_shard(_sum_updated_counts, runs_df, recounts_df),
    )
    labels_df = _apply_to_shard_state(
        classify_blocks, slots_df, _apply_per_shard(_sum_counts, slots_df)
    )
    return _apply_per_shard(
        lambda rows, state: finalize(rows, *_unpack_shard_state(state)),
        pages_df,
        labels_df,
        schema,
    )


def _apply_per_shard(
    func: Callable,
    df: DataFrame,
    messages_df: DataFrame | None = None,
    schema: str = _MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each shard's rows, cogrouped with its incoming messages if provided."""

    def group_by_shard(input_df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when cogrouping with a derived DataFrame.
        return input_df.toDF(*input_df.columns).groupBy("site", "shard")

    return (
        group_by_shard(df)
        if messages_df is None
        else group_by_shard(df).cogroup(group_by_shard(messages_df))
    ).applyInArrow(func, schema)


def _apply_to_shard_state(
    func: Callable, posted: DataFrame, replies_df: DataFrame
) -> DataFrame:
    """Apply ``func`` to each shard's saved state and replies. Shards without pages only reduce, and are skipped."""

    def apply_if_has_state(state: pa.Table, messages: pa.Table) -> pa.Table:
        return (
            func(state, messages)
            if _SELF_SENDER_ID in state["sender"].to_pylist()
            else _build_messages(state, [], [])
        )

    return _apply_per_shard(apply_if_has_state, posted, replies_df)


def _build_count_messages(
    rows: pa.Table,
    keys: np.ndarray,
    counts: np.ndarray,
    n_bits: int,
    kept: Sequence[np.ndarray] = (),
) -> pa.Table:
    """Build a message of counts and delta-encoded sorted keys per key range, plus a state message with ``kept``."""
    range_ids, key_offsets = np.divmod(
        keys, (1 << n_bits) // rows["n_shards"][0].as_py() + 1
    )
    payloads = [
        (counts[start:end], np.diff(key_offsets[start:end], prepend=0))
        for start, end in runs(range_ids)
    ]
    state_message = _build_messages(
        rows, [rows["shard"][0].as_py()], [kept], _SELF_SENDER_ID
    )
    return pa.concat_tables(
        [_build_messages(rows, np.unique(range_ids), payloads), state_message]
    )


def _sum_counts(posted: pa.Table) -> pa.Table:
    return _sum_updated_counts(posted, posted)


def _sum_updated_counts(posted: pa.Table, counted: pa.Table) -> pa.Table:
    """Sum the counts in ``counted`` by the keys in ``posted``, and reply to each sender with its keys' totals."""
    keys = np.concatenate(
        [np.empty(0, np.int64), *map(np.cumsum, _unpack_payloads(posted, 1))]
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    return _build_replies(
        counted,
        np.bincount(key_indices, _concat_payloads(counted)).astype(np.int64)[
            key_indices
        ],
    )


def _build_replies(messages: pa.Table, numbers: np.ndarray) -> pa.Table:
    """Split ``numbers`` into one reply per sender, matching the length of that sender's payload."""
    end_offsets = lengths_to_offsets(list(map(len, _unpack_payloads(messages))))[1:]
    return _build_messages(
        messages,
        _get_peer_messages(messages)["sender"].to_numpy(),
        list(zip(np.split(numbers, end_offsets)[:-1])),
    )


def _build_messages(
    rows: pa.Table,
    recipients: Sequence[int],
    payloads: Sequence[Sequence],
    sender: int | None = None,
) -> pa.Table:
    messages = (
        rows.select([*_HOST_COLUMNS, "shard"])
        .take(np.zeros(len(recipients), int))
        .rename_columns([*_HOST_COLUMNS, "sender"])
    )
    if sender is not None:
        messages = messages.set_column(
            len(_HOST_COLUMNS), "sender", pa.repeat(sender, len(recipients))
        )
    arrays = pa.array(
        [list(map(pack, payload)) for payload in payloads], pa.list_(pa.binary())
    )
    return messages.add_column(
        len(_HOST_COLUMNS), "shard", pa.array(recipients, pa.int64())
    ).append_column("arrays", arrays)


def _get_peer_messages(messages: pa.Table) -> pa.Table:
    return messages.filter(pc.not_equal(messages["sender"], _SELF_SENDER_ID)).sort_by(
        "sender"
    )


def _unpack_payloads(messages: pa.Table, array_index: int = 0) -> list[np.ndarray]:
    return [
        unpack(arrays[array_index].as_py())
        for arrays in _get_peer_messages(messages)["arrays"]
    ]


def _concat_payloads(messages: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *_unpack_payloads(messages)])


def _unpack_shard_state(messages: pa.Table) -> list[np.ndarray]:
    return list(
        map(
            unpack,
            messages["arrays"][
                pc.index(messages["sender"], _SELF_SENDER_ID).as_py()
            ].as_py(),
        )
    )


def _key_bits(rows: pa.Table, extra_bits: int) -> int:
    return min(rows["size_bits"][0].as_py() + extra_bits, 62)
