"""Find the shingles shared by multiple prefixes, which is the largest shuffle in a prefix join.

Nearly all prefix shingles occur in only one set and are dropped right after that shuffle. Postings are therefore
shuffled as one packed binary value per shingle bucket, and only the retained postings are expanded into rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.batches import flatten_list_array, groups, spans
from funnelcast.llm.lookups import get_column_type
from funnelcast.llm.shingles import HASH_BITS
from funnelcast.runtime import Batches, map_batches, stored

# Shingles at or above this value occur in over 512 documents. They are salted across buckets and always retained.
_HOT_SHINGLE = 10 << HASH_BITS
_BUCKET_POSTINGS = 1 << 20
_MIN_BUCKETS = 1021
_POSTING_DTYPE = np.dtype(
    [
        ("gram", np.int64),
        ("key", np.int64, 2),
        ("size", np.int32),
        ("position", np.int32),
    ]
)


def build_members_and_postings(
    docs: DataFrame, extract_prefixes: Callable[[Batches], Batches], max_postings: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id``, ``key`` and ``size``, and the distinct postings of grams shared between sets.

    ``extract_prefixes`` maps batches of ``docs`` to those three columns plus the prefix ``grams``, at most
    ``max_postings`` in total. That bound is only used to choose enough buckets for each to fit in memory.
    """
    n_buckets = max(_MIN_BUCKETS, max_postings // _BUCKET_POSTINGS)

    def pack_postings(batches: Batches) -> Batches:
        for prefixes in extract_prefixes(batches):
            yield from _align_batch_schemas(
                prefixes.drop_columns("grams"),
                _pack_postings_by_bucket(prefixes, n_buckets),
            )

    def merge_postings(batches: Batches) -> Batches:
        for bucket_batches in groups(batches, "bucket"):
            packed = []
            for batch in bucket_batches:
                packed += batch["postings"].drop_null().to_pylist()
                members = batch.select(["id", "key", "size"]).filter(
                    batch["postings"].is_null()
                )
                yield from _align_batch_schemas(
                    members, _postings_to_batch(np.empty(0, _POSTING_DTYPE))
                )
            yield from _align_batch_schemas(
                members[:0],
                _postings_to_batch(
                    _filter_shared_postings(
                        np.frombuffer(b"".join(packed), _POSTING_DTYPE)
                    )
                ),
            )

    # Member rows come from the same pass over the texts, so they are shuffled along with the postings.
    member_schema = f"id {get_column_type(docs, 'id')}, key binary, size bigint"
    packed_df = map_batches(
        docs, pack_postings, f"{member_schema}, bucket bigint, postings binary"
    )
    bucketed_df = packed_df.withColumn(
        "bucket", F.expr(f"coalesce(bucket, pmod(xxhash64(id, key), {n_buckets}))")
    )
    partitioned_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    merged_df = stored(
        map_batches(
            partitioned_df,
            merge_postings,
            f"{member_schema}, gram bigint, position int",
        )
    )
    return merged_df.filter("gram IS NULL").select(
        "id", "key", "size"
    ), merged_df.filter("gram IS NOT NULL").drop("id")


def _pack_postings_by_bucket(
    prefixes: pa.RecordBatch, n_buckets: int
) -> pa.RecordBatch:
    """Pack the ``postings`` of a batch's distinct sets by ``bucket``. Equal postings always get the same bucket."""
    distinct_sets = prefixes.take(
        pc.index_in(prefixes["key"].unique().drop_null(), prefixes["key"])
    )
    grams, offsets = flatten_list_array(distinct_sets["grams"])
    keys = np.frombuffer(b"".join(distinct_sets["key"].to_pylist()), np.int64).reshape(
        -1, 2
    )
    lengths = np.diff(offsets)
    postings = np.empty(len(grams), _POSTING_DTYPE)
    postings["gram"], postings["position"] = grams, spans(0, lengths)
    postings["key"], postings["size"] = keys.repeat(lengths, axis=0), distinct_sets[
        "size"
    ].to_numpy().repeat(lengths)
    buckets = (
        np.where(grams < _HOT_SHINGLE, grams, grams ^ postings["key"][:, 0]) % n_buckets
    )
    order = np.argsort(buckets)
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    packed = [chunk.tobytes() for chunk in np.split(postings.take(order), starts)[1:]]
    return pa.record_batch(
        {"bucket": bucket_ids, "postings": pa.array(packed, pa.binary())}
    )


def _filter_shared_postings(postings: np.ndarray) -> np.ndarray:
    """Deduplicate a bucket's postings and drop rare grams unique to one set. A prefilter keeps the full sort small."""
    postings = _drop_singleton_grams(postings.take(np.argsort(postings["gram"])))
    postings = postings.take(np.lexsort((*postings["key"].T, postings["gram"])))
    return _drop_singleton_grams(
        np.delete(postings, np.flatnonzero(postings[1:] == postings[:-1]))
    )


def _drop_singleton_grams(sorted_postings: np.ndarray) -> np.ndarray:
    is_repeat = np.diff(sorted_postings["gram"], prepend=-1, append=-1) == 0
    return sorted_postings.compress(
        is_repeat[:-1] | is_repeat[1:] | (sorted_postings["gram"] >= _HOT_SHINGLE)
    )


def _postings_to_batch(postings: np.ndarray) -> pa.RecordBatch:
    keys = pa.Array.from_buffers(
        pa.binary(16), len(postings), [None, pa.py_buffer(postings["key"].tobytes())]
    )
    return pa.record_batch(
        {
            "key": keys.cast(pa.binary()),
            "size": postings["size"].astype(np.int64),
            "gram": postings["gram"],
            "position": postings["position"],
        }
    )


def _align_batch_schemas(*batches: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Align the batches to the union of their schemas, filling missing columns with nulls."""
    return pa.concat_tables(
        map(pa.table, batches), promote_options="default"
    ).to_batches()
