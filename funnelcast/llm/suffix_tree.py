"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus one end token per text. The root holds their
smoothed unigram distribution. A longer context becomes a state only if its next-token distribution diverges
significantly from that of its suffix. Each token is scored by the longest state that ends just before it.

An n-gram becomes a node if it occurs at least ``min_count`` times, regardless of corpus size, so the tree grows with
the corpus and is kept as a DataFrame. Counting and scoring each shuffle every token's window once, to the bucket that
holds all its nodes, so the cost per token is constant at any scale. N-grams are also identified by hash.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from math import inf, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelcast.functions.sql import aliased_columns, sums
from funnelcast.llm.batches import groups, in_small_batches, to_list_array, slices
from funnelcast.llm.lookups import get_column_type
from funnelcast.llm.windows import (
    BREAK,
    END,
    ROUTING_HASH_MASK,
    MAX_RANKED_TOKENS,
    Router,
    Windows,
    split_into_chunks,
    is_non_empty,
    longer_keys,
    get_bucket_spans,
    shuffle_to_buckets,
    compute_suffix_keys,
    align_to_schema,
)
from funnelcast.llm.words import hash_strings, split_words
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import (
    Batches,
    map_batches,
    once_per_worker,
    stored,
    stores_result,
    union_all,
)

_TOKENS_PER_BUCKET, _MIN_BUCKETS = 1 << 21, 64
# Minimum sample count for an n-gram to be a hot key, and the maximum number of hot keys. Hot keys are broadcast.
_CROWDED_IN_SAMPLE, _MAX_CROWDED = 32, 1 << 21
_SLICES_PER_BATCH = 4
_SUM_COLUMNS = ("n_tokens", "n_known", "lift", "gain")


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing parameters for the suffix tree.

    A state is interpolated with its suffix, which gets a weight of ``parent_share``, or more when the state's count
    is small relative to ``prior_count``. A state is retained if its likelihood-ratio statistic exceeds
    ``min_divergence`` per listed successor.

    The last two settings affect only performance. A tree with at most ``broadcast_nodes`` nodes is broadcast to avoid
    shuffling the windows. One in ``sample_every`` windows is sampled to detect hot keys that would skew a bucket.
    """

    max_context: int = 3
    min_count: int = 4
    min_divergence: float = 4.0
    pseudo_count: float = 0.1
    parent_share: float = 0.2
    prior_count: float = 10.0
    broadcast_nodes: int = 1 << 20
    sample_every: int = 4096


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree: the materialized ``root`` (``key`` and ``count`` per training token) and the ``nodes`` below it.

    Each node also has a ``length`` and the key of its ``suffix``. ``escape`` is the log10 backoff weight for unlisted
    successors. ``step`` is the log10 probability of the node's last token minus its backoff estimate. Every
    occurrence of a node therefore adds both to the text's unigram score.
    ``home`` determines which bucket the ``router`` sends the node's windows to, except for the hot keys in ``crowded``.
    """

    root: DataFrame
    n_tokens: int
    n_distinct: int
    nodes: DataFrame
    crowded: np.ndarray
    router: Callable[[], Router]
    settings: TreeSettings


@in_small_batches
def fit_suffix_tree(
    docs: DataFrame, text_column: str = "text", settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit the tree from exact n-gram counts, in two passes over the texts.

    A null text is treated as empty and contributes only its end token. Duplicate rows are counted each time.
    Empty input produces a tree with only the root.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    width = settings.max_context + 1
    key_counts = stored(_count_tokens(texts, width, settings.sample_every))
    root, sample = (
        key_counts.where(condition).drop("is_sample")
        for condition in ("NOT is_sample", "is_sample")
    )
    n_tokens, n_distinct = root.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    hot_keys = _get_most_common_keys(
        sample.where(F.col("count") >= _CROWDED_IN_SAMPLE), _MAX_CROWDED
    )
    router = once_per_worker(
        docs.sparkSession,
        partial(
            Router, _get_most_common_keys(root, MAX_RANKED_TOKENS), hot_keys, width
        ),
    )
    unigram_prob = (F.col("count") + settings.pseudo_count) / (
        n_tokens + settings.pseudo_count * (n_distinct + 1)
    )

    @stores_result
    def build_nodes() -> DataFrame:
        ngrams = _count_sequences(
            texts, router, _get_bucket_count(n_tokens), settings.min_count
        )
        level = root.where(F.col("count") >= settings.min_count).select(
            "*",
            unigram_prob.alias("smoothed"),
            unigram_prob.alias("unsmoothed"),
            *aliased_columns(
                suffix="bigint(NULL)", step="0d", home=f"int(key & {ROUTING_HASH_MASK})"
            ),
        )
        levels = []
        for length in range(1, width + 1):
            nodes = level.select(
                "key", "suffix", "count", "step", "home", F.lit(length).alias("length")
            )
            if length < width:
                states, level = _estimate_level(
                    level,
                    ngrams.where(f"length = {length + 1}").drop("length"),
                    settings,
                )
                nodes = nodes.join(
                    states.selectExpr("context AS key", "`escape`"), "key", "left"
                )
            levels.append(
                nodes if length < width else nodes.withColumn("escape", F.lit(0.0))
            )
        return union_all(*levels).fillna({"escape": 0.0})

    return SuffixTree(
        root, n_tokens, n_distinct, build_nodes(), hot_keys, router, settings
    )


@in_small_batches
@stores_result
def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each text's log10 probability under the full tree (``score``) and under its root alone (``base_score``).

    Also returns the id, ``n_tokens``, and ``n_known``, the number of tokens seen in training. Out-of-vocabulary tokens
    share one symbol. A null or blank text consists of just the end token. Each row is scored independently, even if
    its id is null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame. Row ids are
    assigned in read order, so pass a scan or a materialized DataFrame whose order is stable across task retries.
    """
    pseudo_count = tree.settings.pseudo_count
    rare_tokens = tree.root.where(F.col("count") < tree.settings.min_count)
    known = union_all(
        tree.nodes.select(
            "key",
            "home",
            *aliased_columns(
                token_count="if(length = 1, count, 0)", gain="step + `escape`"
            ),
        ),
        rare_tokens.select(
            "key",
            *aliased_columns(
                home=f"int(key & {ROUTING_HASH_MASK})", token_count="count", gain="0d"
            ),
        ),
    ).where("token_count > 0 OR gain != 0")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    schema_ddl = f"row bigint, id {get_column_type(texts, 'id')}, n_tokens bigint, n_known bigint, lift double, gain double"
    score_fn = (
        _score_with_broadcast
        if known.count() <= tree.settings.broadcast_nodes
        else _score_by_bucket
    )
    # A token's lift is its unigram log10 probability minus that of an out-of-vocabulary token.
    oov_log_prob = log10(
        pseudo_count / (tree.n_tokens + pseudo_count * (tree.n_distinct + 1))
    )
    base_score = F.col("n_tokens") * oov_log_prob + F.col("lift")
    return score_fn(texts, known, tree, StructType.fromDDL(schema_ddl)).select(
        F.col("id").alias(id_column),
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


class _WindowScorer:
    """Scores windows against an in-memory lookup table of tokens and nodes."""

    def __init__(self, nodes: pa.Table, router: Router, pseudo_count: float) -> None:
        keys, first_indices = np.unique(nodes["key"].to_numpy(), return_index=True)
        # The trailing zero is the default for missing keys.
        counts, self._gains = (
            np.append(nodes[name].to_numpy()[first_indices], 0)
            for name in ("token_count", "gain")
        )
        self._keys = pd.Index(keys)
        self._lifts = np.log10(1 + counts / pseudo_count)
        self._router = router

    def sums(self, windows: Windows) -> pa.RecordBatch:
        """Aggregate ``_SUM_COLUMNS`` over each run of consecutive windows with the same ``row``."""
        suffix_indices = list(
            map(
                self._keys.get_indexer,
                compute_suffix_keys(self._router.tokens(windows.symbols)),
            )
        )
        run_starts = np.flatnonzero(np.diff(windows.rows, prepend=-1))
        ones = np.ones_like(windows.rows)
        metrics = (
            ones,
            ones * (suffix_indices[0] >= 0),
            self._lifts[suffix_indices[0]],
            sum(self._gains[indices] for indices in suffix_indices),
        )
        totals = (np.add.reduceat(metric, run_starts) for metric in metrics)
        return pa.record_batch(
            [windows.rows[run_starts], *totals], ["row", *_SUM_COLUMNS]
        )


def _score_with_broadcast(
    texts: DataFrame, known: DataFrame, tree: SuffixTree, schema: StructType
) -> DataFrame:
    router = tree.router
    pseudo_count = tree.settings.pseudo_count
    nodes = known.drop("home").toArrow()
    scorer = once_per_worker(
        texts.sparkSession, lambda: _WindowScorer(nodes, router(), pseudo_count)
    )

    def score_partition(batches: Batches) -> Batches:
        for batch in slices(batches):
            windows = router().windows(batch["text"], batch["row"].to_numpy())
            yield scorer().sums(windows).add_column(1, "id", batch["id"])

    return map_batches(texts, score_partition, schema)


def _score_by_bucket(
    texts: DataFrame, known: DataFrame, tree: SuffixTree, schema: StructType
) -> DataFrame:
    """Score with a shuffle: each bucket loads its own nodes and the broadcast hot nodes, then streams its windows.

    Document ids go through the same shuffle, as one list per batch with the batch's first row id as its ``key``.
    """
    spark = texts.sparkSession
    router = tree.router
    pseudo_count = tree.settings.pseudo_count
    n_buckets = max(
        _get_bucket_count(tree.n_tokens),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_keys = F.broadcast(spark.createDataFrame(pa.table({"key": tree.crowded})))
    hot_nodes = spark.sparkContext.broadcast(
        known.drop("home").join(hot_keys, "key", "left_semi").toArrow()
    )
    shuffle_schema = StructType.fromDDL(
        f"bucket bigint, windows array<binary>, key bigint, ids array<{get_column_type(texts, 'id')}>"
    )
    shuffle_arrow_schema = to_arrow_schema(shuffle_schema)
    output_arrow_schema = to_arrow_schema(schema)
    bucket_span = get_bucket_spans(n_buckets)[0]

    def route_windows(batches: Batches) -> Batches:
        id_batches = []

        def extract_windows(batch: pa.RecordBatch) -> Windows:
            first_row = batch["row"].to_numpy()[:1]
            ids = to_list_array(
                pa.concat_arrays([batch["id"]]), np.array([0, len(batch)])
            )
            id_batches.append(
                pa.record_batch(
                    {"bucket": -1 - first_row, "key": first_row.copy(), "ids": ids}
                )
            )
            return router().windows(batch["text"], batch["row"].to_numpy())

        for batch in chain(
            router().deal(
                map(extract_windows, slices(batches)), n_buckets, bucket_span
            ),
            id_batches,
        ):
            yield align_to_schema(batch, shuffle_arrow_schema)

    def score_partition(batches: Batches) -> Batches:
        for bucket_batches in groups(batches, "bucket"):
            nodes, scorer = [hot_nodes.value], None
            for batch in bucket_batches:
                nodes.append(
                    pa.table(batch.select(hot_nodes.value.column_names).drop_null())
                )
                for id_record in (
                    batch.select(["key", "ids"])
                    .filter(is_non_empty(batch["ids"]))
                    .to_struct_array()
                ):
                    ids = id_record["ids"].values
                    row_ids = id_record["key"].as_py() + np.arange(len(ids))
                    yield align_to_schema(
                        pa.record_batch({"row": row_ids, "id": ids}),
                        output_arrow_schema,
                    )
                for windows in router().unpack(batch["windows"]):
                    if scorer is None:
                        scorer = _WindowScorer(
                            pa.concat_tables(nodes, promote_options="default"),
                            router(),
                            pseudo_count,
                        )
                    yield align_to_schema(scorer.sums(windows), output_arrow_schema)

    bucketed_nodes = known.withColumn(
        "bucket", F.col("home").cast("bigint") % n_buckets
    ).drop("home")
    nodes_and_windows = union_all(
        bucketed_nodes,
        shuffle_to_buckets(
            map_batches(texts, route_windows, shuffle_schema), router, n_buckets
        ),
    )
    nodes_first = nodes_and_windows.repartition("bucket").sortWithinPartitions(
        "bucket", F.isnull("gain")
    )
    # Spark takes quadratic time to convert a long run of null lists to Arrow.
    without_null_lists = nodes_first.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("windows", "ids")}
    )
    by_row = map_batches(without_null_lists, score_partition, schema).groupBy("row")
    return by_row.agg(F.first("id", ignorenulls=True).alias("id"), *sums(*_SUM_COLUMNS))


def _get_bucket_count(n_tokens: int) -> int:
    return max(n_tokens // _TOKENS_PER_BUCKET, _MIN_BUCKETS)


def _count_tokens(texts: DataFrame, width: int, sample_every: int) -> DataFrame:
    """Count tokens by ``key``. Rows flagged ``is_sample`` instead count the suffixes of randomly sampled windows."""

    def count_partition(batches: Batches) -> Batches:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        remaining_slices = slices(batches)
        while batch_slices := list(islice(remaining_slices, _SLICES_PER_BATCH)):
            words = split_words(
                pa.concat_arrays([batch["text"] for batch in batch_slices]), lower=True
            )
            hashes = np.r_[hash_strings(words.vocabulary).view(np.int64), END]
            codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
            window_ends = rng.integers(
                len(codes), size=rng.binomial(len(codes), 1 / sample_every)
            )
            sampled_keys = compute_suffix_keys(
                hashes[codes.take(window_ends - np.arange(width)[:, None], mode="wrap")]
            )
            key_counts = {
                False: (hashes, np.bincount(codes)),
                True: np.unique(sampled_keys, return_counts=True),
            }
            for is_sample, (keys, counts) in key_counts.items():
                yield pa.record_batch(
                    {
                        "is_sample": np.full(len(keys), is_sample),
                        "key": keys,
                        "count": counts,
                    }
                )

    partial_counts = map_batches(
        texts, count_partition, "is_sample boolean, key bigint, count bigint"
    )
    return partial_counts.groupBy("is_sample", "key").agg(*sums("count"))


def _count_sequences(
    texts: DataFrame, router: Callable[[], Router], n_buckets: int, min_count: int
) -> DataFrame:
    """Count frequent n-grams of two or more tokens and return them with their ``context`` and ``suffix`` keys."""
    bucket_span = get_bucket_spans(n_buckets)[0]

    def route_windows(batches: Batches) -> Batches:
        windows = (
            router().windows(batch["text"], np.zeros(len(batch), np.int64))
            for batch in slices(batches)
        )
        return router().deal(windows, n_buckets, bucket_span)

    def count_partition(batches: Batches) -> Batches:
        for bucket_batches in groups(batches, "bucket"):
            yield from _count_frequent_suffixes(
                (batch["windows"] for batch in bucket_batches), router(), min_count
            )

    bucketed_windows = shuffle_to_buckets(
        map_batches(texts, route_windows, "bucket bigint, windows array<binary>"),
        router,
        n_buckets,
    )
    schema_ddl = (
        "length int, key bigint, context bigint, suffix bigint, home int, count bigint"
    )
    ngram_counts = stored(
        map_batches(
            bucketed_windows.repartition("bucket").sortWithinPartitions("bucket"),
            count_partition,
            schema_ddl,
        )
    )
    hot_key_counts = (
        ngram_counts.where("home < 0")
        .groupBy(*ngram_counts.columns[:-1])
        .agg(*sums("count"))
    )
    return union_all(
        ngram_counts.where("home >= 0"),
        hot_key_counts.where(F.col("count") >= min_count),
    )


def _count_frequent_suffixes(
    packed_windows: Iterable[pa.Array], router: Router, min_count: int
) -> Batches:
    """Yield one bucket's frequent n-grams, plus its partial counts for hot keys, whose ``home`` is -1.

    An n-gram is counted only if its suffix may be frequent; this pruning never drops a frequent n-gram. A single copy
    of the windows is held in memory, in chunks that shrink at each length, and only their keys are concatenated.
    """
    active_chunks = [
        (symbols, router.tokens(symbols[0]))
        for symbols in router.symbols(packed_windows)
    ]
    for length in range(2, router.width + 1):
        for symbols, keys in active_chunks:
            keys[:] = longer_keys(keys, router.tokens(symbols[length - 1]))
        candidate_keys, counts = _count_frequent_or_hot_keys(
            [keys for _, keys in active_chunks], router.crowded.to_numpy(), min_count
        )
        example_windows = np.full((length, len(candidate_keys)), BREAK, np.int64)
        for i, (symbols, keys) in enumerate(active_chunks):
            key_indices = candidate_keys.get_indexer(keys)
            matches = np.flatnonzero(
                (key_indices >= 0) & (symbols[length - 1] != BREAK)
            )
            active_chunks[i] = symbols.take(matches, axis=1), keys[matches]
            example_windows[:, key_indices[matches]] = active_chunks[i][0][:length]
        # Skip keys with no example window: they extend past the start of their text.
        for indices in split_into_chunks(np.flatnonzero(example_windows[-1] != BREAK)):
            windows = example_windows.take(indices, axis=1)
            tokens = router.tokens(windows)
            routing_hashes = router.homes(windows)
            *_, suffixes, keys = compute_suffix_keys(tokens)
            ngrams = {
                "length": np.full(len(indices), length, np.int32),
                "key": keys,
                "context": compute_suffix_keys(tokens[1:])[-1],
                "suffix": suffixes,
                "home": routing_hashes.astype(np.int32),
                "count": counts[indices],
            }
            yield pa.record_batch(ngrams).filter(
                (counts[indices] >= min_count) | (routing_hashes < 0)
            )


def _count_frequent_or_hot_keys(
    chunks: list[np.ndarray], crowded: np.ndarray, min_count: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the frequent or hot keys in the chunks and their counts, without enumerating the many rare keys."""
    keys = np.concatenate(chunks)
    keys.sort()

    def count_occurrences(query_keys: np.ndarray) -> np.ndarray:
        return keys.searchsorted(query_keys, "right") - keys.searchsorted(
            query_keys, "left"
        )

    # In sorted order, a key is frequent if it also appears min_count - 1 positions after its first occurrence.
    shifted_keys = keys[max(min_count - 1, 0) :]
    is_first = np.r_[True, keys[1:] != keys[:-1]]
    frequent_keys = shifted_keys[
        is_first[: len(shifted_keys)] & (shifted_keys == keys[: len(shifted_keys)])
    ]
    hot_key_counts = count_occurrences(crowded)
    selected_keys = np.r_[
        frequent_keys, crowded[(hot_key_counts > 0) & (hot_key_counts < min_count)]
    ]
    return pd.Index(selected_keys), count_occurrences(selected_keys)


def _estimate_level(
    current_level: DataFrame, extensions: DataFrame, settings: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return this level's states and the next level. A context that fails the divergence test backs off to its suffix.

    The test compares unsmoothed frequencies; otherwise every context would appear to differ from its smoothed suffix.
    """
    suffixes = current_level.selectExpr(
        "key AS suffix", "unsmoothed AS expected", "smoothed AS inherited"
    )
    successors = stored(join_lookup(extensions, suffixes, ["suffix"]))
    context_stats = successors.groupBy("context").agg(
        *aliased_columns(
            n_listed="count(*)",
            listed="sum(count)",
            log_ratios="sum(count * ln(count / expected))",
        ),
        *aliased_columns(expected="sum(expected)", inherited="sum(inherited)"),
    )
    total = F.col("total")
    observed_remainder, expected_remainder, inherited_remainder = (
        F.greatest(1 - F.expr(listed_mass), F.lit(float(np.finfo(float).eps)))
        for listed_mass in ("listed / total", "expected", "inherited")
    )
    divergence = observed_remainder * F.ln(observed_remainder / expected_remainder)
    divergence += F.expr("(log_ratios - listed * ln(total)) / total")
    interpolation_weight = (
        (1 - settings.parent_share) * total / (total + settings.prior_count)
    )
    log_backoff = F.log10(
        interpolation_weight * observed_remainder / inherited_remainder
        + 1
        - interpolation_weight
    )
    states = stored(
        context_stats.join(
            current_level.selectExpr("key AS context", "count AS total"), "context"
        )
        .where(2 * total * divergence > settings.min_divergence * F.col("n_listed"))
        .select(
            "context",
            "total",
            interpolation_weight.alias("trust"),
            log_backoff.alias("escape"),
        )
    )
    smoothed = "coalesce(trust * count / total + (1 - trust) * inherited, inherited)"
    estimates = aliased_columns(
        smoothed=smoothed,
        unsmoothed="coalesce(count / total, expected)",
        step=f"log10({smoothed} / inherited) - coalesce(`escape`, 0)",
    )
    next_level = join_lookup(successors, states, ["context"]).select(
        "key", "suffix", "count", "home", *estimates
    )
    return states, stored(next_level)


def _get_most_common_keys(key_counts: DataFrame, max_keys: int) -> np.ndarray:
    """Return up to ``max_keys`` keys by descending ``count``. N tokens yield only about sqrt(N) distinct counts."""
    min_count, n_keys = inf, 0
    for count, n_keys_with_count in sorted(
        key_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (n_keys := n_keys + n_keys_with_count) > max_keys:
            break
        min_count = count
    return (
        key_counts.where(F.col("count") >= min_count)
        .toArrow()
        .sort_by([("count", "descending")])["key"]
        .to_numpy()
    )
