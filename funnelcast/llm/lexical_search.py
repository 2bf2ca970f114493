"""Exact BM25 top-k search, pruned by hashed max-sketches.

The index is a table of document blocks built within the input partitions; only per-term counts are shuffled.
A search broadcasts a batch of queries to every block. The sketches give an upper bound on each query-document score,
and documents are then scored exactly, in descending bound order, until no bound reaches the query's current k-th best
score. There are no per-term posting lists, so a term that appears in every document does not become a hot key.

All arithmetic except the logarithm uses integers, so scores and ties are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.errors import SettingsError
from funnelcast.functions.sql import aliased_columns
from funnelcast.llm.batches import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    runs,
    slices,
)
from funnelcast.llm.lookups import get_column_type
from funnelcast.llm.max_sketches import (
    BLOCK_COLUMNS,
    IndexBlock,
    IndexSettings,
    QueryBatch,
    bags_of_terms,
    count_terms,
    build_index_block,
)
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.ordering import with_running_totals
from funnelcast.runtime import Batches, map_batches, stored, stores_result, union_all

# Each lookup allocates document-by-term and document-by-query matrices. Per-query overhead is counted as extra terms.
_BLOCK_DOCS = 2048
_LOOKUP_TERMS = 1 << 13
_QUERY_OVERHEAD = 8
# Per-partition top-k results are merged in this many groups per query before the final merge.
_MERGE_GROUPS = 1024


@dataclass(frozen=True)
class SearchIndex:
    """A corpus's materialized index ``blocks`` and its document ``frequencies`` per ``term``."""

    blocks: DataFrame
    frequencies: DataFrame
    n_docs: int
    settings: IndexSettings


def build_search_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: IndexSettings = IndexSettings(),
) -> SearchIndex:
    """Build a BM25 index over all terms of each document, without truncation.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts that are null or
    have no terms are not counted and never match. Each row is a separate document, even with a null or duplicate
    id. Other columns are ignored, and empty input gives an empty index.
    """
    texts = _select_texts(docs, id_column, text_column)
    lengths = texts.select(
        apply_text_udf(count_terms, F.col("text"), "bigint").alias("n")
    )
    n_docs, n_terms = lengths.selectExpr("count_if(n > 0)", "sum(n)").first()

    def build_blocks(batches: Batches) -> Batches:
        chunks = (
            batch.slice(i, _BLOCK_DOCS)
            for batch in slices(batches)
            for i in range(0, len(batch), _BLOCK_DOCS)
        )
        for chunk in chunks:
            bags = bags_of_terms(chunk["text"])
            if len(bags.terms):
                block = build_index_block(
                    bags, settings.norms(bags.lengths, n_docs, n_terms), settings
                )
                ids = to_list_array(chunk["id"], np.array([0, len(chunk)]))
                yield pa.record_batch(
                    {"ids": ids, **{name: [value] for name, value in block.items()}}
                )

    blocks = stored(
        map_batches(
            texts,
            build_blocks,
            f"ids array<{get_column_type(texts, 'id')}>, {BLOCK_COLUMNS}",
        )
    )
    block_frequencies = blocks.select(
        F.inline(F.arrays_zip("terms", "holders")).alias("term", "holders")
    )
    return SearchIndex(
        blocks,
        stored(
            block_frequencies.groupBy("term").agg(
                *aliased_columns(holders="sum(holders)")
            )
        ),
        n_docs,
        settings,
    )


@stores_result
def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "query_id",
    text_column: str = "text",
    batch_terms: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Terms are weighted by their frequency in the query. Only positive scores are returned, so a query that is null,
    empty or has only unknown terms yields no rows. Ties are broken by ascending document id, nulls last. Each row is a
    separate query, even with a null or duplicate id. Other columns are ignored, and empty input gives an empty result.

    Queries are broadcast in batches of at most ``batch_terms`` terms plus one query. Each batch scans the index
    once, and the batch size does not affect results.
    """
    if k < 1:
        raise SettingsError("a search must ask for at least one document")
    tokenized = _tokenize_queries(_select_texts(queries, id_column, text_column))
    weighted = _weight_query_terms(tokenized, index).withColumn(
        "size", F.size("terms") + k
    )
    cumulative = with_running_totals(weighted, [], ["query"], {"up_to": "size"})
    batches = stored(
        cumulative.selectExpr(
            "query", "terms", "weights", f"(up_to - size) DIV {batch_terms} AS batch"
        )
    )
    batch_ids = [row.batch for row in batches.select("batch").distinct().collect()] or [
        0
    ]
    hits = union_all(
        *(
            _top_k_per_partition(index, batches.filter(F.col("batch") == batch_id), k)
            for batch_id in batch_ids
        )
    )
    merged = _ranked(
        hits.withColumn("merge_group", F.xxhash64("id") % _MERGE_GROUPS),
        "query, merge_group",
        k,
    )
    query_ids = tokenized.selectExpr("query", "id AS query_id")
    return (
        _ranked(merged, "query", k)
        .join(query_ids, "query")
        .selectExpr("query_id", "rank", "id AS doc_id", "score")
    )


def _select_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return df.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )


def _tokenize_queries(texts: DataFrame) -> DataFrame:
    """Tokenize each row into distinct ``terms`` and their counts (``repeats``), with a surrogate key ``query``."""

    def tokenize(batches: Batches) -> Batches:
        for batch in slices(batches):
            bags = bags_of_terms(batch["text"])
            offsets = lengths_to_offsets(np.bincount(bags.texts, minlength=len(batch)))
            terms = to_list_array(bags.terms[bags.places], offsets)
            counts = to_list_array(bags.counts, offsets)
            yield pa.record_batch(
                {"id": batch["id"], "terms": terms, "repeats": counts}
            )

    bags = map_batches(
        texts,
        tokenize,
        f"id {get_column_type(texts, 'id')}, terms array<bigint>, repeats array<bigint>",
    )
    return stored(bags.withColumn("query", F.monotonically_increasing_id()))


def _weight_query_terms(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """Return the ``terms`` that can contribute to each query's scores, with ``weights`` of term frequency times IDF."""
    terms = queries.select(
        "query", F.inline(F.arrays_zip("terms", "repeats")).alias("term", "repeats")
    )
    idf = f"floor(1000 * ln({2 * index.n_docs + 2}D / (2 * holders + 1)))"
    return (
        join_lookup(terms, index.frequencies, ["term"], "inner")
        .selectExpr("query", "term", f"repeats * {idf} AS weight")
        .filter("weight > 0")
        .groupBy("query")
        .agg(*aliased_columns(entries="collect_list(struct(term, weight))"))
        .selectExpr("query", "entries.term AS terms", "entries.weight AS weights")
    )


def _top_k_per_partition(index: SearchIndex, queries: DataFrame, k: int) -> DataFrame:
    """Compute and materialize each index partition's top ``k`` documents for a batch of queries."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        queries.toArrow().combine_chunks()
    )
    settings = index.settings

    def scan_partition(batches: Batches) -> Batches:
        collectors = [
            TopKCollector(query_batch, k)
            for query_batch in _iter_query_batches(broadcast_queries.value)
        ]
        for row in (row for batch in batches for row in batch.to_struct_array()):
            block = IndexBlock(row, settings)
            for collector in collectors:
                collector.challenge(block, row["ids"].values)
        yield from (
            collector.leaders
            for collector in collectors
            if collector.leaders is not None
        )

    id_type = index.blocks.schema["ids"].dataType.elementType.simpleString()
    hits = stored(
        map_batches(
            index.blocks.drop("holders"),
            scan_partition,
            f"query bigint, id {id_type}, score bigint",
        )
    )
    broadcast_queries.unpersist()
    return hits


def _iter_query_batches(queries: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the queries in batches small enough for a single lookup."""
    for batch in queries.to_batches():
        sizes = np.diff(flatten_list_array(batch["terms"])[1]) + _QUERY_OVERHEAD
        yield from (
            batch[start:end]
            for start, end in runs(lengths_to_offsets(sizes)[:-1] // _LOOKUP_TERMS)
        )


class TopKCollector:
    """Tracks a task's top-k documents for a batch of queries. Each query's k-th score is its pruning threshold."""

    def __init__(self, queries: pa.RecordBatch, k: int) -> None:
        (terms, offsets), (weights, _) = flatten_list_array(
            queries["terms"]
        ), flatten_list_array(queries["weights"])
        self._queries = QueryBatch(
            *np.unique(terms, return_inverse=True), weights, offsets
        )
        self._numbers, self._k = queries["query"], k
        # Each row is sorted ascending. Until k documents are found, the threshold is the minimum positive score.
        self._best = np.ones((len(queries), k), np.int64)
        self.leaders: pa.RecordBatch | None = None

    def challenge(self, block: IndexBlock, ids: pa.Array) -> None:
        """Score a block's documents in growing chunks by descending upper bound, until no bound meets its threshold."""
        bounds = block.bounds(self._queries)
        order, start = np.argsort(-bounds, axis=1), 0
        while start < len(ids):
            doc_indices = order[:, start : 2 * start + self._k]
            query_indices, positions = np.nonzero(
                np.take_along_axis(bounds, doc_indices, axis=1) >= self._best[:, :1]
            )
            if not len(query_indices):
                return
            scores = np.zeros(doc_indices.shape, np.int64)
            scores[query_indices, positions] = block.scores(
                self._queries, query_indices, doc_indices[query_indices, positions]
            )
            self._best = np.sort(np.hstack([self._best, scores]))[:, -self._k :]
            query_indices, positions = np.nonzero(scores >= self._best[:, :1])
            self._admit(
                self._numbers.take(query_indices),
                ids.take(doc_indices[query_indices, positions]),
                scores[query_indices, positions],
            )
            start += doc_indices.shape[1]

    def _admit(self, queries: pa.Array, ids: pa.Array, scores: np.ndarray) -> None:
        hits = pa.record_batch({"query": queries, "id": ids, "score": scores})
        hits = hits if self.leaders is None else pa.concat_batches([self.leaders, hits])
        hits = hits.sort_by(
            [("query", "ascending"), ("score", "descending"), ("id", "ascending")]
        )
        query_keys = hits["query"].to_numpy()
        self.leaders = hits.filter(
            np.arange(len(hits)) - np.searchsorted(query_keys, query_keys) < self._k
        )


def _ranked(hits: DataFrame, partition_by: str, k: int) -> DataFrame:
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, id NULLS LAST)"
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)
