"""Test that the pruned search exactly matches brute-force scoring of every document."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast.errors import SettingsError
from funnelcast.llm.batches import to_list_array, lengths_to_offsets
from funnelcast.llm.definitions import BEST_BENCHMARK_MATCHES_SQL
from funnelcast.llm.lexical_search import TopKCollector, build_search_index, search
from funnelcast.llm.max_sketches import (
    IndexBlock,
    IndexSettings,
    QueryBatch,
    bags_of_terms,
    count_terms,
    build_index_block,
)
from funnelcast.llm.queries import benchmark_search
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.samples import edge_case_documents, prose, with_clashing_columns

QUERIES_SCHEMA = "query_id bigint, text string"


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def brute_force_search(docs, queries, k):
    bags = [
        (doc_id, bag, bag.total())
        for doc_id, text, *_ in docs
        if (bag := Counter(extract_terms(text)))
    ]
    n_docs = len(bags)
    n_terms = sum(length for *_, length in bags)
    doc_freqs = Counter(term for _, bag, _ in bags for term in bag)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    rows = []
    for query_id, text in queries:
        query_tf, scored = Counter(extract_terms(text)), []
        for doc_id, bag, length in bags:
            norm = 25 + 75 * length * n_docs // n_terms
            term_scores = (
                query_tf[t] * idf[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * norm))
                for t in bag.keys() & query_tf
            )
            if score := sum(term_scores):
                scored.append((-score, doc_id is None, doc_id))
        rows += [
            (query_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return Counter(rows)


def make_index_block(texts, index_settings=IndexSettings()):
    bags = bags_of_terms(pa.array(texts, pa.string()))
    columns = build_index_block(
        bags,
        index_settings.norms(bags.lengths, len(texts), int(bags.lengths.sum())),
        index_settings,
    )
    row = pa.record_batch(
        {name: [value] for name, value in columns.items()}
    ).to_struct_array()[0]
    return IndexBlock(row, index_settings)


def make_term_frequency_queries(texts):
    bags = bags_of_terms(pa.array(texts))
    return QueryBatch(
        bags.terms,
        bags.places,
        bags.counts,
        lengths_to_offsets(np.bincount(bags.texts)),
    )


@pytest.fixture(scope="module")
def corpus():
    """Generate a skewed corpus: a third of the documents are identical, and one term appears in nearly all."""
    rng = Random(21)
    rows = [
        (doc_id, f"The {prose(rng, rng.randint(1, 200), 800)}")
        for doc_id in range(1600)
    ]
    rows += [(doc_id, "the COPIED w1, w2 & w3") for doc_id in range(2400, 1600, -1)]
    return [
        *rows,
        *edge_case_documents(),
        (None, "the copied w1 w2 w3"),
        (-1, "under_score It's ÉTÉ été 3.14"),
        (-2, "?!"),
    ]


@pytest.fixture(scope="module")
def queries():
    rng = Random(22)
    rows = [(query_id, prose(rng, rng.randint(1, 30), 900)) for query_id in range(40)]
    rows += [
        (40, "copied"),
        (41, "the"),
        (42, "w5 w5 W5 w6"),
        (43, "score s ÉtÉ 14"),
        (44, "only\xa0three"),
    ]
    rows += [
        (45, None),
        (46, ""),
        (47, "unknown"),
        (None, "a row"),
        (48, "same"),
        (48, "same"),
        (48, "É" * 70_000),
    ]
    return [*rows, (49, prose(rng, 60_000))]


@pytest.mark.parametrize(
    ("index_settings", "k", "batch_terms"),
    [
        (IndexSettings(), 10, 1 << 20),
        (IndexSettings(cells_per_term=0.1, n_hashes=1), 900, 20_000),
    ],
)
def test_search_matches_brute_force(
    documents, frame, corpus, queries, index_settings, k, batch_terms
):
    index = build_search_index(
        with_clashing_columns(documents(corpus)).repartition(3), settings=index_settings
    )
    actual = search(
        index,
        with_clashing_columns(frame(QUERIES_SCHEMA, queries)),
        k,
        batch_terms=batch_terms,
    )
    assert Counter(map(tuple, actual.collect())) == brute_force_search(
        corpus, queries, k
    )


def test_ties_across_blocks_break_by_smallest_string_id(frame):
    rows = [(f"d{i:04}", "same" if i >= 900 else "other") for i in range(5000, -1, -1)]
    index = build_search_index(
        frame("name string, body string", rows).coalesce(1), "name", "body"
    )
    actual = search(index, frame(QUERIES_SCHEMA, [(1, "same")]), k=3)
    assert [row.doc_id for row in actual.orderBy("rank").collect()] == [
        "d0900",
        "d0901",
        "d0902",
    ]


def test_search_handles_empty_inputs_and_rejects_zero_k(documents, frame):
    empty_index = build_search_index(documents([]))
    index = build_search_index(documents([(1, "word"), (2, None)]))
    assert (
        search(empty_index, frame(QUERIES_SCHEMA, [(1, "word")])).isEmpty()
        and search(index, frame(QUERIES_SCHEMA, [])).isEmpty()
    )
    with pytest.raises(SettingsError):
        search(index, frame(QUERIES_SCHEMA, []), k=0)


def test_benchmark_search_matches_reference_sql(spark, small_tables):
    with connect_duckdb(small_tables) as connection:
        expected = connection.sql(BEST_BENCHMARK_MATCHES_SQL).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(benchmark_search(spark, small_tables).toArrow(), expected)


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aZ9_ -é"), min_size=2))
def test_tokenization_matches_reference_regex(texts):
    column = pa.array(texts, pa.string())[1:]
    bags = bags_of_terms(column)
    assert count_terms(column).tolist() == [
        len(extract_terms(text)) for text in texts[1:]
    ]
    for i, text in enumerate(texts[1:]):
        assert sorted(bags.counts[bags.texts == i]) == sorted(
            Counter(extract_terms(text)).values()
        )


@pytest.mark.parametrize(
    "index_settings", [IndexSettings(), IndexSettings(cells_per_term=0.1, n_hashes=2)]
)
def test_scores_do_not_exceed_upper_bounds(index_settings):
    rng = Random(23)
    block = make_index_block(
        [prose(rng, rng.randint(0, 900), 500) for _ in range(200)], index_settings
    )
    query_batch = make_term_frequency_queries(
        [prose(rng, rng.randint(1, 40), 600) for _ in range(30)]
    )
    bounds = block.bounds(query_batch)
    scores = block.scores(
        query_batch, *np.indices(bounds.shape).reshape(2, -1)
    ).reshape(bounds.shape)
    assert scores.any() and (scores <= bounds).all()


def test_upper_bounds_prune_most_documents(monkeypatch):
    rng = Random(24)
    block = make_index_block([prose(rng, 150) for _ in range(2000)])
    query_batch = make_term_frequency_queries([prose(rng, 20) for _ in range(20)])
    terms = to_list_array(query_batch.terms[query_batch.places], query_batch.offsets)
    weights = to_list_array(query_batch.weights, query_batch.offsets)
    collector = TopKCollector(
        pa.record_batch({"query": range(20), "terms": terms, "weights": weights}), 10
    )
    rescored_counts = []
    original_scorer = block.scores
    monkeypatch.setattr(
        block,
        "scores",
        lambda *args: rescored_counts.append(len(args[1])) or original_scorer(*args),
    )
    collector.challenge(block, pa.array(range(2000)))
    assert len(collector.leaders) == 200 and sum(rescored_counts) < 0.15 * 20 * 2000
