"""Test that the prefix-filter join exactly matches brute-force pairwise Jaccard comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast.errors import SettingsError
from funnelcast.llm import shingles as shingling
from funnelcast.llm.components import find_connected_components
from funnelcast.llm.jaccard import (
    _PrefixJoin,
    drop_near_duplicates,
    jaccard_groups,
    jaccard_pairs,
)
from funnelcast.llm.shingles import verified_overlap
from funnelcast.runtime import map_concurrently
from tests.llm.samples import (
    replace_random_words,
    edge_case_documents,
    prose,
    reference_connected_components,
    with_clashing_columns,
    split_words,
)


def shingles(text, width=5):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(texts, threshold, width=5):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts}
    pairs = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in combinations(sets, 2)
    )
    return {
        (a, b): float(similarity)
        for a, b, similarity in pairs
        if similarity >= threshold
    }


@pytest.fixture(scope="module")
def texts():
    """Generate clusters near the threshold, a chain of edits, a shared passage, and a pair exactly at the threshold."""
    rng = Random(1)
    cluster_base = prose(rng, 90)
    passage = prose(rng, 60)
    chain = [prose(rng, 80)]
    corpus = [
        replace_random_words(rng, cluster_base, rng.randint(1, 5)) for _ in range(220)
    ]
    for base in (prose(rng, rng.randint(20, 200)) for _ in range(25)):
        corpus += [
            replace_random_words(rng, base, rng.randint(0, len(base) // 150))
            for _ in range(4)
        ]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2, vocabulary=1000))
    corpus += [f"{prose(rng, rng.randint(3, 25))} {passage}" for _ in range(60)] + chain
    corpus += ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    rng.shuffle(corpus)
    return list(enumerate(corpus))


@pytest.fixture(scope="module")
def results(documents, texts):
    docs = with_clashing_columns(documents(texts + edge_case_documents()))
    actions = {
        "groups": lambda: jaccard_groups(docs).collect(),
        "pairs": lambda: [
            df.collect()
            for df in jaccard_pairs(documents(texts), threshold=0.8, width=3)
        ],
        "kept": lambda: drop_near_duplicates(docs).collect(),
        "empty": lambda: drop_near_duplicates(docs.limit(0)).collect(),
    }
    return map_concurrently(actions, lambda name: actions[name]()) | {
        "columns": docs.columns
    }


def test_groups_match_reference_connected_components(texts, results):
    expected = reference_connected_components(
        dict(texts), brute_force_similar_pairs(texts, Fraction(3, 4))
    )
    actual = {
        row.doc_id: (row.n_shingles, row.component_id) for row in results["groups"]
    }
    assert {doc_id: actual[doc_id] for doc_id, _ in texts} == {
        doc_id: (len(shingles(text)), expected[doc_id]) for doc_id, text in texts
    }


def test_pairs_match_brute_force_on_distinct_shingle_sets(texts, results):
    pairs, members = results["pairs"]
    representatives = {shingles(text, 3): doc_id for doc_id, text in reversed(texts)}
    assert dict(members) == {
        doc_id: representatives[shingles(text, 3)] for doc_id, text in texts
    }
    expected = brute_force_similar_pairs(
        [row for row in texts if row[0] in representatives.values()],
        Fraction(4, 5),
        width=3,
    )
    assert len(pairs) == len(expected) > 1000
    assert {
        (left, right): similarity for left, right, similarity in pairs
    } == pytest.approx(expected)


def test_jaccard_groups_handles_edge_cases(results):
    actual = Counter(
        tuple(row)
        for row in results["groups"]
        if row.doc_id is None or row.doc_id > 9000
    )
    assert actual == Counter(
        [
            (9001, 0, 9001),
            (9002, 0, 9002),
            (9003, 0, 9003),
            (9004, 1, 9004),
            (9004, 1, 9004),
            (9005, 1, 9004),
        ]
        + [
            (9006, 2, 9006),
            (9006, 2, 9006),
            (None, 4, None),
            (9007, 449_996, 9007),
            (9008, 1, 9008),
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(texts, results):
    representative_ids = set(
        reference_connected_components(
            dict(texts), brute_force_similar_pairs(texts, Fraction(3, 4))
        ).values()
    )
    edge_case_ids = [9001, 9002, 9003, 9004, 9006, 9006, None, 9007, 9008]
    assert Counter(row.doc_id for row in results["kept"]) == Counter(
        [*representative_ids, *edge_case_ids]
    )
    assert (
        list(results["kept"][0].asDict()) == results["columns"]
        and results["empty"] == []
    )


def test_rejects_zero_threshold(odd_docs):
    with pytest.raises(SettingsError):
        jaccard_groups(odd_docs, threshold=0)


@settings(deadline=None)
@given(st.sets(st.integers(1, 40)), st.sets(st.integers(1, 40)), st.integers(1, 25))
def test_suffix_filter_never_rejects_a_sufficient_overlap(left, right, min_overlap):
    overlap = len(left & right) + 1
    actual = verified_overlap(
        np.array([0, *sorted(left)]), np.array([0, *sorted(right)]), 1, 1, min_overlap
    )
    assert actual == overlap or (actual == 0 and overlap < min_overlap)


def test_connected_components_of_path_and_star_graphs(frame):
    path = Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((150, leaf) for leaf in range(100, 200)), (7, 7)]
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 200), 100)
    assert sorted(
        map(tuple, find_connected_components(frame("a int, b int", edges)).collect())
    ) == sorted(expected.items())


def test_groups_documents_when_shingles_span_buckets(documents):
    rng = Random(2)
    common, other = prose(rng, 60), prose(rng, 60)
    rows = [
        *enumerate([common] * 700 + [other] * 700),
        (2000, f"{common} more"),
        (2001, common.partition(" ")[2]),
    ]
    groups = {
        row.doc_id: row.component_id
        for row in jaccard_groups(documents(rows).repartition(5)).collect()
    }
    assert groups == {doc_id: 700 if text == other else 0 for doc_id, text in rows}


def test_auto_sized_counters_exclude_shared_passages_from_prefixes(
    documents, monkeypatch
):
    monkeypatch.setattr(shingling, "_MIN_COUNTER_BITS", 8)
    rng = Random(3)
    passage = prose(rng, 12, vocabulary=10**6)
    texts = [
        f"{prose(rng, 500, vocabulary=10**6)} {passage if doc_id < 70 else ''}"
        for doc_id in range(2500)
    ]
    docs = documents(list(enumerate(texts)))
    n_postings_fixed, n_postings_auto = (
        _PrefixJoin(docs, "doc_id", "text", 0.75, 5, bits).postings.count()
        for bits in (8, None)
    )
    assert n_postings_fixed > 50 and n_postings_auto == 0


def test_counts_beyond_sixteen_bits_do_not_overflow(spark):
    docs = spark.range(0, 2 << 16, 1, 2).selectExpr("'one short text' AS text")
    assert shingling.compute_frequency_levels(docs, 5, 8).max() == 17
