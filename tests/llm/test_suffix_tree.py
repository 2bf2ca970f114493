"""Tests the suffix tree against a dictionary-based reference model and probability invariants."""

import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from math import log, log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from funnelcast.llm import suffix_tree, windows
from funnelcast.llm.batches import SLICE_BYTES
from funnelcast.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from funnelcast.llm.words import hash_strings
from tests.llm.samples import edge_case_documents, with_clashing_columns, split_words

END_TOKEN = ""


def generate_synthetic_texts(rng, n_texts):
    """Generate texts of independently drawn phrases, in which the word after "x" depends on the word before it."""
    phrases = ["a x b", "c x d", "e", "f", "G"]
    return [
        " ".join(
            rng.choices([*phrases, f"rare{rng.randrange(900)}"], k=rng.randint(0, 25))
        )
        for _ in range(n_texts)
    ]


def fit_reference_model(texts, settings):
    """Return the n-gram counts and a function that computes P(token | context)."""
    counts, successors = Counter(), defaultdict(list)
    for tokens in ((*split_words(text), END_TOKEN) for text in texts):
        for length in range(1, settings.max_context + 2):
            counts.update(zip(*(tokens[start:] for start in range(length))))
    for ngram, count in counts.items():
        if count >= settings.min_count:
            successors[ngram[:-1]].append(ngram[-1])
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_successor_probs(context, model):
        """Return (observed, ``model`` backoff) probabilities for each frequent successor, then all others combined."""
        observed = [
            counts[(*context, token)] / counts[context] for token in successors[context]
        ]
        backoff = [model(context[1:], token) for token in successors[context]]
        return [*zip(observed, backoff), (1 - sum(observed), 1 - sum(backoff))]

    @cache
    def is_retained(context):
        divergence = sum(
            p * log(p / q)
            for p, q in get_successor_probs(context, frequency)
            if p > 1e-12
        )
        return 2 * counts[context] * divergence > settings.min_divergence * len(
            successors[context]
        )

    def frequency(context, token):
        if not context:
            return probability((), token)
        return (
            counts[(*context, token)] / counts[context]
            if is_retained(context)
            else frequency(context[1:], token)
        )

    @cache
    def probability(context, token):
        if not context:
            return (counts[(token,)] + 0.1) / smoothed_total
        if context not in successors or not is_retained(context):
            return probability(context[1:], token)
        context_weight = (
            (1 - settings.parent_share)
            * counts[context]
            / (counts[context] + settings.prior_count)
        )
        observed, backoff = get_successor_probs(context, probability)[
            [*successors[context], token].index(token)
        ]
        return (context_weight * observed / backoff + 1 - context_weight) * probability(
            context[1:], token
        )

    return counts, probability


@pytest.fixture(scope="module")
def training():
    return [*generate_synthetic_texts(Random(8), 600), None, "", "a x b", "a x b"]


@pytest.fixture(scope="module")
def tree(documents, training):
    return fit_suffix_tree(
        with_clashing_columns(documents([(None, text) for text in training]))
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_scores_match_reference_on_unseen_and_edge_case_rows(
    documents, training, tree, as_if_large, monkeypatch
):
    if as_if_large:
        # Force the large-input path: hot keys at every n-gram length, an intermediate shuffle, and no tree broadcast.
        monkeypatch.setattr(windows, "_FAN_OUT", 8)
        large_settings = TreeSettings(broadcast_nodes=0, sample_every=2)
        tree = fit_suffix_tree(
            documents([(None, text) for text in training]), settings=large_settings
        )
        assert {row.length for row in tree.nodes.filter("home < 0").collect()} == {
            2,
            3,
            4,
        }
    rows = [
        *enumerate(generate_synthetic_texts(Random(9), 100)),
        *edge_case_documents(),
        (1, "a x b " * 50_000),
    ]
    counts, probability = fit_reference_model(training, TreeSettings())
    expected = []
    for doc_id, text, *_ in rows:
        tokens = (*split_words(text), END_TOKEN)
        base_score = sum(log10(probability((), token)) for token in tokens)
        score = sum(
            log10(probability(tokens[max(0, i - 3) : i], token))
            for i, token in enumerate(tokens)
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum((token,) in counts for token in tokens),
                base_score,
                score,
            )
        )
    actual = score_texts(with_clashing_columns(documents(rows)), tree).collect()
    sorted_results = (
        sorted(result, key=lambda row: (repr(row[:3]), round(row[4], 3)))
        for result in (map(tuple, actual), expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )
    assert tree.n_tokens == sum(len(split_words(text)) + 1 for text in training)
    assert sum(row[4] for row in expected[:100]) > 0.75 * sum(
        row[3] for row in expected[:100]
    )


@pytest.mark.parametrize(
    "context", [(), ("x",), ("a", "x"), ("e", "c", "x"), ("unseen",)]
)
def test_conditional_probabilities_sum_to_one(training, context):
    counts, probability = fit_reference_model(training, TreeSettings())
    tokens = [ngram[0] for ngram in counts if len(ngram) == 1]
    assert sum(
        probability(context, token) for token in [*tokens, "unseen"]
    ) == pytest.approx(1)


def test_retains_only_informative_contexts(documents, tree):
    typical, swapped = sorted(
        score_texts(documents([(1, "a x b c x d"), (2, "a x d c x b")]), tree).collect()
    )
    assert (
        typical.base_score == pytest.approx(swapped.base_score)
        and typical.score > swapped.score + 1.5
    )
    word_by_hash = dict(
        zip(hash_strings(pa.array(list("abcdefgx"))).view(np.int64), "abcdefgx")
    )
    last_words = [
        word_by_hash[bigram.suffix]
        for bigram in tree.nodes.filter("length = 2 AND `escape` != 0").collect()
    ]
    assert last_words.count("x") == 2 and not set(last_words) & set("bdefg")


def test_learns_rare_phrase_in_large_corpus(documents):
    texts = ["e " * 100_000] * 41 + ["p q r s"] * 4
    tree = fit_suffix_tree(documents(list(enumerate(texts))))
    actual = score_texts(documents([(1, "p q r s")]), tree).first()
    tokens = (*"pqrs", END_TOKEN)
    probability = fit_reference_model(texts, TreeSettings())[1]
    expected = sum(
        log10(probability(tokens[max(0, i - 3) : i], token))
        for i, token in enumerate(tokens)
    )
    assert (
        actual.score == pytest.approx(expected, rel=1e-9)
        and actual.score > actual.base_score + 20
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 40])
def test_join_scoring_matches_broadcast_scoring(documents, tree, broadcast_nodes):
    docs = documents(list(enumerate([*generate_synthetic_texts(Random(9), 100), None])))
    joined_tree = replace(tree, settings=TreeSettings(broadcast_nodes=broadcast_nodes))
    actual, expected = (
        np.array(sorted(score_texts(docs, model).collect()))
        for model in (joined_tree, tree)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_partitioned_windows_round_trip_with_ranked_and_unranked_tokens():
    words = pa.array(map(str, range(windows.MAX_RANKED_TOKENS + 1000)))
    hashes = hash_strings(words).view(np.int64)
    router = windows.Router(hashes[: windows.MAX_RANKED_TOKENS], hashes[:10], 2)
    partitioned = router.deal(
        [router.windows(pa.array([" ".join(words.to_pylist())]), np.array([1 << 40]))],
        7,
        1,
    )
    symbols, rows = map(
        np.hstack,
        zip(
            *(
                chunk
                for batch in partitioned
                for chunk in router.unpack(batch["windows"])
            )
        ),
    )
    expected = zip([*hashes.tolist(), windows.END], [windows.BREAK, *hashes.tolist()])
    assert len(rows) == len(words) + 1 and set(rows) == {1 << 40}
    assert set(zip(*router.tokens(symbols).tolist())) == set(expected)


def test_empty_tables(documents):
    untrained = fit_suffix_tree(documents([]))
    assert score_texts(documents([(1, "two words")]), untrained).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(documents([]), untrained).isEmpty()


def test_fitting_and_scoring_limit_arrow_batch_size(spark, monkeypatch):
    n_oversized = spark.sparkContext.accumulator(0)
    original_slices = suffix_tree.slices

    def spy_slices(batches):
        for batch in batches:
            n_oversized.add(int(batch.nbytes > 2 * SLICE_BYTES))
            yield from original_slices([batch])

    monkeypatch.setattr(suffix_tree, "slices", spy_slices)
    docs = spark.range(0, 1200, 1, 1).selectExpr(
        "id doc_id", "repeat(repeat('x', 99) || (id % 7) || ' ', 100) text"
    )
    assert (
        score_texts(docs, fit_suffix_tree(docs)).count() == 1200
        and n_oversized.value == 0
    )


def test_full_bucket_peak_memory_is_below_twice_window_bytes(spark, monkeypatch):
    peaks = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_map_batches = suffix_tree.map_batches

    def profile_map_batches(df, task, schema):
        def run(batches):
            tracemalloc.start()
            try:
                yield from task(batches)
                peaks.add([tracemalloc.get_traced_memory()[1]])
            finally:
                tracemalloc.stop()

        return original_map_batches(df, run, schema)

    monkeypatch.setattr(suffix_tree, "map_batches", profile_map_batches)
    monkeypatch.setattr(suffix_tree, "_MIN_BUCKETS", 1)
    # Nearly all n-grams are rare, as in real text, but every text ends with the same suffix.
    words_expr = "array_join(transform(sequence(1, 996), at -> pmod(xxhash64(id, at), 5000)), ' ')"
    tree = fit_suffix_tree(
        spark.range(0, 2000, 1, 16).selectExpr(f"{words_expr} || ' p q r' AS text")
    )
    assert tree.n_tokens == 2_000_000
    assert sorted(
        row.length for row in tree.nodes.filter("count = 2000").collect()
    ) == [1, 1, 1, 1, 2, 2, 2, 3, 3, 4]
    window_bytes = tree.n_tokens * 4 * 8
    assert window_bytes < max(peaks.value) < 2 * window_bytes


def test_partitioning_holds_one_window_buffer_at_a_time():
    rng = np.random.default_rng(3)
    ranked = np.arange(1000, 2000)
    n_windows = windows._WINDOWS_IN_MEMORY // 2
    router = windows.Router(ranked, ranked, 4)
    chunks = (
        windows.Windows(rng.integers(2, 1000, (4, n_windows)), np.arange(n_windows))
        for _ in range(6)
    )
    tracemalloc.start()
    try:
        n_partitioned = sum(
            len(chunk.rows)
            for batch in router.deal(chunks, 64, 1)
            for chunk in router.unpack(batch["windows"])
        )
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Concatenating the buffered chunks temporarily doubles their memory usage.
    buffer_bytes = windows._WINDOWS_IN_MEMORY * 5 * 8
    assert n_partitioned == 6 * n_windows and peak < 2.5 * buffer_bytes


@pytest.mark.parametrize("min_count", [1, 4, 1000])
def test_counts_are_exact_across_chunks_and_buckets(training, min_count, monkeypatch):
    monkeypatch.setattr(windows, "_WINDOWS_AT_ONCE", 100)
    counts = fit_reference_model(training, TreeSettings())[0]
    words = sorted({ngram[0] for ngram in counts} - {END_TOKEN})
    hashes = dict(zip(words, hash_strings(pa.array(words)).view(np.int64))) | {
        END_TOKEN: windows.END
    }

    def hash_ngram(ngram):
        return windows.compute_suffix_keys(
            np.array([[hashes[token]] for token in reversed(ngram)])
        )[-1].item()

    hot_keys = np.array(
        [hash_ngram(ngram) for ngram, count in counts.items() if count >= 100]
    )
    router = windows.Router(np.array([hashes["x"]]), hot_keys, 4)
    actual = Counter()
    partitioned = next(
        router.deal(
            [router.windows(pa.array(training), np.arange(len(training)))], 5, 1
        )
    )
    for bucket in range(len(partitioned)):
        for batch in suffix_tree._count_frequent_suffixes(
            [partitioned["windows"].slice(bucket, 1)], router, min_count
        ):
            for row in batch.to_pylist():
                actual[row["length"], row["key"], row["context"], row["suffix"]] += row[
                    "count"
                ]
    assert actual == {
        (
            len(ngram),
            hash_ngram(ngram),
            hash_ngram(ngram[:-1]),
            hash_ngram(ngram[1:]),
        ): count
        for ngram, count in counts.items()
        if len(ngram) > 1 and count >= min(min_count, 100)
    }
