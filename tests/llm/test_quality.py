"""Tests that the quality classifier distinguishes prose from deliberately corrupted text."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from funnelcast.llm import quality
from funnelcast.llm.quality import (
    TrainingConfig,
    train_quality_model,
    with_quality_score,
)
from funnelcast.runtime import map_concurrently
from tests.llm.samples import edge_case_documents, prose, with_clashing_columns

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_LEARNER = TrainingConfig(feature_bits=16)


def labelled_text(rng, is_good):
    words = prose(rng, rng.randint(20, 200), vocabulary=10**6).split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return " ".join(words) if is_good else rng.choice(corrupted)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(13)
    return [
        (doc_id, labelled_text(rng, doc_id % 5 > 0), int(doc_id % 5 > 0))
        for doc_id in range(3600)
    ]


@pytest.fixture(scope="module")
def models(documents, frame, corpus):
    docs = with_clashing_columns(
        documents([row[:2] for row in corpus] + edge_case_documents())
    )
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9003, 7),
        (9004, 1),
        (9004, 0),
        (9006, 1),
        (9007, 1),
        (12345, 1),
    ]
    labels = with_clashing_columns(
        frame(
            LABELS_SCHEMA,
            [(doc_id, label) for doc_id, _, label in corpus[:3000]] + edge_case_labels,
        )
    )
    actions = {
        "first": lambda: train_quality_model(docs, labels, learner=SMALL_LEARNER),
        "again": lambda: train_quality_model(
            docs.repartition(3), labels.repartition(2), learner=SMALL_LEARNER
        ),
        "sampled": lambda: train_quality_model(
            docs, labels, max_examples=150, learner=SMALL_LEARNER
        ),
        "empty": lambda: train_quality_model(
            docs.limit(0), labels, learner=SMALL_LEARNER
        ),
    }
    return map_concurrently(actions, lambda name: actions[name]())


@pytest.mark.parametrize("name", ["first", "sampled"])
def test_held_out_accuracy_on_unseen_words(documents, corpus, models, name):
    scored = with_quality_score(
        documents([row[:2] for row in corpus[3000:]]), models[name]
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == corpus[row.doc_id][2] for row in scored]) > 0.98
    )


def test_weights_are_sparse_and_independent_of_partitioning(models):
    np.testing.assert_array_equal(models["first"].weights, models["again"].weights)
    assert (
        0 < np.count_nonzero(models["first"].weights) < len(models["first"].weights) / 4
    )


def test_edge_case_scores_equal_sigmoid_of_dot_product(odd_docs, models):
    docs = with_clashing_columns(odd_docs)
    weights = models["first"].weights
    scored = with_quality_score(docs, models["first"])
    assert scored.columns == docs.columns and scored.count() == len(
        edge_case_documents()
    )
    for row in scored.collect():
        indices, values, _ = SMALL_LEARNER.features(pa.array([row.text], pa.string()))
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-weights[indices].astype(float) @ values)), rel=1e-5
        )
        assert (indices.tolist() == [0]) == (not (row.text or "").strip())
    assert {
        row.score for row in with_quality_score(docs, models["empty"]).collect()
    } == {0.5}
    assert with_quality_score(docs.limit(0), models["first"]).isEmpty()


def test_unregularized_training_matches_adagrad(documents, frame):
    config = TrainingConfig(feature_bits=8, epochs=3, l1=0, l2=0)
    model = train_quality_model(
        documents([(1, "to be or not to be")]),
        frame(LABELS_SCHEMA, [(1, 1)]),
        learner=config,
    )
    indices, values, _ = config.features(pa.array(["to be or not to be"]))
    weights = squared_grad_sum = np.zeros(len(values))
    for _ in range(config.epochs):
        gradient = (1 / (1 + np.exp(-weights @ values)) - 1) * values
        squared_grad_sum = squared_grad_sum + gradient**2
        weights = (
            weights
            - config.alpha / (config.beta + np.sqrt(squared_grad_sum)) * gradient
        )
    np.testing.assert_allclose(model.weights[indices], weights, rtol=1e-5)


def reference_features(text):
    """Return word and word-shape n-gram features without feature hashing."""
    words = text.split()
    shapes = [
        re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "9", word)))
        for word in words
    ]
    shape_tokens = [
        (shape, word == prev_word)
        for shape, word, prev_word in zip(shapes, words, [None, *words])
    ]
    ngrams = Counter(
        ngram
        for tokens in (words, shape_tokens)
        for ngram in (*zip(tokens), *zip(tokens, tokens[1:]))
    )
    return {"intercept": 1.0} | {
        ngram: math.sqrt(count / ngrams.total()) for ngram, count in ngrams.items()
    }


def test_sharded_regularized_training_matches_reference_ftrl(
    documents, frame, corpus, monkeypatch
):
    monkeypatch.setattr(quality, "_SHARD_EXAMPLES", 6)
    config = TrainingConfig(epochs=2)
    texts = {doc_id: " ".join(text.split()[:5]) for doc_id, text, _ in corpus[:12]}
    docs = documents(list(texts.items()))
    labels = frame(LABELS_SCHEMA, [(doc_id, corpus[doc_id][2]) for doc_id in texts])
    scored = with_quality_score(docs, train_quality_model(docs, labels, learner=config))
    rows = sorted(
        scored.selectExpr(
            "xxhash64(doc_id)", "pmod(hash(doc_id), 2) AS shard", "doc_id", "score"
        ).collect()
    )

    def compute_weight(state, ngram):
        z = state["z", ngram]
        sqrt_n = math.sqrt(state["n", ngram])
        thresholded = math.copysign(max(abs(z) - config.l1, 0), -z)
        return thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)

    def predict_proba(state, features):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(state, ngram) * value
                    for ngram, value in features.items()
                )
            )
        )

    averaged_state = Counter()
    for _ in range(config.epochs):
        states = averaged_state.copy(), averaged_state.copy()
        for row in rows:
            state, features = states[row.shard], reference_features(texts[row.doc_id])
            error = predict_proba(state, features) - corpus[row.doc_id][2]
            for ngram, value in features.items():
                new_n = state["n", ngram] + (error * value) ** 2
                sigma = (math.sqrt(new_n) - math.sqrt(state["n", ngram])) / config.alpha
                state["z", ngram] += error * value - sigma * compute_weight(
                    state, ngram
                )
                state["n", ngram] = new_n
        averaged_state = Counter(
            {
                key: (states[0][key] + states[1][key]) / 2
                for state in states
                for key in state
            }
        )
    expected = [
        predict_proba(averaged_state, reference_features(texts[row.doc_id]))
        for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-5)
