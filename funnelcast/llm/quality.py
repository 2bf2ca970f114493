"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Features come from two views of a text: its words, and their word shapes ("Aa", "a,", "9%", and whether a word repeats
the previous one). Shape n-grams let the model generalise to words and languages not seen in training.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, tanh

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.batches import (
    flatten_list_array,
    in_small_batches,
    to_list_array,
    apply_text_udf,
    slices,
    sum_arrays,
)
from funnelcast.llm.words import hash_ngrams, hash_strings, split_words
from funnelcast.runtime import Batches, checkpoint, map_batches, stored

_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "9"),
)
_SHARD_EXAMPLES = 2500


@dataclass(frozen=True)
class TrainingConfig:
    """Feature hashing settings and FTRL-Proximal hyperparameters."""

    max_ngram: int = 2
    feature_bits: int = 20
    epochs: int = 5
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.1

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR indices, values and offsets. Index 0 is the intercept; the rest of each row has unit L2 norm."""
        words = split_words(texts)
        shapes = words.vocabulary
        for pattern, replacement in _WORD_SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        is_repeat = np.r_[words.codes == np.roll(words.codes, 1), False]
        is_repeat[words.offsets] = False
        views = (
            hash_strings(words.vocabulary)[words.codes],
            ~hash_strings(shapes)[words.codes] + is_repeat[:-1],
        )
        row_keys = np.arange(len(texts) + 1) << self.feature_bits
        mask = (1 << self.feature_bits) - 1
        keys = [row_keys[:-1]]
        n_ngrams = 0
        for view in views:
            for ngram_size in range(1, self.max_ngram + 1):
                hashes, offsets = hash_ngrams(view, words.offsets, ngram_size)
                keys.append(
                    np.repeat(row_keys[:-1], np.diff(offsets))
                    | np.maximum(hashes.view(np.int64) & mask, 1)
                )
                n_ngrams = n_ngrams + np.diff(offsets)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(keys, row_keys)
        values = np.sqrt(
            counts / np.repeat(np.maximum(n_ngrams, 1), np.diff(offsets)),
            dtype=np.float32,
        )
        values[offsets[:-1]] = 1
        return (keys & mask).astype(np.int32), values, offsets

    def weights(self, gradients: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. L1 keeps weak features at exactly zero."""
        soft_thresholded = np.clip(gradients, -self.l1, self.l1) - gradients
        return soft_thresholded / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained quality classifier with one weight per hashed feature."""

    learner: TrainingConfig
    weights: np.ndarray


@in_small_batches
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 20_000,
    learner: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, sampled by a hash of their id.

    Examples are hash-partitioned into shards by id. In each epoch every shard trains from the broadcast state and
    the resulting states are averaged, so the model is independent of both the cluster and the row order.

    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id, using the mean label and the
    first text in sort order. With no examples, such as for empty tables, every score is 0.5.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    mean_labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_df = stored(
        mean_labels_df.join(texts_df.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    n_shards = max(1, ceil(sampled_df.count() / _SHARD_EXAMPLES))
    train_df = (
        texts_df.join(F.broadcast(sampled_df), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    partitioned_df = train_df.repartitionById(
        n_shards, F.pmod(F.hash("id"), F.lit(n_shards))
    )

    def featurize(batches: Batches) -> Batches:
        for batch in slices(batches):
            indices, values, offsets = learner.features(batch["text"])
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "indices": to_list_array(indices, offsets),
                    "values": to_list_array(values, offsets),
                }
            )

    sorted_df = partitioned_df.sortWithinPartitions(F.xxhash64("id"), "id")
    features_df = checkpoint(
        map_batches(
            sorted_df,
            featurize,
            "label double, indices array<int>, values array<float>",
        )
    )
    state = np.zeros(2 << learner.feature_bits, np.float32)
    for _ in range(learner.epochs):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        state = (
            sum_arrays(
                features_df,
                partial(_run_epoch, learner, broadcast_state),
                len(state),
                np.float32,
            )
            / n_shards
        )
        broadcast_state.destroy()
    return QualityModel(learner, learner.weights(*state.reshape(2, -1)))


def with_quality_score(
    docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1, using a sparse dot product over the full text and no shuffle.

    All rows are preserved, including duplicates, and an existing column called ``name`` is replaced. Null or blank
    text is scored from the intercept alone.
    """
    learner = model.learner
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict_proba(texts: pa.Array) -> np.ndarray:
        indices, values, offsets = learner.features(texts)
        margins = np.add.reduceat(
            weights.value[indices] * values, offsets[:-1], dtype=np.float64
        )
        return (1 + np.tanh(margins / 2)) / 2

    return docs.withColumn(
        name, apply_text_udf(predict_proba, F.col(text_column).cast("string"), "double")
    )


def _run_epoch(
    learner: TrainingConfig, shared: Broadcast, batches: Batches
) -> np.ndarray:
    """Apply per-example FTRL updates to a copy of the state (adjusted gradient sums, then squared gradient sums)."""
    state = shared.value.copy()
    gradients, squares = state.reshape(2, -1)
    for batch in batches:
        (indices, offsets), (values, _) = flatten_list_array(
            batch["indices"]
        ), flatten_list_array(batch["values"])
        for label, (start, end) in zip(batch["label"].to_pylist(), pairwise(offsets)):
            row_indices = indices[start:end]
            row_values = values[start:end]
            old_squares = squares[row_indices]
            weights = learner.weights(gradients[row_indices], old_squares)
            gradient = (
                (1 + tanh((weights * row_values).sum() / 2)) / 2 - label
            ) * row_values
            new_squares = old_squares + gradient * gradient
            gradients[row_indices] += (
                gradient
                - (np.sqrt(new_squares) - np.sqrt(old_squares))
                / learner.alpha
                * weights
            )
            squares[row_indices] = new_squares
    return state
