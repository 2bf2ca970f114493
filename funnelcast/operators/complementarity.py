"""Select non-redundant features by conditional mutual information (Fleuret, 2004).

Selection only needs the conditional entropy of the label given each feature pair. Tasks build partial contingency tables
for every pair, Spark merges them and reduces them to one entropy per pair, and only those values are collected. The
input is scanned twice, for the deciles and for the counts, regardless of how many features are selected.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelcast.columns import (
    FeatureLists,
    get_categorical_features,
    column_of,
    get_all_features,
    get_numeric_features,
)
from funnelcast.functions.sql import aliased_columns
from funnelcast.operators.diagnostics import require_no_metadata
from funnelcast.operators.model_rows import unpivot_features
from funnelcast.operators.quantiles import value_at_sql, with_value_ranks
from funnelcast.runtime import Batches, map_batches
from funnelcast.sources.schemas import require_features

Deciles = dict[tuple[str, str], np.ndarray]
Entropies = dict[tuple[int, int], float]

# Features are identified by their 1-based index in the model's list. Index 0 is a constant with no information.
_EMPTY_FEATURE_INDEX = 0
_MIN_INFORMATION = 1e-9
_BATCH_SIZE = 1 << 16
_CELL_KEYS = ["model_name", "first", "second", "first_bin", "second_bin"]
_CELL_SCHEMA = "model_name string, first bigint, second bigint, first_bin bigint, second_bin bigint, lost bigint, won bigint"


def rank_complementary_features(df: DataFrame, features: FeatureLists) -> list[dict]:
    """Return the features of each model in ``df`` in selection order, with ``rank``, ``mutual_info`` and ``gain``.

    Rows are unweighted. Categorical features get one bin per value, numeric features one per decile, and nulls their own.
    """
    require_features(df, require_no_metadata(features))
    entropies = compute_conditional_entropies(df, features)
    return [
        {"model_name": model, "rank": rank, **selection}
        for model, feature_names in features.items()
        if model in entropies
        for rank, selection in enumerate(
            _select_features_greedily(feature_names, entropies[model]), 1
        )
    ]


def compute_conditional_entropies(
    df: DataFrame, features: FeatureLists
) -> dict[str, Entropies]:
    """Compute the label's conditional entropy in nats per model and pair of feature indices (lower index first)."""
    deciles = _compute_deciles(df, features)
    categorical_features = get_all_features(get_categorical_features(df, features))
    # Encode categories as 64-bit hashes to support any cardinality.
    feature_exprs = (
        f"{'xxhash64' if name in categorical_features else 'double'}({column_of(name)})"
        for name in get_all_features(features)
    )
    inputs = df.selectExpr("model_name", "label_won", *feature_exprs)
    inputs = inputs.toDF(
        "model_name", "label_won", *map(column_of, get_all_features(features))
    )
    weighted_entropy_sql = " + ".join(
        f"IF({label} = 0, 0, {label} * ln((won + lost) / {label}))"
        for label in ("won", "lost")
    )
    pair_entropies = (
        map_batches(
            inputs,
            partial(_count_cells, features=features, deciles=deciles),
            _CELL_SCHEMA,
        )
        .groupBy(*_CELL_KEYS)
        .agg(*aliased_columns(won="sum(won)", lost="sum(lost)"))
        .groupBy(*_CELL_KEYS[:3])
        .agg(*aliased_columns(entropy=f"sum({weighted_entropy_sql}) / sum(won + lost)"))
    )
    entropies: dict[str, Entropies] = {}
    for model, first, second, entropy in pair_entropies.collect():
        entropies.setdefault(model, {})[first, second] = entropy
    return entropies


def _select_features_greedily(
    feature_names: Sequence[str], entropies: Entropies
) -> list[dict]:
    """Repeatedly select the feature with the highest gain.

    A feature's gain is its minimum mutual information with the label, alone or conditioned on any one selected feature.
    """

    def conditional_mutual_info(index: int, given_index: int) -> float:
        entropy_reduction = (
            entropies[given_index, given_index]
            - entropies[min(index, given_index), max(index, given_index)]
        )
        return entropy_reduction if entropy_reduction >= _MIN_INFORMATION else 0.0

    mutual_info = {
        index: conditional_mutual_info(index, _EMPTY_FEATURE_INDEX)
        for index in range(1, len(feature_names) + 1)
    }
    gains, selections = dict(mutual_info), []
    while gains:
        best_index = min(
            gains, key=lambda index: (-round(gains[index], 9), feature_names[index - 1])
        )
        selections.append(
            {
                "feature": feature_names[best_index - 1],
                "mutual_info": mutual_info[best_index],
                "gain": gains.pop(best_index),
            }
        )
        gains = {
            index: min(gain, conditional_mutual_info(index, best_index))
            for index, gain in gains.items()
        }
    return selections


def _compute_deciles(df: DataFrame, features: FeatureLists) -> Deciles:
    """Compute exact decile cut points for each model's numeric features, at most nine per feature."""
    feature_values = unpivot_features(df, get_numeric_features(df, features))
    group_keys = ["model_name", "feature"]
    value_counts = (
        feature_values.filter("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(*aliased_columns(n="count(*)"))
    )
    cut_points_sql = ", ".join(
        value_at_sql(f"({decile} * n_present + 9) DIV 10 - 1")
        for decile in range(1, 10)
    )
    deciles_df = (
        with_value_ranks(value_counts, group_keys)
        .groupBy(*group_keys)
        .agg(*aliased_columns(cuts=f"array({cut_points_sql})"))
    )
    return {
        (model, name): np.unique(cut_points)
        for model, name, cut_points in deciles_df.collect()
    }


def _count_cells(batches: Batches, features: FeatureLists, deciles: Deciles) -> Batches:
    """Count labels per non-empty cell of each feature pair, buffering batches so that rows far outnumber cells."""
    buffers: dict[str, list[pa.RecordBatch]] = {model: [] for model in features}
    for batch in batches:
        for model, buffer in buffers.items():
            buffer.append(batch.filter(pc.equal(batch["model_name"], model)))
            if sum(map(len, buffer)) >= _BATCH_SIZE:
                yield from _build_contingency_tables(
                    pa.concat_batches(buffer), model, features[model], deciles
                )
                buffer.clear()
    for model, buffer in buffers.items():
        if sum(map(len, buffer)):
            yield from _build_contingency_tables(
                pa.concat_batches(buffer), model, features[model], deciles
            )


def _build_contingency_tables(
    batch: pa.RecordBatch, model: str, feature_names: Sequence[str], deciles: Deciles
) -> Batches:
    labels = batch["label_won"].to_numpy()
    binned_features = [np.zeros(len(batch), np.int64)]
    for name in feature_names:
        values = batch[column_of(name)].to_numpy(zero_copy_only=False)
        if values.dtype.kind == "f":
            values = np.where(
                np.isnan(values),
                -1,
                np.searchsorted(deciles.get((model, name), []), values),
            )
        binned_features.append(values)
    bins, codes = zip(
        *(np.unique(values, return_inverse=True) for values in binned_features)
    )
    pair_tables = []
    for first, second in combinations_with_replacement(range(len(bins)), 2):
        cell_ids, counts = _count_labels_per_cell(
            codes[first] * len(bins[second]) + codes[second], labels
        )
        first_codes, second_codes = np.divmod(cell_ids, len(bins[second]))
        pair_tables.append(
            np.vstack(
                np.broadcast_arrays(
                    first,
                    second,
                    bins[first][first_codes],
                    bins[second][second_codes],
                    *counts,
                )
            )
        )
        if second == len(bins) - 1:
            columns, pair_tables = np.hstack(pair_tables), []
            yield pa.record_batch(
                [pa.repeat(model, columns.shape[1]), *columns],
                [*_CELL_KEYS, "lost", "won"],
            )


def _count_labels_per_cell(
    cell_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty cell IDs and a row of counts per label. Sorting is only needed if cells outnumber rows."""
    n_cells = cell_ids.max() + 1
    unique_ids, indices = (
        np.unique(cell_ids, return_inverse=True)
        if n_cells > len(cell_ids)
        else (np.arange(n_cells), cell_ids)
    )
    counts = np.bincount(2 * indices + labels, minlength=2 * len(unique_ids)).reshape(
        -1, 2
    )
    non_empty_mask = counts.any(axis=1)
    return unique_ids[non_empty_mask], counts[non_empty_mask].T
