"""Pairwise-complete Pearson correlations between all numeric features.

Each partition is reduced to one set of central moments per feature pair using a few matrix products.
Spark merges these partial aggregates, so shuffle size scales with partitions and features rather than rows.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelcast.columns import FeatureLists, column_of, get_numeric_features
from funnelcast.functions.numeric import double
from funnelcast.functions.sql import aliased_columns, rounded_sort_key
from funnelcast.runtime import Batches, map_batches
from funnelcast.settings import Thresholds
from funnelcast.sources.schemas import require_features

_PAIR_KEYS = ("model_name", "feature_a", "feature_b")
_PER_FEATURE_STATS = ("mean", "squares", "lowest", "highest")
MOMENT_SCHEMA = ", ".join(
    [*(f"{name} string" for name in _PAIR_KEYS), "n double", "products double"]
    + [f"{name}_{side} double" for name in _PER_FEATURE_STATS for side in "ab"]
)


def compute_pair_moments(df: DataFrame, features: FeatureLists) -> DataFrame:
    """Compute partial moments for each numeric feature pair by running ``task_moments`` on every partition."""
    numeric_features = get_numeric_features(df, features)
    numeric_df = df.selectExpr(
        "model_name",
        *(
            f"double({name}) AS {name}"
            for name in require_features(df, numeric_features)
        ),
    )
    return map_batches(
        numeric_df, partial(task_moments, numbers=numeric_features), MOMENT_SCHEMA
    )


def compute_pairwise_correlations(moments: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``abs_correlation`` for each pair in which neither feature is constant."""
    over_pair = f"OVER (PARTITION BY {', '.join(_PAIR_KEYS)})"
    offset_exprs = (
        f"mean_{side} - sum(n * mean_{side}) {over_pair} / sum(n) {over_pair} AS offset_{side}"
        for side in "ab"
    )
    norm_a, norm_b = (
        f"sqrt(sum(squares_{side} + n * offset_{side} * offset_{side}))"
        for side in "ab"
    )
    return (
        moments.filter("n > 0")
        .selectExpr("*", *offset_exprs)
        .groupBy(*_PAIR_KEYS)
        .agg(
            *aliased_columns(
                n_rows="bigint(sum(n))",
                correlation=f"try_divide(sum(products + n * offset_a * offset_b), {norm_a} * {norm_b})",
                both_vary="min(lowest_a) < max(highest_a) AND min(lowest_b) < max(highest_b)",
            )
        )
        .filter("both_vary AND correlation IS NOT NULL AND NOT isnan(correlation)")
        .selectExpr(
            *_PAIR_KEYS, "n_rows", "least(abs(correlation), 1D) AS abs_correlation"
        )
    )


def find_redundant_pairs(moments: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return each model's most correlated pairs, with the total count of pairs at or above the threshold."""
    rank_window = f"PARTITION BY model_name ORDER BY {rounded_sort_key('abs_correlation')} DESC, feature_a, feature_b"
    return (
        compute_pairwise_correlations(moments)
        .filter(f"abs_correlation >= {double(thresholds.redundant_correlation)}")
        .selectExpr(
            "*",
            f"row_number() OVER ({rank_window}) AS rank",
            "count(*) OVER (PARTITION BY model_name) AS redundant_pairs",
        )
        .filter(f"rank <= {thresholds.redundant_pairs_listed}")
    )


class _Moments(NamedTuple):
    """Square matrices where entry (a, b) is a statistic of feature a over rows with both a and b non-null."""

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def _compute_moments(values: np.ndarray) -> _Moments:
    """Compute pairwise moments from a matrix with one row per feature and nulls encoded as NaN."""
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    n = weights @ weights.T
    feature_means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        not_null.sum(axis=1, keepdims=True), 1
    )
    centred = np.where(not_null, values - feature_means, 0)
    centred_sum = centred @ weights.T
    offset = centred_sum / np.maximum(n, 1)

    def compute_extrema(reducer: np.ufunc, initial: float) -> np.ndarray:
        overall = reducer.reduce(values, axis=1, initial=initial)
        return np.column_stack(
            [
                (
                    overall
                    if mask.all()
                    else reducer.reduce(values[:, mask], axis=1, initial=initial)
                )
                for mask in not_null
            ]
        )

    return _Moments(
        n=n,
        products=centred @ centred.T - centred_sum * offset.T,
        mean=feature_means + offset,
        squares=centred**2 @ weights.T - centred_sum * offset,
        lowest=compute_extrema(np.fmin, np.inf),
        highest=compute_extrema(np.fmax, -np.inf),
    )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    right_fraction = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n=n,
        products=left.products
        + right.products
        + delta * delta.T * left.n * right_fraction,
        mean=left.mean + delta * right_fraction,
        squares=left.squares + right.squares + delta**2 * left.n * right_fraction,
        lowest=np.minimum(left.lowest, right.lowest),
        highest=np.maximum(left.highest, right.highest),
    )


def task_moments(batches: Batches, numbers: FeatureLists) -> Batches:
    """Yield one partition's moments per model and numeric feature pair, as batches matching ``MOMENT_SCHEMA``."""
    features = {
        model: sorted(names) for model, names in numbers.items() if len(names) > 1
    }
    moments_by_model: dict[str, _Moments] = {}
    for batch in batches:
        for model, names in features.items():
            model_batch = batch.select(list(map(column_of, names))).filter(
                pc.equal(batch["model_name"], model)
            )
            if model_batch.num_rows:
                moments = _compute_moments(
                    np.stack(
                        [
                            column.to_numpy(zero_copy_only=False)
                            for column in model_batch.columns
                        ]
                    )
                )
                moments_by_model[model] = (
                    _merge_moments(moments_by_model[model], moments)
                    if model in moments_by_model
                    else moments
                )
    for model, moments in moments_by_model.items():
        names = pa.array(features[model])
        a, b = np.triu_indices(len(names), 1)
        columns = {
            "model_name": [model] * len(a),
            "feature_a": names.take(a),
            "feature_b": names.take(b),
        }
        columns |= {"n": moments.n[a, b], "products": moments.products[a, b]}
        for name in _PER_FEATURE_STATS:
            columns |= {
                f"{name}_a": getattr(moments, name)[a, b],
                f"{name}_b": getattr(moments, name)[b, a],
            }
        yield pa.record_batch(columns)
