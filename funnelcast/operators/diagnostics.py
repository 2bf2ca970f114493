"""Feature diagnostics for model rows: missing values, constant features, quantiles and drift."""

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import DataFrame

from funnelcast.columns import (
    METADATA_COLUMNS,
    FeatureLists,
    get_all_features,
    get_numeric_features,
)
from funnelcast.errors import SettingsError
from funnelcast.functions.numeric import double, psi_term
from funnelcast.functions.sql import array_of, case_by_model, aliased_columns, sums
from funnelcast.operators.model_rows import unpivot_features
from funnelcast.operators.profiles import COUNT_COLUMNS
from funnelcast.operators.quantiles import with_value_ranks
from funnelcast.runtime import union_all
from funnelcast.settings import Thresholds
from funnelcast.sources.schemas import require_features

_FEATURE_KEYS = ["model_name", "feature"]


def compute_feature_health(
    counts: DataFrame, features: FeatureLists, thresholds: Thresholds
) -> DataFrame:
    """Compute unweighted row and deal counts, zero and null rates, and cardinality from ``profile_partitions``."""
    n_features = case_by_model(
        {model: str(len(names)) for model, names in features.items()}
    )
    return (
        counts.groupBy(*_FEATURE_KEYS)
        .agg(
            *sums(*COUNT_COLUMNS),
            *aliased_columns(cardinality="nullif(count(DISTINCT category), 0)"),
        )
        .selectExpr(
            *_FEATURE_KEYS,
            *COUNT_COLUMNS[:3],
            f"won_deals / {n_features} AS events_per_feature",
            "IF(cardinality IS NULL, n_zeros / n_rows, NULL) AS zero_share",
            f"coalesce(zero_share >= {double(thresholds.sparse_share)}, false) AS is_sparse",
            "(n_rows - n_known) / n_rows AS missing_share",
            f"missing_share >= {double(thresholds.missing_share)} AS is_mostly_missing",
            "cardinality",
        )
    )


def require_no_metadata(features: FeatureLists) -> FeatureLists:
    """Return ``features`` unchanged, or raise ``SettingsError`` if any is an ID, routing or label column."""
    leaked_columns = sorted(METADATA_COLUMNS.intersection(get_all_features(features)))
    if leaked_columns:
        raise SettingsError(
            f"metadata must not be used as features: {', '.join(leaked_columns)}"
        )
    return features


def drop_constant_features(df: DataFrame, features: FeatureLists) -> FeatureLists:
    """Return each model's non-constant features, preserving order. Null counts as a distinct value."""
    columns = require_features(df, require_no_metadata(features))
    varies_expr = array_of(
        (f"min(xxhash64({column})) < max(xxhash64({column}))" for column in columns),
        "BOOLEAN",
    )
    model_flags = (
        df.groupBy("model_name").agg(*aliased_columns(varies=varies_expr)).collect()
    )
    non_constant = {
        (model, name)
        for model, varies in model_flags
        for name in compress(get_all_features(features), varies)
    }
    return {
        model: tuple(name for name in names if (model, name) in non_constant)
        for model, names in features.items()
    }


def estimate_feature_quantiles(
    df: DataFrame, features: FeatureLists, percentiles: Sequence[int]
) -> DataFrame:
    """Approximate each numeric feature's quantiles using mergeable sketches, with at most 0.01% rank error."""
    fractions = array_of(
        (double(percentile / 100) for percentile in percentiles), "DOUBLE"
    )
    return (
        unpivot_features(df, get_numeric_features(df, features))
        .filter("value IS NOT NULL")
        .groupBy(*_FEATURE_KEYS)
        .agg(
            *aliased_columns(
                n="count(*)", cuts=f"percentile_approx(value, {fractions}, 10000)"
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip({array_of(map(str, percentiles), 'INT')}, cuts)) AS (percent, estimate)",
        )
        .select(*_FEATURE_KEYS, "percent", "n", "estimate")
    )


def compute_feature_drift(
    training_df: DataFrame, serving_df: DataFrame, features: FeatureLists
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between weighted model rows and open deals.

    Categorical features are binned by value and numeric features by training decile. A value's decile is
    derived from the number of training values below it, so bin edges never need to be computed.
    """
    columns = ["model_name", *require_features(training_df, features)]
    combined_df = union_all(
        training_df.selectExpr(*columns, "true AS is_training", "sample_weight"),
        serving_df.selectExpr(*columns, "false AS is_training", "0D AS sample_weight"),
    )
    value_counts = (
        unpivot_features(combined_df, features, ["is_training", "sample_weight"])
        .groupBy(*_FEATURE_KEYS, "category", "value")
        .agg(
            *aliased_columns(
                n="count_if(is_training)",
                trained="sum(sample_weight)",
                served="count_if(NOT is_training)",
            )
        )
    )
    decile_expr = (
        "IF(value IS NULL, NULL, least(9, 10 * n_below DIV greatest(n_present, 1)))"
    )
    is_missing = "category IS NULL AND decile IS NULL"
    return (
        with_value_ranks(
            value_counts,
            _FEATURE_KEYS,
            {"all_trained": "trained", "all_served": "served"},
        )
        .filter("all_trained > 0 AND all_served > 0")
        .groupBy(*_FEATURE_KEYS, "category", *aliased_columns(decile=decile_expr))
        .agg(
            *aliased_columns(
                p="sum(trained) / max(all_trained)", q="sum(served) / max(all_served)"
            )
        )
        .groupBy(*_FEATURE_KEYS)
        .agg(
            *aliased_columns(
                n_bins="int(count(*))",
                psi=f"IF(count(*) = 1, 0D, sum({psi_term('p', 'q')}))",
                pool_missing_share=f"sum(IF({is_missing}, p, 0))",
                open_missing_share=f"sum(IF({is_missing}, q, 0))",
            )
        )
    )
