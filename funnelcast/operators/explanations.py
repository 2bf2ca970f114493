"""Aggregate per-row attributions into feature importance, insights and win/loss reasons.

The input, ``explained_df``, comes from ``models.scoring.explain``: one row per model row or open deal, with
arrays aligned to its bundle's feature list. The arrays are summed by position before the shuffle, and
feature and category names are joined on after aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.sql import (
    array_of,
    case_by_model,
    aliased_columns,
    quote,
    sums,
    rounded_sort_key,
)
from funnelcast.models.bundle import ModelBundles
from funnelcast.operators.binning import aggregate_feature_bins
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import create_local_df, stored
from funnelcast.settings import Thresholds

SEGMENT_KEYS = ("direction", "model_name", "level", "vertical", "initiative")

_SUM_EXPRS = {
    "n": "count(*)",
    "weight": "sum(sample_weight)",
    "signed": "sum(sample_weight * attribution)",
    "absolute": "sum(sample_weight * abs(attribution))",
    "won_weight": "sum(sample_weight * label_won)",
}


def feature_names_sql(bundles: ModelBundles) -> str:
    """Return a SQL expression for the feature names of each row's model."""
    return case_by_model(
        {
            name: array_of(map(quote, bundle.features), "STRING")
            for name, bundle in bundles.items()
        }
    )


def explode_attributions(explained_df: DataFrame, bundles: ModelBundles) -> DataFrame:
    """Explode attributions into one row per input row and ``feature``, with its ``shap_value``."""
    names_expr = f"CAST({feature_names_sql(bundles)} AS ARRAY<STRING>)"
    explode_expr = (
        f"inline(arrays_zip({names_expr}, attributions)) AS (feature, shap_value)"
    )
    return explained_df.selectExpr("* EXCEPT (attributions)", explode_expr)


def aggregate_attributions(
    explained_df: DataFrame,
    bundles: ModelBundles,
    measures: Sequence[str],
    group_keys: Sequence[str] = (),
    by_value: bool = False,
) -> DataFrame:
    """Compute weighted sums by model, ``group_keys`` and ``feature``, and optionally ``value`` and ``category``."""
    feature_lookup = create_local_df(
        explained_df.sparkSession,
        [
            {
                "model_name": name,
                "position": position,
                "feature": feature,
                "known": bundle.categories.get(feature),
            }
            for name, bundle in bundles.items()
            for position, feature in enumerate(bundle.features)
        ],
        "model_name string, position int, feature string, known array<string>",
    )
    value_keys = aliased_columns(value="feature_values[position]") if by_value else []
    value_exprs = ["value", "known[int(value)] AS category"] if by_value else []
    return (
        explained_df.selectExpr(
            "*", "posexplode(attributions) AS (position, attribution)"
        )
        .groupBy("model_name", *group_keys, "position", *value_keys)
        .agg(*aliased_columns(**{name: _SUM_EXPRS[name] for name in measures}))
        .join(feature_lookup, ["model_name", "position"])
        .selectExpr("model_name", *group_keys, "feature", *value_exprs, *measures)
    )


def compute_feature_importance(
    explained_df: DataFrame, bundles: ModelBundles
) -> DataFrame:
    """Rank each model's features by mean absolute SHAP value and report the direction of their mean effect."""
    rank_window = f"PARTITION BY model_name ORDER BY {rounded_sort_key('absolute / weight')} DESC, feature"
    model_total = "sum(absolute / weight) OVER (PARTITION BY model_name)"
    return aggregate_attributions(
        explained_df, bundles, ["weight", "signed", "absolute"]
    ).selectExpr(
        "model_name",
        "feature",
        "absolute / weight AS mean_abs_shap",
        f"coalesce(try_divide(100 * (absolute / weight), {model_total}), 0D) AS pct_of_total",
        "signed / weight AS mean_signed_shap",
        "IF(signed > 0, 'toward WON', 'toward LOST') AS direction",
        f"row_number() OVER ({rank_window}) AS rank",
    )


def compare_call_and_meeting_importance(importance_df: DataFrame) -> DataFrame:
    """Compare the total importance of call features and meeting features for each model."""
    conditions = {
        kind: f"contains(lower(feature), {quote(kind)})" for kind in ("call", "meet")
    }
    return (
        importance_df.groupBy("model_name")
        .agg(
            *aliased_columns(
                **{
                    f"{kind}_features": f"int(count_if({condition}))"
                    for kind, condition in conditions.items()
                },
                **{
                    f"{kind}_importance": f"sum(IF({condition}, mean_abs_shap, 0))"
                    for kind, condition in conditions.items()
                },
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(meet_importance, call_importance), double('inf')) AS meet_to_call_ratio",
        )
    )


def compute_feature_insights(
    explained_df: DataFrame, bundles: ModelBundles, min_rows: int
) -> DataFrame:
    """Compute the observed win rate, mean attribution and whether they agree, per model, feature and bin."""
    measures = ["weight", "won_weight", "signed", "absolute"]
    value_totals = aggregate_attributions(
        explained_df, bundles, ["n", *measures], by_value=True
    )
    over_feature = "OVER (PARTITION BY model_name, feature)"
    return (
        aggregate_feature_bins(value_totals, ["model_name", "feature"], measures)
        .selectExpr(
            "*",
            "100 * (won_weight / weight) AS win_rate_pct",
            f"100 * (sum(won_weight) {over_feature} / sum(weight) {over_feature}) AS baseline_win_rate_pct",
            "signed / weight AS mean_shap",
            f"{rounded_sort_key(f'sum(absolute) {over_feature} / sum(weight) {over_feature}')} AS strength",
        )
        .selectExpr(
            "model_name",
            "feature",
            "bin",
            "dense_rank() OVER (PARTITION BY model_name ORDER BY strength DESC, feature) AS feature_rank",
            "n",
            "win_rate_pct",
            "baseline_win_rate_pct",
            "mean_shap",
            f"n < {min_rows} AS low_confidence",
            "(round(win_rate_pct, 1) > baseline_win_rate_pct) = (round(mean_shap, 4) > 0) AS agrees",
            "bin_label",
            "bin_order",
        )
    )


def build_attribution_histogram(
    explained_df: DataFrame, bundles: ModelBundles, bin_width: float
) -> DataFrame:
    """Compute the row count and mean feature value per model, feature and attribution bin."""
    bin_index = f"floor(shap_value / {bin_width!r}D)"
    zip_expr = f"arrays_zip({feature_names_sql(bundles)}, attributions, feature_values)"
    categorical_features = sorted(
        {feature for bundle in bundles.values() for feature in bundle.categories}
    )
    numeric_value = f"IF(array_contains({array_of(map(quote, categorical_features), 'STRING')}, feature), NULL, value)"
    return (
        explained_df.selectExpr(
            "model_name",
            "sample_weight",
            f"inline({zip_expr}) AS (feature, shap_value, value)",
        )
        .groupBy("model_name", "feature", *aliased_columns(band=bin_index))
        .agg(
            *aliased_columns(
                shap_from=f"min({bin_index}) * {bin_width!r}D",
                n="count(*)",
                weight="sum(sample_weight)",
                mean_value=f"avg({numeric_value})",
                missing_share="avg(int(value IS NULL))",
            )
        )
    )


def aggregate_segment_attributions(
    explained_df: DataFrame, bundles: ModelBundles, by_value: bool
) -> DataFrame:
    """Aggregate attributions at the finest segment grain. Requires a ``direction`` column of 'win' or 'loss'."""
    group_keys = ["direction", "vertical", "initiative"]
    return aggregate_attributions(
        explained_df, bundles, ["n", "weight", "signed"], group_keys, by_value
    )


def rank_segment_reasons(segment_totals: DataFrame, min_rows: int) -> DataFrame:
    """Rank features by mean attribution toward ``direction``: overall, by vertical, and by vertical and initiative."""
    rank_window = f"PARTITION BY {', '.join(SEGMENT_KEYS)} ORDER BY {_attribution_sort_key('mean_signed_shap')} DESC, feature"
    return (
        _explode_segment_levels(segment_totals)
        .groupBy(*SEGMENT_KEYS, "feature")
        .agg(
            *aliased_columns(
                n="sum(n)",
                low_confidence=f"sum(n) < {min_rows}",
                mean_signed_shap="sum(signed) / sum(weight)",
            )
        )
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS rank")
    )


def rank_reason_bins(
    segment_value_totals: DataFrame, reasons: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Rank the bins of each segment's top reasons by attribution toward ``direction``. Bins are fitted per segment."""
    group_keys = [*SEGMENT_KEYS, "feature"]
    top_reasons = stored(
        reasons.filter(f"rank <= {thresholds.features_with_bins}").select(*group_keys)
    )
    value_totals = (
        join_lookup(
            _explode_segment_levels(segment_value_totals),
            top_reasons,
            group_keys,
            "left_semi",
        )
        .groupBy(*group_keys, "value", "category")
        .agg(*sums("n", "weight", "signed"))
    )
    rank_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY {_attribution_sort_key('signed / weight')} DESC, bin"
    return aggregate_feature_bins(
        value_totals, group_keys, ["weight", "signed"]
    ).selectExpr(
        *group_keys,
        "bin",
        "n",
        "signed / weight AS mean_shap",
        f"n < {thresholds.min_bin} AS low_confidence",
        f"row_number() OVER ({rank_window}) AS bin_rank",
        "bin_label",
    )


def deal_reasons(
    explained_df: DataFrame, bundles: ModelBundles, top_n: int
) -> DataFrame:
    """Add each row's ``top_n`` features by attribution toward its ``direction``, of either sign, without a shuffle."""
    sort_expr = f"""sort_array(zip_with({feature_names_sql(bundles)}, attributions,
        (name, value) -> struct(-{_attribution_sort_key("value")} AS weakness, name AS name, value AS value)))"""
    reason_exprs = [
        f"get(_ordered, {index}).{field} AS reason_{index + 1}{suffix}"
        for index in range(top_n)
        for field, suffix in (("name", ""), ("value", "_shap"))
    ]
    return explained_df.selectExpr("*", f"{sort_expr} AS _ordered").selectExpr(
        "* EXCEPT (_ordered, attributions)", *reason_exprs
    )


def _attribution_sort_key(attribution: str) -> str:
    """Return a SQL sort key that increases with the attribution toward the row's ``direction``."""
    return rounded_sort_key(f"IF(direction = 'win', 1, -1) * ({attribution})")


def _explode_segment_levels(segment_totals: DataFrame) -> DataFrame:
    levels_expr = """inline(array(
        struct('overall' AS level, 'ALL' AS vertical, 'ALL' AS initiative),
        struct('vertical' AS level, vertical, 'ALL' AS initiative),
        struct('initiative' AS level, vertical, initiative)))"""
    return segment_totals.selectExpr("* EXCEPT (vertical, initiative)", levels_expr)
