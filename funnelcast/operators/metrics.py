"""Exact classification metrics for ``label_won``, computed for any number of groups at once.

Rows are first aggregated by group and distinct score. Tied scores therefore form a single point on each
curve, and the running totals are distributed across all executors regardless of group size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from funnelcast.columns import PROSPECT_PLUS, SUSPECT
from funnelcast.functions.numeric import (
    count_below,
    double,
    probability_bin,
    ratio_or_zero,
)
from funnelcast.functions.sql import array_of, aliased_columns, quote, sums
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.ordering import with_running_totals

QUALITY_METRICS = ("precision", "recall", "roc_auc", "auc_pr")

_MEAN_BY_OUTCOME = {
    "mean_won": "Won",
    "mean_lost": "Lost",
    "mean_auto_closed": "AutoClosed",
}


def compute_classification_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    score_col: str = "win_probability",
    weight: str = "1D",
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n`` and the weighted ``win_rate``, ``mean_probability``, ``brier`` and ``QUALITY_METRICS`` per group.

    A score at or above ``threshold`` predicts a win. ``auc_pr`` is non-interpolated average precision.
    Quality metrics are null for single-class groups. ``totals`` maps extra output columns to SQL expressions to sum.
    """
    totals = totals or {}
    score_totals_df = scored_df.groupBy(
        *group_cols, *aliased_columns(level=score_col)
    ).agg(
        *aliased_columns(
            n="count(*)",
            won=f"sum({weight} * label_won)",
            lost=f"sum({weight} * (1 - label_won))",
            **{name: f"sum({expr})" for name, expr in totals.items()},
        )
    )
    true_positives = f"sum(IF(level >= {double(threshold)}, won, 0))"
    predicted_positives = f"sum(IF(level >= {double(threshold)}, won + lost, 0))"
    metric_exprs = {
        "precision": ratio_or_zero(true_positives, predicted_positives),
        "recall": f"{true_positives} / sum(won)",
        "roc_auc": "sum(lost * (won_so_far - won / 2)) / (sum(won) * sum(lost))",
        "auc_pr": "sum(won * won_so_far / (won_so_far + lost_so_far)) / sum(won)",
    }
    return (
        with_running_totals(
            score_totals_df,
            group_cols,
            ["level DESC"],
            {"won_so_far": "won", "lost_so_far": "lost"},
        )
        .groupBy(*group_cols)
        .agg(
            *sums("n", *totals),
            *aliased_columns(
                win_rate="sum(won) / sum(won + lost)",
                mean_probability="sum(level * (won + lost)) / sum(won + lost)",
                brier="sum(won * pow(1 - level, 2) + lost * pow(level, 2)) / sum(won + lost)",
                **{
                    name: f"IF(sum(won) > 0 AND sum(lost) > 0, {expr}, NULL)"
                    for name, expr in metric_exprs.items()
                },
            ),
        )
        .filter("n > 0")
    )


def unpivot_scores(scored_df: DataFrame) -> DataFrame:
    """Unpivot the raw and calibrated scores into two rows with ``score_kind`` and ``score`` columns."""
    return scored_df.selectExpr(
        "*",
        "stack(2, 'raw', raw_score, 'calibrated', win_probability) AS (score_kind, score)",
    )


def build_calibration_table(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute weighted predicted and actual win rates per group and non-empty probability bin of width 0.1."""
    return scored_df.groupBy(
        *group_cols, *aliased_columns(bin=probability_bin(score_col))
    ).agg(
        *aliased_columns(
            n="count(*)",
            mean_predicted=f"sum(sample_weight * {score_col}) / sum(sample_weight)",
            actual_win_rate="sum(sample_weight * label_won) / sum(sample_weight)",
        )
    )


def select_routed_rows(df: DataFrame) -> DataFrame:
    """Select the model row that routing would use for each deal, taking the day-0 snapshot for early-stage deals."""
    return df.filter(
        f"model_name = {quote(PROSPECT_PLUS)} OR (snapshot_age_days = 0 AND max_stage_reached <= 1)"
    )


def compute_routed_metrics(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Compute combined metrics for both models, counting each deal once. Empty if no deal is past stage 1."""
    route_count_exprs = {
        f"n_{model}": f"int(model_name = {quote(model)})"
        for model in (SUSPECT, PROSPECT_PLUS)
    }
    totals = dict(route_count_exprs)
    for name, outcome in _MEAN_BY_OUTCOME.items():
        totals[f"{name}_sum"] = (
            f"IF(outcome_type = {quote(outcome)}, win_probability, 0)"
        )
        totals[f"{name}_n"] = f"int(outcome_type = {quote(outcome)})"
    mean_exprs = (
        f"try_divide({name}_sum, {name}_n) AS {name}" for name in _MEAN_BY_OUTCOME
    )
    return (
        compute_classification_metrics(
            select_routed_rows(scored_df), [], threshold, totals=totals
        )
        .filter(f"n_{PROSPECT_PLUS} > 0")
        .selectExpr("n", *route_count_exprs, "win_rate", *QUALITY_METRICS, *mean_exprs)
    )


def get_mean_by_outcome(metrics: Mapping[str, float | None]) -> dict[str, float]:
    """Extract the mean probability of each observed outcome from a ``compute_routed_metrics`` row."""
    return {
        outcome: metrics[name]
        for name, outcome in _MEAN_BY_OUTCOME.items()
        if metrics[name] is not None
    }


def compute_threshold_curve(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and false positive rate per group, using each distinct probability as a threshold."""
    score_counts_df = scored_df.groupBy(
        *group_cols, *aliased_columns(threshold="win_probability")
    ).agg(*aliased_columns(won="sum(label_won)", lost="sum(1 - label_won)"))
    running = {"true_positives": "won", "false_positives": "lost"}
    curve_df = with_running_totals(
        score_counts_df,
        group_cols,
        ["threshold DESC"],
        running,
        {"all_won": "won", "all_lost": "lost"},
    )
    return curve_df.selectExpr(
        *group_cols,
        "threshold",
        *running,
        "true_positives / (true_positives + false_positives) AS precision",
        f"{ratio_or_zero('true_positives', 'all_won')} AS recall",
        f"{ratio_or_zero('false_positives', 'all_lost')} AS false_positive_rate",
    )


def estimate_roc_auc_with_bounds(
    scored_df: DataFrame, group_cols: Sequence[str], parts: int = 256
) -> DataFrame:
    """Estimate unweighted ROC AUC with guaranteed bounds, using two aggregations and no sort of the input.

    Reads ``scored_df`` twice. Approximate quantiles split the won rows' scores into ``parts`` bins. The order of
    a won/lost pair is unknown only if both lie strictly inside one bin, so the bounds are about 1 / ``parts`` apart.
    """
    quantile_levels = array_of((double(i / parts) for i in range(1, parts)), "DOUBLE")
    bin_edges_df = (
        scored_df.filter("label_won = 1")
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                cuts=f"percentile_approx(win_probability, {quantile_levels}, 10000)"
            )
        )
    )
    lower_bins_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY cuts_below, on_cut ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    pair_count = "double(sum(won)) * sum(lost)"
    return (
        join_lookup(scored_df, bin_edges_df, group_cols)
        .selectExpr(
            "*", f"{count_below('cuts', 'win_probability', parts - 1)} AS cuts_below"
        )
        .groupBy(
            *group_cols,
            "cuts_below",
            *aliased_columns(on_cut="get(cuts, cuts_below) <=> win_probability"),
        )
        .agg(*aliased_columns(won="sum(label_won)", lost="sum(1 - label_won)"))
        .selectExpr(
            "*", f"coalesce(sum(lost) OVER ({lower_bins_window}), 0) AS lost_below"
        )
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                n="sum(won + lost)",
                wins="sum(won)",
                roc_auc=f"try_divide(sum(won * (lost_below + lost / 2)), {pair_count})",
                doubt=f"try_divide(sum(IF(on_cut, 0, won * (lost / 2))), {pair_count}) + 1e-12",
            )
        )
        .selectExpr(
            "* EXCEPT (doubt)",
            "IF(roc_auc < doubt, 0D, roc_auc - doubt) AS roc_auc_low",
            "IF(roc_auc + doubt > 1, 1D, roc_auc + doubt) AS roc_auc_high",
        )
    )
