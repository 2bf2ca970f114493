"""Paired comparison of two scores on the same deals (DeLong, DeLong and Clarke-Pearson, 1988).

A row's placement value is the weighted fraction of opposite-label rows it is correctly ranked against. It is computed
from running totals over the distinct scores, which avoids a cross join of won and lost rows. Snapshots of the same deal
are not independent, so their placement values are averaged and the variance is computed across deals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.numeric import double
from funnelcast.functions.sql import aliased_columns
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.ordering import with_running_totals
from funnelcast.runtime import stored

_NORMAL_QUANTILE = 1.96
_AUC_GAIN_COLUMNS = {"roc_auc": "roc_gain", "auc_pr": "pr_gain"}


def compute_paired_gains(
    scored_df: DataFrame,
    group_keys: Sequence[str],
    baseline_column: str,
    candidate_column: str,
) -> DataFrame:
    """Compute the AUC gain of ``candidate_column`` over ``baseline_column`` per group of a materialized DataFrame.

    Returns ``roc_gain`` with its 95% confidence interval (``roc_low``, ``roc_high``), the average precision gain
    ``pr_gain``, and both metrics for both scores. Groups with fewer than two deals of either label are omitted.
    """
    unpivoted_scores = scored_df.selectExpr(
        *group_keys,
        "opportunity_id",
        "label_won",
        "sample_weight",
        f"stack(2, -1, {baseline_column}, 1, {candidate_column}) AS (side, score)",
    )
    weights_by_score = unpivoted_scores.groupBy(*group_keys, "side", "score").agg(
        *aliased_columns(
            won="sum(sample_weight * label_won)",
            lost="sum(sample_weight * (1 - label_won))",
        )
    )
    running_totals = {"won_so_far": "won", "lost_so_far": "lost"}
    group_totals = {"all_won": "won", "all_lost": "lost"}
    placements = stored(
        with_running_totals(
            weights_by_score,
            [*group_keys, "side"],
            ["score DESC"],
            running_totals,
            group_totals,
        )
        .filter("all_won > 0 AND all_lost > 0")
        .selectExpr(
            *group_keys,
            "side",
            "score",
            "1 - (lost_so_far - lost / 2) / all_lost AS if_won",
            "(won_so_far - won / 2) / all_won AS if_lost",
            "if_won * won / all_won AS roc_auc",
            "won_so_far / (won_so_far + lost_so_far) * won / all_won AS auc_pr",
        )
    )
    sides = {"old": -1, "new": 1}
    auc_exprs = {
        f"{name}_{metric}": f"sum({metric} * int(side = {side}))"
        for metric in _AUC_GAIN_COLUMNS
        for name, side in sides.items()
    }
    margin_sql = f"{double(_NORMAL_QUANTILE)} * sqrt(variance)"
    return (
        placements.groupBy(*group_keys)
        .agg(*aliased_columns(**auc_exprs))
        .join(
            _compute_gain_variance(unpivoted_scores, placements, group_keys),
            list(group_keys),
        )
        .selectExpr(
            *group_keys,
            # Round so that floating-point summation order cannot make one of two equal scores look worse.
            *(
                f"round(new_{metric} - old_{metric}, 12) AS {gain_column}"
                for metric, gain_column in _AUC_GAIN_COLUMNS.items()
            ),
            f"roc_gain - round({margin_sql}, 12) AS roc_low",
            f"roc_gain + round({margin_sql}, 12) AS roc_high",
            *auc_exprs,
        )
    )


def _compute_gain_variance(
    unpivoted_scores: DataFrame, placements: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    # Each input row appears once per side, so halve the total weight.
    placement_delta_sql = "sum(side * sample_weight * IF(label_won = 1, if_won, if_lost)) / (sum(sample_weight) / 2)"
    return (
        join_lookup(
            unpivoted_scores, placements, [*group_keys, "side", "score"], "inner"
        )
        .groupBy(*group_keys, "label_won", "opportunity_id")
        .agg(*aliased_columns(change=placement_delta_sql))
        .groupBy(*group_keys, "label_won")
        .agg(
            *aliased_columns(n_deals="count(*)", of_mean="var_samp(change) / count(*)")
        )
        .groupBy(*group_keys)
        .agg(*aliased_columns(variance="sum(of_mean)", fewest_deals="min(n_deals)"))
        .filter("fewest_deals >= 2")
    )
