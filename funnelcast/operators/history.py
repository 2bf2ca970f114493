"""Derive each deal's cycle start, stage progression and outcome from its stage history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.columns import STAGES
from funnelcast.functions.dates import (
    fiscal_quarter,
    fiscal_year,
    midnight_literal,
    quarter_label,
)
from funnelcast.functions.deals import equals_flag, is_closed_stage, outcome_type
from funnelcast.functions.sql import aliased_columns
from funnelcast.settings import CrmRules

# Rows that start before the cycle start belong to one of the deal's earlier sales cycles.
IN_FUNNEL = f"(stage_number <= {STAGES[-1]} AND slice_start >= true_cycle_start)"


def get_funnel_slices(history: DataFrame) -> DataFrame:
    """Return the pre-close stage visits in each deal's current sales cycle."""
    return history.filter(IN_FUNNEL)


def get_close_rows(history: DataFrame, rules: CrmRules) -> DataFrame:
    """Return current rows in the won or lost stage, with ``label_won`` and the slice start as ``close_time``."""
    close_rows = _with_close_flags(history, rules).filter("is_close")
    return close_rows.selectExpr(
        "opportunity_id", "slice_start AS close_time", "is_won AS label_won"
    )


def summarize_history(history: DataFrame, rules: CrmRules) -> DataFrame:
    """Summarize history to one row per deal in a single aggregation. Spark prunes any unused columns.

    ``is_tracked`` is true if the deal has a funnel slice and all its rows share the same cycle start.
    ``true_close_date`` and ``label_won`` are only meaningful when ``close_row_count`` is 1.
    """
    has_single_cycle = "count(true_cycle_start) = count(*) AND min(true_cycle_start) = max(true_cycle_start)"
    last_stage_start = f"max(IF({IN_FUNNEL}, slice_start, NULL))"
    return (
        _with_close_flags(history, rules)
        .groupBy("opportunity_id")
        .agg(
            *aliased_columns(
                has_funnel_slice=f"count_if({IN_FUNNEL}) > 0",
                is_tracked=f"count_if({IN_FUNNEL}) > 0 AND {has_single_cycle}",
                true_cycle_start="max(true_cycle_start)",
                max_stage_reached=f"max(IF({IN_FUNNEL}, stage_number, NULL))",
                last_stage_start=last_stage_start,
                first_left_suspect=f"min(IF({IN_FUNNEL} AND stage_number >= 2, slice_start, NULL))",
                cycle_length_days=f"datediff({last_stage_start}, max(true_cycle_start))",
                close_row_count="count_if(is_close)",
                true_close_date="min(IF(is_close, slice_start, NULL))",
                days_to_close="max(IF(is_close, datediff(slice_start, true_cycle_start), NULL))",
                label_won="max(IF(is_close, is_won, NULL))",
                own_earlier_wins="count_if(is_close AND is_won = 1 AND slice_start < true_cycle_start)",
            )
        )
    )


def get_tracked_deals(
    opportunities: DataFrame, history: DataFrame, rules: CrmRules
) -> DataFrame:
    """Return deals with a known sales cycle, joined to their history summary."""
    return opportunities.join(
        summarize_history(history, rules).filter("is_tracked"), "opportunity_id"
    )


def get_settled_deals(history: DataFrame, rules: CrmRules, today: date) -> DataFrame:
    """Return history summaries for deals that have exactly one close row and closed by the start of ``today``."""
    return _filter_settled(summarize_history(history, rules), today)


def get_settled_outcomes(history: DataFrame, rules: CrmRules, today: date) -> DataFrame:
    """Return ``true_close_date`` and ``label_won`` for the deals in ``get_settled_deals``, shuffling only close rows."""
    outcome_aggs = aliased_columns(
        close_row_count="count(*)",
        true_close_date="min(close_time)",
        label_won="max(label_won)",
    )
    return _filter_settled(
        get_close_rows(history, rules).groupBy("opportunity_id").agg(*outcome_aggs),
        today,
    )


def with_close_details(closed_deals: DataFrame, rules: CrmRules) -> DataFrame:
    """Add the fiscal year and quarter of the close date, and a flag for deals auto-closed by the CRM."""
    return closed_deals.withColumns(
        {
            "is_auto_closed": equals_flag("reason_won_lost", rules.auto_closed_reason),
            "true_close_fy": fiscal_year("true_close_date"),
            "true_close_quarter_num": fiscal_quarter("true_close_date"),
        }
    )


def with_outcome_labels(closed_deals: DataFrame) -> DataFrame:
    """Add ``outcome_type`` and ``fy_quarter``, used to stratify and report on closed deals."""
    return closed_deals.withColumns(
        {
            "outcome_type": outcome_type(),
            "fy_quarter": quarter_label("true_close_fy", "true_close_quarter_num"),
        }
    )


def with_backward_moves(deals: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``backward_move_count``, counted across all of a deal's sales cycles."""
    move_counts = (
        transitions.filter("is_backward_move")
        .groupBy("opportunity_id")
        .agg(*aliased_columns(_moves="count(*)"))
    )
    joined_df = deals.join(move_counts, "opportunity_id", "left")
    return joined_df.selectExpr(
        "* EXCEPT (_moves)", "coalesce(_moves, 0) AS backward_move_count"
    )


def _filter_settled(deals: DataFrame, today: date) -> DataFrame:
    return deals.filter(
        f"close_row_count = 1 AND true_close_date <= {midnight_literal(today)}"
    )


def _with_close_flags(history: DataFrame, rules: CrmRules) -> DataFrame:
    return history.withColumns(
        {
            "is_close": F.col("is_current") & is_closed_stage(rules),
            "is_won": equals_flag("trim(stage_name)", rules.won_stage),
        }
    )
