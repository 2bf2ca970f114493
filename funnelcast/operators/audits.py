"""Audits of source data quality and of the assumptions behind the training data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from funnelcast.functions.dates import fiscal_quarter, fiscal_year, quarter_label
from funnelcast.functions.sql import aliased_columns, quote, quote_all, sums
from funnelcast.functions.text import clean_category, initiative_label
from funnelcast.operators.history import get_funnel_slices
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.quantiles import MEDIAN, with_value_ranks
from funnelcast.runtime import create_local_df, union_all
from funnelcast.settings import CrmRules

PARENT_KEYS = {"accounts": "account_id", "opportunities": "opportunity_id"}
PARENT_TABLES = {
    **dict.fromkeys(("opportunities", "contacts", "tasks", "meetings"), "accounts"),
    **dict.fromkeys(
        ("stage_history", "stage_transitions", "record_details"), "opportunities"
    ),
}


def audit_source_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the row count, duplicate count and referential integrity metrics for each source table."""
    spark = tables["accounts"].sparkSession
    deduplicated_tables = [
        table.groupBy(*(table[index] for index in range(len(table.columns))))
        .agg(*aliased_columns(_copies="count(*)"))
        .selectExpr(
            f"{quote(name)} AS table_name",
            f"{quote(PARENT_TABLES.get(name, ''))} AS parent",
            f"{PARENT_KEYS.get(PARENT_TABLES.get(name), 'NULL')} AS parent_id",
            "_copies AS n",
            "_copies - 1 AS repeats",
        )
        for name, table in tables.items()
    ]
    empty_table_defaults = create_local_df(
        spark,
        [{"table_name": name, "n": 0, "repeats": 0} for name in tables],
        "table_name string, n bigint, repeats bigint",
    )
    parent_ids = union_all(
        *(
            tables[name].selectExpr(
                f"{quote(name)} AS parent", f"{key} AS parent_id", "true AS found"
            )
            for name, key in PARENT_KEYS.items()
        )
    )
    child_table_filter = f"FILTER (WHERE table_name IN ({quote_all(PARENT_TABLES)}))"
    return (
        union_all(*deduplicated_tables, empty_table_defaults)
        .groupBy("table_name", "parent", "parent_id")
        .agg(*sums("n", "repeats"))
        .join(parent_ids, ["parent", "parent_id"], "left")
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                repeated_rows="sum(repeats)",
                null_parent_rows=f"sum(IF(parent_id IS NULL, n, 0)) {child_table_filter}",
                orphan_rows=f"sum(IF(parent_id IS NOT NULL AND found IS NULL, n, 0)) {child_table_filter}",
                max_rows_per_parent=f"max(IF(parent_id IS NULL, 0, n)) {child_table_filter}",
            )
        )
    )


def profile_closed_deals(closed_deals: DataFrame, rules: CrmRules) -> DataFrame:
    """Compare summary statistics for closed deals with and without funnel history."""
    duration_counts = closed_deals.groupBy(
        "has_funnel_slice", *aliased_columns(value="double(days_to_close)")
    ).agg(
        *aliased_columns(
            n="count(*)",
            won="sum(label_won)",
            dead=f"count_if(owner_name = {quote(rules.dead_queue_owner)})",
        )
    )
    return (
        with_value_ranks(duration_counts, ["has_funnel_slice"])
        .groupBy("has_funnel_slice")
        .agg(
            *aliased_columns(
                n="sum(n)",
                win_rate="sum(won) / sum(n)",
                dead_queue_share="sum(dead) / sum(n)",
                same_day_share="sum(IF(value = 0, n, 0)) / sum(n)",
                median_days_open=MEDIAN,
            )
        )
    )


def compute_stage_conversion(closed_deals: DataFrame) -> DataFrame:
    """Count the deals that reached each stage, advanced past it and were won, per vertical and fiscal quarter."""
    tracked_deals = closed_deals.filter(
        "is_tracked AND max_stage_reached >= 1"
    ).withColumns(
        {
            "vertical": clean_category("vertical"),
            "_year": fiscal_year("true_close_date"),
            "_quarter": fiscal_quarter("true_close_date"),
        }
    )
    return (
        tracked_deals.groupBy(
            "vertical",
            quarter_label("_year", "_quarter").alias("fy_quarter"),
            "max_stage_reached",
        )
        .agg(*aliased_columns(n="count(*)", wins="sum(label_won)"))
        .selectExpr("*", "explode(sequence(1, max_stage_reached)) AS stage_number")
        .groupBy("vertical", "fy_quarter", "stage_number")
        .agg(
            *aliased_columns(
                reached="sum(n)",
                advanced="sum(IF(max_stage_reached > stage_number, n, 0))",
                won="sum(wins)",
                win_rate="sum(wins) / sum(n)",
            )
        )
    )


def estimate_stage_dwell_times(
    history: DataFrame, closed_deals: DataFrame
) -> DataFrame:
    """Compute approximate quantiles and the maximum of completed visit durations in days, per stage and outcome."""
    visits = get_funnel_slices(history).filter("slice_end >= slice_start")
    visits = visits.selectExpr(
        "opportunity_id", "stage_number", "datediff(slice_end, slice_start) AS days"
    )
    return (
        join_lookup(
            visits,
            closed_deals.select("opportunity_id", "label_won"),
            ["opportunity_id"],
            "inner",
        )
        .groupBy("stage_number", "label_won")
        .agg(
            *aliased_columns(
                n="count(*)",
                cuts="percentile_approx(days, array(0.5, 0.9, 0.99), 10000)",
                max_days="max(days)",
            )
        )
        .selectExpr(
            "stage_number",
            "label_won",
            "n",
            "cuts[0] AS p50_days",
            "cuts[1] AS p90_days",
            "cuts[2] AS p99_days",
            "max_days",
        )
    )


def compare_state_win_rates(closed_deals: DataFrame, min_deals: int) -> DataFrame:
    """Compare each billing state's win rate with the rate expected from its initiative mix alone."""
    initiative_window = "OVER (PARTITION BY initiative)"
    return (
        closed_deals.groupBy(
            *aliased_columns(state="billing_state"),
            initiative_label().alias("initiative"),
        )
        .agg(*aliased_columns(deals="count(*)", wins="sum(label_won)"))
        .selectExpr(
            "*",
            f"sum(wins) {initiative_window} / sum(deals) {initiative_window} AS initiative_rate",
        )
        .groupBy("state")
        .agg(
            *aliased_columns(
                n="sum(deals)",
                win_rate="sum(wins) / sum(deals)",
                expected_win_rate="sum(deals * initiative_rate) / sum(deals)",
                top_initiative="min_by(initiative, struct(-deals, initiative))",
                top_initiative_share="max(deals) / sum(deals)",
                low_confidence=f"sum(deals) < {min_deals}",
            )
        )
    )
