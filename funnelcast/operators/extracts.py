"""Build the 64-column feature tables for closed and open deals. They share one builder to avoid training/serving skew."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.columns import ACTIVITY_COUNT_COLUMNS
from funnelcast.functions.dates import midnight_literal
from funnelcast.functions.deals import is_closed_stage
from funnelcast.functions.sql import array_of, aliased_columns, quote
from funnelcast.operators.activity import (
    union_activities,
    count_activity_by_stage,
    pivot_activity_counts,
    count_prior_wins,
    build_stage_visits,
)
from funnelcast.operators.attributes import (
    get_billing_states,
    build_contact_profile,
    with_attributes,
    with_owner_flags,
)
from funnelcast.operators.history import (
    get_funnel_slices,
    summarize_history,
    with_backward_moves,
    with_close_details,
)
from funnelcast.runtime import stored
from funnelcast.settings import CrmRules
from funnelcast.sources.schemas import EXPORTS

INCLUDED = "included"

# Statuses that indicate inconsistent stage history rather than an ordinary exclusion from the extract.
INCONSISTENT_STATUSES = ("several_close_rows", "several_cycle_starts")

_TRACKING_STATUS_CASES = """WHEN has_funnel_slice IS NOT TRUE THEN 'no_funnel_slice'
               WHEN NOT is_tracked THEN 'several_cycle_starts'"""


def classify_deal_eligibility(
    opportunities: DataFrame, history: DataFrame, rules: CrmRules, today: date
) -> DataFrame:
    """Return every deal with its history summary, ``closed_status`` and ``open_status``.

    Each status is 'included' or the first matching exclusion reason for that extract. Closed deals are identified
    by stage history and open deals by their own stage name, so a deal can be in both extracts or neither.
    """
    closed_status = f"""CASE
        WHEN coalesce(close_row_count, 0) = 0 THEN 'no_close_row'
        WHEN close_row_count > 1 THEN 'several_close_rows'
        WHEN true_close_date IS NULL OR true_close_date > {midnight_literal(today)} THEN 'not_yet_closed'
        {_TRACKING_STATUS_CASES}
        WHEN label_won = 0 AND initiative IS NULL AND NOT {rules.keep_losses_without_initiative}
            THEN 'loss_without_initiative'
        WHEN label_won = 0 AND initiative = {quote(rules.excluded_initiative)} THEN 'excluded_initiative'
        ELSE '{INCLUDED}' END"""
    open_status = (
        F.when(F.expr("stage_name IS NULL"), "no_stage_name")
        .when(is_closed_stage(rules), "closed_stage_name")
        .otherwise(F.expr(f"CASE {_TRACKING_STATUS_CASES} ELSE '{INCLUDED}' END"))
    )
    deals = opportunities.join(
        summarize_history(history, rules), "opportunity_id", "left"
    )
    return deals.withColumns(
        {"closed_status": F.expr(closed_status), "open_status": open_status}
    )


def closed_extract(
    deals: DataFrame, crm: Mapping[str, DataFrame], rules: CrmRules, today: date
) -> DataFrame:
    """Build the labelled feature table for the given ``classify_deal_eligibility`` rows."""
    enriched_deals = with_close_details(deals, rules).selectExpr(
        "*",
        "datediff(coalesce(first_left_suspect, true_close_date), true_cycle_start) AS days_in_suspect_total",
        "int(has_funnel_slice) AS has_stage_history",
    )
    return _with_features(enriched_deals, deals, crm, rules, today).selectExpr(
        *EXPORTS["closed"]
    )


def open_extract(
    deals: DataFrame, crm: Mapping[str, DataFrame], rules: CrmRules, today: date
) -> DataFrame:
    """Build the feature table for the given ``classify_deal_eligibility`` rows, with gating and routing columns."""
    enriched_deals = with_owner_flags(deals, crm["crm_users"], rules).selectExpr(
        "*",
        "stage_name AS current_stage_name",
        f"datediff({midnight_literal(today)}, true_cycle_start) AS days_open",
    )
    return _with_features(enriched_deals, deals, crm, rules, today).selectExpr(
        *EXPORTS["open"]
    )


def build_open_extracts_as_of(
    tracked_deals: DataFrame,
    crm: Mapping[str, DataFrame],
    rules: CrmRules,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Build point-in-time open extracts for the tracked deals at the start of each date, identified by ``as_of``.

    Each snapshot includes the stages and activities that had occurred and been recorded by then. Owners and contacts
    have no history, so current values are used. Each activity is assigned to the first snapshot that includes it and
    counts are accumulated from there, so extra dates add no scans of the large tables.
    """
    dates_expr = array_of((f"DATE '{day}'" for day in sorted(as_of_dates)), "DATE")
    is_open = (
        "day > date(true_cycle_start) AND (day > date(true_close_date)) IS NOT TRUE"
    )
    deals_with_open_days = tracked_deals.selectExpr(
        "*", f"filter({dates_expr}, day -> {is_open}) AS open_days"
    )
    deals = stored(deals_with_open_days.filter("size(open_days) > 0"))

    def explode_open_days_after(df: DataFrame, timestamp_column: str) -> DataFrame:
        joined_df = df.join(
            deals.select("opportunity_id", "open_days"), "opportunity_id"
        )
        return joined_df.selectExpr(
            "*",
            f"explode(filter(open_days, day -> day > date({timestamp_column}))) AS as_of",
        )

    slices = (
        get_funnel_slices(crm["stage_history"])
        .select("opportunity_id", "slice_start", "stage_number")
        .distinct()
    )
    is_backward_move = "stage_number < lag(stage_number) OVER (PARTITION BY opportunity_id ORDER BY slice_start, stage_number)"
    stage_progress = (
        explode_open_days_after(
            slices.selectExpr("*", f"{is_backward_move} AS fell"), "slice_start"
        )
        .groupBy("opportunity_id", "as_of")
        .agg(
            *aliased_columns(
                max_stage_reached="max(stage_number)",
                reached_at="max(slice_start)",
                backward_move_count="count_if(fell)",
            )
        )
    )
    incremental_activity = with_first_known_day(
        union_activities(crm["tasks"], crm["meetings"], rules), as_of_dates
    )
    visits = explode_open_days_after(
        build_stage_visits(deals, crm["stage_history"], rules, max(as_of_dates)),
        "span_start",
    )
    running_totals = (
        f"sum({name}) OVER (PARTITION BY opportunity_id ORDER BY as_of) AS {name}"
        for name in ACTIVITY_COUNT_COLUMNS
    )
    activity_counts = pivot_activity_counts(
        count_activity_by_stage(visits, incremental_activity, ["as_of"]), ["as_of"]
    )
    enriched_deals = with_owner_flags(
        deals.drop("max_stage_reached", "cycle_length_days"), crm["crm_users"], rules
    )
    return (
        _with_static_features(enriched_deals, deals, crm, rules)
        .join(stage_progress, "opportunity_id")
        .join(
            activity_counts.selectExpr("opportunity_id", "as_of", *running_totals),
            ["opportunity_id", "as_of"],
        )
        .selectExpr(
            "*",
            "stage_name AS current_stage_name",
            "datediff(as_of, true_cycle_start) AS days_open",
            "datediff(reached_at, true_cycle_start) AS cycle_length_days",
        )
        .selectExpr("as_of", *EXPORTS["open"])
    )


def with_first_known_day(activity: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Add ``as_of``: the earliest of ``as_of_dates`` after the activity both occurred and was recorded, or null.

    Uses CASE because it supports codegen, whereas Spark would interpret an array filter for every activity.
    """
    cases = (
        f"WHEN greatest(moment, created_date) < {midnight_literal(day)} THEN DATE '{day}'"
        for day in sorted(as_of_dates)
    )
    null_case = "WHEN moment IS NULL OR created_date IS NULL THEN NULL"
    return activity.selectExpr("*", f"CASE {null_case} {' '.join(cases)} END AS as_of")


def _with_features(
    enriched_deals: DataFrame,
    deals: DataFrame,
    crm: Mapping[str, DataFrame],
    rules: CrmRules,
    today: date,
) -> DataFrame:
    """Add the 53 feature columns. Each source is aggregated to one row per account or deal before joining."""
    visits = build_stage_visits(deals, crm["stage_history"], rules, today)
    activity_counts = pivot_activity_counts(
        count_activity_by_stage(
            visits, union_activities(crm["tasks"], crm["meetings"], rules)
        )
    )
    features_df = with_backward_moves(
        _with_static_features(enriched_deals, deals, crm, rules),
        crm["stage_transitions"],
    )
    return features_df.join(activity_counts, "opportunity_id", "left")


def _with_static_features(
    enriched_deals: DataFrame,
    deals: DataFrame,
    crm: Mapping[str, DataFrame],
    rules: CrmRules,
) -> DataFrame:
    """Add the features that do not depend on a deal's stage progression."""
    account_features = get_billing_states(crm["accounts"]).join(
        build_contact_profile(crm["contacts"], rules), "account_id", "full"
    )
    prior_wins = count_prior_wins(
        deals, crm["opportunities"], crm["stage_history"], rules
    )
    features_df = with_attributes(
        enriched_deals, crm["record_details"], account_features, rules
    )
    return features_df.join(
        prior_wins.select("opportunity_id", "prior_account_win_count"),
        "opportunity_id",
        "left",
    )
