"""Backfill point-in-time snapshots of open deals as of the first day of past months."""

from datetime import date

from pyspark.sql import DataFrame

from funnelcast.columns import MEETING
from funnelcast.functions.sql import aliased_columns, quote, sums
from funnelcast.operators.history import get_funnel_slices
from funnelcast.operators.intervals import ONE_MICROSECOND, aggregate_over_intervals
from funnelcast.runtime import union_all


def monthly_states(
    deals: DataFrame,
    history: DataFrame,
    activity: DataFrame,
    start_month: date,
    end_month: date,
) -> DataFrame:
    """Return one row per open deal at each month start (``as_of``) from ``start_month`` to ``end_month``.

    ``deals`` holds tracked deals with their history summary and account. Each stage visit and activity is
    assigned to the first month start by which it had both occurred and been recorded. A deal's state is then a
    cumulative aggregate over its months, so the large tables are scanned once regardless of the number of months.
    """

    def next_month_start(timestamp_sql: str) -> str:
        return f"greatest(add_months(trunc(date({timestamp_sql}), 'MM'), 1), DATE '{start_month}')"

    open_periods = deals.selectExpr(
        "opportunity_id",
        "account_id",
        "true_cycle_start",
        f"{next_month_start('true_cycle_start')} AS first_open",
        f"least(trunc(date(true_close_date), 'MM'), DATE '{end_month}') AS last_open",
    ).filter("first_open <= last_open")
    intervals = open_periods.selectExpr(
        "*", "explode(sequence(first_open, last_open, INTERVAL 1 MONTH)) AS as_of"
    ).selectExpr(
        "*",
        "datediff(as_of, true_cycle_start) AS days_open",
        "true_cycle_start AS span_start",
        f"CAST(as_of AS TIMESTAMP_NTZ) - {ONE_MICROSECOND} AS span_end",
        "1 AS visits",
    )
    events = activity.filter("created_date IS NOT NULL").selectExpr(
        "account_id",
        "moment",
        f"{next_month_start('greatest(moment, created_date)')} AS as_of",
        f"int(activity_kind <> {quote(MEETING)}) AS tasks",
        f"int(activity_kind = {quote(MEETING)}) AS meetings",
    )
    in_range = f"as_of <= DATE '{end_month}'"
    group_keys = ["opportunity_id", "as_of", "days_open"]
    new_activity = aggregate_over_intervals(
        events.filter(in_range),
        intervals,
        ["account_id", "as_of"],
        group_keys,
        ["tasks", "meetings"],
    )
    new_visits = get_funnel_slices(history).selectExpr(
        "opportunity_id",
        f"{next_month_start('slice_start')} AS as_of",
        "stage_number",
        "struct(slice_start, stage_number) AS visit",
    )
    cumulative_window = (
        "OVER (PARTITION BY opportunity_id ORDER BY as_of ROWS UNBOUNDED PRECEDING)"
    )
    return (
        union_all(new_activity, new_visits.filter(in_range))
        .groupBy("opportunity_id", "as_of")
        .agg(
            *sums("tasks", "meetings"),
            *aliased_columns(
                days_open="max(days_open)",
                stage_number="max(stage_number)",
                visit="max(visit)",
            ),
        )
        .selectExpr(
            "as_of",
            "opportunity_id",
            f"(max(visit) {cumulative_window}).stage_number AS current_stage",
            f"max(stage_number) {cumulative_window} AS max_stage_reached",
            "days_open",
            f"sum(tasks) {cumulative_window} AS tasks_so_far",
            f"sum(meetings) {cumulative_window} AS meetings_so_far",
        )
        .filter("days_open IS NOT NULL AND max_stage_reached IS NOT NULL")
    )
