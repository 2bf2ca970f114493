"""Attribute an account's tasks, meetings and wins to the deals that were open at the time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from funnelcast.columns import (
    ACTIVITY_TYPES,
    MEETING,
    STAGES,
    TASK_SUBTYPES,
    activity_count_column,
)
from funnelcast.functions.dates import midnight_literal
from funnelcast.functions.sql import aliased_columns, quote, quote_all
from funnelcast.operators.history import get_close_rows, get_funnel_slices
from funnelcast.operators.intervals import (
    ONE_MICROSECOND,
    has_busy_key,
    aggregate_as_of,
    aggregate_over_intervals,
)
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import checkpoint, union_all
from funnelcast.settings import CrmRules

KIND_COUNT_COLUMNS = tuple(f"{kind}_count" for kind in ACTIVITY_TYPES.values())

_EFFECTIVE_TIME = (
    "coalesce(CAST(activity_date AS TIMESTAMP_NTZ), created_date) AS moment"
)


def get_completed_tasks(tasks: DataFrame, rules: CrmRules) -> DataFrame:
    """Return completed outreach tasks. ``moment`` is the activity date, falling back to the creation time."""
    return tasks.filter(
        f"subtype IN ({quote_all(TASK_SUBTYPES)}) AND upper(status) LIKE {quote(rules.completed_task_pattern)}"
    ).selectExpr(
        "task_id",
        "account_id",
        "subtype AS activity_kind",
        _EFFECTIVE_TIME,
        "created_date",
    )


def get_attended_meetings(meetings: DataFrame, rules: CrmRules) -> DataFrame:
    """Return attended meetings with the same schema as ``get_completed_tasks``, except for ``task_id``."""
    return meetings.filter(f"event_status = {quote(rules.attended_status)}").selectExpr(
        "account_id",
        f"{quote(MEETING)} AS activity_kind",
        _EFFECTIVE_TIME,
        "created_date",
    )


def union_activities(
    tasks: DataFrame, meetings: DataFrame, rules: CrmRules
) -> DataFrame:
    """Return the union of completed tasks and attended meetings."""
    return union_all(
        get_completed_tasks(tasks, rules).drop("task_id"),
        get_attended_meetings(meetings, rules),
    )


def build_stage_visits(
    deals: DataFrame, history: DataFrame, rules: CrmRules, today: date
) -> DataFrame:
    """Convert the deals' funnel slices to distinct intervals with account IDs; ``visits`` counts identical slices."""
    end_sql = (
        f"coalesce(slice_end, {midnight_literal(today)})"
        if rules.unfinished_visits_end_today
        else "slice_end"
    )
    return (
        get_funnel_slices(history)
        .groupBy(
            "opportunity_id",
            "stage_number",
            *aliased_columns(span_start="slice_start", span_end=end_sql),
        )
        .agg(*aliased_columns(visits="count(*)"))
        .join(deals.select("opportunity_id", "account_id"), "opportunity_id")
    )


def count_activity_by_stage(
    visits: DataFrame, activity: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count visits, and the account's activities of each kind during them, per deal and visited stage.

    ``extra_keys`` are additional columns used both to match activities to visits and to group the result.
    """
    flags = [
        f"int(activity_kind = {quote(kind)}) AS {name}"
        for kind, name in zip(ACTIVITY_TYPES, KIND_COUNT_COLUMNS)
    ]
    events = activity.selectExpr("account_id", *extra_keys, "moment", *flags)
    return aggregate_over_intervals(
        events,
        visits,
        ["account_id", *extra_keys],
        ["opportunity_id", "stage_number", *extra_keys],
        KIND_COUNT_COLUMNS,
    )


def pivot_activity_counts(
    stage_counts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per deal with a count column per activity kind and stage, using 0 for unvisited stages."""
    pivot_exprs = {
        activity_count_column(
            kind, stage
        ): f"sum(IF(stage_number = {stage}, {kind}_count, 0))"
        for kind in ACTIVITY_TYPES.values()
        for stage in STAGES
    }
    return stage_counts.groupBy("opportunity_id", *extra_keys).agg(
        *aliased_columns(**pivot_exprs)
    )


def aggregate_tasks_by_stage(visits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Aggregate a batch of completed tasks per deal and stage, omitting groups with no tasks.

    ``by_subtype`` lists each ``subtype`` with its ``n_tasks`` and ``last_activity``. Visits are first filtered
    to those that overlap the batch's time range for their account, so the cost scales with the batch.
    """
    tasks = tasks.filter("account_id IS NOT NULL")
    time_bounds = tasks.groupBy("account_id").agg(
        *aliased_columns(earliest="min(moment)", newest="max(moment)")
    )
    overlapping_visits = join_lookup(
        visits, time_bounds, ["account_id"], "inner"
    ).filter("span_start <= newest AND span_end >= earliest")
    kinds = {subtype: ACTIVITY_TYPES[subtype] for subtype in TASK_SUBTYPES}
    count_exprs = {
        f"{kind}_count": f"int(activity_kind = {quote(subtype)})"
        for subtype, kind in kinds.items()
    }
    time_exprs = {
        f"last_{kind}": f"IF(activity_kind = {quote(subtype)}, moment, NULL)"
        for subtype, kind in kinds.items()
    }
    events = tasks.select(
        "account_id", "moment", *aliased_columns(**count_exprs, **time_exprs)
    )
    subtype_structs = (
        f"struct({quote(subtype)} AS subtype, {kind}_count AS n_tasks, last_{kind} AS last_activity)"
        for subtype, kind in kinds.items()
    )
    group_keys = ["opportunity_id", "stage_number"]
    return (
        aggregate_over_intervals(
            events,
            overlapping_visits,
            ["account_id"],
            group_keys,
            list(count_exprs),
            list(time_exprs),
        )
        .selectExpr(
            *group_keys,
            f"{' + '.join(count_exprs)} AS task_total",
            "call_count AS call_total",
            f"array({', '.join(subtype_structs)}) AS by_subtype",
        )
        .filter("task_total > 0")
    )


def count_prior_wins(
    deals: DataFrame, opportunities: DataFrame, history: DataFrame, rules: CrmRules
) -> DataFrame:
    """For each tracked deal, count wins on the account's other deals strictly before its cycle started."""
    wins = (
        get_close_rows(history, rules)
        .filter("label_won = 1")
        .join(opportunities.select("opportunity_id", "account_id"), "opportunity_id")
        .selectExpr("account_id", "close_time AS moment", "1 AS wins")
    )
    passthrough_columns = ["opportunity_id", "account_id", "true_cycle_start"]
    probes = deals.selectExpr(
        *passthrough_columns,
        "own_earlier_wins",
        f"true_cycle_start - {ONE_MICROSECOND} AS moment",
    )
    return aggregate_as_of(wins, probes, ["account_id"], ["wins"]).selectExpr(
        *passthrough_columns,
        "IF(account_id IS NULL, 0, wins - own_earlier_wins) AS prior_account_win_count",
    )


def count_tasks_by_visit_overlap(visits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count each account's distinct completed tasks that fall within zero, one or multiple stage visits.

    Visit starts and ends become positive and negative deltas, so the running total at a task's timestamp is the
    number of visits it is attributed to. Most tasks are shuffled once and deduplicated in that same shuffle.
    Tasks of skewed accounts are pre-aggregated by timestamp, so even a bulk mailing becomes a single row.
    """
    intervals = checkpoint(
        visits.filter("span_end >= span_start").select(
            "account_id", "span_start", "span_end", "visits"
        )
    )
    deltas = intervals.selectExpr(
        "account_id",
        "inline(array(struct(span_start AS moment, visits AS credits),"
        f" struct(span_end + {ONE_MICROSECOND} AS moment, -visits AS credits)))",
    )
    tasks = checkpoint(
        tasks.filter("account_id IS NOT NULL").select("account_id", "moment", "task_id")
    )
    is_skewed = has_busy_key(union_all(tasks, deltas), "account_id")
    skewed_task_counts = checkpoint(
        tasks.filter(is_skewed)
        .groupBy("account_id", "moment")
        .agg(*aliased_columns(n="count(DISTINCT task_id)"))
    )
    probes = union_all(skewed_task_counts, tasks.filter(~is_skewed))
    return (
        aggregate_as_of(
            deltas,
            probes,
            ["account_id"],
            ["credits"],
            is_busy=is_skewed,
            distinct=True,
        )
        .selectExpr(
            "account_id", "credits", "coalesce(n, int(task_id IS NOT NULL)) AS n"
        )
        .groupBy("account_id")
        .agg(
            *aliased_columns(
                n_tasks="sum(n)",
                uncredited="sum(IF(credits = 0, n, 0))",
                credited_once="sum(IF(credits = 1, n, 0))",
                credited_often="sum(IF(credits > 1, n, 0))",
                total_credits="sum(n * credits)",
                max_credits="max(credits)",
            )
        )
    )


def estimate_accounts_reached(activity: DataFrame) -> DataFrame:
    """Estimate distinct accounts reached per activity kind, monthly and over a rolling three-month window.

    Each month uses one HyperLogLog sketch with 2^14 registers (0.8% standard error). Sketches are
    mergeable, so the rolling window needs no second pass.
    """
    three_month_window = (
        "PARTITION BY activity_kind ORDER BY year(month_start) * 12 + month(month_start)"
        " RANGE BETWEEN 2 PRECEDING AND CURRENT ROW"
    )
    return (
        activity.filter("account_id IS NOT NULL AND moment IS NOT NULL")
        .groupBy(
            "activity_kind", *aliased_columns(month_start="trunc(date(moment), 'MM')")
        )
        .agg(
            *aliased_columns(n_rows="count(*)", sketch="hll_sketch_agg(account_id, 14)")
        )
        .selectExpr(
            "activity_kind",
            "month_start",
            "n_rows",
            "hll_sketch_estimate(sketch) AS accounts_in_month",
            f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({three_month_window})) AS accounts_in_three_months",
        )
    )
