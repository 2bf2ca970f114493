"""Audits of the CRM data and the extracts derived from it."""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.sql import quote
from funnelcast.operators import activity, audits
from funnelcast.operators.extracts import INCLUDED, classify_deal_eligibility
from funnelcast.operators.history import (
    get_settled_deals,
    get_settled_outcomes,
    get_tracked_deals,
)
from funnelcast.operators.survival import compute_closing_curves
from funnelcast.plans.run import Run
from funnelcast.settings import DEFAULTS, Settings


def extract_coverage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each deal is in the closed extract, the open extract, both or neither, with exclusion reasons."""
    deals, stages = Run(spark, data_dir, settings).tables(
        "opportunities", "stage_history"
    )
    in_closed, in_open = (
        f"{kind}_status = {quote(INCLUDED)}" for kind in ("closed", "open")
    )
    return classify_deal_eligibility(
        deals, stages, settings.crm, settings.today
    ).selectExpr(
        "opportunity_id",
        "closed_status",
        "open_status",
        f"IF({in_closed}, IF({in_open}, 'both', 'closed'), IF({in_open}, 'open', 'neither')) AS coverage",
    )


def untracked_closures_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare closed deals with and without funnel history, since the latter are excluded from training."""
    return audits.profile_closed_deals(
        _load_settled_deals(Run(spark, data_dir, settings)), settings.crm
    )


def funnel_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the closed deals that reached each stage, advanced and were won, by vertical and fiscal quarter."""
    return audits.compute_stage_conversion(
        _load_settled_deals(Run(spark, data_dir, settings))
    )


def shared_activity_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure per account how often a task is attributed to multiple stage visits or to none."""
    deals, stages, tasks = Run(spark, data_dir, settings).tables(
        "opportunities", "stage_history", "tasks"
    )
    visits = activity.build_stage_visits(deals, stages, settings.crm, settings.today)
    return activity.count_tasks_by_visit_overlap(
        visits, activity.get_completed_tasks(tasks, settings.crm)
    )


def billing_state_proxy_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether billing state is only a proxy for campaigns, which is why the models exclude it."""
    pool = Run(spark, data_dir, settings).closed_deals("pool")
    return audits.compare_state_win_rates(pool, settings.thresholds.min_segment)


def approx_stage_dwell_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate typical and upper-tail dwell times per stage for won and lost deals."""
    stages = Run(spark, data_dir, settings).table("stage_history")
    return audits.estimate_stage_dwell_times(
        stages, get_settled_outcomes(stages, settings.crm, settings.today)
    )


def approx_accounts_touched(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct accounts reached by each activity type per month and per three-month period."""
    tasks, meetings = Run(spark, data_dir, settings).tables("tasks", "meetings")
    return activity.estimate_accounts_reached(
        activity.union_activities(tasks, meetings, settings.crm)
    )


def _load_settled_deals(run: Run) -> DataFrame:
    deals, stages = run.tables("opportunities", "stage_history")
    return deals.join(
        get_settled_deals(stages, run.settings.crm, run.settings.today),
        "opportunity_id",
    )


def time_to_close_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate cumulative win and loss probabilities by days since stage entry, including open deals."""
    deals, stages = Run(spark, data_dir, settings).tables(
        "opportunities", "stage_history"
    )
    return compute_closing_curves(
        get_tracked_deals(deals, stages, settings.crm), stages, settings.today
    )
