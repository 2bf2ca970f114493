"""What-if scenarios for open deals. The results show model sensitivity to small changes, not causal effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.columns import DERIVED_COLUMNS, STAGES, SUSPECT, activity_count_column
from funnelcast.functions.sql import quote, rounded_sort_key
from funnelcast.operators.cleaning import with_activity_shares

_BASELINE_SCENARIO = "'unchanged'"
_PAST_FIRST_STAGE = f"max_stage_reached BETWEEN {STAGES[1]} AND {STAGES[-1]}"
_SCENARIO_CONDITIONS = {
    "executive_contact": "true",
    "call": _PAST_FIRST_STAGE,
    "meeting": _PAST_FIRST_STAGE,
    "wait_30_days": f"model_name = {quote(SUSPECT)}",
}


def with_scenarios(deals: DataFrame, max_age_days: int) -> DataFrame:
    """Expand each cleaned open deal into a baseline row and one modified row per applicable ``scenario``."""
    contactable = "(pct_contacts_can_contact * active_contact_count + 1) / (active_contact_count + 1)"
    changes = [
        ("executive_contact", "active_contact_count", "active_contact_count + 1"),
        ("executive_contact", "jobcat_executive_count", "jobcat_executive_count + 1"),
        (
            "executive_contact",
            "pct_contacts_can_contact",
            f"coalesce(IF(active_contact_count > 0, {contactable}, 1), 1)",
        ),
        (
            "wait_30_days",
            "days_in_suspect",
            f"least(days_in_suspect + 30, {max_age_days})",
        ),
    ]
    for scenario, kind in (("call", "call"), ("meeting", "meet")):
        count_cols = {stage: activity_count_column(kind, stage) for stage in STAGES[1:]}
        changes += [
            (scenario, name, f"{name} + int(max_stage_reached = {stage})")
            for stage, name in count_cols.items()
        ]
    applicable = ", ".join(
        f"IF({condition}, {quote(scenario)}, NULL)"
        for scenario, condition in _SCENARIO_CONDITIONS.items()
    )
    exploded = deals.drop(*DERIVED_COLUMNS).selectExpr(
        "*",
        f"explode(array_compact(array({_BASELINE_SCENARIO}, {applicable}))) AS scenario",
    )
    updates = {
        name: F.expr(f"IF(scenario = {quote(scenario)}, {value}, {name})")
        for scenario, name, value in changes
    }
    return with_activity_shares(exploded.withColumns(updates))


def compute_scenario_effects(scored: DataFrame) -> DataFrame:
    """Compare each scenario with its deal's baseline and rank scenarios per deal by descending win probability."""
    rank_window = f"PARTITION BY opportunity_id ORDER BY {rounded_sort_key('scenario_probability')} DESC, scenario"
    return (
        scored.selectExpr(
            "opportunity_id",
            "scenario",
            "model_name AS model_used",
            f"max(IF(scenario = {_BASELINE_SCENARIO}, win_probability, NULL)) OVER (PARTITION BY opportunity_id) AS before",
            "win_probability AS scenario_probability",
        )
        .filter(f"scenario <> {_BASELINE_SCENARIO}")
        .selectExpr(
            "*",
            "scenario_probability - before AS probability_change",
            f"row_number() OVER ({rank_window}) AS rank",
        )
        .withColumnRenamed("before", "win_probability")
    )
