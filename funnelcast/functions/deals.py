"""Row-level business rules for deals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelcast.columns import PROSPECT_PLUS, SUSPECT
from funnelcast.functions.sql import quote, quote_all
from funnelcast.settings import CrmRules

# Amount tiers used by the models, as (inclusive upper bound, label) pairs.
AMOUNT_TIERS = ((5_000, "1-5K"), (100_000, "5K-100K"), (750_000, "100K-750K"))
NO_AMOUNT, TOP_TIER = "$0", "750K+"


def amount_bucket(column: str = "amount") -> Column:
    """Return the tier label for an amount, treating null as zero."""
    when_clauses = " ".join(
        f"WHEN {column} <= {upper_bound} THEN {quote(label)}"
        for upper_bound, label in AMOUNT_TIERS
    )
    return F.expr(
        f"CASE WHEN coalesce({column}, 0) = 0 THEN {quote(NO_AMOUNT)} {when_clauses} ELSE {quote(TOP_TIER)} END"
    )


def equals_flag(column: str, text: str) -> Column:
    """Return 1 if the column equals ``text`` exactly, else 0."""
    return F.expr(f"int({column} <=> {quote(text)})")


def contains_flag(column: str, text: str) -> Column:
    """Return 1 if the column contains ``text`` (case-insensitive), else 0."""
    return F.expr(f"IF(contains(lower({column}), {quote(text.lower())}), 1, 0)")


def is_closed_stage(rules: CrmRules, column: str = "stage_name") -> Column:
    """Return whether the stage is won or lost, or null if the stage name is null."""
    return F.expr(
        f"trim({column}) IN ({quote_all([rules.won_stage, rules.lost_stage])})"
    )


def outcome_type() -> Column:
    """Classify the outcome as 'Won', 'AutoClosed' (a loss closed automatically by the CRM) or 'Lost'."""
    return F.expr(
        "CASE WHEN label_won = 1 THEN 'Won' WHEN is_auto_closed = 1 THEN 'AutoClosed' ELSE 'Lost' END"
    )


def is_owner_inactive() -> Column:
    """Return true only if the owner is known to be both human and inactive. Never returns null."""
    return F.expr("owner_is_active <=> 0 AND owner_is_non_human <=> 0")


def model_route(column: str = "max_stage_reached") -> Column:
    """Route a deal to a model. Only deals known never to have passed stage 1 use the early-stage model."""
    return F.expr(f"IF({column} <= 1, {quote(SUSPECT)}, {quote(PROSPECT_PLUS)})")


def scoring_age(max_age_days: int, column: str = "days_open") -> Column:
    """Return an open deal's age, clamped to the range that the early-stage model was trained on."""
    return F.expr(f"least(greatest(coalesce({column}, 0), 0), {max_age_days})")
