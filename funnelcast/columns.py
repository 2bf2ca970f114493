"""Deal column names and column groups, in output order."""

import re
from zlib import crc32

from pyspark.sql import DataFrame

SUSPECT = "suspect"
PROSPECT_PLUS = "prospect_plus"
MODELS = (SUSPECT, PROSPECT_PLUS)

STAGES = (1, 2, 3, 4, 5)

# Task subtypes that count as outreach, and the abbreviation used for each activity type in column names.
TASK_SUBTYPES = ("Task", "Cadence", "ListEmail", "Email", "Call")
MEETING = "Meeting"
ACTIVITY_TYPES = {
    **{subtype: subtype.lower() for subtype in TASK_SUBTYPES},
    MEETING: "meet",
}

# CRM job categories for each contact role. Any other category maps to the "unknown" role.
CONTACT_ROLES = {
    "executive": ("C-Suite",),
    "finance_procurement": ("Finance", "Procurement", "Supply Chain"),
    "operations": ("Operations", "Facilities", "Admin"),
    "it": ("IT",),
    "people_governance": ("HR", "Compliance"),
    "marketing": ("Marketing",),
    "vertical_role": ("Nursing", "School", "Furniture"),
}


def activity_count_column(activity_type: str, stage: int) -> str:
    """Return the name of the count column for an activity type and stage."""
    return f"acct_{activity_type}_count_stage{stage}"


ROLE_COUNT_COLUMNS = tuple(
    f"jobcat_{role}_count" for role in (*CONTACT_ROLES, "unknown")
)
ACTIVITY_COUNT_COLUMNS = tuple(
    activity_count_column(kind, stage)
    for kind in ACTIVITY_TYPES.values()
    for stage in STAGES
)
CONTACT_COLUMNS = (
    "active_contact_count",
    "pct_contacts_can_contact",
    *ROLE_COUNT_COLUMNS,
    "dominant_lead_source",
)

CATEGORICAL_COLUMNS = (
    "vertical",
    "sector",
    "dominant_lead_source",
    "record_type_name",
    "amount_bucket",
)
STRING_COLUMNS = (*CATEGORICAL_COLUMNS, "billing_state")
NUMERIC_COLUMNS = (
    "headcount",
    "pct_contacts_can_contact",
    "amount",
    "max_stage_reached",
    "cycle_length_days",
)
COUNT_COLUMNS = (
    "is_remote_geo",
    "prior_account_win_count",
    "active_contact_count",
    "backward_move_count",
    *ROLE_COUNT_COLUMNS,
    *ACTIVITY_COUNT_COLUMNS,
)
DERIVED_COLUMNS = (
    "acct_total_activity",
    "acct_call_share",
    "acct_meet_share",
    *(
        f"acct_{kind}_share_stage{stage}"
        for kind in ("call", "meet")
        for stage in STAGES
    ),
)

# Features available on a deal's first day. Billing state is excluded because it is a proxy for campaigns.
DAY_ONE_FEATURES = (
    "vertical",
    "sector",
    "dominant_lead_source",
    "headcount",
    "record_type_name",
    "is_remote_geo",
    "pct_contacts_can_contact",
    "active_contact_count",
    *ROLE_COUNT_COLUMNS,
)
SUSPECT_EXTRA_FEATURES = ("days_in_suspect",)
PROSPECT_PLUS_EXTRA_FEATURES = (
    "amount",
    "amount_bucket",
    "max_stage_reached",
    "backward_move_count",
    "cycle_length_days",
    *ACTIVITY_COUNT_COLUMNS,
    *DERIVED_COLUMNS,
)

# Identifier, routing and label columns. Using them as features would leak the outcome or the campaign.
METADATA_COLUMNS = frozenset(
    {
        "opportunity_id",
        "account_id",
        "initiative",
        "true_cycle_start",
        "true_close_date",
        "true_close_fy",
        "true_close_quarter_num",
        "is_auto_closed",
        "days_in_suspect_total",
        "has_stage_history",
        "label_won",
        "outcome_type",
        "fy_quarter",
        "current_stage_name",
        "owner_name",
        "period",
        "stratum",
        "split",
        "model_name",
        "snapshot_age_days",
        "sample_weight",
    }
)

KNOWN_COLUMNS = METADATA_COLUMNS | {
    *STRING_COLUMNS,
    *NUMERIC_COLUMNS,
    *COUNT_COLUMNS,
    *DERIVED_COLUMNS,
    "days_in_suspect",
}

MODEL_ROW_KEY = ("model_name", "opportunity_id", "snapshot_age_days")

UNKNOWN = "Unknown"
NO_INITIATIVE = "(no initiative)"

FeatureLists = dict[str, tuple[str, ...]]

# Columns that jobs add alongside the features, and SQL keywords that cannot be used as unquoted column names.
_RESERVED_NAMES = frozenset(
    """as_of attributions base_value direction export_kind feature_values fold inputs is_gated label left_out margin
    model model_trained_at raw_score rejection_reason route scenario weight win_probability
    all case distinct false from interval not null select true""".split()
)


def column_of(feature: str) -> str:
    """Return a feature's column name in cleaned data: its own name if a simple, unreserved identifier, else an alias."""
    if re.fullmatch(r"[a-z][a-z0-9_]*", feature) and feature not in _RESERVED_NAMES:
        return feature
    return f"own_{re.sub(r'[^a-z0-9]+', '_', feature.lower())}_{crc32(feature.encode()):08x}"


def rate_feature(source: str) -> str:
    """Return the feature name for a target-encoded column, such as ``account_rate`` for ``account_id``."""
    return f"{source.removesuffix('_id')}_rate"


def peer_count_column(source: str) -> str:
    """Return the name of the column that counts the deals used to compute a target-encoded rate."""
    return column_of(f"{source.removesuffix('_id')}_peers")


def get_categorical_features(df: DataFrame, features: FeatureLists) -> FeatureLists:
    """Return each model's features that are string columns in the cleaned ``df``."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    return {
        model: tuple(name for name in names if column_of(name) in string_columns)
        for model, names in features.items()
    }


def get_numeric_features(df: DataFrame, features: FeatureLists) -> FeatureLists:
    """Return each model's non-categorical features."""
    categorical = get_categorical_features(df, features)
    return {
        model: tuple(name for name in names if name not in categorical[model])
        for model, names in features.items()
    }


def get_all_features(features: FeatureLists) -> list[str]:
    """Return the distinct features across all models."""
    return list(dict.fromkeys(name for names in features.values() for name in names))
