"""Input table schemas, and helpers to validate and cast DataFrames against them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from funnelcast.columns import (
    ACTIVITY_COUNT_COLUMNS,
    ROLE_COUNT_COLUMNS,
    FeatureLists,
    column_of,
    get_all_features,
)
from funnelcast.errors import MissingColumnsError

Schema = dict[str, str]

ID = "id"
TIME = "timestamp_ntz"

CRM_SOURCES: dict[str, Schema] = {
    "opportunities": {
        "opportunity_id": ID,
        "account_id": ID,
        "owner_id": ID,
        "owner_name": "string",
        "stage_name": "string",
        "vertical": "string",
        "sector": "string",
        "amount": "double",
        "headcount": "double",
        "initiative": "string",
        "reason_won_lost": "string",
    },
    "stage_history": {
        "opportunity_id": ID,
        "stage_name": "string",
        "stage_number": "int",
        "slice_start": TIME,
        "slice_end": TIME,
        "true_cycle_start": TIME,
        "is_current": "boolean",
    },
    "stage_transitions": {"opportunity_id": ID, "is_backward_move": "boolean"},
    "record_details": {"opportunity_id": ID, "record_type_name": "string"},
    "accounts": {"account_id": ID, "billing_state": "string"},
    "contacts": {
        "contact_id": ID,
        "account_id": ID,
        "status": "string",
        "email": "string",
        "phone": "string",
        "do_not_contact": "boolean",
        "job_category": "string",
        "lead_source": "string",
    },
    "tasks": {
        "task_id": ID,
        "account_id": ID,
        "subtype": "string",
        "status": "string",
        "activity_date": "date",
        "created_date": TIME,
    },
    "meetings": {
        "meeting_id": ID,
        "account_id": ID,
        "event_status": "string",
        "activity_date": "date",
        "created_date": TIME,
    },
    "crm_users": {"user_id": ID, "is_active": "string", "is_non_human_user": "string"},
}

PREDICTION_LOG: Schema = {
    "opportunity_id": ID,
    "current_stage_name": "string",
    "max_stage_reached": "int",
    "model_used": "string",
    "win_probability": "double",
    "raw_score": "double",
    "model_trained_at": TIME,
    "scored_at": "date",
}

# Exports pass through spreadsheets, so count columns are read as strings and parsed during cleaning.
_EXPORT_FEATURES: Schema = {
    "vertical": "string",
    "sector": "string",
    "headcount": "double",
    "record_type_name": "string",
    "billing_state": "string",
    "is_remote_geo": "string",
    "prior_account_win_count": "string",
    "active_contact_count": "string",
    "pct_contacts_can_contact": "double",
    "dominant_lead_source": "string",
    **dict.fromkeys(ROLE_COUNT_COLUMNS, "string"),
    "amount": "double",
    "amount_bucket": "string",
    "max_stage_reached": "int",
    "backward_move_count": "string",
    "cycle_length_days": "int",
    **dict.fromkeys(ACTIVITY_COUNT_COLUMNS, "string"),
}

EXPORT_METADATA: dict[str, Schema] = {
    "closed": {
        "opportunity_id": ID,
        "account_id": ID,
        "initiative": "string",
        "true_cycle_start": TIME,
        "true_close_date": TIME,
        "true_close_fy": "int",
        "true_close_quarter_num": "int",
        "is_auto_closed": "int",
        "days_in_suspect_total": "int",
        "has_stage_history": "int",
        "label_won": "int",
    },
    "open": {
        "opportunity_id": ID,
        "account_id": ID,
        "initiative": "string",
        "current_stage_name": "string",
        "owner_name": "string",
        "true_cycle_start": TIME,
        "days_open": "int",
        "owner_is_active": "int",
        "owner_is_non_human": "int",
        "is_prospect_desk": "int",
        "is_dead_queue": "int",
    },
}

EXPORTS: dict[str, Schema] = {
    kind: {**metadata, **_EXPORT_FEATURES} for kind, metadata in EXPORT_METADATA.items()
}

TABLES: dict[str, Schema] = {**CRM_SOURCES, "prediction_log": PREDICTION_LOG}


def with_id_type(schema: Schema, id_type: str) -> Schema:
    """Return the schema with the ``ID`` placeholder type replaced by ``id_type``."""
    return {name: id_type if dtype == ID else dtype for name, dtype in schema.items()}


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing all of them."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def require_features(
    rows: DataFrame, features: FeatureLists, source: str = "the model dataset"
) -> list[str]:
    """Return the feature column names of a cleaned DataFrame, or raise an error listing all missing features."""
    feature_names = get_all_features(features)
    available = set(rows.columns)
    require_columns(
        (name for name in feature_names if column_of(name) in available),
        feature_names,
        source,
    )
    return list(map(column_of, feature_names))


def conform(
    rows: DataFrame, schema: Schema, source: str, keep_extra: bool = False
) -> DataFrame:
    """Select the schema's columns, matching names case-insensitively, and cast them to their declared types.

    In double columns, NaN values and unparseable strings become null.
    """
    source_types = {name.lower(): dtype for name, dtype in rows.dtypes}
    schema_columns = set(map(str.lower, schema))
    require_columns(
        (name for name in schema if name.lower() in source_types), schema, source
    )
    select_exprs = []
    for name, target_type in schema.items():
        column = identifier(name)
        cast = "try_cast" if target_type == "double" else "CAST"
        expr = (
            column
            if source_types[name.lower()] == target_type
            else f"{cast}({column} AS {target_type})"
        )
        select_exprs.append(
            f"nanvl({expr}, NULL) AS {column}"
            if target_type == "double"
            else f"{expr} AS {column}"
        )
    extra_columns = [
        identifier(name)
        for name in rows.columns
        if keep_extra and name.lower() not in schema_columns
    ]
    return rows.selectExpr(*select_exprs, *extra_columns)


def identifier(name: str) -> str:
    """Quote and escape an externally supplied column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"
