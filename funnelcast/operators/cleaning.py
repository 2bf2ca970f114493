"""Transform export rows into model inputs. All steps are shared by training and scoring, and none requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.columns import (
    ACTIVITY_TYPES,
    CATEGORICAL_COLUMNS,
    COUNT_COLUMNS,
    STAGES,
    activity_count_column,
    column_of,
)
from funnelcast.functions.deals import model_route, is_owner_inactive, scoring_age
from funnelcast.functions.states import state_code
from funnelcast.functions.text import clean_category, parse_counts
from funnelcast.operators.history import with_outcome_labels
from funnelcast.settings import Snapshots
from funnelcast.sources.schemas import Schema, identifier


def with_custom_columns(export: DataFrame, custom_schema: Schema | None) -> DataFrame:
    """Rename user-defined columns to their internal names and normalize those of string type."""
    if not custom_schema:
        return export
    renamed_df = export.withColumnsRenamed(
        {name: column_of(name) for name in custom_schema}
    )
    string_columns = (
        column_of(name) for name, dtype in custom_schema.items() if dtype == "string"
    )
    return renamed_df.withColumns(
        {column: clean_category(column) for column in string_columns}
    )


def clean_features(export: DataFrame) -> DataFrame:
    """Cast counts to numbers (0 if missing or invalid) and normalize categorical columns and the billing state.

    Nulls in headcount, amount and reachability are preserved because their missingness is informative.
    """
    dtypes = dict(export.dtypes)
    string_count_columns = [name for name in COUNT_COLUMNS if dtypes[name] == "string"]
    count_exprs = {
        name: f"coalesce(nanvl(double({name}), NULL), 0D) AS {name}"
        for name in COUNT_COLUMNS
    }
    count_exprs |= {
        name: f"_counts[{index}] AS {name}"
        for index, name in enumerate(string_count_columns)
    }
    cleaned_columns = {name: clean_category(name) for name in CATEGORICAL_COLUMNS}
    cleaned_columns["billing_state"] = state_code("billing_state")
    if string_count_columns:
        cleaned_columns["_counts"] = parse_counts(string_count_columns)
    return export.withColumns(cleaned_columns).selectExpr(
        *(count_exprs.get(name, identifier(name)) for name in dtypes)
    )


def with_activity_shares(cleaned_df: DataFrame) -> DataFrame:
    """Add total activity and the overall and per-stage call and meeting shares. Shares are null without activity."""
    total_columns = {stage: f"_total_stage{stage}" for stage in STAGES}
    totals_df = cleaned_df.selectExpr(
        "*",
        *(
            f"{' + '.join(activity_count_column(kind, stage) for kind in ACTIVITY_TYPES.values())} AS {total_column}"
            for stage, total_column in total_columns.items()
        ),
    )
    grand_total_sql = " + ".join(total_columns.values())
    return totals_df.selectExpr(
        f"* EXCEPT ({', '.join(total_columns.values())})",
        f"{grand_total_sql} AS acct_total_activity",
        *(
            f"try_divide({' + '.join(activity_count_column(kind, stage) for stage in STAGES)}, {grand_total_sql}) AS acct_{kind}_share"
            for kind in ("call", "meet")
        ),
        *(
            f"try_divide({activity_count_column(kind, stage)}, {total_column}) AS acct_{kind}_share_stage{stage}"
            for kind in ("call", "meet")
            for stage, total_column in total_columns.items()
        ),
    )


def prepare_closed_deals(
    export: DataFrame, custom_schema: Schema | None = None
) -> DataFrame:
    """Clean closed deals and add derived features, outcome type and fiscal quarter."""
    labeled_deals = with_outcome_labels(
        export.withColumn("is_auto_closed", F.expr("coalesce(is_auto_closed, 0)"))
    )
    return with_activity_shares(
        clean_features(with_custom_columns(labeled_deals, custom_schema))
    )


def prepare_open_deals(
    export: DataFrame, snapshots: Snapshots, custom_schema: Schema | None = None
) -> DataFrame:
    """Clean open deals and add derived features, age, ``is_gated`` and ``model_name`` (null for gated deals)."""
    is_gated = is_owner_inactive()
    routed_deals = with_custom_columns(export, custom_schema).withColumns(
        {
            "is_gated": is_gated,
            "model_name": F.when(~is_gated, model_route()),
            "days_in_suspect": scoring_age(snapshots.max_age_days),
        }
    )
    return with_activity_shares(clean_features(routed_deals))
