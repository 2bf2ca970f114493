"""Training rows for each model. Both models share one DataFrame and are distinguished by ``model_name``."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from funnelcast.columns import (
    MODELS,
    PROSPECT_PLUS,
    SUSPECT,
    FeatureLists,
    get_categorical_features,
    column_of,
    get_all_features,
    get_numeric_features,
)
from funnelcast.functions.sql import (
    array_of,
    case_by_model,
    aliased_columns,
    quote,
    quote_all,
)
from funnelcast.runtime import union_all
from funnelcast.settings import Snapshots
from funnelcast.sources.schemas import require_features

# Whole-stage codegen fuses a scan and aggregation of this many columns. Wider ones fall back to row-by-row execution.
_FEATURE_BATCH_SIZE = 15


def model_rows(
    closed_df: DataFrame, snapshots: Snapshots, models: Sequence[str] = MODELS
) -> DataFrame:
    """Expand closed deals into weighted training rows, in one scan and without a shuffle.

    The early-stage model gets a snapshot of every deal on day 0 and after each interval spent in stage 1.
    A deal's snapshot weights sum to 1, so that slow deals are not overrepresented. The advanced model
    gets one row for each deal that progressed past stage 1.
    """
    interval = snapshots.interval_days
    later_snapshot_count = f"(coalesce(days_in_suspect_total, 0L) - 1) DIV {interval}"
    last_step = f"int(greatest(0, least({later_snapshot_count}, {snapshots.max_age_days // interval})))"
    # Step -1 is the advanced model's row; steps 0 and above are the early-stage snapshots.
    if SUSPECT in models:
        first_step = (
            "IF(max_stage_reached >= 2, -1, 0)" if PROSPECT_PLUS in models else "0"
        )
        steps_df = closed_df.selectExpr(
            "*", f"explode(sequence({first_step}, {last_step})) AS _step"
        )
    else:
        steps_df = closed_df.filter("max_stage_reached >= 2").selectExpr(
            "*", "-1 AS _step"
        )
    return steps_df.selectExpr(
        "* EXCEPT (_step)",
        f"IF(_step < 0, {quote(PROSPECT_PLUS)}, {quote(SUSPECT)}) AS model_name",
        f"greatest(_step, 0) * {interval} AS snapshot_age_days",
        f"greatest(_step, 0) * {interval} AS days_in_suspect",
        f"IF(_step < 0, 1D, 1D / ({last_step} + 1)) AS sample_weight",
    )


def filter_by_models(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the rows for the given models."""
    return (
        df
        if set(models) == set(MODELS)
        else df.filter(f"model_name IN ({quote_all(models) or 'NULL'})")
    )


def filter_by_model(df: DataFrame, model: str) -> DataFrame:
    """Return the rows for a single model."""
    return df.filter(f"model_name = {quote(model)}")


def iter_feature_batches(
    features: FeatureLists,
) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield ``(model, feature names)`` batches for column-pruned scans of materialised rows."""
    for model, names in features.items():
        yield from (
            (model, names[start : start + _FEATURE_BATCH_SIZE])
            for start in range(0, len(names), _FEATURE_BATCH_SIZE)
        )


def count_feature_values(
    df: DataFrame, features: FeatureLists, value_type: str
) -> DataFrame:
    """Count rows (``n``) per model, ``feature`` and ``value`` in a materialised DataFrame, including nulls."""
    require_features(df, features)

    def count_batch_values(model: str, names: tuple[str, ...]) -> DataFrame:
        explode_expr = f"posexplode({array_of(map(column_of, names), value_type)}) AS (place, value)"
        counts_df = (
            filter_by_model(df, model)
            .selectExpr(explode_expr)
            .groupBy("place", "value")
            .agg(*aliased_columns(n="count(*)"))
        )
        feature_expr = f"{array_of(map(quote, names), 'STRING')}[place] AS feature"
        return counts_df.selectExpr(
            f"{quote(model)} AS model_name", feature_expr, "value", "n"
        )

    empty_df = df.limit(0).selectExpr(
        "model_name", "'' AS feature", f"CAST(NULL AS {value_type}) AS value", "0L AS n"
    )
    return union_all(
        empty_df,
        *(
            count_batch_values(model, names)
            for model, names in iter_feature_batches(features)
        ),
    )


def unpivot_features(
    df: DataFrame, features: FeatureLists, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each model's features to long format, with categorical values in ``category`` and numeric in ``value``.

    This lets a single grouped aggregation compute statistics for all features of all models.
    """
    require_features(df, features)
    categorical = get_categorical_features(df, features)
    numeric = get_numeric_features(df, features)
    names_expr = case_by_model(
        {
            model: array_of(map(quote, categorical[model] + numeric[model]), "STRING")
            for model in features
        }
    )
    categories_expr = case_by_model(
        {
            model: array_of(map(column_of, categorical[model]), "STRING")
            for model in features
        }
    )
    padded_numeric = {
        model: ["NULL"] * len(categorical[model]) + [*map(column_of, numeric[model])]
        for model in features
    }
    values_expr = case_by_model(
        {
            model: array_of(columns, "DOUBLE")
            for model, columns in padded_numeric.items()
        }
    )
    unpivot_expr = f"inline(arrays_zip({names_expr}, {categories_expr}, {values_expr})) AS (feature, category, value)"
    return df.selectExpr("model_name", *keep_cols, unpivot_expr)


def is_categorical_sql(df: DataFrame, features: FeatureLists) -> str:
    """Return a SQL predicate that checks whether ``feature`` names a categorical feature."""
    return f"array_contains({array_of(map(quote, get_all_features(get_categorical_features(df, features))), 'STRING')}, feature)"


def summarize_dataset(df: DataFrame) -> DataFrame:
    """Compute row and deal counts, deal-level outcome rates and balancing class weights per model and split."""
    deal_count = "count_if(snapshot_age_days = 0)"
    is_lost_deal = "snapshot_age_days = 0 AND label_won = 0"
    lost_weight, won_weight = (
        f"sum(IF(label_won = {label}, sample_weight, 0))" for label in (0, 1)
    )
    return df.groupBy("model_name", "split").agg(
        *aliased_columns(
            n_rows="count(*)",
            n_deals=deal_count,
            win_rate=f"count_if(snapshot_age_days = 0 AND label_won = 1) / {deal_count}",
            lost_share=f"count_if({is_lost_deal} AND is_auto_closed <> 1) / {deal_count}",
            auto_closed_share=f"count_if({is_lost_deal} AND is_auto_closed = 1) / {deal_count}",
            tree_won_weight=f"coalesce(try_divide({lost_weight}, {won_weight}), 1D)",
            balanced_won_weight="try_divide(count(*), 2 * count_if(label_won = 1))",
            balanced_lost_weight="try_divide(count(*), 2 * count_if(label_won = 0))",
        )
    )
