"""Explain score changes between two snapshots of a deal by the largest changes in feature attribution."""

from pyspark.sql import DataFrame

from funnelcast.columns import column_of, get_all_features
from funnelcast.functions.numeric import double
from funnelcast.functions.sql import (
    array_of,
    case_by_model,
    quote,
    quote_all,
    rounded_sort_key,
)
from funnelcast.models.bundle import ModelBundles
from funnelcast.models.scoring import explain, select_model_inputs, with_scores
from funnelcast.runtime import stored

_SIDES = ("before", "after")
_MIN_CHANGE = 1e-6


def explain_score_changes(
    before: DataFrame, after: DataFrame, bundles: ModelBundles, top_n: int
) -> DataFrame:
    """Return up to ``top_n`` features by absolute ``shap_change`` for each cleaned, routed deal in both snapshots.

    A feature that a model does not use has an attribution of 0. ``value_changed`` is true if the feature's value
    changed or only one of the two models uses it, and false if its attribution shifted because of other features.
    Snapshots are compared first, so deals with the same model and values skip SHAP computation and produce no rows.
    """
    features = get_all_features(
        {name: bundle.features for name, bundle in bundles.items()}
    )
    state_sql = f"struct({', '.join(['model_name', *map(column_of, features)])})"
    inputs = (
        select_model_inputs(df, bundles, ["opportunity_id", "model_name"])
        for df in (before, after)
    )
    earlier, later = (
        df.selectExpr("opportunity_id", f"{state_sql} AS _{side}")
        for side, df in zip(_SIDES, inputs)
    )
    # Materializing also hides the filter from the optimizer, which would infer a constraint per subset of unpacked fields.
    deals = stored(
        earlier.join(later, "opportunity_id")
        .selectExpr(
            "*",
            f"{array_of((_has_changed_sql(name, bundles) for name in features), 'BOOLEAN')} AS _changed",
        )
        .filter(
            "_before.model_name <> _after.model_name OR array_contains(_changed, true)"
        )
    )
    for side in _SIDES:
        deals = _with_shap_values(deals, f"_{side}", bundles, features)
    names = array_of(map(quote, features), "STRING")
    entry = f"struct(-{rounded_sort_key('abs(change)')} AS smallness, {names}[i] AS feature, change, _changed[i] AS is_new)"
    changes = f"transform(zip_with(_after.shap, _before.shap, (new, old) -> new - old), (change, i) -> {entry})"
    top_changes = f"slice(sort_array(filter({changes}, each -> abs(each.change) > {double(_MIN_CHANGE)})), 1, {top_n})"
    return deals.selectExpr(
        "*", f"posexplode({top_changes}) AS (place, reason)"
    ).selectExpr(
        "opportunity_id",
        "reason.feature",
        "place + 1 AS rank",
        "reason.change AS shap_change",
        "reason.is_new AS value_changed",
        *(f"_{side}.model_name AS model_{side}" for side in _SIDES),
        *(f"_{side}.win_probability AS probability_{side}" for side in _SIDES),
    )


def _has_changed_sql(feature: str, bundles: ModelBundles) -> str:
    models_with_feature = quote_all(
        name for name, bundle in bundles.items() if feature in bundle.features
    )
    used_before, used_after = (
        f"_{side}.model_name IN ({models_with_feature})" for side in _SIDES
    )
    differs = f"NOT _before.{column_of(feature)} <=> _after.{column_of(feature)}"
    return (
        f"IF({used_before} AND {used_after}, {differs}, {used_before} OR {used_after})"
    )


def _with_shap_values(
    deals: DataFrame, state_col: str, bundles: ModelBundles, features: list[str]
) -> DataFrame:
    """Replace the values in ``state_col`` with win probability and ``shap`` in ``features`` order, without a shuffle."""

    def indices_sql(model_features: tuple[str, ...]) -> str:
        return array_of(
            (
                str(model_features.index(name)) if name in model_features else "NULL"
                for name in features
            ),
            "INT",
        )

    other_cols = deals.drop(state_col).columns
    indices = f"CAST({case_by_model({name: indices_sql(bundle.features) for name, bundle in bundles.items()})} AS ARRAY<INT>)"
    shap = (
        f"transform({indices}, place -> coalesce(get(attributions, place), 0D)) AS shap"
    )
    explained = with_scores(
        explain(deals.select(*other_cols, f"{state_col}.*"), bundles, other_cols),
        bundles,
    )
    return explained.selectExpr(
        *other_cols, f"struct(model_name, win_probability, {shap}) AS {state_col}"
    )
