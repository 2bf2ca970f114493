"""Full-size model variants trained for analysis and saved separately from the production models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import column_of, peer_count_column, rate_feature
from funnelcast.models.boosting import fit_boosted_trees
from funnelcast.models.encoding import label_totals
from funnelcast.models.scoring import model_by_model, score
from funnelcast.models.traffic import count_rows_per_node
from funnelcast.operators.model_rows import filter_by_models
from funnelcast.plans.run import Run
from funnelcast.plans.training import (
    LABELLED_ROW,
    fit_calibrated,
    learnable,
    learning_rows,
    learning_set,
    usable_features,
)
from funnelcast.runtime import run_concurrently, stored, union_all, wide_rows
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.bundles import load_bundles, save_bundles
from funnelcast.sources.schemas import identifier


def learn_missing_value_splits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train each model's trees and list their nodes, with each split's missing-value direction and count.

    Saves the uncalibrated bundles to ``missing_value_splits``.
    """
    run = Run(spark, data_dir, settings)
    training_df = learning_rows(run.model_rows(run.fit_split), run.features())
    features, totals = run_concurrently(
        lambda: usable_features(run, training_df, run.features()),
        lambda: label_totals(training_df, settings.models),
    )
    bundles = fit_boosted_trees(
        training_df, learnable(features, totals), settings.boosting
    )
    save_bundles(spark, bundles, run.path("missing_value_splits"))
    return count_rows_per_node(training_df, bundles)


@wide_rows()
def target_encoding_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    column: str = "account_id",
) -> DataFrame:
    """Train and score with a high-cardinality column target-encoded as a win rate that excludes the deal's own label.

    ``column`` is encoded in addition to any configured columns. Saves the calibrated bundles and their rate tables
    to ``target_encoded``, then reloads them to score the eval and open deals. Returns every model row and scored
    deal with its ``fold``, plus the ``n_peers`` and encoded win rate for ``column``.
    """
    encoding = replace(
        settings.encoding,
        columns=tuple(dict.fromkeys([*settings.encoding.columns, column])),
    )
    run = Run(spark, data_dir, replace(settings, encoding=encoding))
    training_set, deals = run_concurrently(lambda: learning_set(run), run.open_deals)
    fitted = fit_calibrated(
        training_set.rows,
        training_set.features,
        settings.boosting,
        settings.calibration,
    )
    save_bundles(spark, training_set.equipped(fitted), run.path("target_encoded"))
    bundles = load_bundles(spark, run.path("target_encoded"), settings.models)

    encoded_columns = [
        name
        for source in encoding.columns
        for name in (peer_count_column(source), column_of(rate_feature(source)))
    ]
    ungated_deals = filter_by_models(deals.filter("NOT is_gated"), settings.models)
    inference_df = union_all(
        training_set.rows.filter("split = 'eval'").drop(*encoded_columns),
        ungated_deals.selectExpr("*", "0 AS snapshot_age_days", "'open' AS split"),
    )
    scoring_inputs = training_set.rows.filter("split <> 'eval'"), inference_df
    scored = (
        model_by_model(score, df, bundles, [*LABELLED_ROW, "fold", *encoded_columns])
        for df in scoring_inputs
    )
    return stored(union_all(*scored)).selectExpr(
        "model_name",
        "IF(split = 'open', 'open', 'closed') AS export_kind",
        *LABELLED_ROW[1:],
        "fold",
        f"{peer_count_column(column)} AS n_peers",
        f"{column_of(rate_feature(column))} AS {identifier(rate_feature(column))}",
        "raw_score",
        "win_probability",
    )
