"""Retraining experiments that test the modeling approach. These models are small and not used for production scoring."""

from dataclasses import asdict, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import CONTACT_COLUMNS, SUSPECT, get_all_features
from funnelcast.functions.dates import quarter_name, quarter_start
from funnelcast.functions.sql import array_of, case_by_model, quote
from funnelcast.models.boosting import fit_boosted_trees
from funnelcast.models.calibration import calibrate
from funnelcast.models.encoding import label_totals
from funnelcast.models.scoring import (
    explain,
    model_by_model,
    score,
    with_calibration,
    with_scores,
)
from funnelcast.operators.explanations import explode_attributions
from funnelcast.operators.metrics import select_routed_rows
from funnelcast.operators.model_rows import model_rows, filter_by_models
from funnelcast.operators.splitting import with_period, with_split
from funnelcast.plans.run import ResumableRun, Run
from funnelcast.plans.run_log import describe_fits, log_fits, measure
from funnelcast.plans.training import LABELLED_ROW, learnable, learning_rows
from funnelcast.runtime import (
    checkpoint,
    run_concurrently,
    stored,
    union_all,
    wide_rows,
)
from funnelcast.settings import DEFAULTS, Settings, Windows
from funnelcast.sources.bundles import load_bundles, save_bundles
from funnelcast.sources.tables import write_table


@wide_rows()
def walk_forward_retraining(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, quarters: int = 3
) -> DataFrame:
    """Backtest quarterly retraining: train on all previously closed deals, then predict each quarter's deals.

    Covers ``quarters`` fiscal quarters, ending with the one in which the eval period starts. Each writes its
    bundles and predictions under ``walk_forward`` and appends to ``run_log``. A restart skips completed quarters.
    """
    run = ResumableRun(spark, data_dir, settings, "walk-forward")
    deals = stored(run.closed_deals().drop("period"))
    starts = [
        quarter_start(settings.windows.eval_start, -offset)
        for offset in reversed(range(quarters))
    ]
    run.steps(
        **{
            quarter_name(start): partial(_replay_quarter, run, deals, start)
            for start in starts
        }
    )
    run.finish()
    return spark.read.parquet(
        *(
            run.path("walk_forward", quarter_name(start), "predictions")
            for start in starts
        )
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train variants of the early-stage model: baseline, with billing state, and without contact features.

    Returns each variant's scores on the eval split, and appends its features and metrics to ``run_log``.
    """
    run = Run(spark, data_dir, replace(settings, models=(SUSPECT,)))
    base_features = run.features()[SUSPECT]
    variants = {
        "base": base_features,
        "with_billing_state": tuple(dict.fromkeys([*base_features, "billing_state"])),
        "without_contacts": tuple(
            name for name in base_features if name not in CONTACT_COLUMNS
        ),
    }
    feature_count_sql = case_by_model(
        {variant: str(len(names)) for variant, names in variants.items()}
    )
    df = learning_rows(
        run.model_rows(run.fit_split, "eval"),
        {SUSPECT: tuple(get_all_features(variants))},
    )
    if not label_totals(df.filter("split <> 'eval'"), [SUSPECT])[
        SUSPECT
    ].has_both_labels:
        variants = {}
    explode_variants_sql = (
        f"explode({array_of(map(quote, variants), 'STRING')}) AS model_name"
    )
    df = df.selectExpr("* EXCEPT (model_name)", explode_variants_sql)
    bundles = fit_boosted_trees(
        df.filter("split <> 'eval'"), variants, settings.trial_boosting
    )
    scored = checkpoint(score(df.filter("split = 'eval'"), bundles, LABELLED_ROW))
    parameters = {**asdict(settings.trial_boosting), "measured_on": "eval"}
    log_fits(
        run,
        "ablation",
        describe_fits(
            "boosted_trees", variants, parameters, measure(run, scored, "raw_score")
        ),
    )
    return scored.selectExpr(
        "model_name AS variant",
        "opportunity_id",
        "snapshot_age_days",
        f"{feature_count_sql} AS n_features",
        "label_won",
        "sample_weight",
        "raw_score",
    )


def explain_retrained_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train new models, save them to ``retrained``, then reload them to compute SHAP values for open deals."""
    run = Run(spark, data_dir, settings)

    def retrain() -> list[str]:
        train_df = learning_rows(run.model_rows(run.fit_split), run.features())
        features = learnable(run.features(), label_totals(train_df, settings.models))
        save_bundles(
            spark,
            fit_boosted_trees(train_df, features, settings.trial_boosting),
            run.path("retrained"),
        )
        return list(features)

    models, deals = run_concurrently(retrain, run.open_deals)
    bundles = load_bundles(spark, run.path("retrained"), models)
    explained = explain(
        filter_by_models(deals.filter("NOT is_gated"), models),
        bundles,
        ["opportunity_id"],
    )
    attributions = explode_attributions(with_scores(explained, bundles), bundles)
    return attributions.select(
        "opportunity_id",
        "feature",
        "model_name",
        "raw_score",
        "base_value",
        "shap_value",
    )


def _replay_quarter(run: Run, deals: DataFrame, start: date) -> None:
    """Train and calibrate as of ``start``, then predict the deals that closed in the quarter starting on that date."""
    settings = run.settings
    quarter = quarter_name(start)
    day = timedelta(days=1)
    period_deals = with_period(
        deals,
        Windows(start - day, start, quarter_start(start, 1) - day),
        ["pool", "eval"],
    )
    expanded = model_rows(
        with_split(period_deals, settings.split), settings.snapshots, settings.models
    )
    df = learning_rows(expanded, run.features(), "max_stage_reached")
    pool_totals = label_totals(df.filter("split <> 'eval'"), settings.models)
    features = learnable(run.features(), pool_totals)

    uncalibrated = fit_boosted_trees(
        df.filter("split = 'train'"), features, settings.trial_boosting
    )
    held_out = union_all(
        df.filter("split = 'test'"), select_routed_rows(df.filter("split = 'eval'"))
    )
    scored = stored(model_by_model(score, held_out, uncalibrated, LABELLED_ROW))
    bundles = calibrate(
        uncalibrated, scored.filter("split = 'test'"), settings.calibration
    )
    calibrated = with_calibration(scored.filter("split = 'eval'"), bundles)

    unscored = filter_by_models(
        held_out.filter("split = 'eval'"),
        [model for model in pool_totals if model not in features],
    )
    predictions = union_all(calibrated, unscored.select(*LABELLED_ROW)).selectExpr(
        "opportunity_id",
        f"{quote(quarter)} AS fy_quarter",
        "model_name AS model_used",
        f"{case_by_model({model: f'{totals.deals}L' for model, totals in pool_totals.items()})} AS history_deals",
        "label_won",
        "win_probability",
    )
    metrics, *_ = run_concurrently(
        lambda: measure(run, calibrated, "win_probability"),
        lambda: save_bundles(
            run.spark, bundles, run.path("walk_forward", quarter, "models")
        ),
        lambda: write_table(
            predictions, run.path("walk_forward", quarter, "predictions")
        ),
    )
    parameters = {
        **asdict(settings.trial_boosting),
        "calibration": settings.calibration,
        "measured_on": quarter,
    }
    log_fits(
        run, quarter, describe_fits("boosted_trees", features, parameters, metrics)
    )
