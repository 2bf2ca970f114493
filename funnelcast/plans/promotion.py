"""Model promotion and rollback. A candidate is promoted only if it does not regress on out-of-time eval deals."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from funnelcast.columns import MODEL_ROW_KEY
from funnelcast.errors import MissingInputError
from funnelcast.functions.numeric import double
from funnelcast.functions.sql import case_by_model
from funnelcast.models.bundle import ModelBundles
from funnelcast.models.encoding import label_totals
from funnelcast.models.scoring import model_by_model, score
from funnelcast.operators.comparison import compute_paired_gains
from funnelcast.operators.model_rows import filter_by_models
from funnelcast.operators.score_reports import predicted_outcome
from funnelcast.plans.run import Run
from funnelcast.plans.run_log import Fit, log_fits
from funnelcast.plans.training import fit_calibrated, learnable, learning_set
from funnelcast.runtime import map_concurrently, stored, wide_rows
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.bundles import (
    get_last_change,
    load_bundles,
    save_bundles,
    roll_back_change,
)

_GAIN_COLUMNS = ("roc_gain", "pr_gain", "roc_low", "roc_high")
_DEAL_KEY = ("opportunity_id", "model_name")
_EVAL_COLUMNS = (*MODEL_ROW_KEY, "label_won", "sample_weight")


@wide_rows()
def model_promotion_check(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    candidates: str = "",
    min_roc_low: float = -0.01,
) -> DataFrame:
    """Compare candidate and serving models on the same eval deals, and promote candidates that do not regress.

    Candidates are trained and saved to ``candidates``, unless that option names a directory of saved bundles, such as
    the output directory's ``tuned``. A candidate is promoted to ``models`` if neither ROC AUC nor average precision
    drops and the lower bound of the paired 95% interval for its ROC AUC gain is at least ``min_roc_low``. A model
    missing from ``models`` is first deployed from the ``saved_models`` table. Appends each decision to ``run_log``.
    """
    run = Run(spark, data_dir, settings)
    serving_bundles = _load_serving_bundles(run)
    candidate_bundles = (
        load_bundles(spark, candidates, settings.models)
        if candidates
        else _train_candidates(run)
    )
    if candidates and not candidate_bundles:
        raise MissingInputError(f"no candidate bundle found at {candidates}")
    scored = _score_serving_and_candidate(
        stored(run.model_rows("eval")), serving_bundles, candidate_bundles
    )
    paired_scores = filter_by_models(scored, list(candidate_bundles))
    comparison = compute_paired_gains(
        paired_scores, ["model_name"], "service_probability", "candidate_probability"
    )
    gains = {row.model_name: row for row in comparison.collect()}
    promoted = {
        model: model in gains and _meets_promotion_criteria(gains[model], min_roc_low)
        for model in serving_bundles
    }

    def build_log_entry(model: str) -> Fit:
        versions = {
            "service": serving_bundles[model],
            "candidate": candidate_bundles.get(model),
        }
        training_times = {
            f"{role}_trained_at": bundle and str(bundle.trained_at)
            for role, bundle in versions.items()
        }
        metrics = {
            name: gains[model][name] if model in gains else None
            for name in comparison.columns[1:]
        }
        return Fit(
            model,
            "boosted_trees",
            {**training_times, "min_roc_low": min_roc_low, "promoted": promoted[model]},
            metrics,
        )

    # Log the decision before saving, so that no model is ever promoted without an audit record.
    log_fits(run, "promotion", list(map(build_log_entry, serving_bundles)))
    save_bundles(
        spark,
        {
            model: candidate_bundles[model]
            for model in candidate_bundles
            if promoted[model]
        },
        run.path("models"),
    )
    gain_exprs = {
        name: case_by_model({model: double(row[name]) for model, row in gains.items()})
        for name in _GAIN_COLUMNS
    }
    return scored.selectExpr(
        "*",
        *(f"double({expr}) AS {name}" for name, expr in gain_exprs.items()),
        f"{case_by_model({model: str(is_promoted) for model, is_promoted in promoted.items()})} AS promoted",
    )


def roll_back_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll each model back to its previous release and report the effect on every open deal's score.

    Updates ``models`` only after the previous release has scored all deals, and appends the decision to ``run_log``.
    Idempotent: a retry returns the same report and never restores the withdrawn model. Fails without changing any
    model if one has no earlier release. Published scores are unchanged until the next scoring run.
    """
    run = Run(spark, data_dir, settings)
    threshold = settings.thresholds.win_probability
    changes = map_concurrently(
        settings.models, lambda model: get_last_change(spark, run.path("models"), model)
    )
    deals = filter_by_models(run.open_deals().filter("NOT is_gated"), settings.models)

    def score_deals(prefix: str, bundles: ModelBundles) -> DataFrame:
        outcome_expr = (
            f"{predicted_outcome('win_probability', threshold)} AS {prefix}_outcome"
        )
        return score(deals, bundles, _DEAL_KEY).selectExpr(
            *_DEAL_KEY, f"win_probability AS {prefix}_probability", outcome_expr
        )

    def build_log_entry(model: str) -> Fit:
        release_number, before, after, _ = changes[model]
        training_times = {
            "withdrawn_trained_at": str(after.trained_at),
            "restored_trained_at": str(before.trained_at),
        }
        return Fit(
            model,
            "boosted_trees",
            {"withdrawn_release": release_number, **training_times},
            {},
        )

    withdrawn_scores = score_deals(
        "withdrawn", {model: change.after for model, change in changes.items()}
    )
    restored_scores = score_deals(
        "restored", {model: change.before for model, change in changes.items()}
    )
    paired_scores = stored(withdrawn_scores.join(restored_scores, list(_DEAL_KEY)))
    if pending_models := [
        model for model, change in changes.items() if not change.is_undone
    ]:
        log_fits(run, "rollback", list(map(build_log_entry, pending_models)))
        map_concurrently(
            pending_models,
            lambda model: roll_back_change(spark, run.path("models"), changes[model]),
        )
    return paired_scores.selectExpr(
        "*", "withdrawn_outcome <> restored_outcome AS outcome_changes"
    )


def _meets_promotion_criteria(gains: Row, min_roc_low: float) -> bool:
    return gains.roc_gain >= 0 and gains.pr_gain >= 0 and gains.roc_low >= min_roc_low


def _load_serving_bundles(run: Run) -> ModelBundles:
    """Load the bundles in ``models``, importing missing ones from the input table so scoring needs only that directory."""
    serving_bundles = load_bundles(run.spark, run.path("models"), run.settings.models)
    if missing_models := tuple(
        model for model in run.settings.models if model not in serving_bundles
    ):
        imported = Run(
            run.spark, run.data_dir, replace(run.settings, models=missing_models)
        ).bundles()
        save_bundles(run.spark, imported, run.path("models"))
        serving_bundles |= imported
    return serving_bundles


def _train_candidates(run: Run) -> ModelBundles:
    """Train, calibrate and save a candidate for each model whose train and test splits each contain both classes."""
    settings = run.settings
    dataset = learning_set(run)
    splits = {
        split: dataset.rows.filter(f"split = '{split}'") for split in ("train", "test")
    }
    totals = map_concurrently(
        splits, lambda split: label_totals(splits[split], settings.models)
    )
    features = learnable(dataset.features, *totals.values())
    bundles = dataset.equipped(
        fit_calibrated(dataset.rows, features, settings.boosting, settings.calibration)
    )
    save_bundles(run.spark, bundles, run.path("candidates"))
    return bundles


def _score_serving_and_candidate(
    rows: DataFrame, serving_bundles: ModelBundles, candidate_bundles: ModelBundles
) -> DataFrame:
    serving_scores = model_by_model(
        score, rows, serving_bundles, _EVAL_COLUMNS
    ).selectExpr(*_EVAL_COLUMNS, "win_probability AS service_probability")
    candidate_scores = model_by_model(score, rows, candidate_bundles, MODEL_ROW_KEY)
    candidate_scores = candidate_scores.selectExpr(
        *MODEL_ROW_KEY, "win_probability AS candidate_probability"
    )
    return stored(serving_scores.join(candidate_scores, list(MODEL_ROW_KEY), "left"))
