"""Jobs that monitor the serving models using the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.operators import metrics, monitoring
from funnelcast.operators.history import get_settled_outcomes
from funnelcast.plans.run import Run
from funnelcast.runtime import checkpoint
from funnelcast.settings import DEFAULTS, Settings


def prediction_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each deal's last prediction before close against the actual outcome, per model version."""
    latest_predictions = monitoring.get_latest_entries(
        _load_resolved_predictions(Run(spark, data_dir, settings))
    )
    group_keys = ["model_used", "model_trained_at"]
    version_metrics = metrics.compute_classification_metrics(
        latest_predictions, group_keys, settings.thresholds.win_probability
    )
    return version_metrics.select(
        *group_keys,
        "n",
        "win_rate",
        "mean_probability",
        "brier",
        *metrics.QUALITY_METRICS
    )


def backtest_by_lead_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the calibration of logged probabilities by lead time before close."""
    return monitoring.compute_calibration_by_lead_time(
        _load_resolved_predictions(Run(spark, data_dir, settings))
    )


def backtest_threshold_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and false positives at every logged probability, for choosing a win threshold."""
    return metrics.compute_threshold_curve(
        _load_resolved_predictions(Run(spark, data_dir, settings)), ["model_used"]
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ROC AUC for each logged run and model without sorting, with guaranteed bounds."""
    group_keys = ["scored_at", "model_used"]
    resolved = _load_resolved_predictions(Run(spark, data_dir, settings)).select(
        *group_keys, "win_probability", "label_won"
    )
    return metrics.estimate_roc_auc_with_bounds(checkpoint(resolved), group_keys)


def priority_decile_gains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute decile gains for each scoring run: how many eventual wins were among its top-ranked deals."""
    return monitoring.compute_decile_gains(
        _load_predictions_with_outcomes(Run(spark, data_dir, settings))
    )


def score_movements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each deal's win probability across runs, flagging flipped predictions and model changes."""
    entries = monitoring.deduplicate_daily_entries(
        Run(spark, data_dir, settings).table("prediction_log")
    )
    return monitoring.compute_score_changes(
        entries, settings.thresholds.win_probability
    )


def score_distribution_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure run-to-run drift in each model's score distribution and deal population."""
    entries = monitoring.deduplicate_daily_entries(
        Run(spark, data_dir, settings).table("prediction_log")
    )
    return monitoring.compute_distribution_drift(entries)


def expected_wins_by_owner(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast expected wins and expected amount per owner from the latest scoring run."""
    log, deals = Run(spark, data_dir, settings).tables(
        "prediction_log", "opportunities"
    )
    latest_day = log.agg(F.max("scored_at")).first()[0]
    latest_entries = log.filter(F.col("scored_at") == F.lit(latest_day))
    return monitoring.forecast_by_owner(
        monitoring.deduplicate_daily_entries(latest_entries), deals
    )


def _load_predictions_with_outcomes(run: Run) -> DataFrame:
    log, stages = run.tables("prediction_log", "stage_history")
    outcomes = get_settled_outcomes(stages, run.settings.crm, run.settings.today)
    return monitoring.with_outcomes(monitoring.deduplicate_daily_entries(log), outcomes)


def _load_resolved_predictions(run: Run) -> DataFrame:
    return _load_predictions_with_outcomes(run).filter("label_won IS NOT NULL")
