"""Evaluation of saved models on closed deals. These jobs do not train models."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from funnelcast.columns import UNKNOWN
from funnelcast.functions.sql import quote
from funnelcast.models.scoring import model_by_model, score
from funnelcast.operators import metrics
from funnelcast.operators.metrics import QUALITY_METRICS
from funnelcast.operators.resampling import bootstrap_metric_intervals
from funnelcast.plans.run import Run
from funnelcast.runtime import checkpoint, run_concurrently, stored, union_all
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources import files

log = logging.getLogger(__name__)

_OUTCOME_COLUMNS = ["label_won", "sample_weight"]
_ROUTING_COLUMNS = ["snapshot_age_days", "max_stage_reached", "outcome_type"]
_METRIC_COLUMNS = ["n", "win_rate", *QUALITY_METRICS]


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each model on held-out and out-of-time deals, before and after calibration.

    Writes ``reports/evaluation_summary.json``, which also covers the routed system, and ``reports/calibration``.
    """
    return publish_evaluation(Run(spark, data_dir, settings))


def publish_evaluation(run: Run) -> DataFrame:
    """Compute and write the reports for ``evaluate_saved_models``, scoring the rows once for all three."""
    threshold = run.settings.thresholds.win_probability
    splits = (run.held_out_split, "eval")
    bundles, df = run.bundles_and_rows(*splits)
    score_fn = partial(model_by_model, score) if run.reuses("datasets") else score
    scored = checkpoint(
        score_fn(df, bundles, ["split", *_OUTCOME_COLUMNS, *_ROUTING_COLUMNS])
    )
    eval_df = scored.filter("split = 'eval'")
    group_cols = ["model_name", "split", "score_kind"]

    def compute_model_metrics() -> DataFrame:
        unpivoted = metrics.unpivot_scores(scored)
        metrics_df = metrics.compute_classification_metrics(
            unpivoted, group_cols, threshold, "score", "sample_weight"
        )
        return checkpoint(metrics_df.select(*group_cols, *_METRIC_COLUMNS))

    model_metrics, routed_metrics, _ = run_concurrently(
        compute_model_metrics,
        lambda: metrics.compute_routed_metrics(eval_df, threshold).first(),
        lambda: _publish_calibration(run, eval_df),
    )
    summary = _build_nested_summary(model_metrics.collect(), routed_metrics)
    for model in bundles:
        for split in splits:
            if split not in summary.get(model, {}):
                log.warning("%s has no %s rows to be measured on", model, split)
    files.write_json(run.spark, run.path("reports", "evaluation_summary.json"), summary)
    return model_metrics.withColumnRenamed("split", "period")


def calibration_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and actual win rates per probability bin on the eval split. Writes ``reports/calibration``."""
    run = Run(spark, data_dir, settings)
    bundles, df = run.bundles_and_rows("eval")
    return _publish_calibration(run, score(df, bundles, _OUTCOME_COLUMNS))


def routed_system_evaluation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate both models as one routed system on the eval split, including the mean probability per outcome."""
    bundles, df = Run(spark, data_dir, settings).bundles_and_rows("eval")
    scored = score(
        metrics.select_routed_rows(df), bundles, ["label_won", *_ROUTING_COLUMNS]
    )
    return metrics.compute_routed_metrics(scored, settings.thresholds.win_probability)


def metric_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    resamples: int = 1000,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for per-model and routed eval metrics, to separate real change from noise."""
    bundles, df = Run(spark, data_dir, settings).bundles_and_rows("eval")
    passthrough_cols = [
        "opportunity_id",
        "snapshot_age_days",
        "max_stage_reached",
        "label_won",
        "sample_weight",
    ]
    scored = stored(score(df, bundles, passthrough_cols))
    populations = union_all(
        scored.selectExpr("*", "model_name AS population"),
        metrics.select_routed_rows(scored).selectExpr(
            "* EXCEPT (sample_weight)", "1D AS sample_weight", "'routed' AS population"
        ),
    )
    # Each task emits a table of cells by resamples, so coalesce small partitions first.
    rebalanced = stored(populations.hint("rebalance"))
    return bootstrap_metric_intervals(
        rebalanced, settings.thresholds.win_probability, resamples, settings.split.seed
    )


def model_quality_by_slice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's metrics by fiscal quarter and by vertical, to detect degradation and weak segments."""
    bundles, df = Run(spark, data_dir, settings).bundles_and_rows()
    slices = f"stack(2, 'quarter', coalesce(fy_quarter, {quote(UNKNOWN)}), 'vertical', vertical)"
    scored = score(df, bundles, ["fy_quarter", "vertical", *_OUTCOME_COLUMNS])
    sliced = scored.selectExpr("*", f"{slices} AS (slice_kind, slice_value)")
    group_cols = ["model_name", "slice_kind", "slice_value"]
    metrics_df = metrics.compute_classification_metrics(
        sliced, group_cols, settings.thresholds.win_probability, weight="sample_weight"
    )
    return metrics_df.select(
        *group_cols, "n", "win_rate", "mean_probability", *QUALITY_METRICS
    )


def _publish_calibration(run: Run, scored: DataFrame) -> DataFrame:
    group_cols = ["model_name", "score_kind"]
    table = metrics.build_calibration_table(metrics.unpivot_scores(scored), group_cols)
    return run.report(
        table,
        "calibration",
        ["bin"],
        group_cols,
        {"mean_predicted": 4, "actual_win_rate": 4},
    )


def _build_nested_summary(
    model_metrics: list[Row], routed_metrics: Row | None
) -> dict[str, Any]:
    summary: dict[str, Any] = {}
    for row in sorted(model_metrics, key=lambda row: row[:3]):
        metric_values = _round_metrics({name: row[name] for name in _METRIC_COLUMNS})
        summary.setdefault(row.model_name, {}).setdefault(row.split, {})[
            row.score_kind
        ] = metric_values
    if routed_metrics:
        count_cols = ["n_suspect", "n_prospect_plus"]
        summary["combined_routed_eval"] = _round_metrics(
            {name: routed_metrics[name] for name in (*_METRIC_COLUMNS, *count_cols)}
        )
        summary["mean_win_probability_by_outcome"] = _round_metrics(
            metrics.get_mean_by_outcome(routed_metrics.asDict())
        )
    return summary


def _round_metrics(values: Mapping[str, float | None]) -> dict[str, float | None]:
    return {
        name: None if value is None else round(value, 4)
        for name, value in values.items()
    }
