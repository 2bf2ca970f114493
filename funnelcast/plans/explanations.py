"""Model explainability jobs: feature importance, direction of effect and attributions by value range."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import PROSPECT_PLUS
from funnelcast.models.interactions import compute_interaction_strengths
from funnelcast.models.scoring import explain
from funnelcast.operators import explanations
from funnelcast.operators.model_rows import filter_by_models
from funnelcast.operators.sampling import estimate_importance, sample_deals
from funnelcast.plans.run import Run
from funnelcast.settings import DEFAULTS, Settings


def explain_model_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each model's features by importance and report the direction of their effect.

    Writes ``reports/importance`` and, for the advanced-deal model, ``reports/calls_against_meetings``.
    """
    run = Run(spark, data_dir, settings)
    ranking = run.report(_importance(run), "importance", ["rank"], ["model_name"])
    if PROSPECT_PLUS in settings.models:
        comparison = explanations.compare_call_and_meeting_importance(
            filter_by_models(ranking, [PROSPECT_PLUS])
        )
        run.published_report("calls_against_meetings").publish(comparison)
    return ranking


def call_vs_meeting_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the importance of call and meeting features in the advanced-deal model."""
    run = Run(spark, data_dir, replace(settings, models=(PROSPECT_PLUS,)))
    return explanations.compare_call_and_meeting_importance(_importance(run)).drop(
        "model_name"
    )


def sampled_importance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sample_size: int = 2000,
) -> DataFrame:
    """Estimate each feature's importance, with its standard error, from a random sample of each model's deals."""
    run = Run(spark, data_dir, settings)
    bundles, rows = run.bundles_and_rows(run.fit_split)
    sample = sample_deals(rows, list(bundles), sample_size, settings.split.seed)
    return estimate_importance(
        explain(sample, bundles, ["opportunity_id", "sample_weight", "n_deals"]),
        bundles,
    )


def attribution_distribution(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    band_width: float = 0.05,
) -> DataFrame:
    """Build a histogram of each feature's attributions, with the feature values per band, for a SHAP summary plot.

    Writes ``reports/attribution_distribution``.
    """
    run = Run(spark, data_dir, settings)
    bundles, rows = run.bundles_and_rows(run.fit_split)
    attributions = explain(rows, bundles, ["sample_weight"], with_values=True)
    histogram = explanations.build_attribution_histogram(
        attributions, bundles, band_width
    )
    return run.report(
        histogram, "attribution_distribution", ["feature", "band"], ["model_name"]
    )


def feature_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each model's pairwise feature interactions, which per-feature importance does not capture."""
    run = Run(spark, data_dir, settings)
    bundles, rows = run.bundles_and_rows(run.fit_split)
    return compute_interaction_strengths(rows, bundles)


def feature_insights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the observed win rate and mean SHAP value for each feature bin. Writes ``reports/insights``."""
    run = Run(spark, data_dir, settings)
    bundles, rows = run.bundles_and_rows(run.fit_split)
    attributions = explain(
        rows, bundles, ["label_won", "sample_weight"], with_values=True
    )
    insights = explanations.compute_feature_insights(
        attributions, bundles, settings.thresholds.min_bin
    )
    decimals = {"win_rate_pct": 1, "baseline_win_rate_pct": 1, "mean_shap": 4}
    published = run.report(
        insights, "insights", ["feature_rank", "bin_order"], ["model_name"], decimals
    )
    return published.drop("bin_label", "bin_order")


def _importance(run: Run) -> DataFrame:
    bundles, rows = run.bundles_and_rows(run.fit_split)
    return explanations.compute_feature_importance(
        explain(rows, bundles, ["sample_weight"]), bundles
    )
