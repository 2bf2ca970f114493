"""The two scheduled workflows, from raw CRM tables to published scores. Both can resume after an interruption."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import MODELS
from funnelcast.functions.deals import is_owner_inactive
from funnelcast.plans.evaluation import publish_evaluation
from funnelcast.plans.extraction import publish_extract
from funnelcast.plans.features import publish_feature_lists
from funnelcast.plans.preparation import publish_datasets
from funnelcast.plans.run import ResumableRun
from funnelcast.plans.scoring import (
    publish_priority_list,
    publish_segment_risk,
    run_scoring_steps,
)
from funnelcast.plans.training import publish_models
from funnelcast.runtime import run_concurrently, scratch_path, union_all, wide_rows
from funnelcast.settings import DEFAULTS, Settings


def crm_scoring_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract, validate and score open CRM deals, then publish the scores, alerts, reports and log."""
    run = ResumableRun(
        spark, data_dir, _with_reuse(spark, settings, "extracts"), "crm-scoring"
    )
    run.step("open_extract", partial(publish_extract, run, "open"))
    ranked_df = _score_and_report(run)
    run.finish()
    return ranked_df


@wide_rows()
def quarterly_refresh_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild both extracts, the datasets, features, models, evaluation and scores for new time windows.

    Returns every open deal with its new score, or with the status 'reassign' if its owner is inactive.
    """
    run_settings = _with_reuse(
        spark,
        replace(settings, models=MODELS),
        "extracts",
        "datasets",
        "features",
        "models",
    )
    run = ResumableRun(spark, data_dir, run_settings, "quarterly-refresh")

    def run_training_steps() -> None:
        run.step("closed_extract", partial(publish_extract, run, "closed"))
        run.step("datasets", partial(publish_datasets, run))
        run.step("features", partial(publish_feature_lists, run))
        run.step("models", partial(publish_models, run))

    run_concurrently(
        run_training_steps,
        lambda: run.step("open_extract", partial(publish_extract, run, "open")),
    )
    ranked_df, _ = run_concurrently(
        lambda: _score_and_report(run),
        lambda: run.step("evaluation", partial(publish_evaluation, run)),
    )
    run.finish()
    deal_cols = ["opportunity_id", "max_stage_reached"]
    return union_all(
        ranked_df.selectExpr(
            *deal_cols,
            "'scored' AS status",
            "model_used",
            "win_probability",
            "predicted_outcome"
        ),
        run.export("open")
        .filter(is_owner_inactive())
        .selectExpr(*deal_cols, "'reassign' AS status"),
    )


def _score_and_report(run: ResumableRun) -> DataFrame:
    ranked_df = run_scoring_steps(run)
    scores_df = ranked_df.drop("rank")
    run.steps(
        priority_list=partial(publish_priority_list, run, scores_df),
        segment_risk=partial(publish_segment_risk, run, scores_df),
    )
    return ranked_df


def _with_reuse(spark: SparkSession, settings: Settings, *products: str) -> Settings:
    """Return settings that make each step reuse the given outputs of upstream steps."""
    output_dir = settings.output_dir or scratch_path(spark, "run")
    return replace(
        settings,
        output_dir=output_dir,
        reuse=tuple(sorted({*settings.reuse, *products})),
    )
