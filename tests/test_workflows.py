"""Tests that scheduled workflows resume after a failure and downstream jobs can reuse their published outputs."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pytest

from funnelcast.columns import MODELS
from funnelcast.errors import MissingInputError
from funnelcast.models.bundle import Isotonic
from funnelcast.plans import (
    experiments,
    explanations,
    monitoring,
    reasons,
    scoring,
    workflows,
)
from funnelcast.plans.run import extract_releases
from funnelcast.runtime import run_concurrently
from funnelcast.settings import REUSABLE_OUTPUTS, Boosting, Settings
from funnelcast.sources.bundles import load_bundles
from funnelcast.sources.schemas import EXPORTS
from tests.comparing import assert_same_rows, run_reference_sql
from tests.sample_tables import read_report, report_partition_paths, write_copy


def power_cut(*_):
    raise RuntimeError("power cut")


def stop_and_resume(
    job, spark, data_dir, settings, failing_step: str, completed_steps: list[str]
):
    """Fail a workflow at the given step, then resume it with the completed steps patched to raise if rerun."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(workflows, failing_step, power_cut)
        job(spark, data_dir, settings)
    with pytest.MonkeyPatch.context() as patch:
        for step in completed_steps:
            patch.setattr(workflows, step, power_cut)
        return job(spark, data_dir, settings)


def test_resumed_scoring_run_is_logged_once_and_not_modified_by_reports(
    spark, rough_tables, tmp_path
):
    settings = Settings(output_dir=str(tmp_path))
    scores = stop_and_resume(
        workflows.crm_scoring_run,
        spark,
        rough_tables,
        settings,
        "publish_segment_risk",
        ["publish_extract"],
    ).toArrow()
    assert_same_rows(scores, run_reference_sql(rough_tables, "crm_scoring_run"))
    assert spark.read.parquet(str(tmp_path / "prediction_log")).count() == len(scores)
    assert read_report(report_partition_paths(tmp_path, "segment_risk")[""]).n.astype(
        int
    ).sum() == len(scores)

    extract = read_report(
        Path(extract_releases(spark, str(tmp_path), "open").get().path, "open.csv")
    )
    assert list(extract.columns) == list(EXPORTS["open"]) and len(extract.columns) == 64
    alerts_path = Path(
        scoring.scoring_releases(spark, str(tmp_path)).get().path, "alerts"
    )
    assert len(extract) == len(scores) + len(read_report(alerts_path))
    coverage_audit = run_reference_sql(
        rough_tables, "extract_coverage_audit"
    ).to_pandas()
    invalid_deals = coverage_audit[coverage_audit.open_status == "several_cycle_starts"]
    quarantined = spark.read.parquet(
        str(tmp_path / "quarantine" / "open_extract")
    ).collect()
    assert (
        dict(quarantined)
        == dict(zip(invalid_deals.opportunity_id, invalid_deals.open_status))
        != {}
    )

    def list_published_paths():
        return [
            sorted((tmp_path / name).rglob("*")) for name in ("scored", "quarantine")
        ]

    paths_before = list_published_paths()
    summary, risk, top_reasons = run_concurrently(
        lambda: scoring.summarize_scores(spark, rough_tables, settings)
        .where("label = 'scored'")
        .collect(),
        lambda: scoring.segment_risk_summary(spark, rough_tables, settings).collect(),
        lambda: reasons.open_segment_reasons(spark, rough_tables, settings)
        .where("level = 'overall' AND rank = 1")
        .collect(),
    )
    assert [
        sum(row.n for row in report) for report in (summary, risk, top_reasons)
    ] == [len(scores)] * 3
    assert list_published_paths() == paths_before


@pytest.fixture(scope="module")
def refreshed(spark, medium_tables, tmp_path_factory):
    """Run a quarterly refresh with small models, failing it after training and then resuming it."""
    job = workflows.quarterly_refresh_run
    output_dir = tmp_path_factory.mktemp("refresh")
    settings = Settings(
        output_dir=str(output_dir), boosting=Boosting(trees=5, learning_rate=0.3)
    )
    completed_steps = [
        "publish_extract",
        "publish_datasets",
        "publish_feature_lists",
        "publish_models",
    ]
    deals_df = stop_and_resume(
        job, spark, medium_tables, settings, "publish_evaluation", completed_steps
    )
    return replace(settings, reuse=REUSABLE_OUTPUTS), deals_df.toPandas()


def test_refresh_scores_or_reassigns_every_open_deal(medium_tables, refreshed):
    extract = run_reference_sql(medium_tables, "open_deal_extract").to_pandas()
    deals = refreshed[1].merge(
        extract, on=["opportunity_id", "max_stage_reached"], validate="1:1"
    )
    needs_reassignment = (deals.owner_is_active == 0) & (deals.owner_is_non_human == 0)
    assert len(deals) == len(extract) == len(refreshed[1])
    assert ((deals.status == "reassign") == needs_reassignment).all() and (
        deals.win_probability.isna() == needs_reassignment
    ).all()
    late_stage = deals[deals.max_stage_reached >= 4]
    early_stage = deals[deals.max_stage_reached <= 2]
    assert late_stage.win_probability.mean() > early_stage.win_probability.mean()


def test_downstream_jobs_reuse_published_outputs(
    run_side_by_side, medium_tables, refreshed
):
    settings, deals = refreshed
    jobs = [
        scoring.summarize_scores,
        reasons.reason_briefing,
        monitoring.expected_wins_by_owner,
    ]
    job_names = [job.__name__ for job in (*jobs, explanations.explain_model_importance)]
    outputs = run_side_by_side(
        job_names,
        medium_tables,
        lambda job, spark, data_dir: job(spark, data_dir, settings),
    )
    scored_count = (deals.status == "scored").sum()
    totals = (
        outputs.job("summarize_scores").query("section == 'total'").set_index("label").n
    )
    assert (totals["scored"], totals["gated"]) == (
        scored_count,
        len(deals) - scored_count,
    )
    assert (
        outputs.job("reason_briefing").query("level == 'overall' and rank == 1").n.sum()
        == scored_count
    )
    assert outputs.job("expected_wins_by_owner").expected_wins.sum() == pytest.approx(
        deals.win_probability.sum()
    )
    assert (
        "max_stage_reached"
        in outputs.job("explain_model_importance").query("rank == 1").feature.tolist()
    )


def test_explaining_published_scores_rejects_mismatched_models(
    spark, medium_tables, refreshed
):
    with pytest.raises(MissingInputError, match="published scores need"):
        reasons.open_segment_reasons(
            spark, medium_tables, replace(refreshed[0], reuse=())
        )


def test_walk_forward_skips_completed_quarters_and_needs_prior_wins_to_score(
    spark, small_tables, tmp_path
):
    def drop_wins_before_may(exports):
        return exports.filter(
            (pc.field("label_won") == 0)
            | (pc.field("true_close_date") >= datetime(2026, 5, 1))
        )

    data_dir = write_copy(
        small_tables, tmp_path / "tables", deal_exports=drop_wins_before_may
    )
    output_dir = tmp_path / "output"
    settings = Settings(
        output_dir=str(output_dir),
        calibration="isotonic",
        trial_boosting=Boosting(trees=2),
    )
    original_replay = experiments._replay_quarter
    attempted_months = []

    def replay_with_one_failure(run, deals_df, quarter_start):
        attempted_months.append(quarter_start.month)
        (
            power_cut
            if quarter_start.month == 8 and attempted_months.count(8) == 1
            else original_replay
        )(run, deals_df, quarter_start)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(experiments, "_replay_quarter", replay_with_one_failure)
        with pytest.raises(RuntimeError, match="power cut"):
            experiments.walk_forward_retraining(spark, data_dir, settings, quarters=2)
        predictions = experiments.walk_forward_retraining(
            spark, data_dir, settings, quarters=2
        ).toPandas()
    assert sorted(attempted_months) == [5, 8, 8]
    assert (
        predictions.win_probability.isna() == (predictions.fy_quarter == "FY26Q2")
    ).all()
    assert set(predictions.fy_quarter) == {"FY26Q2", "FY26Q3"}
    bundles = load_bundles(
        spark, str(output_dir / "walk_forward" / "FY26Q3" / "models"), MODELS
    )
    assert [type(bundle.calibrator) for bundle in bundles.values()] == [
        Isotonic,
        Isotonic,
    ]
