"""Test job side outputs, failure conditions and configuration options."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from funnelcast.errors import MissingColumnsError, MissingInputError
from funnelcast.plans import (
    audits,
    evaluation,
    explanations,
    extraction,
    monthly,
    reasons,
    scoring,
)
from funnelcast.plans.features import select_model_features
from funnelcast.plans.run import Run
from funnelcast.settings import CrmRules, Features, Settings, Thresholds, Windows
from funnelcast.sources.csv_files import write_csv
from tests.comparing import assert_same_rows, run_reference_sql
from tests.sample_tables import read_report, report_partition_paths, write_copy


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def settings(output):
    return Settings(output_dir=str(output))


@pytest.fixture
def many_files(configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_every_open_row_is_scored_alerted_or_quarantined(
    spark, rough_tables, settings, output, many_files
):
    n_scored = scoring.score_open_deals(spark, rough_tables, settings).count()
    release_dir = Path(scoring.scoring_releases(spark, str(output)).get().path)
    assert read_report(release_dir / "scores")["rank"].astype(int).tolist() == list(
        range(1, n_scored + 1)
    )
    n_alerted = len(read_report(release_dir / "alerts"))
    rejected_df = spark.read.parquet(str(output / "quarantine" / "open_export")).filter(
        "rejection_reason = 'repeated_id'"
    )
    export_df = spark.read.parquet(f"{rough_tables}/deal_exports.parquet").filter(
        "export_kind = 'open'"
    )
    assert n_scored + n_alerted + rejected_df.count() == export_df.count()

    scoring.score_open_deals(spark, rough_tables, settings)
    assert spark.read.parquet(str(output / "prediction_log")).count() == 2 * n_scored


def test_reason_reports_are_sorted_by_confidence(
    spark, medium_tables, settings, output, many_files
):
    reasons.deal_top_reasons(spark, medium_tables, settings)
    for direction, sign in (("loss", 1), ("win", -1)):
        report = read_report(
            report_partition_paths(output, "deal_reasons")[
                f"direction={direction}/model_name=prospect_plus"
            ]
        )
        assert (sign * report.win_probability.astype(float)).is_monotonic_increasing
        assert report.reason_1_shap.str.fullmatch(r"-?\d+\.\d{4}").all()


def test_insight_reports_preserve_sort_order_and_other_model_partitions(
    spark, small_tables, settings, output
):
    for model in ("suspect", "prospect_plus"):
        explanations.feature_insights(
            spark, small_tables, replace(settings, models=(model,))
        )
    report = read_report(
        report_partition_paths(output, "insights")["model_name=suspect"]
    )
    assert (
        report.feature_rank.astype(int).is_monotonic_increasing
        and report.win_rate_pct.str.fullmatch(r"\d+\.\d").all()
    )
    labels = report[report.feature == "pct_contacts_can_contact"].bin_label.tolist()
    assert labels == ["under half", "half or more", "all", "Missing / no data"]


def test_empty_population_warns_and_writes_nothing(
    spark, small_tables, settings, output, caplog
):
    no_win_settings = replace(settings, thresholds=Thresholds(win_probability=1))
    assert reasons.open_reason_bins(
        spark, small_tables, no_win_settings, direction="win"
    ).isEmpty()
    assert "population of suspect is empty" in caplog.text and not list(
        output.rglob("*.csv")
    )


def test_empty_rerun_clears_stale_reports_for_requested_models(
    spark, small_tables, settings, output
):
    evaluation.calibration_tables(spark, small_tables, settings)
    future_windows = Windows(date(2026, 7, 31), date(2030, 1, 1), date(2030, 3, 31))
    rerun_df = evaluation.calibration_tables(
        spark,
        small_tables,
        replace(settings, windows=future_windows, models=("suspect",)),
    )
    remaining = {
        path.parts[-3]
        for partition in report_partition_paths(output, "calibration").values()
        for path in partition.glob("*.csv")
    }
    assert rerun_df.isEmpty() and remaining == {"model_name=prospect_plus"}


def test_evaluation_summary_is_nested_by_model_period_and_score_kind(
    spark, small_tables, settings, output
):
    metrics = evaluation.evaluate_saved_models(spark, small_tables, settings).collect()
    summary = json.loads((output / "reports" / "evaluation_summary.json").read_text())
    assert len(metrics) == 8
    for row in metrics:
        assert summary[row.model_name][row.period][row.score_kind]["auc_pr"] == round(
            row.auc_pr, 4
        )
    (routed_metrics,) = run_reference_sql(
        small_tables, "routed_system_evaluation"
    ).to_pylist()
    assert summary["combined_routed_eval"]["roc_auc"] == round(
        routed_metrics["roc_auc"], 4
    )
    assert summary["mean_win_probability_by_outcome"]["Won"] == round(
        routed_metrics["mean_won"], 4
    )
    assert len(report_partition_paths(output, "calibration")) == 4


def test_missing_bundle_fails_scoring_only_when_required(spark, small_tables, tmp_path):
    def filter_to_suspect(table):
        return table.filter(pc.field("model_name") == "suspect")

    with pytest.raises(MissingInputError, match="prospect_plus"):
        scoring.priority_list(
            spark,
            write_copy(small_tables, tmp_path / "all", saved_models=filter_to_suspect),
        )
    early_stage_tables = write_copy(
        small_tables,
        tmp_path / "early",
        saved_models=filter_to_suspect,
        deal_exports=lambda table: table.filter(pc.field("max_stage_reached") == 1),
    )
    assert scoring.priority_list(spark, early_stage_tables).count() == 25
    with pytest.raises(MissingInputError, match="prospect_plus"):
        evaluation.calibration_tables(spark, early_stage_tables)


@pytest.mark.parametrize(
    "job",
    [
        scoring.summarize_scores,
        scoring.segment_risk_summary,
        reasons.open_segment_reasons,
    ],
)
def test_reports_require_scores_in_output_dir(spark, small_tables, settings, job):
    with pytest.raises(MissingInputError, match="scored open deals"):
        job(spark, small_tables, settings)


def test_single_csv_export_is_parsed_once_and_cleaned_in_parallel(
    spark, small_tables, tmp_path
):
    write_csv(
        Run(spark, small_tables, Settings()).export("open").coalesce(1),
        str(tmp_path / "open.csv"),
    )
    deals_df = Run(
        spark, small_tables, Settings(exports_dir=str(tmp_path))
    ).open_deals()
    assert (
        deals_df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert not any(name.endswith(".csv") for name in deals_df.inputFiles())


def test_crm_rules_control_exclusions_and_activity_counts(spark, rough_tables):
    lenient_settings = Settings(
        crm=CrmRules(
            excluded_initiative="None",
            keep_losses_without_initiative=True,
            unfinished_visits_end_today=True,
        )
    )
    statuses = {
        row.closed_status
        for row in audits.extract_coverage_audit(
            spark, rough_tables, lenient_settings
        ).collect()
    }
    default_statuses = set(
        run_reference_sql(rough_tables, "extract_coverage_audit")[
            "closed_status"
        ].to_pylist()
    )
    assert default_statuses - statuses == {
        "excluded_initiative",
        "loss_without_initiative",
    }
    n_calls = (
        extraction.stage_activity_counts(spark, rough_tables, lenient_settings)
        .selectExpr("sum(call_count)")
        .first()[0]
    )
    assert (
        n_calls
        > pc.sum(
            run_reference_sql(rough_tables, "stage_activity_counts")["call_count"]
        ).as_py()
    )


def test_single_month_backfill_is_idempotent(spark, small_tables, settings, output):
    full_backfill = monthly.point_in_time_backfill(
        spark, small_tables, settings
    ).toArrow()
    files_before = set(output.rglob("*.parquet"))
    monthly.point_in_time_backfill(
        spark, small_tables, settings, date(2026, 6, 1), date(2026, 6, 1)
    )
    assert {
        path.parent.name for path in files_before ^ set(output.rglob("*.parquet"))
    } == {"as_of=2026-06-01"}
    assert_same_rows(
        spark.read.parquet(str(output / "monthly_states"))
        .select(full_backfill.column_names)
        .toArrow(),
        full_backfill,
    )


def test_custom_numeric_export_column_can_be_a_feature(spark, small_tables, tmp_path):
    def with_discount(exports):
        return exports.append_column(
            "discount", pa.array(f"{i % 4}.5" for i in range(len(exports)))
        )

    settings = Settings(
        models=("suspect",),
        features=Features(shared=("vertical",), suspect_extras=("discount",)),
    )
    features_df = select_model_features(
        spark, write_copy(small_tables, tmp_path, deal_exports=with_discount), settings
    )
    assert [(row.feature, row.position) for row in features_df.collect()] == [
        ("vertical", 1),
        ("discount", 2),
    ]
    with pytest.raises(MissingColumnsError, match="discount"):
        select_model_features(spark, small_tables, settings)
