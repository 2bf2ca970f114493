"""Tests that training passes read only the required rows and columns and match unoptimized results."""

from datetime import date, datetime

import pytest

from funnelcast.columns import MODELS
from funnelcast.models.bundle import ModelBundle, Node
from funnelcast.models.scoring import explain, model_by_model, score
from funnelcast.operators.extracts import with_first_known_day
from funnelcast.plans import evaluation, experiments, promotion
from funnelcast.plans.run import Run
from funnelcast.runtime import wide_rows
from funnelcast.settings import Settings

EARLY, LATE = MODELS
FEATURES = {EARLY: ("headcount",), LATE: ("amount",)}


def make_stump_bundle(model):
    """Build a decision stump bundle with margin -1 when the model's only feature is below 5, and 1 otherwise."""
    split = Node(0, 0, FEATURES[model][0], 5.0, None, True, 1, 2, cover=2.0)
    nodes = split, Node(0, 1, leaf_value=-1.0), Node(0, 2, leaf_value=1.0)
    return ModelBundle(model, datetime(2026, 1, 1), 2, FEATURES[model], {}, nodes)


BUNDLES = {model: make_stump_bundle(model) for model in MODELS}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(20).selectExpr(
        f"IF(id % 2 = 0, '{EARLY}', '{LATE}') AS model_name",
        "id AS opportunity_id",
        "0 AS snapshot_age_days",
        "'eval' AS split",
        "int(id % 3 = 0) AS label_won",
        "1D AS sample_weight",
        "double(id) AS headcount",
        "double(19 - id) AS amount",
    )


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def python_operator_inputs(plan: str) -> list[set[str]]:
    """Return the feature columns passed to each MapInArrow operator in the plan."""
    operator_lines = (line for line in plan.splitlines() if "MapInArrow" in line)
    return sorted(
        (
            {name for name in ("amount", "headcount") if name in line}
            for line in operator_lines
        ),
        key=sorted,
    )


def test_wide_rows_skip_whole_stage_codegen_only_inside_context(spark, capsys):
    def uses_codegen() -> bool:
        plan = explain_plan(
            spark.range(3).selectExpr(*(f"id + {i}" for i in range(60))), capsys
        )
        return "*(1) Project" in plan

    with wide_rows():
        codegen_in_context = uses_codegen()
    assert not codegen_in_context and uses_codegen()


@pytest.mark.parametrize("apply", [score, explain])
def test_per_model_pass_prunes_columns_and_matches_single_pass(rows, capsys, apply):
    actual_df = model_by_model(apply, rows, BUNDLES, ["opportunity_id"])
    assert python_operator_inputs(explain_plan(actual_df, capsys)) == [
        {"amount"},
        {"headcount"},
    ]
    assert sorted(actual_df.collect()) == sorted(
        apply(rows, BUNDLES, ["opportunity_id"]).collect()
    )
    assert model_by_model(apply, rows, {}, ["opportunity_id"]).collect() == []


def test_first_known_day_follows_both_timestamps_without_lambda_in_plan(frame, capsys):
    as_of_dates = [date(2026, 3, 1), date(2026, 2, 1)]
    january = datetime(2026, 1, 31, 23, 59, 59)
    february = datetime(2026, 2, 1)
    march = datetime(2026, 3, 1)
    timestamp_pairs = [
        (january, january),
        (january, february),
        (february, january),
        (march, january),
        (january, None),
    ]
    indexed_rows = [
        (i, *pair) for i, pair in enumerate([*timestamp_pairs, (None, january)])
    ]
    activity_df = frame(
        "number int, moment timestamp_ntz, created_date timestamp_ntz", indexed_rows
    ).repartition(2)
    actual_df = with_first_known_day(activity_df, as_of_dates)
    assert "lambda" not in explain_plan(actual_df, capsys)
    assert [row.as_of for row in actual_df.orderBy("number").collect()] == [
        as_of_dates[1],
        as_of_dates[0],
        as_of_dates[0],
        None,
        None,
        None,
    ]


def test_promotion_scoring_prunes_features_per_model(rows, capsys, monkeypatch):
    monkeypatch.setattr(promotion, "stored", lambda df: df)
    scores_df = promotion._score_serving_and_candidate(
        rows, BUNDLES, {LATE: BUNDLES[LATE]}
    )
    assert python_operator_inputs(explain_plan(scores_df, capsys)) == [
        {"amount"},
        {"amount"},
        {"headcount"},
    ]
    score_matches = {
        (row.model_name, row.candidate_probability == row.service_probability)
        for row in scores_df.collect()
    }
    assert score_matches == {(EARLY, False), (LATE, True)} and scores_df.count() == 20


def test_prepared_datasets_are_evaluated_per_model(
    spark, rows, capsys, monkeypatch, tmp_path
):
    run = Run(spark, "", Settings(output_dir=str(tmp_path), reuse=("datasets",)))
    plans = []
    eval_df = rows.selectExpr(
        "*",
        "2 AS max_stage_reached",
        "IF(label_won = 1, 'Won', 'Lost') AS outcome_type",
    )
    monkeypatch.setattr(run, "bundles_and_rows", lambda *splits: (BUNDLES, eval_df))
    monkeypatch.setattr(
        evaluation,
        "checkpoint",
        lambda df: plans.append(explain_plan(df, capsys)) or df.checkpoint(),
    )
    assert [row.n for row in evaluation.publish_evaluation(run).collect()] == [10] * 4
    assert python_operator_inputs(plans[0]) == [{"amount"}, {"headcount"}]


def test_walk_forward_prunes_columns_when_reading_shared_deals(
    spark, rows, capsys, monkeypatch, tmp_path
):
    plans = []

    def mock_replay_quarter(run, deals_df, quarter_start):
        plans.append(explain_plan(deals_df.select("label_won"), capsys))
        deals_df.write.parquet(
            run.path(
                "walk_forward", experiments.quarter_name(quarter_start), "predictions"
            )
        )

    monkeypatch.setattr(Run, "closed_deals", lambda run: rows)
    monkeypatch.setattr(experiments, "_replay_quarter", mock_replay_quarter)
    assert (
        experiments.walk_forward_retraining(
            spark, "", Settings(output_dir=str(tmp_path)), quarters=1
        ).count()
        == 20
    )
    assert "ReadSchema: struct<label_won:int>" in plans[0]
