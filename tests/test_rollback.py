"""Test that rollback idempotently restores a model's previous release and reports the affected deals."""

from dataclasses import replace

import numpy as np
import pytest

from funnelcast.columns import MODELS, PROSPECT_PLUS, SUSPECT
from funnelcast.errors import MissingInputError
from funnelcast.models.bundle import SigmoidCalibrator
from funnelcast.plans.promotion import roll_back_model
from funnelcast.plans.run import Run
from funnelcast.settings import Settings
from funnelcast.sources.bundles import (
    get_last_change,
    load_bundles,
    save_bundles,
    roll_back_change,
)
from tests.comparing import assert_same_rows, run_reference_sql


def test_rollback_restores_previous_model_and_is_idempotent(
    spark, small_tables, tmp_path
):
    settings = Settings(output_dir=str(tmp_path), models=(PROSPECT_PLUS,))
    models_dir = str(tmp_path / "models")
    good_bundles = Run(spark, small_tables, Settings()).bundles()
    # A zero slope and an intercept of log(3) give every deal a probability of 0.75.
    faulty_bundles = {
        PROSPECT_PLUS: replace(
            good_bundles[PROSPECT_PLUS],
            calibrator=SigmoidCalibrator(0.0, float(np.log(3))),
        )
    }
    for bundles in (good_bundles, faulty_bundles):
        save_bundles(spark, bundles, models_dir)
    with pytest.raises(MissingInputError, match=f"no earlier release of {SUSPECT}"):
        roll_back_model(spark, small_tables, replace(settings, models=MODELS))
    with pytest.raises(MissingInputError, match="deal_exports"):
        roll_back_model(spark, "no sources", settings)
    assert load_bundles(spark, models_dir, MODELS) == good_bundles | faulty_bundles

    result = roll_back_model(spark, small_tables, settings).toArrow()
    actual = result.to_pandas().set_index("opportunity_id").sort_index()
    scores = (
        run_reference_sql(small_tables, "score_open_deals")
        .to_pandas()
        .set_index("opportunity_id")
        .sort_index()
    )
    expected = scores[scores.model_used == PROSPECT_PLUS]
    np.testing.assert_allclose(actual.restored_probability, expected.win_probability)
    np.testing.assert_allclose(actual.withdrawn_probability, 0.75)
    assert (
        actual.outcome_changes.equals(expected.predicted_outcome == "Lose")
        and actual.outcome_changes.any()
    )

    assert_same_rows(roll_back_model(spark, small_tables, settings).toArrow(), result)
    assert load_bundles(spark, models_dir, MODELS) == good_bundles
    rollback_log_df = spark.read.parquet(str(tmp_path / "run_log")).where(
        "key = 'withdrawn_release'"
    )
    assert [(row.model_name, row.number) for row in rollback_log_df.collect()] == [
        (PROSPECT_PLUS, 2)
    ]

    save_bundles(spark, faulty_bundles, models_dir)
    change = get_last_change(spark, models_dir, PROSPECT_PLUS)
    assert change == (
        4,
        good_bundles[PROSPECT_PLUS],
        faulty_bundles[PROSPECT_PLUS],
        False,
    )
    roll_back_change(spark, models_dir, change)
    assert get_last_change(spark, models_dir, PROSPECT_PLUS) == change._replace(
        is_undone=True
    )
