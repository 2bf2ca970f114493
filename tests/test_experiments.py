"""Tests for tuning, the point-in-time comparison, confidence intervals, daily scoring and future label leakage."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from funnelcast.operators.resampling import (
    bootstrap_metric_intervals,
    draw_poisson_counts,
)
from funnelcast.operators.survival import compute_closing_curves
from funnelcast.plans.daily import scheduled_scoring_runs
from funnelcast.plans.experiments import walk_forward_retraining
from funnelcast.plans.hindsight import point_in_time_training
from funnelcast.settings import Boosting
from tests.brute_force import average_precision, roc_area

FEW_TREES = Boosting(trees=4, learning_rate=0.4)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("experiments")


def test_resample_counts_are_independent_poisson_draws():
    counts = draw_poisson_counts(
        np.random.default_rng(0).integers(2**63, size=4000), 201
    )
    np.testing.assert_allclose(
        np.bincount(counts.ravel())[:4] / counts.size,
        np.exp(-1) / [1, 1, 2, 6],
        atol=0.002,
    )
    assert np.abs(np.corrcoef(counts.T) - np.eye(201)).max() < 0.08


def test_confidence_intervals_match_deal_level_bootstrap(spark):
    rng = np.random.default_rng(14)
    labels = (rng.random(500) < 0.25).astype(int)
    n_rows = rng.integers(1, 4, 500)
    deal_ids = np.repeat(np.arange(500), n_rows)
    scores = np.clip(
        (0.25 * labels + rng.normal(0.35, 0.2, 500))[deal_ids]
        + rng.normal(0, 0.02, len(deal_ids)),
        0,
        1,
    )
    pdf = pd.DataFrame(
        {
            "opportunity_id": deal_ids,
            "label_won": labels[deal_ids],
            "win_probability": scores,
        }
    )
    pdf = pdf.assign(
        population="p",
        sample_weight=1 / n_rows[deal_ids],
        snapshot_age_days=pdf.groupby(deal_ids).cumcount(),
    )
    single_class_pdf = pdf[pdf.label_won == 0].assign(population="lost")
    actual = bootstrap_metric_intervals(
        spark.createDataFrame(pa.table(pd.concat([pdf, single_class_pdf]))),
        0.5,
        1000,
        42,
    ).collect()

    def compute_metrics(weight):
        in_sample = weight > 0
        won_weight = weight * labels[deal_ids]
        predicted_won = scores >= 0.5
        ranking_inputs = (
            pdf.win_probability[in_sample],
            pdf.label_won[in_sample],
            weight[in_sample],
        )
        rates = (
            won_weight.sum() / weight.sum(),
            won_weight[predicted_won].sum() / weight[predicted_won].sum(),
            won_weight[predicted_won].sum() / won_weight.sum(),
        )
        return dict(
            zip(["win_rate", "precision", "recall"], rates),
            roc_auc=roc_area(*ranking_inputs),
            auc_pr=average_precision(*ranking_inputs),
        )

    draws = rng.multinomial(500, np.full(500, 1 / 500), 600)
    expected = compute_metrics(pdf.sample_weight)
    resampled = pd.DataFrame(
        [compute_metrics(pdf.sample_weight * draw[deal_ids]) for draw in draws]
    )
    assert len(actual) == 5
    for _, metric, n_deals, estimate, low, high in actual:
        assert (n_deals, estimate) == pytest.approx((500, expected[metric]))
        assert (
            0.005 <= (resampled[metric] < low).mean() <= 0.06
            and 0.005 <= (resampled[metric] > high).mean() <= 0.06
        )


def test_closing_curves_exclude_stages_entered_after_close(frame):
    deals_df = frame(
        "opportunity_id int, vertical string, close_row_count int, true_close_date timestamp_ntz, label_won int",
        [(1, "Health", 1, datetime(2026, 3, 5), 1)],
    )
    history_df = frame(
        "opportunity_id int, stage_number int, slice_start timestamp_ntz, true_cycle_start timestamp_ntz",
        [
            (1, stage, datetime(2026, 3, day), datetime(2026, 3, 1))
            for stage, day in ((1, 1), (2, 5), (3, 6))
        ],
    )
    curves_df = compute_closing_curves(deals_df, history_df, date(2026, 4, 1))
    assert dict(curves_df.select("stage_number", "duration_days").collect()) == {
        1: 4,
        2: 0,
    }
