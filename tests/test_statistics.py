"""Tests for metrics, binning, correlation, mutual information and splitting on small datasets with known results."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelcast.errors import MissingColumnsError, SettingsError
from funnelcast.operators.binning import MISSING_BIN, aggregate_feature_bins
from funnelcast.operators.correlation import (
    compute_pair_moments,
    compute_pairwise_correlations,
)
from funnelcast.operators.diagnostics import drop_constant_features
from funnelcast.operators.metrics import (
    QUALITY_METRICS,
    estimate_roc_auc_with_bounds,
    compute_classification_metrics,
)
from funnelcast.operators.model_rows import model_rows
from funnelcast.operators.mutual_information import compute_mutual_information
from funnelcast.operators.splitting import apportion, merge_small_strata, with_split
from funnelcast.settings import Snapshots, Split
from tests import brute_force

SCORED_SCHEMA = "part string, win_probability double, label_won int, weight double"


def test_metrics_for_known_example_single_class_and_no_predicted_positives(frame):
    rows = [
        ("worked", p, label, 1) for p, label in ((0.9, 1), (0.8, 0), (0.5, 1), (0.1, 0))
    ]
    rows += [("one label", 0.7, 1, 1), ("timid", 0.2, 1, 1), ("timid", 0.2, 0, 1)]
    actual = {
        row.part: row
        for row in compute_classification_metrics(
            frame(SCORED_SCHEMA, rows), ["part"], 0.5
        ).collect()
    }
    assert [actual["worked"][name] for name in QUALITY_METRICS] == pytest.approx(
        [2 / 3, 1, 0.75, 5 / 6]
    )
    assert [actual["one label"][name] for name in QUALITY_METRICS] == [
        None
    ] * 4 and actual["one label"].win_rate == 1
    assert [actual["timid"][name] for name in QUALITY_METRICS] == [0, 0, 0.5, 0.5]


def test_weighted_auc_and_approximate_bounds_with_tied_scores(frame):
    rng = np.random.default_rng(2)
    scores = np.where(rng.random(4000) < 0.3, 0.25, rng.random(4000) ** 4)
    labels = (rng.random(4000) < scores + 0.1).astype(int)
    weights = rng.random(4000) + 0.1
    scored_df = frame(
        SCORED_SCHEMA, [("all", *row) for row in zip(scores, labels, weights)]
    )
    exact = compute_classification_metrics(scored_df, [], 0.5, weight="weight").first()
    assert exact.roc_auc == pytest.approx(brute_force.roc_area(scores, labels, weights))
    assert exact.auc_pr == pytest.approx(
        brute_force.average_precision(scores, labels, weights)
    )
    bounds = estimate_roc_auc_with_bounds(scored_df, ["part"], parts=16).first()
    assert (
        bounds.roc_auc_low
        < brute_force.roc_area(scores, labels)
        < bounds.roc_auc_high
        < bounds.roc_auc_low + 0.07
    )


def test_feature_bins_match_known_examples(frame):
    expected = {
        "quartiles": [[1, 2, 3], [4, 5], [6, 7], [8, 9, 10], [None]],
        "few_values": [[-1], [0] * 9, [2], [7]],
        "mostly_zero": [[-2] + [0] * 5, [1, 2], [3], [4]],
        "two_positives": [[-3, -2, -1] + [0] * 5, [1, 9]],
        "cuts_on_the_minimum": [[1] * 7 + [2, 3], [4, 5, 6]],
        "cut_just_above_the_minimum": [[1, 1], [2, 3], [4, 5], [6, 7]],
        "amount": [[0, 0.5], [5000], [-5, 1e12, None]],
    }
    rows = [
        (feature, value, None)
        for feature, bins in expected.items()
        for values in bins
        for value in values
    ]
    grouped = frame("feature string, value double, category string", rows).groupBy(
        "feature", "value", "category"
    )
    actual = (
        aggregate_feature_bins(grouped.agg(F.count("*").alias("n")), ["feature"])
        .toPandas()
        .sort_values("bin_order")
    )
    assert actual.groupby("feature").n.agg(list).to_dict() == {
        name: list(map(len, expected[name])) for name in expected
    }
    assert actual[actual.feature == "amount"].bin.tolist() == ["1", "3", MISSING_BIN]
    assert actual[actual.feature == "mostly_zero"].bin_label.tolist() == [
        "-2 to 0",
        "1 to 2",
        "3",
        "4",
    ]


def test_correlation_uses_complete_pairs_and_is_stable_with_large_offsets(
    spark, configured
):
    rng = np.random.default_rng(4)
    base = rng.normal(size=600)
    pdf = pd.DataFrame(
        {
            "a": base,
            "far": 1e9 + base + rng.normal(size=600),
            "constant": 0.1,
            "empty": np.nan,
        }
    )
    pdf["gappy"] = np.where(base > 0, base**2, np.nan)
    pdf["constant_where_gappy"] = np.where(base > 0, 0.3, base)
    df = spark.createDataFrame(pdf).selectExpr(
        "'m' AS model_name", *(f"nanvl({x}, NULL) AS {x}" for x in pdf)
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = compute_pairwise_correlations(
            compute_pair_moments(df.repartition(3), {"m": tuple(pdf)})
        ).collect()
    corr_matrix = pdf.assign(far=pdf.far - 1e9).corr().abs()
    expected = {
        (a, b): corr_matrix[a][b]
        for a in pdf
        for b in pdf
        if a < b and not math.isnan(corr_matrix[a][b])
    }
    assert {
        (row.feature_a, row.feature_b): row.abs_correlation for row in actual
    } == pytest.approx(expected, abs=1e-7)


def test_mutual_information_matches_knn_estimate_averaged_over_noise_seeds(spark):
    rng = np.random.default_rng(6)
    labels = (rng.random(1500) < 0.2).astype(int)
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(1.5 * labels),
            "tied": rng.poisson(1 + 2 * labels),
            "long_tail": np.floor(rng.lognormal(3 + labels, 1.5)),
            "flag": rng.random(1500) < 0.2 + 0.5 * labels,
            "gappy": np.where(
                rng.random(1500) < 0.1 + 0.5 * labels,
                np.nan,
                rng.integers(0, 9, 1500) / 8,
            ),
        }
    ).astype(float)
    df = spark.createDataFrame(
        pdf.assign(label_won=labels, model_name="m", constant=2.0)
    )
    df = df.withColumn("gappy", F.expr("nanvl(gappy, NULL)"))
    actual = {
        row.feature: row.mutual_info
        for row in compute_mutual_information(df, {"m": (*pdf, "constant")}).collect()
    }
    expected = {
        name: np.mean(
            [
                brute_force.knn_mutual_info(pdf[name].fillna(-1), labels, seed)
                for seed in range(200)
            ]
        )
        for name in pdf
    }
    assert actual == pytest.approx(expected, abs=0.003)
    assert actual["smooth"] == pytest.approx(expected["smooth"], abs=1e-6)


def test_snapshots_end_before_deal_leaves_stage_one(frame):
    expected = {
        None: 1,
        -(2**31): 1,
        0: 1,
        30: 1,
        31: 2,
        60: 2,
        61: 3,
        360: 12,
        361: 13,
        9999: 13,
    }
    deals_df = frame(
        "days_in_suspect_total int, max_stage_reached int",
        [(days, 1) for days in expected],
    )
    grouped = model_rows(deals_df, Snapshots()).groupBy("days_in_suspect_total")
    actual = grouped.agg(
        F.count("*"), F.sum("sample_weight"), F.max("snapshot_age_days")
    ).collect()
    assert {row[0]: row[1:] for row in actual} == {
        days: (n, pytest.approx(1), 30 * (n - 1)) for days, n in expected.items()
    }


def test_drop_constant_features_counts_null_as_distinct_value(frame):
    df = frame(
        "model_name string, snapshot_age_days int, label_won int, same int, empty int, gap int, sector string",
        [("m", 0, 1, 1, None, 1, "Guild"), ("m", 0, 0, 1, None, None, "guild")],
    )
    features = {"m": ("sector", "same", "empty", "gap"), "without_rows": ("gap",)}
    assert drop_constant_features(df, features) == {
        "m": ("sector", "gap"),
        "without_rows": (),
    }
    with pytest.raises(MissingColumnsError, match="amount, headcount"):
        drop_constant_features(df, {"m": ("amount", "headcount")})
    with pytest.raises(SettingsError, match="label_won"):
        drop_constant_features(df, {"m": ("gap", "label_won")})


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=30))
def test_stratum_quotas_are_within_one_of_proportional_allocation(sizes):
    sample_size = -(-sum(sizes) // 5)
    quotas = apportion(dict(enumerate(sizes)), sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[stratum] * sum(sizes) - size * sample_size) < sum(sizes)
        for stratum, size in enumerate(sizes)
    )


def test_small_strata_merge_by_outcome_then_into_catch_all():
    stratum_sizes = {
        "FY26Q1_Lost": 5,
        "FY26Q1_Won": 4,
        "ANY_Won": 1,
        "FY26Q2_AutoClosed": 1,
    }
    assert list(merge_small_strata(stratum_sizes, 5).values()) == [
        "FY26Q1_Lost",
        "ANY_Won",
        "ANY_Won",
        "ANY",
    ]


def test_split_depends_on_seed_but_not_row_order(spark):
    deals_df = spark.range(503).selectExpr(
        "id AS opportunity_id",
        "'pool' AS period",
        "'FY26Q1' AS fy_quarter",
        "IF(id % 7 = 0, 'Won', 'Lost') AS outcome_type",
    )

    def get_test_ids(df, seed):
        return {
            row.opportunity_id
            for row in with_split(df, Split(seed=seed))
            .where("split = 'test'")
            .collect()
        }

    test_ids = get_test_ids(deals_df, 42)
    assert len(test_ids) == 101
    assert (
        test_ids
        == get_test_ids(deals_df.repartition(5), 42)
        != get_test_ids(deals_df, 43)
    )
