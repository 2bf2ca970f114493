"""Test scoring, attribution, training and calibration against brute-force references and MLlib predictions."""

from dataclasses import replace
from datetime import datetime
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from funnelcast.models.bundle import ModelBundle, Node, SigmoidCalibrator
from funnelcast.models.interactions import compute_interaction_strengths
from funnelcast.models.isotonic import find_pool_starts, store_curve
from funnelcast.models.scoring import explain, score, with_calibration
from funnelcast.sources.bundles import load_bundles, save_bundles
from tests import brute_force

SECTORS = ("Chain", "Guild", "Municipal")
FEATURES = ("sector", "amount", "headcount", "cycle_length_days", "never_used")
DEALS_SCHEMA = """model_name string, number int,
    sector string, amount double, headcount double, cycle_length_days int, never_used int"""
HOLDOUT_SCHEMA = (
    "model_name string, raw_score double, label_won int, sample_weight double"
)


def random_bundle(
    name: str, depths: list[int], rng: np.random.Generator
) -> ModelBundle:
    """Build a bundle of random unbalanced trees in which features often repeat along a path."""
    nodes = []

    def build_subtree(tree_id: int, node_ids: count, depth: int) -> Node:
        node = Node(tree_id, next(node_ids))
        if depth == 0 or (node.node_id > 0 and rng.random() < 0.15):
            node = node._replace(leaf_value=rng.normal(), cover=rng.random() + 0.01)
        else:
            left = build_subtree(tree_id, node_ids, depth - 1)
            right = build_subtree(tree_id, node_ids, depth - 1)
            feature = FEATURES[rng.integers(4)]
            node = node._replace(
                feature=feature,
                threshold=None if feature == "sector" else float(rng.integers(4)),
                left_categories=(
                    [value for value in SECTORS if rng.random() < 0.5]
                    if feature == "sector"
                    else None
                ),
                missing_left=bool(rng.integers(2)),
                left_id=left.node_id,
                right_id=right.node_id,
                cover=left.cover + right.cover,
            )
        nodes.append(node)
        return node

    for tree_id, depth in enumerate(depths):
        build_subtree(tree_id, count(), depth)
    trained_at = datetime(2026, 9, 27, 2, 30)
    return ModelBundle(
        name,
        trained_at,
        100,
        FEATURES,
        {"sector": SECTORS},
        tuple(nodes),
        SigmoidCalibrator(0.9, -0.7),
    )


@pytest.fixture(scope="module")
def bundles():
    rng = np.random.default_rng(11)
    return {
        "shallow": random_bundle("shallow", [0, 1, 2, 4, 4], rng),
        "deep": random_bundle("deep", [8], rng),
    }


@pytest.fixture(scope="module")
def learning_rows(spark):
    """Training deals labelled by category, threshold and missingness. All but two ``vertical`` values are rare."""
    return spark.range(1200).selectExpr(
        "'m' AS model_name",
        "id AS opportunity_id",
        "0 AS snapshot_age_days",
        "1D / (1 + id % 2) AS sample_weight",
        "concat('s', id % 5) AS sector",
        "concat('v', IF(id % 4 = 0, id, id % 2)) AS vertical",
        "'only' AS record_type_name",
        "IF(id % 7 = 0, NULL, double(id % 13 - 6)) AS amount",
        "int((sector IN ('s1', 's3') AND amount > 0) IS TRUE OR (amount IS NULL AND id % 4 = 0)) AS label_won",
    )


def test_attributions_are_exact_shapley_values(frame, bundles):
    rng = np.random.default_rng(12)
    feature_values = [[*SECTORS, "guild", None], *[[0, 1, 2, 3, None]] * 4]
    rows = [
        (name, number, *map(rng.choice, feature_values))
        for number in range(12)
        for name in bundles
    ]
    explained = explain(
        frame(DEALS_SCHEMA, rows).coalesce(2), bundles, FEATURES
    ).collect()
    assert len(explained) == len(rows)
    for row in explained:
        bundle = bundles[row.model_name]
        deal = row.asDict()
        assert row.margin == pytest.approx(
            brute_force.expected_margin(bundle, deal, set(FEATURES)), abs=1e-12
        )
        assert row.base_value == pytest.approx(
            brute_force.expected_margin(bundle, deal, set()), abs=1e-12
        )
        assert row.attributions == pytest.approx(
            brute_force.shapley_values(bundle, deal), abs=1e-12
        )
        assert row.attributions[-1] == 0


def test_interactions_are_weighted_means_of_exact_shapley_interactions(frame, bundles):
    deals = [(("Chain", 0, 3, 1, 0), 0.25), (("guild", 2, None, 3, 1), 1.0)]
    deals_df = frame(
        f"{DEALS_SCHEMA}, sample_weight double",
        [(name, 0, *deal, weight) for name in bundles for deal, weight in deals],
    )
    actual = compute_interaction_strengths(deals_df, bundles).collect()
    assert len(actual) == 2 * 15 and sorted(row.rank or 0 for row in actual) == sorted(
        2 * [0] * 5 + 2 * [*range(1, 11)]
    )
    for name, feature_a, feature_b, strength, _ in actual:
        abs_interactions = [
            abs(
                brute_force.shapley_interaction(
                    bundles[name], dict(zip(FEATURES, deal)), feature_a, feature_b
                )
            )
            for deal, _ in deals
        ]
        assert strength == pytest.approx(
            np.average(abs_interactions, weights=[weight for _, weight in deals]),
            abs=1e-12,
        )
        assert strength == 0 or "never_used" not in (feature_a, feature_b)


def test_bundle_save_load_round_trip(spark, frame, bundles, tmp_path):
    curve = store_curve(frame("score double, rate double", [(0.1, 0.0), (0.7, 0.4)]))
    saved = {
        "shallow": bundles["shallow"],
        "stepped": replace(bundles["deep"], name="stepped", calibrator=curve),
        "raw": replace(bundles["deep"], name="raw", calibrator=None),
    }
    save_bundles(spark, saved, str(tmp_path))
    loaded = load_bundles(spark, str(tmp_path), [*saved, "absent"])
    assert loaded == saved and loaded["stepped"].calibrator.path.startswith(
        str(tmp_path)
    )
    assert spark.read.parquet(loaded["stepped"].calibrator.path).collect() == [
        (0, [0.1, 0.7], [0.0, 0.4])
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(1, 3)), min_size=1, max_size=200)
)
def test_pools_match_pool_adjacent_violators_reference(points):
    rates, weights = np.array(points).T / [[4], [1]]
    starts = find_pool_starts(rates * weights, weights)
    pooled_rates = np.add.reduceat(rates * weights, starts) / np.add.reduceat(
        weights, starts
    )
    expected = brute_force.fit_isotonic(np.arange(len(points)), rates, weights)[1]
    np.testing.assert_allclose(
        np.repeat(pooled_rates, np.diff(starts, append=len(points))), expected
    )


@pytest.mark.parametrize("n_corners", [1, 65, 150_000])
def test_isotonic_calibration_supports_any_number_of_breakpoints(
    spark, bundles, n_corners
):
    scores, rates = np.sort(np.random.default_rng(14).random((2, n_corners)))
    curve = store_curve(
        spark.createDataFrame(pa.table({"score": scores, "rate": rates}))
    )
    raw_scores = np.r_[np.linspace(0, 1, 1001), scores[:2000], curve.page_starts]
    raw_scores_df = spark.createDataFrame(
        pa.table({"model_name": ["deep"] * len(raw_scores), "raw_score": raw_scores})
    )
    actual = with_calibration(
        raw_scores_df, {"deep": replace(bundles["deep"], calibrator=curve)}
    ).toPandas()
    assert len(actual) == len(raw_scores)
    np.testing.assert_allclose(
        actual.win_probability, np.interp(actual.raw_score, scores, rates), atol=1e-12
    )
