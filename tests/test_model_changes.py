"""Test missing-value splits, target encoding, model promotion and feature selection against brute-force results."""

import json
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from funnelcast.errors import MissingColumnsError, SettingsError
from funnelcast.models.bundle import ModelBundle, Node
from funnelcast.models.rates import TargetEncodingFolds, with_target_encodings
from funnelcast.models.scoring import explain, score
from funnelcast.operators.comparison import compute_paired_gains
from funnelcast.operators.complementarity import rank_complementary_features
from funnelcast.operators.score_changes import explain_score_changes
from funnelcast.plans.daily import score_change_reasons
from funnelcast.plans.features import (
    feature_health_report,
    select_complementary_features,
)
from funnelcast.plans.promotion import model_promotion_check
from funnelcast.plans.reasons import deal_attributions
from funnelcast.plans.scoring import score_open_deals
from funnelcast.plans.variants import learn_missing_value_splits, target_encoding_run
from funnelcast.settings import Boosting, TargetEncoding
from tests import brute_force

FEW_TREES = Boosting(trees=3, learning_rate=0.4)
ONE_SPLIT = Boosting(trees=1, depth=1)
EDGE_CASE_COLUMN_NAMES = (
    "sales region",
    "lead-channel",
    "Margin %",
    "a.b`c",
    "margin",
    "select",
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("model_changes")


def test_target_encoding_defaults_to_one_half_without_training_rows(frame):
    deals_df = frame(
        "model_name string, opportunity_id bigint, account_id bigint, label_won int",
        [("m", 1, None, 1)],
    )
    rates = TargetEncodingFolds(
        deals_df.limit(0), TargetEncoding(("account_id",)), seed=42
    ).rates("account_id")
    assert with_target_encodings(deals_df, {"m": [rates]}).select(
        "account_peers", "account_rate"
    ).collect() == [(0, 0.5)]


def test_paired_gains_match_brute_force(spark, configured):
    rng = np.random.default_rng(41)
    deal_ids = np.repeat(np.arange(300), rng.integers(1, 5, 300))
    pdf = pd.DataFrame(
        {
            "opportunity_id": deal_ids,
            "label_won": (deal_ids % 3 == 0).astype("int32"),
            "name": "usual",
        }
    )
    pdf["sample_weight"] = 1 / np.bincount(deal_ids)[deal_ids]
    pdf["old"] = (pdf.label_won + rng.normal(size=len(pdf))).round()
    pdf["new"] = (pdf.old + pdf.label_won + rng.normal(size=len(pdf))).round(1)
    groups = [
        pdf,
        pdf.assign(name="equal", new=pdf.old),
        pdf[deal_ids < 3].assign(name="one win"),
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scores_df = spark.createDataFrame(
            pa.Table.from_pandas(pd.concat(groups), preserve_index=False)
        )
        gains = {
            row.name: row
            for row in compute_paired_gains(scores_df, ["name"], "old", "new").collect()
        }
    assert set(gains) == {"usual", "equal"} and gains["equal"][1:5] == (0, 0, 0, 0)
    assert gains["usual"][1:5] == pytest.approx(
        brute_force.paired_gains(pdf, "old", "new"), abs=1e-11
    )


def test_ranks_weaker_complementary_feature_above_redundant_feature(spark):
    df = spark.range(150_000, numPartitions=2).selectExpr(
        "'m' AS model_name",
        "IF(id % 10 = 9, NULL, id % 10) AS amount",
        "2 * amount AS twin",
        "concat('s', id DIV 10 % 3) AS sector",
        "1 AS constant",
        "int(id % 10 < 4 OR id % 10 = 4 AND sector = 's0') AS label_won",
    )
    ranking = rank_complementary_features(
        df, {"m": ("twin", "constant", "sector", "amount"), "without_rows": ("amount",)}
    )
    assert [entry["feature"] for entry in ranking] == [
        "amount",
        "sector",
        "constant",
        "twin",
    ]
    assert [entry["gain"] > 0 for entry in ranking] == [True, True, False, False]
    assert ranking[3]["mutual_info"] == pytest.approx(ranking[0]["gain"])
    with pytest.raises(MissingColumnsError, match="headcount"):
        rank_complementary_features(df, {"m": ("headcount",)})
    with pytest.raises(SettingsError, match="label_won"):
        rank_complementary_features(df, {"m": ("label_won",)})


def test_score_changes_match_hand_computed_values(spark, frame, small_tables):
    def stumps(name, **leaf_values):
        nodes = []
        for tree_id, (feature, leaf_value) in enumerate(leaf_values.items()):
            nodes.append(
                Node(
                    tree_id,
                    0,
                    feature,
                    5.0,
                    missing_left=True,
                    left_id=1,
                    right_id=2,
                    cover=2.0,
                )
            )
            nodes += [
                Node(tree_id, 1, leaf_value=-leaf_value),
                Node(tree_id, 2, leaf_value=leaf_value),
            ]
        return ModelBundle(
            name, datetime(2026, 1, 1), 2, tuple(leaf_values), {}, tuple(nodes)
        )

    bundles = {
        "early": stumps("early", age=1.0, calls=0.25),
        "late": stumps("late", calls=0.5, amount=0.5),
    }
    schema = (
        "opportunity_id bigint, model_name string, age int, calls int, amount double"
    )
    before = [
        (1, "early", 0, 0, None),
        (2, "early", 9, 9, 9),
        (3, "late", 0, 9, None),
        (4, "late", 0, 0, None),
    ]
    after = [
        (1, "early", 7, 1, 9),
        (2, "late", 9, 9, 9),
        (3, "late", 7, 9, None),
        (4, "late", 0, 9, 9),
    ]
    changes = explain_score_changes(
        frame(schema, before), frame(schema, [*after, (5, "late", 0, 0, 0)]), bundles, 3
    ).collect()
    assert sorted(
        (row[0], row.rank, row.feature, round(row.shap_change, 9), row.value_changed)
        for row in changes
    ) == [
        (1, 1, "age", 2.0, True),
        *[
            (2, 1, "age", -1.0, True),
            (2, 2, "amount", 0.5, True),
            (2, 3, "calls", 0.25, False),
        ],
        *[(4, 1, "amount", 1.0, True), (4, 2, "calls", 1.0, True)],
    ]
    with pytest.raises(SettingsError, match="before"):
        score_change_reasons(spark, small_tables, before=date(2026, 11, 16))
