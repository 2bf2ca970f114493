"""Tests that source mixing meets each target to within half a document and samples documents without bias."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from funnelcast.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    pivotal_round,
    plan_mix,
)
from funnelcast.runtime import map_concurrently
from tests.llm.samples import (
    edge_case_documents,
    prose,
    with_clashing_columns,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        if not (
            capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if scale * uncapped[source] > 3 * sizes[source]
            }
        ):
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= capped


@pytest.fixture(scope="module")
def rows():
    rng = Random(10)
    sources = rng.choices(
        ["web", "news", "Zines", "école", None], [40, 10, 30, 1, 10], k=1500
    )
    regular_rows = [
        (doc_id, prose(rng, rng.randint(1, 900)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*regular_rows, *edge_case_documents(), (9100, None, "void")]


@pytest.fixture(scope="module")
def results(documents, frame, rows):
    docs = with_clashing_columns(documents(rows))
    weights = assign_round_robin_weights(docs, (1, 2, 3))
    news_weights = frame(
        WEIGHTS_SCHEMA,
        [("news", 1.0), ("news", 1.0), ("web", 0.0), ("books", None), ("absent", 5.0)],
    )
    actions = {
        "plan": lambda: plan_mix(docs, weights, cell_size=8).select(
            "doc_id", "text", "source", "mix.*"
        ),
        "mix": lambda: mix_sources(docs.repartition(5), weights, cell_size=8),
        "news": lambda: mix_sources(
            docs, news_weights, total_words=10**9, max_copies=2
        ),
        "empty": lambda: mix_sources(
            docs.limit(0), assign_round_robin_weights(docs.limit(0), (1, 2))
        ),
    }
    return map_concurrently(actions, lambda name: actions[name]().collect()) | {
        "columns": docs.columns
    }


def test_sources_meet_redistributed_targets(rows, results):
    plan = pd.DataFrame([row.asDict() for row in results["plan"]]).fillna(
        {"source": "(null)"}
    )
    assert len(plan) == len(rows) and all(
        row.size == len(split_words(row.text)) for row in results["plan"]
    )
    weights = {
        "Zines": 1,
        "books": 2,
        "news": 3,
        "void": 1,
        "web": 2,
        "école": 3,
        "(null)": 1,
    }
    targets = redistribute_targets(
        plan.groupby("source")["size"].sum().to_dict(), weights
    )
    for source, group in plan.groupby("source"):
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        assert (
            group.source_size == group["size"].sum()
        ).all() and group.copies.between(0, 3).all()
        assert (
            abs((group["size"] * group.copies).sum() - targets[source])
            <= group["size"].max() / 2
        )
        assert (
            (group.copies - group.target / group.source_size)[group["size"] > 0].abs()
            < 1
        ).all()
    assert (plan.copies[plan["size"] == 0] == 0).all() and (
        plan.copies[plan.source == "école"] == 3
    ).all()


def test_mix_matches_plan_regardless_of_partitioning(results):
    planned = Counter(row[:3] for row in results["plan"] for _ in range(row.copies))
    assert Counter(row[:3] for row in results["mix"]) == planned
    assert (
        list(results["mix"][0].asDict()) == results["columns"]
        and results["empty"] == []
    )


def test_excludes_unweighted_sources_and_respects_max_copies(rows, results):
    assert Counter(row[:3] for row in results["news"]) == Counter(
        2 * [row for row in rows if row[2] == "news"]
    )


def test_pivotal_round_preserves_total_and_expected_values():
    rng = np.random.default_rng(11)
    fractions = np.r_[0, rng.random(14)]
    sizes = rng.integers(1, 500, 15)
    draws = np.array([pivotal_round(fractions, sizes, rng) for _ in range(3000)])
    assert ((draws > 0) & (draws < 1)).sum(axis=1).max() == 1
    np.testing.assert_allclose(draws @ sizes, fractions @ sizes)
    np.testing.assert_allclose(draws.mean(axis=0), fractions, atol=0.035)
