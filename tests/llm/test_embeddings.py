"""Test both vector indexes against brute-force pairwise comparison."""

import numpy as np
import pytest

from funnelcast.llm.bit_codes import (
    Quantizer,
    build_code_index,
    estimate_squared_distances,
    nearest_neighbours,
)
from funnelcast.llm.pivot_index import PivotIndex, embedding_groups
from funnelcast.llm.vectors import normalize_rows
from funnelcast.runtime import map_concurrently
from tests.llm.samples import reference_connected_components, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def random_vectors_at_cosine(rng, unit_vectors, cosine):
    """Generate a random vector with the given cosine similarity to each unit vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def vectors():
    """Generate a cluster (a third of the rows) around cosine 0.98, pairs just above and below it, and duplicates."""
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(400, 64)))
    cluster = random_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (400, 1)), rng.uniform(0.985, 0.995, (400, 1))
    )
    above = random_vectors_at_cosine(rng, base_vectors[1:301], 0.9801)
    below = random_vectors_at_cosine(rng, base_vectors[301:380], 0.9799)
    all_vectors = np.vstack(
        [base_vectors, cluster, above, below, cluster[:10], cluster[:3]]
    )
    return all_vectors * rng.choice([0.5, 1, 4], (len(all_vectors), 1))


@pytest.fixture(scope="module")
def grouped(frame, vectors):
    df = frame(
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)],
    )
    edge_cases = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    edge_cases += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e200, 2e200], 1),
        (None, [1.0, 2.01], 1),
    ]
    edge_cases += [
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0], None),
        (24, [1.0, 2.0], None),
        (25, [1.0, 2.0, 0.0], 1),
    ]
    cases = {
        "few pivots": (df, PivotIndex(block_size=64)),
        "many pivots": (df, PivotIndex(min_pivots=8192)),
        "odd": (
            with_clashing_columns(frame(EMBEDDINGS_SCHEMA, edge_cases)),
            PivotIndex(),
        ),
        "empty": (df.limit(0), PivotIndex()),
    }
    return map_concurrently(
        cases,
        lambda name: embedding_groups(
            cases[name][0], label_column="label", index=cases[name][1]
        ).collect(),
    )


@pytest.mark.parametrize("index", ["few pivots", "many pivots"])
def test_pivot_index_has_high_recall_and_no_false_positives(vectors, grouped, index):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & ~np.eye(
        len(vectors), dtype=bool
    )
    ids, n_links, components, is_kept = map(np.array, zip(*sorted(grouped[index])))
    assert (ids == np.arange(len(vectors))).all() and (
        is_kept == (ids == components)
    ).all()
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.99 * adjacency.sum()
    assert n_links[1:301].mean() >= 0.98
    true_components = reference_connected_components(ids, zip(*np.nonzero(adjacency)))
    assert all(
        true_components[vec_id] == true_components[component]
        for vec_id, component in zip(ids, components)
    )
    assert (
        np.mean(
            [
                true_components[vec_id] == component
                for vec_id, component in zip(ids, components)
            ]
        )
        >= 0.99
    )


def test_embedding_groups_handles_edge_cases(grouped):
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23, 24, 25)]
    near_duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert sorted(map(tuple, grouped["odd"]), key=repr) == sorted(
        singletons + near_duplicates, key=repr
    )
    assert grouped["empty"] == []


def test_nearest_neighbours_has_high_recall_and_exact_distances(
    frame, vectors, monkeypatch
):
    monkeypatch.setattr("funnelcast.llm.bit_codes._BLOCK_CELLS", 50 * 256)
    points = (
        np.vstack([vectors, np.random.default_rng(4).normal(size=(5000, 64)) / 8]) + 3
    )
    df = frame(
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector.tolist(), None) for vec_id, vector in enumerate(points)],
    )
    actual = nearest_neighbours(
        build_code_index(df.coalesce(1)), df.where("vec_id % 50 = 0")
    ).toPandas()
    hits = []
    for query_id, rows in actual.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows.distance.is_monotonic_increasing
        )
        np.testing.assert_allclose(rows.distance, distances[rows.vec_id], rtol=1e-14)
        distances[query_id] = np.inf
        hits += np.isin(np.argsort(distances, kind="stable")[:10], rows.vec_id).tolist()
    assert len(hits) == 10 * len(points[::50]) and np.mean(hits) >= 0.99


def test_nearest_neighbours_handles_ties_and_edge_cases(frame):
    rows = [
        (vec_id, vector, None) for vec_id, vector in enumerate(INVALID_EMBEDDINGS)
    ] + [(None, [1.0, 1.0], None)]
    rows += [(vec_id, [1.0, 1.0], None) for vec_id in range(2000, 9, -1)] + [
        (10, [1.0, 1.0], None)
    ]
    rows += [(7, [1.0, 2.0, 3.0], None), (8, [1.0, 2.0, 5.0], None), (9, [1.0], None)]
    df = with_clashing_columns(frame(EMBEDDINGS_SCHEMA, rows))
    actual = nearest_neighbours(
        build_code_index(df), df.where("vec_id <= 11 OR vec_id IS NULL"), k=3
    ).collect()
    assert sorted(map(tuple, actual)) == [
        *[(7, 1, 8, 2.0), (8, 1, 7, 2.0)],
        *[(10, 1, 11, 0.0), (10, 2, 12, 0.0), (10, 3, 13, 0.0)],
        *[(11, 1, 10, 0.0), (11, 2, 10, 0.0), (11, 3, 12, 0.0)],
    ]
    assert nearest_neighbours(build_code_index(df.limit(0)), df).isEmpty()


def test_distance_estimates_are_unbiased_with_calibrated_errors():
    points, queries = np.split(
        np.random.default_rng(5).normal(size=(2050, 300)), [2000]
    )
    quantizer = Quantizer({}, min_bits=256, seed=0)
    rotation = quantizer.rotation(300)
    radii, directions = quantizer.polar(points, rotation)
    alignments = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
    estimates, std_errors = estimate_squared_distances(
        np.sign(directions), radii, alignments, *quantizer.polar(queries, rotation)
    )
    z_scores = (
        estimates - np.square(queries[:, None] - points).sum(axis=2)
    ) / std_errors
    assert abs(z_scores.mean()) < 0.02 and 0.9 < z_scores.std() < 1.05
