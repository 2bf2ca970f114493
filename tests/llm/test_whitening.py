"""Check refined eigenvectors and whitened coordinates against a local double-precision NumPy reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelcast.errors import DataQualityError
from funnelcast.llm.eigenvectors import refine_eigenvectors, compute_refined_eigenpairs
from funnelcast.llm.queries import embedding_whitening
from funnelcast.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    identity_error,
    with_whitened_vectors,
)
from tests.llm.samples import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "separated": np.arange(1.0, 65),
    "graded": np.logspace(0, -15, 64),
    "clustered": np.r_[
        1 + 1e-9 * np.arange(20), 2 + 1e-12 * np.arange(20), 3 + 1e-6 * np.arange(20)
    ],
    "nested": np.r_[0, 1 + np.logspace(-2, -14, 40)],
    "repeated": np.repeat([0.0, 1, 5], 20),
    "equal": np.full(30, 7.0),
    "beyond single precision": np.arange(1.0, 9) * 1e200,
    "below single precision": np.arange(1.0, 9) * 1e-200,
    "wide": np.linspace(1, 2, 400),
    "one": np.array([3.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return basis * eigenvalues @ basis.T, basis


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    expected = np.sort(SPECTRA[name])[::-1]
    for seed in range(3):
        matrix, _ = make_matrix_with_spectrum(expected, seed)
        values, vectors = compute_refined_eigenpairs(matrix)
        assert np.abs(values - expected).max() < 1e-14 * expected[0]
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * expected[0]
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_eigenvalue_cluster_is_detected_by_refinement_and_resolved_by_subspace_solve():
    matrix, basis = make_matrix_with_spectrum(
        np.array([0.1, 0.5, 1, 1 + 1e-9, 1 + 2e-9, 2])
    )
    refined, clusters = refine_eigenvectors(
        matrix, np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(float)
    )
    assert (
        clusters.tolist() == [0, 1, 2, 2, 2, 3]
        and np.abs(np.abs(refined.T @ basis) - np.eye(6)).max() > 0.01
    )
    assert (
        np.abs(
            np.abs(compute_refined_eigenpairs(matrix)[1][:, ::-1].T @ basis) - np.eye(6)
        ).max()
        < 1e-5
    )


def test_whitening_handles_large_mean_and_invalid_vectors(frame):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(500, 6))
        * [100, 10, 1, 1, 0.1, 0.01]
        @ make_matrix_with_spectrum(np.ones(6))[1]
        + 1e8
    )
    vectors = np.vstack([vectors, vectors[[0] * 250]])
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [None, *[1.0] * 5],
        [float("nan"), *[1.0] * 5],
        [float("-inf"), *[1.0] * 5],
    ]
    df = frame(
        EMBEDDINGS_SCHEMA,
        [*enumerate(vectors.tolist()), *((None, vector) for vector in invalid_vectors)],
    )
    df = with_clashing_columns(df).selectExpr("*", "'extra' AS vector").repartition(4)
    whitening = fit_whitening(df)
    actual = with_whitened_vectors(df, whitening).orderBy("vec_id").collect()

    assert [row.whitened for row in actual[: len(invalid_vectors)]] == [None] * len(
        invalid_vectors
    ) and actual[0].vector == "extra"
    centred = vectors - 1e8 - (vectors - 1e8).mean(axis=0)
    u, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    whitened = np.array([row.whitened for row in actual[len(invalid_vectors) :]])
    np.testing.assert_allclose(
        whitened * np.sign((whitened * u).sum(axis=0)), u * np.sqrt(750), atol=1e-5
    )
    np.testing.assert_allclose(
        whitening.explained, singular_values**2 / (singular_values**2).sum(), rtol=1e-6
    )
    assert whitening.n == 750 and identity_error(df, whitening) < 1e-6


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[1, 2]] * 3, [[]] * 3),
        ([[0, 0, 0], [2, 4, 6]], [[-1], [1]]),
    ],
)
def test_drops_zero_variance_components(frame, vectors, expected):
    df = frame(EMBEDDINGS_SCHEMA, list(enumerate(vectors)))
    whitening = fit_whitening(df)
    actual = [
        row.whitened
        for row in with_whitened_vectors(df, whitening).orderBy("vec_id").collect()
    ]
    assert actual == [vector and pytest.approx(vector) for vector in expected]
    assert identity_error(df, whitening) < 1e-12


def test_fit_rejects_vectors_exceeding_max_dimensions(frame):
    with pytest.raises(DataQualityError, match="dimensions"):
        fit_whitening(frame(EMBEDDINGS_SCHEMA, [(1, [1.0] * (MAX_DIMENSIONS + 1))]))


def test_whitening_query_fits_on_distinct_quantized_vectors(
    spark, small_tables, tmp_path
):
    table = pq.read_table(f"{small_tables}/embeddings.parquet")
    vectors = table["embedding"].to_pylist()
    vectors += [vectors[0]] * 100 + [[0.0] * len(vectors[0])]
    invalid_vectors = [
        None,
        [None, *vectors[0][1:]],
        [float("inf"), *vectors[0][1:]],
        [-1e30, *vectors[0][1:]],
    ]
    column = pa.array(vectors + invalid_vectors, table["embedding"].type)
    pq.write_table(
        pa.table({"vec_id": range(len(column)), "embedding": column}),
        tmp_path / "embeddings.parquet",
    )
    result_df = embedding_whitening(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = result_df.toPandas().pivot(index="vec_id", columns="component")

    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov((distinct - 1_000_000).T, bias=True))
    expected = (
        (n * quantized - sums) / n @ axes[:, :-17:-1] / np.sqrt(variances[:-17:-1])
    )
    whitened = actual.whitened.to_numpy()
    assert list(actual.whitened.columns) == list(range(1, 17)) and (actual.n == n).all(
        axis=None
    )
    assert (
        actual.deviation.to_numpy().T == ((n * quantized - sums) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained.iloc[0], variances[:-17:-1] / variances.sum(), rtol=1e-12
    )
    assert actual.identity_error.max(axis=None) < 1e-12

    pq.write_table(table[:0], tmp_path / "embeddings.parquet")
    assert embedding_whitening(spark, str(tmp_path)).isEmpty()
