"""Symmetric eigendecomposition, refined from single to double precision (Ogita and Aishima, 2018, 2019).

Each refinement step takes four matrix products and doubles the number of correct digits. It divides by eigengaps, so
it cannot separate eigenvalues that the initial estimate did not resolve. For such a cluster it finds only the
invariant subspace. The matrix is then projected onto that subspace, shifted, rescaled and solved recursively.
"""

import numpy as np

from funnelcast.errors import DataQualityError
from funnelcast.llm.batches import runs

# Eigenvalues are separated if their gap exceeds this multiple of the largest initial error, keeping corrections small.
_EIGENGAP_SAFETY_FACTOR = 1000
# A correction below this leaves an error of about its square, which is at machine precision.
_CONVERGENCE_TOLERANCE = 1e-8
_MAX_ITERATIONS = 12


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive.
    """
    eigenvectors = _compute_eigenvectors(matrix)
    eigenvalues = np.einsum("ij,ij->j", eigenvectors, matrix @ eigenvectors)
    order = np.argsort(-eigenvalues, kind="stable")
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    return eigenvalues[order], (eigenvectors * signs)[:, order]


def _compute_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    identity = np.eye(len(matrix))
    shifted = (matrix + matrix.T) / 2 - np.median(np.diag(matrix)) * identity
    if not shifted.any():
        return identity
    # Shifting and scaling preserve the eigenvectors and leave all seven float32 digits for resolving the eigengaps.
    shifted /= np.abs(shifted).max()
    initial_vectors = np.linalg.eigh(shifted.astype(np.float32)).eigenvectors
    eigenvectors, cluster_ids = refine_eigenvectors(
        shifted, initial_vectors.astype(np.float64)
    )
    for start, end in runs(cluster_ids):
        if end - start > 1:
            basis = eigenvectors[:, start:end]
            eigenvectors[:, start:end] = basis @ _compute_eigenvectors(
                basis.T @ shifted @ basis
            )
    return eigenvectors


def refine_eigenvectors(
    matrix: np.ndarray, eigenvectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine approximate eigenvectors, given in ascending eigenvalue order, and return them with their cluster ids.

    The result is orthonormal. A vector in a singleton cluster is an eigenvector, while the vectors of a larger
    cluster only span its invariant subspace.
    """
    cluster_ids = None
    for _ in range(_MAX_ITERATIONS):
        orthogonality_error = np.eye(len(matrix)) - eigenvectors.T @ eigenvectors
        projected = eigenvectors.T @ (matrix @ eigenvectors)
        # Symmetrize, since small eigengaps would amplify asymmetric rounding errors and break orthogonality.
        projected = (projected + projected.T) / 2
        eigenvalues = np.diag(projected) / (1 - np.diag(orthogonality_error))
        residuals = projected + orthogonality_error * eigenvalues - np.diag(eigenvalues)
        if cluster_ids is None:
            min_gap = max(
                _EIGENGAP_SAFETY_FACTOR * np.abs(residuals).max(),
                10 * np.finfo(np.float32).eps * np.abs(eigenvalues).max(),
            )
            cluster_ids = np.cumsum(
                np.diff(eigenvalues, prepend=eigenvalues[0]) > min_gap
            )
        is_separated = cluster_ids[:, None] != cluster_ids
        correction = np.divide(
            residuals,
            eigenvalues - eigenvalues[:, None],
            out=orthogonality_error / 2,
            where=is_separated,
        )
        eigenvectors = eigenvectors + eigenvectors @ correction
        if np.abs(correction).max() < _CONVERGENCE_TOLERANCE:
            return eigenvectors, cluster_ids
    raise DataQualityError(
        f"the eigenvectors did not converge in {_MAX_ITERATIONS} steps"
    )
