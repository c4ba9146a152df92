"""Compute the top eigenpairs of a symmetric operator using block Lanczos with thick restarts.

The solver never holds a full-length vector. It only requests inner products and linear combinations, so its local
matrices have at most 14 rows and columns per requested eigenpair.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

import numpy as np

# Oversample by a factor of two, since an extra pass over the data costs far more than a wider block.
BLOCK_VECTORS_PER_EIGENPAIR = 2
_BLOCKS_BEFORE_RESTART = 6
STORED_VECTORS_PER_EIGENPAIR = BLOCK_VECTORS_PER_EIGENPAIR * (
    _BLOCKS_BEFORE_RESTART + 1
)

# An eigenvector has converged once its residual norm is below this fraction of the largest eigenvalue.
_TOLERANCE = 1e-13
# Thresholds on relative squared norms: below the first is rounding error, above the second is safe to divide by.
_ROUNDING, _RELIABLE = 1e-14, 1e-6
_MAX_ITERATIONS = 1000


class Vectors(Protocol):
    """A tall matrix S with ``size`` rows, together with the operator that can be applied to its columns."""

    size: int

    def inner_products(self, start_col: int) -> np.ndarray:
        """Return ``S.T @ S[:, start_col:]``. ``start_col`` must be past the columns retained when S was built."""

    def rebuilt(self, n_kept: int, coeffs: np.ndarray, n_images: int) -> Vectors:
        """Return a new matrix made of three groups of columns.

        These are the first ``n_kept`` columns of S, then ``S @ coeffs``, then the operator applied to the last
        ``n_images`` of those.
        """


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order (``values``) and their orthonormal eigenvectors (``vectors @ mix``)."""

    values: np.ndarray
    vectors: Vectors
    mix: np.ndarray


class _BasisExtension(NamedTuple):
    """QR factors of the candidates' component orthogonal to the basis: Q is ``vectors @ mix`` and R is ``weights``."""

    vectors: Vectors
    mix: np.ndarray
    weights: np.ndarray


def _extend_symmetric_matrix(
    top_left: np.ndarray, new_columns: np.ndarray
) -> np.ndarray:
    """Extend the symmetric matrix ``top_left`` with ``new_columns`` and the matching rows."""
    return np.hstack(
        [np.vstack([top_left, new_columns[: len(top_left)].T]), new_columns]
    )


def _orthonormalize_candidates(
    vectors: Vectors, gram: np.ndarray, n_basis: int
) -> _BasisExtension:
    """Orthonormalize the candidate columns against the first ``n_basis`` columns, using only inner products.

    Uses the method of Stathopoulos and Wu (2002). If the candidates are nearly linearly dependent, the result is
    materialized and reorthogonalized, and directions that are only rounding error are dropped.
    """
    basis_gram = gram[:n_basis, :n_basis]
    products = gram[:, n_basis:]
    weights = np.eye(products.shape[1])
    drop_tolerance = _TOLERANCE * np.sqrt(gram.diagonal()[n_basis:].max())
    while True:
        cross_gram = products[:n_basis]
        candidate_gram = products[n_basis:]
        # The basis is nearly orthonormal, so 2I - B approximates the inverse of its Gram matrix B.
        projection = 2 * cross_gram - basis_gram @ cross_gram
        norms = np.sqrt(candidate_gram.diagonal())
        keep_idx = np.flatnonzero(
            norms * np.linalg.norm(weights, axis=1) > drop_tolerance
        )
        residual_gram = (candidate_gram - cross_gram.T @ projection)[
            np.ix_(keep_idx, keep_idx)
        ] / np.outer(norms[keep_idx], norms[keep_idx])
        eigvals, eigvecs = (
            arr[..., ::-1][..., : vectors.size - n_basis]
            for arr in np.linalg.eigh(residual_gram)
        )
        singular_values = np.sqrt(np.maximum(eigvals, _ROUNDING))
        coeffs = np.vstack([-projection, np.eye(len(candidate_gram))])[:, keep_idx] @ (
            eigvecs / norms[keep_idx, None] / singular_values
        )
        weights = (eigvecs * norms[keep_idx, None] * singular_values).T @ weights[
            keep_idx
        ]
        if eigvals.min(initial=1) > _RELIABLE:
            return _BasisExtension(vectors, coeffs, weights)
        vectors = vectors.rebuilt(n_basis, coeffs, 0)
        products = vectors.inner_products(n_basis)


def compute_top_eigenpairs(vectors: Vectors, k: int) -> Eigenpairs:
    """Compute the ``k`` largest eigenvalues and their eigenvectors.

    The initial ``vectors`` are random, with ``BLOCK_VECTORS_PER_EIGENPAIR`` per eigenpair if the dimension allows.
    After that, they hold a basis followed by the operator applied to its latest block. Each iteration orthonormalizes
    those trailing columns into the next block and applies the operator to it. When the basis is full, the solver
    restarts from the leading Ritz vectors.
    """
    projected, gram = np.empty((0, 0)), vectors.inner_products(0)
    n_basis, block_size = 0, len(gram)
    for _ in range(_MAX_ITERATIONS):
        vectors, coeffs, weights = _orthonormalize_candidates(vectors, gram, n_basis)
        n_kept, n_new = n_basis, coeffs.shape[1]
        if n_basis:
            projected = _extend_symmetric_matrix(projected, gram[:n_basis, n_basis:])
            gram_inv_sqrt = (3 * np.eye(n_basis) - gram[:n_basis, :n_basis]) / 2
            ritz_values, ritz_coeffs = (
                arr[..., ::-1]
                for arr in np.linalg.eigh(gram_inv_sqrt @ projected @ gram_inv_sqrt)
            )
            ritz_coeffs = np.pad(
                gram_inv_sqrt @ ritz_coeffs[:, : 2 * block_size].copy(),
                ((0, len(coeffs) - n_basis), (0, 0)),
            )
            residuals = weights @ ritz_coeffs[n_basis - weights.shape[1] : n_basis, :k]
            if np.linalg.norm(residuals, axis=0).max() <= _TOLERANCE * abs(
                ritz_values[0]
            ):
                return Eigenpairs(ritz_values[:k], vectors, ritz_coeffs[:, :k])
            if n_basis + n_new > _BLOCKS_BEFORE_RESTART * block_size:
                n_kept, coeffs, projected = (
                    0,
                    np.hstack([ritz_coeffs, coeffs]),
                    np.diag(ritz_values[: 2 * block_size]),
                )
        vectors = vectors.rebuilt(n_kept, coeffs, n_new)
        n_basis = n_kept + coeffs.shape[1]
        gram = _extend_symmetric_matrix(
            gram[:n_kept, :n_kept], vectors.inner_products(n_kept)
        )
    raise RuntimeError(
        f"The decomposition did not converge in {_MAX_ITERATIONS} passes"
    )
