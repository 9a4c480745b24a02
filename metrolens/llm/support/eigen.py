"""Partial eigendecomposition of a symmetric matrix, computing only the leading eigenpairs.

See Golub and Van Loan, "Matrix Computations", sections 8.3 and 8.4.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
# Inverse iteration alone loses orthogonality when eigenvalues are closer than this fraction of the matrix norm.
_CLUSTER_GAP = 1e-3
_HALVINGS, _ITERATIONS = 110, 4


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order and their orthonormal eigenvectors as columns.

    Signs are chosen so that each vector's largest-magnitude entry is positive.
    """
    norm = np.abs(matrix).sum(axis=1).max() or 1.0
    diagonal, off_diagonal, reflectors = tridiagonalize(matrix / norm)
    values = leading_eigenvalues(diagonal, off_diagonal, min(k, len(matrix)))
    vectors = _inverse_iteration(diagonal, off_diagonal, values)
    for reflector in reversed(reflectors):
        trailing_rows = vectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    return values * norm, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce ``matrix`` to tridiagonal form and return the diagonal, off-diagonal and Householder vectors."""
    work, reflectors = matrix.astype(float), []
    for step in range(len(work) - 2):
        subcolumn = work[step + 1 :, step]
        submatrix = work[step + 1 :, step + 1 :]
        if not subcolumn[1:].any():
            continue
        scale = np.abs(subcolumn).max()
        reflector = subcolumn / scale
        alpha = -np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= alpha
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        product = 2 * (product - (reflector @ product) * reflector)
        submatrix -= np.stack([reflector, product], axis=1) @ np.stack(
            [product, reflector]
        )
        subcolumn[0] = alpha * scale
        reflectors.append(reflector)
    return work.diagonal().copy(), work.diagonal(-1).copy(), reflectors


def sturm_counts(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count a tridiagonal matrix's eigenvalues at or below each shift from the shifted matrix's negative pivots."""
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    min_pivot = EPSILON**4
    for entry, off_diagonal_sq in zip(diagonal, [0.0, *off_diagonal**2], strict=True):
        pivots = entry - shifts - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < min_pivot] = -min_pivot
        counts += pivots < 0
    return counts


def leading_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, k: int
) -> np.ndarray:
    """Find the ``k`` largest eigenvalues of a tridiagonal matrix by vectorized bisection from Gershgorin bounds."""
    radius = 2 * np.abs(off_diagonal).max(initial=0)
    low = np.full(k, diagonal.min() - radius)
    high = np.full(k, diagonal.max() + radius)
    ranks = len(diagonal) - np.arange(k)
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        in_lower_half = sturm_counts(diagonal, off_diagonal, middle) >= ranks
        low = np.where(in_lower_half, low, middle)
        high = np.where(in_lower_half, middle, high)
    return high


def _inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute eigenvectors of a tridiagonal matrix of norm about 1, reorthogonalizing within eigenvalue clusters."""
    vectors = np.random.default_rng(0).standard_normal((len(diagonal), len(values)))
    cluster_start, shift = 0, np.inf
    for i, value in enumerate(values):
        if shift - value > _CLUSTER_GAP:
            cluster_start = i
        # Perturb the shifts of repeated eigenvalues so that one direction does not dominate every solve.
        shift = min(value, shift - 10 * EPSILON)
        vector = vectors[:, i]
        cluster_basis = vectors[:, cluster_start:i]
        for _ in range(_ITERATIONS):
            vector = _solve_tridiagonal(diagonal - shift, off_diagonal, vector)
            for _ in range(2):
                vector -= cluster_basis @ (vector @ cluster_basis)
                vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    return vectors


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a tridiagonal system by Gaussian elimination with partial pivoting. Near-zero pivots become ``EPSILON``."""
    rows = np.stack(
        [[0.0, *off_diagonal], diagonal, [*off_diagonal, 0.0], rhs], axis=1
    ).tolist()
    upper = []
    pending = [*rows[0][1:3], 0.0, rows[0][3]]
    for row in [*rows[1:], [0.0] * 4]:
        pivot, other = (
            (row, pending) if abs(row[0]) > abs(pending[0]) else (pending, row)
        )
        pivot[0] = pivot[0] if abs(pivot[0]) > EPSILON else EPSILON
        _, first, second, rhs_value = (
            x - other[0] / pivot[0] * p for x, p in zip(other, pivot, strict=True)
        )
        upper.append(pivot)
        pending = [first, second, 0.0, rhs_value]
    solution = [0.0, 0.0]
    for pivot_value, first, second, rhs_value in reversed(upper):
        solution.append(
            (rhs_value - first * solution[-1] - second * solution[-2]) / pivot_value
        )
    return np.array(solution[:1:-1])
