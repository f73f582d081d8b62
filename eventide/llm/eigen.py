"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections, the
leading eigenvalues are found by bisection on Sturm counts, and their vectors
by inverse iteration, kept at right angles within clusters of close values.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
_EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit reflection vectors, each for the rows below its own."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        p = a[k + 1:, k + 1:] @ v
        w = 2 * (p - (v @ p) * v)
        a[k + 1:, k + 1:] -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * (v @ a[k + 1:, k]) * v
        reflections.append(v)
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, squares: np.ndarray, value: float, tiny: float) -> int:
    """The number of eigenvalues below ``value``: the negative terms of a Sturm sequence."""
    count, term = 0, 1.0
    for d, square in zip(diagonal.tolist(), [0.0, *squares.tolist()]):
        term = d - value - square / term
        if abs(term) < tiny:
            term = -tiny
        count += term < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each halved down to neighbouring numbers."""
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = float((diagonal - around).min()), float((diagonal + around).max())
    tiny = max(abs(low), abs(high)) * _EPSILON ** 2 or np.finfo(float).tiny
    values = []
    for above in range(1, k + 1):
        left, right = low - tiny, high + tiny
        while left < (middle := (left + right) / 2) < right and right - left > _EPSILON * max(abs(left), abs(right)):
            if count_below(diagonal, beside ** 2, middle, tiny) > len(diagonal) - above:
                right = middle
            else:
                left = middle
        values.append((left + right) / 2)
    return np.array(values)


def leading_pairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as columns."""
    diagonal, beside, reflections = tridiagonal(matrix)
    values = leading_values(diagonal, beside, k)
    size = len(diagonal)
    norm = float(np.abs(matrix).max()) or 1.0
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    start = np.random.default_rng(1).normal(size=(size, k))
    vectors = np.zeros((size, k))
    for n, value in enumerate(values):
        # a shift by a few roundings keeps the system solvable, and members of a cluster apart
        shifted = band - (value + (n + 1) * 4 * _EPSILON * norm) * np.eye(size)
        near = vectors[:, :n][:, np.abs(values[:n] - value) <= CLUSTER * norm]
        v = start[:, n]
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v = v - near @ (near.T @ v)
        vectors[:, n] = v / np.linalg.norm(v)
    for at in range(len(reflections) - 1, -1, -1):
        v = reflections[at]
        vectors[at + 1:] -= 2 * np.outer(v, v @ vectors[at + 1:])
    return values, vectors
