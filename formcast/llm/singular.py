"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

Householder reflections make the matrix bidiagonal, the differential quotient-difference algorithm with shifts
finds its singular values, and twisted factorisations give a vector for each value wanted.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def reflection(x: np.ndarray) -> np.ndarray:
    """The unit vector of a Householder reflection that turns ``x`` onto its first axis; zero if ``x`` is zero."""
    v = x.astype(float)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of a bidiagonal B, and an orthogonal V, with ``matrix`` = U B V' for some orthogonal U."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    for k in range(n - 1):
        v = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = reflection(a[k, k + 1:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def transformed(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One step with a shift: the next ``q`` and ``e``, whose values are all less by ``shift``, and the differences."""
    d, next_q, next_e, differences = q[0] - shift, [], [], []
    for own, following in zip(e, q[1:]):
        differences.append(d)
        next_q.append(d + own)
        ratio = following / next_q[-1]
        next_e.append(own * ratio)
        d = d * ratio - shift
    return [*next_q, d], next_e, [*differences, d]


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first.

    Without a shift, the reciprocals of the differences add up to the trace of the inverse, so one over their sum is
    a shift that never passes the smallest value and comes near it fast.
    """
    found: list[float] = []
    parts = [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        if len(q) == 1:
            found.append(q[0] + moved)
            continue
        least = (10 * EPS) ** 2
        cut = next((k for k in reversed(range(len(e))) if e[k] <= least * (moved + min(q[k], q[k + 1]))), None)
        if cut is not None:
            parts += [(q[:cut + 1], e[:cut], moved), (q[cut + 1:], e[cut + 1:], moved)]
            continue
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        plain_q, plain_e, differences = transformed(q, e, 0.0)
        shift = 0.0 if min(differences) <= 0 else (1 - 1e-10) / sum(1 / d for d in differences)
        shifted_q, shifted_e, differences = transformed(q, e, shift)
        if min(differences) < 0:
            shifted_q, shifted_e, shift = plain_q, plain_e, 0.0
        parts.append((shifted_q, shifted_e, moved + shift))
    return np.sort(np.maximum(found, 0.0))[::-1]


def twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, known: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of B'B for an eigenvalue, at right angles to the ``known`` ones.

    B'B less the value is factorised from the top and from the bottom. Where both meet with the smallest remainder, the
    vector follows without solving for it. Equal values take another meeting point, which gives another vector.
    """
    q, e, both = diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    n, tiny = len(q), EPS * EPS * value
    down, up = np.empty(n - 1), np.empty(n - 1)
    top, bottom = np.empty(n), np.empty(n)
    top[0], bottom[-1] = -value, q[-1] - value
    for k in range(n - 1):
        pivot = top[k] + q[k] or tiny
        down[k] = both[k] / pivot
        top[k + 1] = e[k] * top[k] / pivot - value
    for k in reversed(range(n - 1)):
        pivot = e[k] + bottom[k + 1] or tiny
        up[k] = both[k] / pivot
        bottom[k] = bottom[k + 1] * q[k] / pivot - value
    best, most = np.zeros(n), -1.0
    for meet in np.argsort(np.abs(top + bottom + value), kind="stable")[:len(known) + 1]:
        z = np.zeros(n)
        z[meet] = 1
        for k in reversed(range(meet)):
            z[k] = -down[k] * z[k + 1]
        for k in range(meet, n - 1):
            z[k + 1] = -up[k] * z[k]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in known:
                z -= (other @ z) * other
        if (size := np.linalg.norm(z)) > most:
            best, most = z / (size or 1), size
        if size > 0.5:
            break
    return best


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The squares of all singular values, largest first, and the right singular vectors of the first ``count``, one a row.

    Values that are zero but for rounding get no vector.
    """
    if len(matrix) == 1:
        values, right = matrix[0] ** 2, np.ones((1, 1))
    else:
        diagonal, upper, right = bidiagonal(matrix)
        values = squared_values(diagonal, upper)
    vectors: list[np.ndarray] = []
    for value in values[:count]:
        if value > (len(matrix) * EPS) ** 2 * values[0]:
            vectors.append(np.ones(1) if len(matrix) == 1 else twisted(diagonal, upper, value, vectors))
    return values, np.array(vectors).reshape(-1, len(matrix)) @ right.T
