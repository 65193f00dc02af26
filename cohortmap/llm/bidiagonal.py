"""Singular values and right singular vectors of a small matrix, accurate also for tiny values.

Householder reflections make the matrix upper bidiagonal. Quotient-difference
steps with shifts (dqds) find the squared singular values without subtracting
large numbers from each other, and twisted factorisations give each value's
vector directly, without iterating over all of them.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(np.float64).eps)
TINY = float(np.finfo(np.float64).tiny)


def reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis; zero if it is one."""
    v = np.array(x, np.float64)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    norm = np.linalg.norm(v)
    return v / norm if norm > 0 else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, superdiagonal and the reflections from the right of the bidiagonal form of a square matrix."""
    a, size, turns = np.array(matrix, np.float64), len(matrix), []
    for i in range(size):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < size - 2:
            v = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            turns.append(v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), turns


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference step; None if ``shift`` exceeds the smallest squared singular value."""
    d = q[0] - shift
    least, new_q, new_e = d, [], []
    for following, beside in zip(q[1:], e):
        if d < 0:
            return None
        pivot = max(d + beside, TINY)
        ratio = following / pivot
        new_q.append(pivot)
        new_e.append(beside * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, the largest first."""
    found: list[float] = []
    parts = [((diagonal ** 2).tolist(), (beside ** 2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        guess = min(q)
        while len(q) > 1:
            split = next((i for i in reversed(range(len(e))) if e[i] <= EPS ** 2 * (q[i] + moved) or e[i] <= EPS ** 2 * (q[i + 1] + moved)), None)
            if split is not None:
                parts.append((q[:split + 1], e[:split], moved))
                q, e = q[split + 1:], e[split + 1:]
                guess = min(q)
                continue
            # Below every singular value lies the least margin of a diagonal entry over half of its neighbours.
            roots, sides = np.sqrt(q), np.sqrt([0.0, *e, 0.0])
            safe = max(0.0, float((roots - (sides[:-1] + sides[1:]) / 2).min())) ** 2 * (1 - 8 * EPS)
            for shift in (guess * (1 - 1e-3), guess / 2, safe, 0.0):
                step = qd_step(q, e, shift) if shift >= safe or shift == 0.0 else None
                if step:
                    (q, e, guess), moved = step, moved + shift
                    break
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, beside: np.ndarray, value: float):
    """Vectors for the squared singular value ``value`` of a bidiagonal matrix, the most accurate one first.

    The factorisations from the top and from the bottom are joined at each row
    in turn; the smaller what is left over there, the better the vector.
    """
    size = len(diagonal)
    floor = max(float(np.abs(diagonal).max()), 1e-150) * EPS ** 2
    a = np.where(np.abs(diagonal) < floor, floor, diagonal)
    d, lower = a ** 2, beside / a[:-1]
    guard = lambda x: x if abs(x) > TINY else TINY
    down, up = np.zeros(size), np.zeros(size)
    left, right = np.zeros(size), np.zeros(size)
    down[0] = -value
    for i in range(size - 1):
        left[i] = d[i] * lower[i] / guard(down[i] + d[i])
        down[i + 1] = left[i] * lower[i] * down[i] - value
    up[-1] = d[-1] - value
    for i in reversed(range(size - 1)):
        ratio = d[i] / guard(d[i] * lower[i] ** 2 + up[i + 1])
        right[i] = lower[i] * ratio
        up[i] = up[i + 1] * ratio - value
    for twist in np.argsort(np.abs(down + up + value), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for i in reversed(range(twist)):
            z[i] = -left[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -right[i] * z[i]
        yield z / np.linalg.norm(z)


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix and the right singular vectors of the first ``count``, as columns.

    Of nearly equal values, each vector is the next one at right angles to those before.
    """
    scale = float(np.abs(matrix).max()) or 1.0
    diagonal, beside, turns = bidiagonalise(matrix / scale)
    values = squared_singular_values(diagonal, beside)
    vectors: list[np.ndarray] = []
    for i in range(count):
        close = [v for v, value in zip(vectors, values) if value - values[i] <= 1e-7 * values[0]]
        best, length = None, 0.0
        for z in twisted_vectors(diagonal, beside, values[i]):
            for _ in range(2):
                z = z - sum((v @ z) * v for v in close)
            if np.linalg.norm(z) > 2 * length:
                length = float(np.linalg.norm(z))
                best = z / length
            if length > 0.1:
                break
        vectors.append(best)
    found = np.array(vectors).reshape(count, len(matrix)).T
    for i, v in reversed(list(enumerate(turns))):
        found[i + 1:] -= 2 * np.outer(v, v @ found[i + 1:])
    return values * scale ** 2, found
