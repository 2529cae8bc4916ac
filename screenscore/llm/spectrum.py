"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The matrix is brought to tridiagonal form once.  The signs of the pivots of the LDL' factors of that form,
shifted by s, count the eigenvalues above s.  Bisection on these counts puts each leading
eigenvalue in an interval of its own; Rayleigh quotient iteration then converges to it cubically.
The counts at both sides of the result prove that it has the number it is given.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, by Householder reflections."""
    a = np.array(matrix, dtype=float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size == 0:
            continue
        rest = a[k + 1:, k + 1:]
        p = rest @ v * (2 / size)
        w = p - v * (p @ v / size)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] -= v[0] * (2 / size) * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above each shift: the positive pivots of LDL' of the shifted matrix."""
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    pivot = np.ones(len(shifts))
    above = np.zeros(len(shifts), dtype=int)
    for d, e in zip(diagonal, np.append(0.0, off)):
        pivot = d - shifts - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues closer than rounding share an interval; their vectors are orthogonal to each other.
    """
    size = len(matrix)
    count = min(count, size)
    diagonal, off = tridiagonal(matrix)
    around = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    bound = float((np.abs(diagonal) + around).max()) if size else 0.0
    if not count or bound == 0:
        return np.zeros(count), np.eye(size)[:, :count]
    slack = 64 * size * _EPS * bound
    number = np.arange(1, count + 1)
    low, high = np.full(count, -bound - slack), np.full(count, bound + slack)

    def halve(which: np.ndarray) -> None:
        """Halve intervals, keeping eigenvalue ``number`` inside."""
        middle = (low[which] + high[which]) / 2
        over = count_above(diagonal, off, middle) >= number[which]
        low[which] = np.where(over, middle, low[which])
        high[which] = np.where(over, high[which], middle)

    while True:
        alone = (count_above(diagonal, off, low) == number) & (count_above(diagonal, off, high) == number - 1)
        wide = np.flatnonzero(~alone & (high - low > slack))
        if not len(wide):
            break
        halve(wide)

    values, vectors = np.zeros(count), np.zeros((size, count))
    starts = np.random.default_rng(0).standard_normal((size, count))
    for k in range(count):
        while True:
            value, vector = _rayleigh(matrix, (low[k] + high[k]) / 2, starts[:, k], vectors[:, :k], slack)
            below, above = count_above(diagonal, off, np.array([value - slack, value + slack]))
            if above <= k < below:
                break
            if high[k] - low[k] <= slack:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {k + 1}")
            halve(np.array([k]))
        values[k], vectors[:, k] = value, vector
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, orthogonal to the vectors already found."""
    identity = np.eye(len(matrix))
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - shift * identity, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + slack) * identity, vector)
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector = vector / np.linalg.norm(vector)
        product = matrix @ vector
        value = float(vector @ product)
        if np.linalg.norm(product - value * vector) <= slack / 16:
            break
        # The first steps keep the middle, so that the quotient starts near the right eigenvalue.
        shift = value if step else shift
    return value, vector
