"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST)."""

from __future__ import annotations

import numpy as np

#: Quadrature nodes on the upper half of the contour, and the most filter steps.
NODES, STEPS = 8, 60


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[i + 1 :] -= 2 * np.outer(v, v @ a[i + 1 :])
            a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive inertia of the
    shifted matrix, from the signs of its pivots."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, np.inf
    for d, e in zip(diagonal.tolist(), [0.0, *off.tolist()], strict=True):
        pivot = d - shift - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def between(a: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``inside`` eigenvalues from ``low`` to ``high``.

    The integral of complex shifted solves along a circle through both ends
    projects a block of vectors onto them, and Rayleigh-Ritz separates them.
    Raises an error if fewer converge."""
    size = len(a)
    block = np.random.default_rng(0).standard_normal((size, min(size, 2 * inside + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    centre, radius = (low + high) / 2, (high - low) / 2
    for _ in range(STEPS):
        basis = np.linalg.qr(block)[0]
        ritz, turn = np.linalg.eigh(basis.T @ a @ basis)
        block = basis @ turn
        residual = a @ block - block * ritz
        found = (ritz > low) & (ritz < high)
        error = np.abs(residual[:, found]).max(initial=0)
        if found.sum() == inside and error < 1e-15 * size**0.5:
            return block[:, found]
        # (z - a)^-1 x = (x + (z - a)^-1 (a x - r x)) / (z - r): so the solves' rounding errors shrink with the residual.
        shifts = ((centre + radius * t, w * t * radius) for t, w in zip(turns, weights, strict=True))
        block = sum(w / (z - ritz) * (block + np.linalg.solve(z * np.eye(size) - a, residual)) for z, w in shifts).real
    raise ArithmeticError(f"{found.sum()} of {inside} eigenvectors found, with an error of {error:.1e}")


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Counting eigenvalues locates them up to a wide gap. They are divided at all
    gaps of that width, and each part gets a contour of its own: one around
    them all would be so large that it hardly tells both sides of the gap apart."""
    size = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max() if size else 0.0
    count = min(count, size)
    if not scale:
        return np.zeros(count), np.eye(size)[:, :count]
    a = matrix / scale
    diagonal, off = tridiagonal(a)

    def nth(n: int) -> float:
        """The n-th largest eigenvalue, by bisection; under all of them if there are fewer."""
        low, high = -1.1, 1.1
        while n <= size and high - low > 1e-12:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, off, middle) >= n else (low, middle)
        return low

    values = [nth(n) for n in range(1, count + 6)]
    while max(gaps := -np.diff(values[count - 1 :])) < 1e-6:  # many are equal
        values += [nth(n) for n in range(len(values) + 1, 2 * len(values) + 1)]
    last, gap = count + int(np.argmax(gaps)), max(gaps)
    parts = np.split(np.array(values[:last]), np.flatnonzero(-np.diff(values[:last]) >= gap) + 1)
    basis = np.linalg.qr(np.column_stack([between(a, part[-1] - gap / 2, part[0] + gap / 2, len(part)) for part in parts]))[0]
    found, turn = np.linalg.eigh(basis.T @ a @ basis)
    return found[::-1][:count] * scale, (basis @ turn)[:, ::-1][:, :count]
