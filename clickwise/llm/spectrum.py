"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The block LDL' factorization of the matrix less a shift tells how many eigenvalues
lie above the shift: as many as its pivots have positive ones (Sylvester's law of
inertia).  Bisection by these counts isolates the eigenvalue of a given number,
Rayleigh quotient iteration then converges on it cubically, and two more counts
just beside it certify that it has that number.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


def _positive(m: np.ndarray) -> int:
    """Positive eigenvalues of a small symmetric matrix, by pivots of one or two rows, the largest first."""
    found = 0
    while len(m):
        size = np.abs(m)
        i = int(np.diagonal(size).argmax())
        r, s = np.unravel_index(np.triu(size, 1).argmax(), m.shape)
        if size[r, s] == size[i, i] == 0:
            break
        # The ratio bounds how much entries grow (Bunch and Parlett).
        if size[i, i] >= 0.64 * size[r, s]:
            pivot = [i]
            found += m[i, i] > 0
        else:  # such a pair of rows has one positive and one negative eigenvalue
            pivot = [r, s]
            found += 1
        rest = np.delete(np.arange(len(m)), pivot)
        side = m[np.ix_(rest, pivot)]
        m = m[np.ix_(rest, rest)] - side @ np.linalg.solve(m[np.ix_(pivot, pivot)], side.T)
    return int(found)


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``."""
    m, found = matrix - shift * np.eye(len(matrix)), 0
    while len(m) > BLOCK:
        head, side = m[:BLOCK, :BLOCK], m[BLOCK:, :BLOCK]
        found += _positive(head)
        m = m[BLOCK:, BLOCK:] - side @ np.linalg.solve(head, side.T)
        m = (m + m.T) / 2
    return found + _positive(m)


def _refined(matrix: np.ndarray, value: float, others: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the eigenvectors found before."""
    x = np.random.default_rng(seed).standard_normal(len(matrix))
    scale = np.abs(matrix).sum(1).max()
    for k in range(30):
        try:
            x = np.linalg.solve(matrix - value * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            value += 4 * np.finfo(float).eps * scale
            continue
        for _ in range(2):
            x = x - others @ (others.T @ x)
            x = x / np.linalg.norm(x)
        if k:  # the first step only turns the start towards the shift
            value = float(x @ matrix @ x)
        if np.linalg.norm(matrix @ x - value * x) < 8 * np.finfo(float).eps * scale:
            break
    return value, x


def leading(matrix: np.ndarray, most: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues that are above ``least``, falling, and their unit eigenvectors as columns.

    Equal eigenvalues each have a vector of their own.  Eigenvalues that differ from
    zero by no more than rounding are left out.
    """
    size = len(matrix)
    values, vectors = [], np.zeros((size, 0))
    scale = float(np.abs(matrix).sum(1).max()) if size else 0.0
    near = 1e-12 * scale  # eigenvalues closer than this count as equal
    least = max(least, near)
    counts = {0.0: above(matrix, least) if scale > least else 0, 1.01 * scale: 0}
    for number in range(1, min(most, counts[0.0]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            alone = counts[low] - counts[high] == 1
            if high - low > near and not (alone and high - low < 0.1 * high):
                counts[(low + high) / 2] = above(matrix, (low + high) / 2)
                continue
            value, vector = _refined(matrix, (low + high) / 2, vectors, number)
            if above(matrix, value + near) < number <= above(matrix, value - near) or high - low <= near:
                break
            counts[(low + high) / 2] = above(matrix, (low + high) / 2)  # it went to a neighbour: slice on
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
