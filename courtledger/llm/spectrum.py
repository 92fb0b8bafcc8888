"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``z z'`` to a diagonal matrix moves each eigenvalue to a root of the secular equation
``1 + sum(z[j] ** 2 / (d[j] - x)) = 0``, which has one root between any two adjacent poles ``d[j]``
(Bunch, Nielsen and Sorensen, 1978).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps
# A root converges in about five iterations. This limit is enough even for pure bisection.
_MAX_ITERATIONS = 250


def _compute_secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each ascending pole (column) minus each root (row), to high relative accuracy.

    Each root is computed as a shift from its nearest pole. An iteration solves a rational model
    with the two adjacent poles (Li, 1993), or bisects if that solution is outside the bracket.
    """
    indices = np.arange(len(poles))
    widths = np.append(np.diff(poles), 2 * weights.sum())
    midpoint_values = 1 + (
        weights / (poles - poles[:, None] - widths[:, None] / 2)
    ).sum(axis=1)
    use_upper_pole = np.append(midpoint_values[:-1] < 0, False)
    offsets = poles - poles[indices + use_upper_pole, None]
    lower_pole = -widths * use_upper_pole
    upper_pole = widths * ~use_upper_pole
    low, high = lower_pole / 2, upper_pole / 2
    shifts = low + high
    lower_mask = np.tri(len(poles))
    for _ in range(_MAX_ITERATIONS):
        gaps = offsets - shifts[:, None]
        terms = weights / gaps
        residuals = 1 + terms.sum(axis=1)
        converged = np.abs(residuals) <= 16 * EPSILON * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            break
        low = np.where(residuals < 0, shifts, low)
        high = np.where(residuals > 0, shifts, high)
        derivatives = terms / gaps
        lower_term = (derivatives * lower_mask).sum(axis=1) * (lower_pole - shifts)
        upper_term = (derivatives * (1 - lower_mask)).sum(axis=1) * (
            upper_pole - shifts
        )
        lower_coef = lower_term * (lower_pole - shifts)
        upper_coef = upper_term * (upper_pole - shifts)
        quadratic = residuals - lower_term - upper_term
        linear = quadratic * (lower_pole + upper_pole) + lower_coef + upper_coef
        constant = lower_coef * upper_pole + upper_coef * lower_pole
        sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            candidates = 2 * constant / (linear + sqrt_disc), (linear - sqrt_disc) / (
                2 * quadratic
            )
        guess = np.where(linear > 0, *candidates)
        guess = np.where((low < guess) & (guess < high), guess, (low + high) / 2)
        shifts = np.where(converged, shifts, guess)
    return gaps


def _deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Deflate the update of a unit-scale matrix and return the indices of active eigenpairs.

    A pair is deflated if its component of ``z`` is negligible. Among equal eigenvalues, a
    Householder reflection moves the whole update to the last. Mutates ``vectors`` and ``z``.
    """
    is_active = np.abs(z) * np.linalg.norm(z) > 8 * EPSILON
    indices = np.flatnonzero(is_active)
    is_distinct = np.diff(values[indices]) > 8 * EPSILON
    for cluster in (
        [] if is_distinct.all() else np.split(indices, np.flatnonzero(is_distinct) + 1)
    ):
        if len(cluster) > 1:
            reflector = z[cluster]
            signed_norm = math.copysign(np.linalg.norm(reflector), reflector[-1])
            reflector[-1] += signed_norm
            reflector /= np.linalg.norm(reflector)
            vectors[:, cluster] -= 2 * np.outer(
                vectors[:, cluster] @ reflector, reflector
            )
            z[cluster[-1]], is_active[cluster[:-1]] = -signed_norm, False
    return np.flatnonzero(is_active)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a direction's outer product and return ascending eigenvalues and column eigenvectors."""
    vectors, z = vectors.copy(), direction @ vectors
    scale = max(values[-1], z @ z) or 1.0
    z /= math.sqrt(scale)
    active = _deflate(values / scale, vectors, z)
    if not len(active):
        return values, vectors
    poles, z = values[active] / scale, z[active]
    gaps = _compute_secular_gaps(poles, z**2)

    # Recompute z so the roots are exact, keeping eigenvectors orthogonal (Gu and Eisenstat, 1994).
    factors = -gaps / (poles[:, None] - poles + np.eye(len(poles)))
    rotation = np.copysign(np.sqrt(factors.prod(axis=0)), z) / gaps
    vectors[:, active] = vectors[:, active] @ (
        rotation.T / np.linalg.norm(rotation, axis=1)
    )
    values = values.copy()
    values[active] -= scale * gaps.diagonal()
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """Ascending eigenvalues and eigenvectors of the centred scatter matrix of ``count`` vectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        """Return the spectrum of an empty set of vectors."""
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def _with_group(
        self, count: int, mean: np.ndarray, directions: np.ndarray
    ) -> Spectrum:
        """Add a group with one rank-one update per scatter direction and one for the mean shift."""
        fraction = count / (self.count + count)
        mean_diff = mean - self.mean
        values, vectors = self.values, self.vectors
        for direction in (*directions, math.sqrt(self.count * fraction) * mean_diff):
            values, vectors = rank_one_update(values, vectors, direction)
        return Spectrum(
            self.count + count, self.mean + fraction * mean_diff, values, vectors
        )

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum updated with a batch of row vectors.

        The R factor of the centred rows' QR decomposition has the same scatter matrix, so the
        number of updates per batch is bounded by the dimension rather than the row count.
        """
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        return self._with_group(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: Spectrum) -> Spectrum:
        """Return the combined spectrum, using one rank-one update per eigenpair of ``other``."""
        return self._with_group(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )
