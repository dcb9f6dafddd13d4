"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

See Bunch, Nielsen and Sorensen, "Rank-One Modification of the Symmetric Eigenproblem" (1978), and
Gu and Eisenstat, "A Stable and Efficient Algorithm for the Rank-One Modification of the Symmetric
Eigenproblem" (1994). The scatter matrix is never formed explicitly.
"""

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps

_DEFLATION_TOLERANCE = 8 * EPSILON
_PANEL_ROWS_PER_COLUMN = 8


@dataclass(frozen=True)
class Spectrum:
    """Eigenvalues (ascending) and eigenvectors of the scatter matrix of ``n`` centred rows."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> "Spectrum":
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    @classmethod
    def from_array(cls, array: np.ndarray) -> "Spectrum":
        return cls(int(array[0, 0]), array[1], array[2], array[3:])

    def to_array(self) -> np.ndarray:
        return np.vstack(
            [np.full_like(self.mean, self.n), self.mean, self.values, self.vectors]
        )

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Return the spectrum updated with a block of rows.

        Orthogonal transformations of the centred rows preserve their scatter matrix. QR reduces the
        block to at most one row per dimension, which bounds the number of updates for any block size.
        """
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        return self._with_group(len(rows), mean, _triangularize(rows - mean))

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Merge with another spectrum, applying one rank-one update for each of its eigenpairs."""
        return self._with_group(
            other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _with_group(
        self, n: int, mean: np.ndarray, update_vectors: np.ndarray
    ) -> "Spectrum":
        """Apply a group's rank-one updates, plus one for the difference between the two means."""
        total, mean_delta = self.n + n, mean - self.mean
        eigenvalues = self.values
        eigenvectors = self.vectors
        for update_vector in [
            *update_vectors,
            np.sqrt(self.n * n / total) * mean_delta,
        ]:
            eigenvalues, eigenvectors = rank_one_update(
                eigenvalues, eigenvectors, update_vector
            )
        return Spectrum(
            total, self.mean + mean_delta * (n / total), eigenvalues, eigenvectors
        )


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update_vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs after adding the outer product of ``update_vector`` with itself.

    Deflation first excludes the eigenpairs that do not change: those orthogonal to the update, and
    all but one for each repeated eigenvalue, after Givens rotations make them orthogonal to it.
    """
    z = eigenvectors.T @ update_vector
    scale = max(eigenvalues[-1], z @ z)
    active = np.flatnonzero(
        np.abs(z) * np.linalg.norm(z) > _DEFLATION_TOLERANCE * scale
    )
    if not len(active):
        return eigenvalues, eigenvectors

    eigenvalues = eigenvalues.copy()
    eigenvectors = eigenvectors.copy()
    for i in np.flatnonzero(
        np.diff(eigenvalues[active]) <= _DEFLATION_TOLERANCE * scale
    ):
        pair = active[i : i + 2]
        norm = np.hypot(*z[pair])
        sine, cosine = z[pair] / norm
        eigenvectors[:, pair] = eigenvectors[:, pair] @ [
            [cosine, sine],
            [-sine, cosine],
        ]
        z[pair] = 0, norm
    active = active[z[active] != 0]

    roots, rotation = _rank_one_eigenpairs(
        eigenvalues[active] / scale, z[active] / np.sqrt(scale)
    )
    eigenvalues[active], eigenvectors[:, active] = (
        roots * scale,
        eigenvectors[:, active] @ rotation,
    )
    order = np.argsort(eigenvalues)
    return eigenvalues[order], eigenvectors[:, order]


def _triangularize(rows: np.ndarray) -> np.ndarray:
    """Return the R factor of a QR decomposition, computed in panels that fit in the CPU cache."""
    n_panels = len(rows) // (_PANEL_ROWS_PER_COLUMN * rows.shape[1])
    if n_panels < 2:
        return np.linalg.qr(rows, mode="r")
    return _triangularize(
        np.vstack([_triangularize(panel) for panel in np.array_split(rows, n_panels)])
    )


def _rank_one_eigenpairs(
    poles: np.ndarray, z: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of ``diag(poles) + z z'``.

    The poles must be distinct and ascending, and ``z`` must have no zero entries. Eigenvectors are
    computed from the perturbed ``z`` for which the computed roots are exact, which keeps them
    orthogonal even when roots are clustered.
    """
    deltas = _solve_secular_equation(poles, z * z)
    pole_diffs = poles - poles[:, None]
    np.fill_diagonal(pole_diffs, -1)
    unnormalized = np.copysign(np.sqrt((deltas / pole_diffs).prod(axis=0)), z) / deltas
    return poles - deltas.diagonal(), unnormalized.T / np.linalg.norm(
        unnormalized, axis=1
    )


def _solve_secular_equation(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - root))``.

    One root follows each pole. It is parameterized as a fraction of the gap from the nearer of its
    two poles, which keeps even a tiny distance to that pole accurate. Each iteration solves a
    two-pole rational approximation and falls back to bisection if the result leaves the bracket.
    """
    index = np.arange(len(poles))
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    midpoint_residual = 1 + (
        weights / (poles - poles[:, None] - gaps[:, None] / 2)
    ).sum(axis=1)
    from_right = (midpoint_residual < 0) & (index < index[-1])
    offsets = poles - poles[index + from_right, None]
    signed_gaps = np.where(from_right, -gaps, gaps)
    near_side = (index <= index[:, None]) != from_right[:, None]

    low, fraction, high = (np.full(len(poles), initial) for initial in (0.0, 0.5, 1.0))
    while True:
        deltas = offsets - (fraction * signed_gaps)[:, None]
        terms = weights / deltas
        residual = 1 + terms.sum(axis=1)
        overshot = residual * signed_gaps > 0
        low = np.where(overshot, low, fraction)
        high = np.where(overshot, fraction, high)
        unconverged = np.abs(residual) > _DEFLATION_TOLERANCE * (
            1 + np.abs(terms).sum(axis=1)
        )
        unconverged &= high - low > 2 * EPSILON * high
        if not unconverged.any():
            return deltas

        slopes = terms / deltas * (signed_gaps**2)[:, None]
        near_weight = fraction**2 * slopes.sum(axis=1, where=near_side)
        far_weight = (1 - fraction) ** 2 * slopes.sum(axis=1, where=~near_side)
        constant = (
            residual * signed_gaps
            + near_weight / fraction
            - far_weight / (1 - fraction)
        )
        linear = constant + near_weight + far_weight
        with np.errstate(divide="ignore", invalid="ignore"):
            sqrt_disc = np.sqrt(linear**2 - 4 * constant * near_weight)
            candidate = np.where(
                linear > 0,
                2 * near_weight / (linear + sqrt_disc),
                (linear - sqrt_disc) / (2 * constant),
            )
        candidate = np.where(
            (low < candidate) & (candidate < high), candidate, (low + high) / 2
        )
        fraction = np.where(unconverged, candidate, fraction)
