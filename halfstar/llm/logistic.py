"""Logistic regression with non-negative weights, for a training set of bounded size."""

from dataclasses import dataclass

import numpy as np

_BOUND_TOLERANCE = 1e-7
_STEP_SIZES = 0.5 ** np.arange(40)


@dataclass(frozen=True)
class LogisticObjective:
    """Log loss over sparse examples, plus an L2 term of ``penalty / 2`` times the squared weights.

    A solution holds the ``n_weights`` weights followed by the bias, which is unconstrained and
    unregularised.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    n_weights: int
    penalty: float

    def margins(self, solution: np.ndarray) -> np.ndarray:
        terms = self.values * solution[self.columns]
        return solution[-1] + np.bincount(self.rows, terms, len(self.labels))

    def loss(self, solution: np.ndarray) -> float:
        margins = self.margins(solution)
        weights = solution[:-1]
        log_loss = np.logaddexp(0, np.where(self.labels, -margins, margins)).sum()
        return log_loss + self.penalty / 2 * (weights @ weights)

    def solve(self, tolerance: float) -> np.ndarray:
        """Take projected Newton steps until the projected gradient is within ``tolerance``."""
        solution = np.zeros(self.n_weights + 1)
        lower_bounds = np.append(solution[:-1], -np.inf)
        while True:
            probs = sigmoid(self.margins(solution))
            gradient = self._pulled_back(probs - self.labels, solution)
            is_free = (solution > lower_bounds + _BOUND_TOLERANCE) | (gradient < 0)
            if np.abs(gradient[is_free]).max() <= tolerance:
                return solution
            direction, loss = self._newton(
                probs * (1 - probs), gradient, is_free
            ), self.loss(solution)
            candidates = (
                np.maximum(solution + step * direction, lower_bounds)
                for step in _STEP_SIZES
            )
            solution = next(
                (candidate for candidate in candidates if self.loss(candidate) < loss),
                None,
            )
            if solution is None:
                raise ArithmeticError(
                    "the logistic regression stalled before it converged"
                )

    def _pulled_back(self, per_example: np.ndarray, solution: np.ndarray) -> np.ndarray:
        totals = np.bincount(
            self.columns, self.values * per_example[self.rows], self.n_weights
        )
        return np.append(totals + self.penalty * solution[:-1], per_example.sum())

    def _newton(
        self, curvatures: np.ndarray, gradient: np.ndarray, is_free: np.ndarray
    ) -> np.ndarray:
        """Approximate the Newton direction for the free variables using conjugate gradients."""
        direction = np.zeros(len(gradient))
        residual = -gradient * is_free
        search_dir = residual
        sq_norm = residual @ residual
        threshold = sq_norm / 1e4
        while sq_norm > threshold:
            hessian_product = (
                self._pulled_back(curvatures * self.margins(search_dir), search_dir)
                * is_free
            )
            step = sq_norm / (search_dir @ hessian_product)
            direction = direction + step * search_dir
            residual = residual - step * hessian_product
            search_dir = residual + residual @ residual / sq_norm * search_dir
            sq_norm = residual @ residual
        return direction


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
