"""Convergence monitoring for iterative algorithms without a fixed iteration count."""

import math

MAX_STALLED_ITERATIONS = 50


class ConvergenceMonitor:
    """Raise if the residual stalls or is not finite, so an unconverged result is never returned."""

    def __init__(self, name: str):
        self._name = name
        self._best, self._steps_since_best = math.inf, 0

    def record(self, residual: float) -> None:
        self._steps_since_best = (
            0 if residual < self._best else self._steps_since_best + 1
        )
        self._best = min(self._best, residual)
        if self._steps_since_best > MAX_STALLED_ITERATIONS or not math.isfinite(
            residual
        ):
            raise ArithmeticError(f"{self._name} has stalled at {self._best}")
