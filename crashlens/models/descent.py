"""L-BFGS for smooth convex objectives where each evaluation requires a full pass over the data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4

# The optimiser converges when the predicted decrease from a full step is below the absolute
# tolerance, or below the objective's floating-point noise (the relative tolerance).
ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-13


def make_cholesky_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a Cholesky solver for ``matrix @ x = b``. The matrix must be positive definite."""
    lower = np.linalg.cholesky(matrix)

    def solve(vector: np.ndarray) -> np.ndarray:
        solution = vector.copy()
        for i, row in enumerate(lower):
            solution[i] = (solution[i] - row[:i] @ solution[:i]) / row[i]
        for i in reversed(range(len(lower))):
            solution[i] /= lower[i, i]
            solution[:i] -= lower[i, :i] * solution[i]
        return solution

    return solve


class LbfgsOptimizer:
    """Ask-and-tell L-BFGS: evaluate the objective at ``trial`` and report it to :meth:`observe`.

    The caller drives the loop, so several optimisers can share each pass over the data.
    ``precondition`` applies an approximate inverse Hessian; a better one needs fewer passes.
    """

    def __init__(
        self, size: int, precondition: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        self.point = self.trial = np.zeros(size)
        self.value = np.inf
        self.iterations = 0
        self.converged = False
        self._gradient = np.zeros(size)
        self._precondition = precondition
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)

    def observe(self, value: float, gradient: np.ndarray) -> None:
        self.iterations += 1
        step = self.trial - self.point
        if value <= self.value + SUFFICIENT_DECREASE * (self._gradient @ step):
            grad_diff = gradient - self._gradient
            if step @ grad_diff > 0:
                self._history.append((step, grad_diff))
            self.point, self.value, self._gradient = self.trial, value, gradient
            step = -self._inverse_hessian_times(gradient)
        else:
            step = step / 2
        self.trial = self.point + step
        predicted_decrease = -(self._gradient @ step)
        self.converged = bool(
            predicted_decrease
            <= max(ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE * self.value)
        )

    def _inverse_hessian_times(self, vector: np.ndarray) -> np.ndarray:
        """Apply the two-loop recursion (Nocedal and Wright, Numerical Optimization, alg. 7.4)."""
        alphas = []
        for step, grad_diff in reversed(self._history):
            alphas.append((step @ vector) / (step @ grad_diff))
            vector = vector - alphas[-1] * grad_diff
        vector = self._precondition(vector)
        if self._history:
            step, grad_diff = self._history[-1]
            vector = (
                vector
                * (step @ grad_diff)
                / (grad_diff @ self._precondition(grad_diff))
            )
        for step, grad_diff in self._history:
            vector = (
                vector
                + (alphas.pop() - (grad_diff @ vector) / (step @ grad_diff)) * step
            )
        return vector
