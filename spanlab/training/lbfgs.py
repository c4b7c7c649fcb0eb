"""L-BFGS with exactly one gradient evaluation per step, since each requires a full scan."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 8
# Scales down the first step, which has no curvature estimate, and any step after an overshoot.
DAMPING_THRESHOLD = 0.2
# Relative tolerance for floating-point differences between scans caused by summation order.
ROUNDING_TOLERANCE = 1e-9


class Lbfgs:
    """L-BFGS optimizer.

    ``trial`` is the next point to evaluate; ``precondition`` approximates the inverse Hessian.
    """

    def __init__(
        self, start: np.ndarray, precondition: Callable[[np.ndarray], np.ndarray]
    ):
        self.trial = start
        self._precondition = precondition
        self._point = start
        self._gradient = None
        self._objective = np.inf
        self._pairs = deque(maxlen=HISTORY_SIZE)

    def advance(self, objective: float, gradient: np.ndarray) -> bool:
        """Choose the next trial point from the positive objective and its gradient at ``trial``.

        Returns whether the trial was accepted. After an overshoot, backtracks to a shorter step.
        """
        if not np.isfinite(objective):
            raise ArithmeticError(f"the training loss is {objective}")
        if objective > self._objective * (1 + ROUNDING_TOLERANCE):
            self.trial = self._point + DAMPING_THRESHOLD * (self.trial - self._point)
            return False
        if self._gradient is not None:
            step = self.trial - self._point
            grad_diff = gradient - self._gradient
            if (curvature := _dot(step, grad_diff)) > 0:
                self._pairs.append((step, grad_diff, curvature))
        self._point, self._gradient, self._objective = self.trial, gradient, objective
        self.trial = self._point - self._direction()
        return True

    def _direction(self) -> np.ndarray:
        if not self._pairs:
            return DAMPING_THRESHOLD * self._precondition(self._gradient)
        direction, alphas = self._gradient.copy(), []
        for step, grad_diff, curvature in reversed(self._pairs):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        _, grad_diff, curvature = self._pairs[-1]
        scale = curvature / _dot(grad_diff, self._precondition(grad_diff))
        direction = scale * self._precondition(direction)
        for (step, grad_diff, curvature), alpha in zip(self._pairs, reversed(alphas)):
            direction += (alpha - _dot(grad_diff, direction) / curvature) * step
        return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i", left.ravel(), right.ravel()))
