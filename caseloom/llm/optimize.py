"""Minimise a smooth objective where each evaluation requires a full pass over a table."""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

# All step sizes are evaluated in a single pass, so the line search needs no extra passes.
STEP_SIZES = 4.0 ** np.arange(-4, 2.5, 0.5)
HISTORY_SIZE = 10
PATIENCE = 3

# Maps a batch of points, one per row, to their objective values and gradients.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def minimize(
    objective: Objective,
    start: np.ndarray,
    lowest: np.ndarray,
    scales: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Find a local minimum subject to the lower bounds ``lowest``, using projected L-BFGS.

    ``scales`` approximates the inverse curvature in each coordinate. The search stops when the
    total improvement over three passes is below ``tolerance``, or with a warning after
    ``max_passes``.
    """
    point, history = start, deque(maxlen=HISTORY_SIZE)
    (value,), (gradient,) = objective(start[None])
    best_values = [value]
    for n_passes in range(2, max_passes + 1):
        free = (point > lowest) | (gradient < 0)
        direction = _search_direction(
            gradient * free, scales, [(s * free, y * free) for s, y in history]
        )
        candidates = np.maximum(point + STEP_SIZES[:, None] * direction, lowest)
        values, gradients = objective(candidates)
        if values[best := values.argmin()] < value:
            history.append((candidates[best] - point, gradients[best] - gradient))
            point = candidates[best]
            value = values[best]
            gradient = gradients[best]
        else:
            history.clear()
        best_values.append(value)
        if (
            len(best_values) > PATIENCE
            and best_values[-1 - PATIENCE] - value < tolerance
        ):
            log.info("the fit converged in %d passes", n_passes)
            return point
    log.warning("the fit has not converged in %d passes", max_passes)
    return point


def _search_direction(
    gradient: np.ndarray,
    scales: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the (step, gradient change) pairs in ``history``.

    Pairs that violate the curvature condition ``s @ y > 0`` are skipped.
    """
    history = [(s, y) for s, y in history if s @ y > 0]
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    direction = direction * scales
    for s, y in history[-1:]:
        direction *= s @ y / (y * scales @ y)
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction += s * (alpha - y @ direction / (s @ y))
    return direction
