"""L-BFGS with a strong Wolfe line search, for a loss that takes one pass over the records.

The constants match MLlib's, so both take the same steps from the same initial point.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_LOSS_WINDOW_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10
_DECREASE, _FLATNESS = 1e-4, 0.9


class _LineSearchTrial(NamedTuple):
    """The loss, directional derivative and gradient after a step of length ``size``."""

    size: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(
    objective: Objective, point: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Minimize ``objective`` from ``point`` until convergence or ``max_iterations``."""
    loss, gradient = objective(point)
    min_improvement = tolerance * abs(loss)
    iterations = 0
    history = deque(maxlen=_HISTORY_SIZE)
    losses = deque([np.inf], _LOSS_WINDOW_SIZE)
    while iterations < max_iterations and max(losses) - loss > min_improvement:
        grad_norm = np.linalg.norm(gradient)
        if grad_norm <= max(tolerance * abs(loss), 1e-8):
            break
        direction = _compute_search_direction(gradient, history)
        start = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        trial = _line_search(
            objective, point, direction, start, 1 if iterations else 1 / grad_norm
        )
        if trial and trial.size * grad_norm >= 1e-10:
            next_point = point + trial.size * direction
            history.append((next_point - point, trial.gradient - gradient))
            point = next_point
            loss = trial.loss
            gradient = trial.gradient
            losses.append(loss)
            iterations += 1
        elif history:
            history.clear()
        else:
            break
    return point


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step_size: float,
) -> _LineSearchTrial | None:
    """Return a step that satisfies the strong Wolfe conditions, or None if none is found."""

    def evaluate_step(step_size: float) -> _LineSearchTrial:
        loss, gradient = objective(point + step_size * direction)
        return _LineSearchTrial(step_size, loss, gradient @ direction, gradient)

    def has_sufficient_decrease(
        trial: _LineSearchTrial, best: _LineSearchTrial
    ) -> bool:
        return (
            best.loss > trial.loss <= start.loss + _DECREASE * trial.size * start.slope
        )

    def meets_curvature_condition(trial: _LineSearchTrial) -> bool:
        return abs(trial.slope) <= _FLATNESS * abs(start.slope)

    def zoom(
        best: _LineSearchTrial, other: _LineSearchTrial
    ) -> _LineSearchTrial | None:
        for _ in range(_MAX_LINE_SEARCH_TRIALS):
            trial = evaluate_step(
                _cubic_minimum(*sorted((best, other), key=lambda end: end.size))
            )
            if not has_sufficient_decrease(trial, best):
                other = trial
            elif meets_curvature_condition(trial):
                return trial
            else:
                if trial.slope * (other.size - best.size) >= 0:
                    other = best
                best = trial
        return None

    if not start.slope < 0:
        return None
    best = start
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        trial = evaluate_step(step_size)
        if not np.isfinite(trial.loss):
            step_size /= 2
        elif not has_sufficient_decrease(trial, best):
            return zoom(best, trial)
        elif meets_curvature_condition(trial):
            return trial
        elif trial.slope >= 0:
            return zoom(trial, best)
        else:
            best, step_size = trial, step_size * 1.5
    return None


def _cubic_minimum(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic interpolant, clipped to the middle 80% of the interval."""
    width = right.size - left.size
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    step_size = right.size - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(step_size, left.size + 0.1 * width, left.size + 0.9 * width)
