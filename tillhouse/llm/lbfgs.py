"""Limited-memory BFGS, for fitting small convex models to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10
TOLERANCE = 1e-6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(objective: Objective, n_weights: int, iterations: int) -> np.ndarray:
    """Fit zero-initialized weights to minimize ``objective``, which returns (loss, gradient)."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        weights = weights + step
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        loss, gradient = trial
        if improvement <= TOLERANCE * abs(loss):
            break
        history.append((step, grad_delta))
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
