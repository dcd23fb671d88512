"""L-BFGS optimiser for the small models that are trained on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_MAX_ITERATIONS = 5000


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a smooth `objective`, which returns its value and gradient, using L-BFGS.

    Converges when the relative improvement over the last ten iterations is at most `tolerance`.
    Raises `RuntimeError` if the iteration limit is reached first.
    """
    x, (loss, gradient) = x0, objective(x0)
    curvature_pairs = deque(maxlen=_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, curvature_pairs)
        while True:
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        gradient_diff = new_gradient - gradient
        if step @ gradient_diff > 1e-12:
            curvature_pairs.append((step, gradient_diff))
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if losses[0] - loss <= tolerance * max(1.0, abs(loss)):
            return x
        losses.append(loss)
    raise RuntimeError(f"The fit did not converge in {_MAX_ITERATIONS} steps")


def _apply_inverse_hessian(gradient: np.ndarray, curvature_pairs: deque) -> np.ndarray:
    if not curvature_pairs:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(curvature_pairs):
        alphas.append(step @ result / (step @ gradient_diff))
        result -= alphas[-1] * gradient_diff
    step, gradient_diff = curvature_pairs[-1]
    result *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for step, gradient_diff in curvature_pairs:
        result += (
            alphas.pop() - gradient_diff @ result / (step @ gradient_diff)
        ) * step
    return result
