"""Accelerated fixed-point solver for iterations that each cost a Spark job."""

from collections.abc import Callable

import numpy as np


def solve_fixed_point(
    step_fn: Callable[[np.ndarray], np.ndarray],
    initial_guess: np.ndarray,
    tolerance: float = 1e-11,
    history_size: int = 50,
    max_steps: int = 10_000,
) -> np.ndarray:
    """Iterate with Anderson acceleration (Anderson, 1965) until the maximum absolute residual is within tolerance.

    Rounding error in very large sums can keep the residual above the tolerance, so the tolerance is relaxed by a
    factor of 1000 when convergence stalls.
    """
    x, history, max_residuals = initial_guess, [], []
    for _ in range(max_steps):
        x_next = step_fn(x)
        residual = x_next - x
        max_residuals.append(np.abs(residual).max(initial=0))
        stalled = (
            len(max_residuals) > 10
            and min(max_residuals[-10:]) > min(max_residuals[:-10]) / 2
        )
        if max_residuals[-1] <= tolerance * (1000 if stalled else 1):
            return x_next
        if len(history) > 1 and not np.linalg.norm(residual) <= 2 * np.linalg.norm(
            history[-1][1]
        ):
            # The extrapolation diverged, so restart from the last unaccelerated iterate.
            x, history = history[-1][0], []
            continue
        history = [*history[-history_size:], (x_next, residual)]
        iterate_diffs, residual_diffs = np.diff(history, axis=0).transpose(1, 2, 0)
        x = x_next - iterate_diffs @ np.linalg.lstsq(residual_diffs, residual)[0]
    raise ArithmeticError(f"No fixed point was reached in {max_steps} steps.")
