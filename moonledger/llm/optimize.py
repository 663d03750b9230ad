"""Quasi-Newton optimiser for fitting the small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    l1: np.ndarray | float = 0.0,
    tolerance: float = 1e-5,
    max_steps: int = 20_000,
) -> np.ndarray:
    """Minimise ``objective(x) + sum(l1 * abs(x))``, where the objective returns its value and gradient.

    Uses orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007), which reduces to plain L-BFGS where ``l1`` is zero. Stops
    when the relative decrease in loss per step falls below ``tolerance``. Raises ``RuntimeError`` if it does not
    converge within ``max_steps``.
    """

    def evaluate_loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        smooth_loss, smooth_gradient = objective(point)
        return smooth_loss + np.sum(l1 * np.abs(point)), smooth_gradient

    x, l1_mask = x0, np.broadcast_to(l1, x0.shape) > 0
    loss, gradient = evaluate_loss(x)
    history = deque(maxlen=_HISTORY_SIZE)
    recent_losses = deque([loss], maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        subgradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            x == 0, subgradient_at_zero, gradient + l1 * np.sign(x)
        )
        if not pseudo_gradient.any():
            return x
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        orthant = np.sign(np.where(x == 0, -pseudo_gradient, x))
        while True:
            trial_x = np.where(
                l1_mask & ((x + direction) * orthant <= 0), 0, x + direction
            )
            trial_loss, trial_gradient = evaluate_loss(trial_x)
            if trial_loss <= loss + 1e-4 * min(pseudo_gradient @ (trial_x - x), 0):
                break
            direction = direction / 2
        if (trial_x - x) @ (trial_gradient - gradient) > 1e-12:
            history.append((trial_x - x, trial_gradient - gradient))
        x = trial_x
        loss = trial_loss
        gradient = trial_gradient
        recent_losses.append(loss)
        if len(recent_losses) == _HISTORY_SIZE and recent_losses[
            0
        ] - loss <= tolerance * _HISTORY_SIZE * max(abs(loss), 1):
            return x
    raise RuntimeError(f"The fit did not converge in {max_steps} steps")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, restricted to the free variables.

    Uses the L-BFGS two-loop recursion over the recent steps ``s`` and gradient differences ``y`` in ``history``.
    """
    free_idx = np.flatnonzero(gradient)
    pairs = [(s[free_idx], y[free_idx]) for s, y in history]
    pairs = [(s, y, s @ y) for s, y in pairs if s @ y > 1e-12]
    step, alphas = gradient[free_idx], []
    for s, y, curvature in reversed(pairs):
        alphas.append(s @ step / curvature)
        step = step - alphas[-1] * y
    step = step * (
        pairs[-1][2] / np.sum(pairs[-1][1] ** 2)
        if pairs
        else 1 / max(np.linalg.norm(step), 1)
    )
    for s, y, curvature in pairs:
        step = step + (alphas.pop() - y @ step / curvature) * s
    full_step = np.zeros_like(gradient)
    full_step[free_idx] = step
    return full_step


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
