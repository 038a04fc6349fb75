"""Linear remaining useful life (RUL) model trained directly on the asymmetric loss, which MLlib does not provide."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wearcast.defaults import EARLY_SCALE, LATE_SCALE
from wearcast.models.linear import LinearModel, solve_least_squares
from wearcast.operators.moments import compute_moments
from wearcast.operators.partitions import summarise
from wearcast.sources.workspace import cached

log = logging.getLogger(__name__)

# Newton step multipliers for the line search, evaluated in one pass. Large steps leave the exponential tails quickly.
_STEP_SIZES = (0.125, 0.5, 1.0, 1.5, 4.0)


class _OptimizerState(NamedTuple):
    """A parameter vector with its total loss (``score``), gradient and Hessian (``curvature``)."""

    parameters: np.ndarray
    score: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_asymmetric(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    tolerance: float = 1e-6,
    max_iter: int = 200,
) -> tuple[LinearModel, float]:
    """Return the linear model that minimizes the total asymmetric loss, and that loss. Constant features get weight 0.

    The loss is convex. Newton's method starts from the least-squares fit, makes one pass over the data per
    iteration, and stops when the relative improvement is at most ``tolerance``.
    """
    columns = [*features, target]
    with cached(df.select(columns)) as df:
        moments = compute_moments(df, columns)
        initial_model = solve_least_squares(moments, features)
        if not moments.count:
            return initial_model, 0.0
        mean = moments.mean[:-1]
        std = np.sqrt(moments.scatter.diagonal()[:-1] / moments.count)
        inv_std = np.divide(1, std, out=np.zeros_like(std), where=std > 0)

        def select_best(candidates: Sequence[np.ndarray]) -> _OptimizerState:
            def evaluate_batch(matrix: np.ndarray) -> np.ndarray:
                design = np.column_stack(
                    [(matrix[:, :-1] - mean) * inv_std, np.ones(len(matrix))]
                )
                return np.array(
                    [
                        _sums(design, design @ params - matrix[:, -1])
                        for params in candidates
                    ]
                )

            sums = summarise(df, columns, evaluate_batch, np.add)
            best_index = sums[:, 0].argmin()
            loss, gradient, hessian = np.split(sums[best_index], [1, len(columns) + 1])
            return _OptimizerState(
                candidates[best_index],
                loss.item(),
                gradient,
                hessian.reshape(len(columns), -1),
            )

        initial_params = np.append(
            std * list(initial_model.coefficients.values()), moments.mean[-1]
        )
        optimum = _minimize_newton(select_best, initial_params, tolerance, max_iter)

    weights = optimum.parameters[:-1] * inv_std + 0.0
    intercept = float(optimum.parameters[-1] - weights @ mean)
    return (
        LinearModel(dict(zip(features, weights.tolist())), intercept, moments.count),
        optimum.score,
    )


def _minimize_newton(
    select_best: Callable[[Sequence[np.ndarray]], _OptimizerState],
    initial_params: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> _OptimizerState:
    state = select_best([initial_params])
    for _ in range(max_iter):
        step = np.linalg.lstsq(state.curvature, state.gradient, rcond=1e-12)[0]
        trial = select_best(
            [state.parameters - step_size * step for step_size in _STEP_SIZES]
        )
        if state.score - trial.score <= tolerance * state.score:
            return trial if trial.score < state.score else state
        state = trial
    log.warning("the asymmetric fit was still improving after %d passes", max_iter)
    return state


def _sums(design: np.ndarray, error: np.ndarray) -> np.ndarray:
    """Return a batch's loss, gradient and Hessian, flattened into one vector.

    The loss has a kink at zero error. To avoid oscillating around it, the Hessian includes the curvature of a
    quadratic tangent to the absolute value at the current error, as in iteratively reweighted least squares.
    """
    rate = np.where(error < 0, -1 / EARLY_SCALE, 1 / LATE_SCALE)
    # The exponent is clipped only to prevent overflow on very large trial steps.
    loss = np.expm1(np.minimum(error * rate, 600))
    irls_weight = (
        (1 / EARLY_SCALE + 1 / LATE_SCALE)
        / 2
        / np.maximum(np.abs(error), 1e-3 * loss.mean().clip(1e-9, 1))
    )
    gradient = design.T @ ((loss + 1) * rate)
    hessian = (design.T * ((loss + 1) * rate**2 + irls_weight)) @ design
    return np.concatenate([[loss.sum()], gradient, hessian.ravel()])
