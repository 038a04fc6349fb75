"""Linear models fitted by least squares from single-pass moments and evaluated as column expressions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.values import double_sql, quoted
from wearcast.operators.moments import Moments, compute_moments
from wearcast.sources.workspace import create_small_dataframe

# Relative differences below this are treated as rounding error.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """``intercept + sum(coefficient * feature)``. A model fitted on empty input has no intercept and predicts null."""

    coefficients: dict[str, float]
    intercept: float | None
    n_train: int

    def prediction(self) -> Column:
        """Return the unclamped prediction as a column expression."""
        terms = [
            f"{double_sql(weight)} * {quoted(name)}"
            for name, weight in self.coefficients.items()
            if weight
        ]
        return F.expr(" + ".join([double_sql(self.intercept), *terms]))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients, with one row per feature and one for the ``intercept``."""
        terms = [*self.coefficients.items(), ("intercept", self.intercept)]
        rows = [(term, coefficient, self.n_train) for term, coefficient in terms]
        return create_small_dataframe(
            spark, rows, "term string, coefficient double, n_train bigint"
        )


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Fit ordinary least squares with an intercept on rows whose features and target are finite."""
    return solve_least_squares(compute_moments(df, [*features, target]), features)


def solve_least_squares(moments: Moments, features: Sequence[str]) -> LinearModel:
    """Regress the last column of ``moments`` on the other columns.

    Constant features get a coefficient of 0, and the minimum-norm solution is used if the fit is not unique.
    MLlib's solver guarantees neither for collinear features, and cannot reuse one pass for several fits.
    """
    weights = np.zeros(len(features))
    non_constant = np.flatnonzero(moments.scatter.diagonal()[:-1])
    if len(non_constant):
        weights[non_constant] = _solve_min_norm(
            moments.select(non_constant).scatter, moments.scatter[non_constant, -1]
        )
    intercept = (
        float(moments.mean[-1] - weights @ moments.mean[:-1]) if moments.count else None
    )
    return LinearModel(dict(zip(features, weights.tolist())), intercept, moments.count)


def select_features_forward(
    moments: Moments, features: Sequence[str], max_features: int
) -> Iterator[tuple[LinearModel, float]]:
    """Run greedy forward feature selection, yielding the model and its training RMSE at each step.

    The most recently added feature is last in the model's coefficients. Ties go to the earlier feature.
    """
    selected: list[int] = []
    total_ss = moments.scatter[-1, -1]
    for _ in range(min(max_features, len(features)) if moments.count else 0):
        best = None
        for candidate in (i for i in range(len(features)) if i not in selected):
            subset = moments.select([*selected, candidate, -1])
            model = solve_least_squares(
                subset, [features[i] for i in (*selected, candidate)]
            )
            residual_ss = max(
                total_ss
                - np.dot(list(model.coefficients.values()), subset.scatter[:-1, -1]),
                0,
            )
            if best is None or residual_ss < best[0] - _NOISE_TOLERANCE * total_ss:
                best = residual_ss, candidate, model
        residual_ss, candidate, model = best
        selected.append(candidate)
        yield model, math.sqrt(residual_ss / moments.count)


def _solve_min_norm(scatter: np.ndarray, cross_products: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations.

    Rank is determined from the correlation matrix to be scale-invariant; the norm uses the original feature units.
    """
    scale = np.sqrt(scatter.diagonal())
    eigvals, eigvecs = np.linalg.eigh(scatter / np.outer(scale, scale))
    eigvecs = eigvecs / scale[:, None]
    nonzero = eigvals > _NOISE_TOLERANCE * eigvals[-1]
    solution = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ cross_products / eigvals[nonzero]
    )
    null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero])
    return solution - null_basis @ (null_basis.T @ solution)
