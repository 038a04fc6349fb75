"""Weibull model of engine lifetimes, fitted to both failed and still running (right-censored) engines."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators.labels import compute_engine_lifetimes, get_failure_cycles
from wearcast.sources.workspace import materialise

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200


class WeibullModel(NamedTuple):
    """A fit with survival function ``exp(-(age / scale) ** shape)``; both are None if there is no finite optimum."""

    n_failed: int
    n_running: int
    shape: float | None = None
    scale: float | None = None

    def age_when_failed(self, fraction: float) -> float | None:
        """Return the age by which the given fraction of engines has failed (the Weibull quantile)."""
        return (
            None
            if self.shape is None
            else self.scale * (-math.log1p(-fraction)) ** (1 / self.shape)
        )


def compute_engine_ages(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each in-service engine's ``failed`` flag and its ``age`` at failure or at its latest reading."""
    return (
        compute_engine_lifetimes(readings.filter("cycle > 0"))
        .join(get_failure_cycles(reports.filter("failure_cycle > 0")), "unit", "left")
        .selectExpr(
            "unit",
            "coalesce(failure_cycle, max_cycle) AS age",
            "failure_cycle IS NOT NULL AS failed",
        )
    )


def fit_weibull(engines: DataFrame) -> WeibullModel:
    """Fit a Weibull distribution to right-censored engine ages by maximum likelihood.

    For a given shape the optimal scale has a closed form, which leaves one monotonically increasing equation in the
    shape. It is solved with a bracketed Newton's method; each iteration runs one aggregation over the distinct ages.
    """
    age_counts = materialise(
        engines.groupBy("age").agg(
            F.count("*").alias("n"), F.count_if("failed").alias("failed")
        )
    )
    n_failed, n_running, max_age, min_failure_age = age_counts.selectExpr(
        "coalesce(sum(failed), 0)",
        "coalesce(sum(n - failed), 0)",
        "max(age)",
        "min(if(failed > 0, age, null))",
    ).first()
    if not n_failed or min_failure_age == max_age:
        return WeibullModel(n_failed, n_running)

    # Normalise by the maximum age so that raising ages to a power cannot overflow.
    log_age = F.log(F.col("age") / max_age)
    mean_log_failure_age = (
        age_counts.agg(F.sum(F.col("failed") * log_age)).first()[0] / n_failed
    )
    low, high = -1 / mean_log_failure_age, math.inf
    shape = low
    for _ in range(_MAX_ITERATIONS):
        weight = F.col("n") * F.exp(log_age * shape)
        weight_sum, log_sum, log_sq_sum = age_counts.agg(
            *(F.sum(weight * log_age**power) for power in range(3))
        ).first()
        residual = log_sum / weight_sum - 1 / shape - mean_log_failure_age
        step = residual / (
            log_sq_sum / weight_sum - (log_sum / weight_sum) ** 2 + shape**-2
        )
        if abs(step) <= _TOLERANCE * shape:
            return WeibullModel(
                n_failed,
                n_running,
                shape,
                max_age * (weight_sum / n_failed) ** (1 / shape),
            )
        low, high = (shape, high) if residual < 0 else (low, shape)
        shape = shape - step if low < shape - step < high else (low + high) / 2
    raise ArithmeticError(f"the Weibull fit did not settle in {_MAX_ITERATIONS} passes")
