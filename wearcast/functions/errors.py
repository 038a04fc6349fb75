"""Prediction error metrics. ``error`` is always the predicted value minus the actual value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearcast.defaults import EARLY_SCALE, LATE_SCALE


def asymmetric_penalty(
    error: Column, early_scale: float = EARLY_SCALE, late_scale: float = LATE_SCALE
) -> Column:
    """Return the penalty for one error. Overestimating RUL is penalised more than underestimating it."""
    return F.expm1(error / F.when(error < 0, -early_scale).otherwise(late_scale))


def rmse(error: Column) -> Column:
    """Return the root mean squared error as an aggregate expression."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Return the mean absolute error as an aggregate expression."""
    return F.avg(F.abs(error))


def asymmetric_score(error: Column) -> Column:
    """Return the sum (not the mean) of the asymmetric penalties as an aggregate expression."""
    return F.sum(asymmetric_penalty(error))


ERROR_METRICS = {"rmse": rmse, "mae": mae, "asymmetric_score": asymmetric_score}


def error_metrics(error: Column) -> list[Column]:
    """Return all three regression aggregates, each aliased to its metric name."""
    return [metric(error).alias(name) for name, metric in ERROR_METRICS.items()]


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the positive-class F1 score from confusion matrix counts, or 0 where it is undefined."""
    return F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
