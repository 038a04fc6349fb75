"""Remaining useful life (RUL) expressions: labels, the untrained heuristic, flags and health bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearcast.defaults import (
    BANDS,
    HORIZON,
    INSPECTION_THRESHOLD,
    MAINTENANCE_THRESHOLD,
    PROBABILITY_THRESHOLD,
    RUL_CAP,
)
from wearcast.functions.values import quoted
from wearcast.schema import FEATURES


def cap_rul(rul: Column, cap: int = RUL_CAP) -> Column:
    """Apply an upper bound to an RUL label. Null and negative labels are unchanged."""
    return F.when((rul > cap) & ~F.isnan(rul), cap).otherwise(rul)


def clamp(estimate: Column, cap: float = RUL_CAP) -> Column:
    """Clamp an estimate to ``[0, cap]``. Return null for null or NaN."""
    return F.when(
        estimate <= float("inf"),
        F.greatest(F.lit(0.0), F.least(estimate, F.lit(float(cap)))),
    )


def round_estimate(estimate: Column) -> Column:
    """Round to one decimal place, half to even.

    ``bround`` rounds the decimal representation of a double, so it resolves some near-ties differently from
    array libraries. Scaling by ten before rounding matches their results.
    """
    return F.rint(estimate * 10) / 10


def magnitude(features: Sequence[str] = FEATURES) -> Column:
    """Measure a reading's deviation from normal as its mean absolute z-score, ignoring null and NaN."""
    quoted_names = [quoted(name) for name in features]
    sum_sql = " + ".join(
        f"abs(nanvl(coalesce({name}, 0D), 0D))" for name in quoted_names
    )
    count_sql = " + ".join(
        f"if({name} <= double('inf'), 1D, 0D)" for name in quoted_names
    )
    return F.expr(f"try_divide({sum_sql}, {count_sql})")


def heuristic_rul(wear: Column, cap: float = RUL_CAP) -> Column:
    """Return the unrounded heuristic RUL, which decays exponentially from the cap as the magnitude grows.

    The magnitude is never negative, so the result lies in ``[0, cap]`` without clamping.
    """
    return F.exp(-wear) * cap


def heuristic_estimate(
    features: Sequence[str] = FEATURES, cap: float = RUL_CAP
) -> Column:
    """Return a reading's heuristic RUL rounded for output, or null if all features are missing."""
    return round_estimate(heuristic_rul(magnitude(features), cap))


def within_horizon(rul: Column, horizon: float = HORIZON) -> Column:
    """Return 1 if an actual or predicted RUL is at most the horizon, otherwise 0 (including for null)."""
    return F.when(rul <= horizon, 1).otherwise(0)


def probability_flag(
    probability: Column, threshold: float = PROBABILITY_THRESHOLD
) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null for a null probability."""
    return (probability >= threshold).cast("int")


def risk_of(estimate: Column) -> Column:
    """Convert an RUL estimate to a risk score where higher is riskier. Zero maps to 0.0, not -0.0."""
    return F.lit(0.0) - estimate


def health_band(
    rul: Column,
    maintenance_below: float = MAINTENANCE_THRESHOLD,
    inspection_below: float = INSPECTION_THRESHOLD,
) -> Column:
    """Map an RUL to its health band. A missing RUL maps to null, never to healthy."""
    maintenance, inspection, healthy = BANDS
    return (
        F.when(rul < maintenance_below, maintenance)
        .when(rul < inspection_below, inspection)
        .when(rul <= float("inf"), healthy)
    )
