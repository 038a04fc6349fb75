"""Standardisation of readings from physical units to the z-scores that the scorers expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.values import all_finite, double_sql, finite_sql
from wearcast.schema import FEATURES, require_columns


def fit_scaler(readings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row per feature with the count, ``mean`` and sample standard ``deviation`` of its finite values."""
    features_df = require_columns(readings, features).select(*features)
    # Shift by an actual reading before summing to preserve precision for features with a large mean and tiny variance.
    offsets = [
        double_sql(value)
        for value in features_df.filter(all_finite(features)).first()
        or [0] * len(features)
    ]
    shifted = features_df.selectExpr(
        *(
            f"{finite_sql(name)} - {offset} AS {name}"
            for name, offset in zip(features, offsets)
        )
    )
    stats_sql = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS n_values, {offset} + avg({name}) AS mean, "
        f"stddev_samp({name}) AS deviation)"
        for name, offset in zip(features, offsets)
    )
    return shifted.selectExpr(f"array({stats_sql}) AS features").selectExpr(
        "inline(features)"
    )


def apply_scaler(readings: DataFrame, scaler_stats: DataFrame) -> DataFrame:
    """Replace each feature listed in ``scaler_stats`` with its z-score.

    Non-finite values become null, and zero-variance features become 0.
    """
    z_scores = {}
    for name, mean, stddev in scaler_stats.select(
        "feature", "mean", "deviation"
    ).collect():
        value_sql = finite_sql(name)
        z_score_sql = f"({value_sql} - {double_sql(mean)}) / {double_sql(stddev)}"
        z_scores[name] = F.expr(
            z_score_sql if stddev else f"if({value_sql} IS NULL, null, 0D)"
        )
    return require_columns(readings, z_scores).withColumns(z_scores)
