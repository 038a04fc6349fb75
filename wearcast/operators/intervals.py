"""RUL prediction intervals, calibrated on the same model's errors for held-out engines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.defaults import RUL_CAP
from wearcast.functions.life import clamp, health_band, round_estimate


def with_prediction_intervals(
    predictions: DataFrame, held_out: DataFrame, percent: int = 90, cap: float = RUL_CAP
) -> DataFrame:
    """Add the ``band`` and the ``low`` and ``high`` interval bounds for each ``predicted_rul``.

    The interval covers the central ``percent`` of ``held_out`` errors in the same band, or the full range if the band
    has none. Errors are rounded to a tenth of a cycle and counted, so the window processes only a few thousand
    rows per band regardless of input size.
    """
    band = health_band(F.col("predicted_rul")).alias("band")
    band_window = Window.partitionBy("band")
    error_counts = (
        held_out.groupBy(
            band, round_estimate(F.expr("rul - predicted_rul")).alias("error")
        )
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(band_window.orderBy("error")),
                "total": F.sum("count").over(band_window),
            }
        )
    )
    # Safe to broadcast: one row per band.
    margins = error_counts.groupBy("band").agg(
        F.expr(
            f"min(if(200 * reached >= {100 - percent} * total, error, null)) AS below"
        ),
        F.expr(
            f"min(if(200 * reached >= {100 + percent} * total, error, null)) AS above"
        ),
    )
    bounds = (
        F.coalesce(
            round_estimate(clamp(F.col("predicted_rul") + F.col(margin), cap)),
            F.lit(float(default)),
        ).alias(bound)
        for bound, margin, default in (("low", "below", 0), ("high", "above", cap))
    )
    banded = predictions.select("*", band)
    return banded.join(F.broadcast(margins), "band", "left").select(
        *banded.columns, *bounds
    )
