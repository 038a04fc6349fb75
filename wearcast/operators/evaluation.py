"""Metrics for reported predictions. Inputs have ``predicted_rul`` from any scorer and the true, capped ``rul``.

Reported predictions have one decimal place and range from 0 to the cap, so there are at most 1,251 distinct values
at the default cap, and a curve over them fits in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.defaults import BANDS, HORIZON
from wearcast.functions.errors import asymmetric_score, error_metrics, f1_score, rmse
from wearcast.functions.life import health_band, risk_of
from wearcast.operators.ranking import (
    compute_classifier_metrics,
    build_risk_curve,
    count_by_risk,
)
from wearcast.sources.workspace import materialise, create_small_dataframe

_ERROR_EXPR = "predicted_rul - rul AS error"


def compute_overall_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the count and error metrics of readings that have both a prediction and a label."""
    return scored.selectExpr(_ERROR_EXPR).agg(
        F.count("error").alias("n_rows"), *error_metrics(F.col("error"))
    )


def compute_errors_by_engine(scored: DataFrame) -> DataFrame:
    """Compute each engine's error metrics, number of overestimates and share of the total penalty."""
    error = F.col("error")
    engine_errors = materialise(
        scored.selectExpr("unit", _ERROR_EXPR)
        .groupBy("unit")
        .agg(
            F.count(error).alias("n_rows"),
            F.count_if(error > 0).alias("n_late"),
            rmse(error).alias("rmse"),
            asymmetric_score(error).alias("asymmetric_score"),
        )
        .filter("n_rows > 0")
    )
    total_penalty = F.lit(engine_errors.agg(F.sum("asymmetric_score")).first()[0]).cast(
        "double"
    )
    return engine_errors.withColumn(
        "score_share", F.try_divide("asymmetric_score", total_penalty)
    )


def compute_alarm_metrics(scored: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return one row of confusion counts, F1, ROC AUC and average precision, alarming on predictions <= ``horizon``."""
    metrics = compute_classifier_metrics(
        _build_alarm_curve(scored, horizon), F.col("risk") >= -horizon
    )
    return metrics.select("tp", "fp", "fn", "tn", "f1", "roc_auc", "average_precision")


def evaluate_alarm_thresholds(scored: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute ROC and precision-recall curves, thresholding at each distinct prediction. ``best`` flags the top F1."""
    global_window = Window.partitionBy()
    tp, fp = F.col("tp"), F.col("fp")
    return (
        _build_alarm_curve(scored, horizon)
        .withColumns(
            {
                "failing": F.max(tp).over(global_window),
                "healthy": F.max(fp).over(global_window),
            }
        )
        .select(
            (0.0 - F.col("risk")).alias("threshold"),
            tp,
            fp,
            (tp / (tp + fp)).alias("ppv"),
            F.try_divide(tp, "failing").alias("tpr"),
            F.try_divide(fp, "healthy").alias("fpr"),
            f1_score(tp, fp, F.col("failing") - tp).alias("f1"),
        )
        .withColumn(
            "best", F.row_number().over(Window.orderBy(F.desc("f1"), "threshold")) == 1
        )
    )


def compute_band_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count readings for each pair of true and predicted bands, along with their share of the true band."""
    band_cols = ["true_band", "predicted_band"]
    bands = scored.select(
        health_band(F.col("rul")), health_band(F.col("predicted_rul"))
    ).toDF(*band_cols)
    band_pairs = [(actual, predicted) for actual in BANDS for predicted in BANDS]
    return (
        create_small_dataframe(
            scored.sparkSession, band_pairs, "true_band string, predicted_band string"
        )
        .join(
            bands.groupBy(band_cols).agg(F.count("*").alias("n_rows")),
            band_cols,
            "left",
        )
        .fillna(0, "n_rows")
        .withColumn(
            "share",
            F.try_divide(
                "n_rows", F.sum("n_rows").over(Window.partitionBy("true_band"))
            ),
        )
    )


def _build_alarm_curve(scored: DataFrame, horizon: int) -> DataFrame:
    risks = scored.filter("rul IS NOT NULL").select(
        "rul", risk_of(F.col("predicted_rul")).alias("risk")
    )
    return build_risk_curve(
        count_by_risk(risks, horizons=[horizon]), horizons=[horizon]
    )
