"""Backtests of the heuristic on run-to-failure histories, the baseline that any trained model must beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.functions.life import magnitude
from wearcast.operators import evaluation, timelines
from wearcast.operators.labels import label_rul
from wearcast.operators.ranking import approx_auc_metrics
from wearcast.operators.scoring import predict_rul
from wearcast.sources.datasets import read_table
from wearcast.sources.workspace import create_small_dataframe

RANKING_HORIZONS = (15, 30, 45, 60)
REPLACEMENT_AGES = (125, 150, 175, 200)
REMOVAL_THRESHOLDS = (20, 30, 40, 60)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heuristic's RMSE, MAE and asymmetric score over all readings."""
    return evaluation.compute_overall_errors(_load_labelled_scores(spark, data_dir))


def error_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heuristic's error metrics per engine, with each engine's share of the total penalty."""
    return evaluation.compute_errors_by_engine(_load_labelled_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heuristic's confusion counts, F1 and exact AUC metrics for failure within 30 cycles."""
    return evaluation.compute_alarm_metrics(_load_labelled_scores(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every possible alarm threshold."""
    return evaluation.evaluate_alarm_thresholds(_load_labelled_scores(spark, data_dir))


def band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted and actual health bands."""
    return evaluation.compute_band_confusion_matrix(
        _load_labelled_scores(spark, data_dir)
    )


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the unrounded magnitude's ROC-AUC and average precision at four horizons."""
    risks = read_table(spark, data_dir, "telemetry").select(
        "row_no", "unit", "cycle", magnitude().alias("risk")
    )
    auc_metrics = approx_auc_metrics(
        label_rul(risks, cap=None).filter("rul IS NOT NULL"), RANKING_HORIZONS
    )
    horizons = create_small_dataframe(
        spark, [(horizon,) for horizon in RANKING_HORIZONS], "horizon int"
    )
    return horizons.join(auc_metrics, "horizon", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def band_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each engine's history into episodes of consecutive cycles in the same health band."""
    return timelines.find_band_episodes(_load_scored_telemetry(spark, data_dir))


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time to failure of each engine's first and first sustained maintenance warnings."""
    return timelines.compute_warning_lead_times(_load_scored_telemetry(spark, data_dir))


def maintenance_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failures and wasted cycles under fixed-age and predictive removal policies."""
    return timelines.backtest_policies(
        _load_scored_telemetry(spark, data_dir), REPLACEMENT_AGES, REMOVAL_THRESHOLDS
    )


def _load_scored_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score telemetry up front, so joins and shuffles carry one prediction instead of 16 features."""
    return predict_rul(read_table(spark, data_dir, "telemetry")).select(
        "row_no", "unit", "cycle", "predicted_rul"
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_rul(
        _load_scored_telemetry(spark, data_dir),
        source=read_table(spark, data_dir, "telemetry"),
    )
