"""Backfills that run the streaming jobs to completion over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.plans.forest import load_saved_forest
from wearcast.schema import FAILURE_REPORT_SCHEMA, READING_SCHEMA, UPLOAD_SCHEMA
from wearcast.sources.datasets import read_table, get_table_path
from wearcast.sources.workspace import make_unique_path
from wearcast.streaming import monitoring, scoring
from wearcast.streaming.feeds import replay


def stream_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated service readings with the heuristic's prediction and health band."""
    job = scoring.score_feed(
        _replay_readings(spark, data_dir), make_unique_path(spark, "scores")
    )
    return job.catch_up().drop("complete", "scorer")


def stream_score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated service readings with the saved forest's prediction and health band."""
    model = load_saved_forest(spark, data_dir)
    job = scoring.score_feed(
        _replay_readings(spark, data_dir), make_unique_path(spark, "scores"), model
    )
    return job.catch_up().drop("site", "remark", "scorer")


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export or quarantine every upload and return the upload ledger."""
    uploads_df = _replay_table(spark, data_dir, "uploads", UPLOAD_SCHEMA)
    return (
        scoring.score_upload_stream(uploads_df, make_unique_path(spark, "uploads"))
        .catch_up()
        .drop("file_name")
    )


def stream_failure_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of each prediction in the 30 days before a reported failure."""
    reports_df = _replay_table(
        spark, data_dir, "failure_reports", FAILURE_REPORT_SCHEMA
    )
    readings_df = _replay_readings(spark, data_dir)
    backlog_df = read_table(spark, data_dir, "service_readings")
    return scoring.join_failure_reports(
        readings_df, reports_df, make_unique_path(spark, "errors"), backlog=backlog_df
    ).catch_up()


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear RUL model's coefficients after the final micro-batch of labelled readings."""
    job = scoring.refit_linear(
        _replay_table(spark, data_dir, "labelled_telemetry"),
        make_unique_path(spark, "linear"),
    )
    return job.catch_up().select("term", "coefficient", "n_train")


def stream_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's latest prediction and health band, and its mean prediction over the last five cycles."""
    job = monitoring.track_health(
        _replay_readings(spark, data_dir), make_unique_path(spark, "health")
    )
    return job.catch_up().drop("recent")


def stream_maintenance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per engine with three consecutive cycles below the maintenance threshold."""
    return monitoring.raise_alerts(
        _replay_readings(spark, data_dir), make_unique_path(spark, "alerts")
    ).catch_up()


def stream_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by health band, site and measurement date."""
    return monitoring.count_bands(
        _replay_readings(spark, data_dir), make_unique_path(spark, "bands")
    ).catch_up()


def stream_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's sensor drift from the expected z-score scale over sliding seven-day windows."""
    return monitoring.monitor_sensor_drift(
        _replay_readings(spark, data_dir), make_unique_path(spark, "drift")
    ).catch_up()


def _replay_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_table(spark, data_dir, "service_readings", READING_SCHEMA)


def _replay_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    return replay(spark, get_table_path(data_dir, name), schema)
