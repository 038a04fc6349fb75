"""In-service fleet reports: engine health, risk and trends, maintenance queues, band counts and lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.life import probability_flag
from wearcast.functions.values import all_finite
from wearcast.models.lifetimes import compute_engine_ages, fit_weibull
from wearcast.models.logistic import fit_logistic, probability
from wearcast.operators import fleet
from wearcast.operators.engines import (
    build_fleet_report,
    score_engines_at_cycle,
    get_latest_readings,
)
from wearcast.operators.labels import is_usable, label_rul, with_targets
from wearcast.operators.neighbours import find_nearest_neighbours
from wearcast.operators.scoring import score
from wearcast.operators.timelines import fit_recent_trends
from wearcast.plans.forest import ensure_trained_forest
from wearcast.schema import FEATURES, SENSORS
from wearcast.sources.datasets import read_dataset, read_table, get_table_path
from wearcast.sources.saved_models import load_model
from wearcast.sources.store import Table
from wearcast.sources.workspace import make_unique_path, create_small_dataframe

# The age, in cycles, at which run-to-failure engines are compared with each other.
COMMON_AGE = 170


def run_fleet_report(
    spark: SparkSession, input_path: str, model_path: str | None, output_path: str
) -> DataFrame:
    """Build the fleet report with the saved model, falling back to the heuristic if there is none.

    Overwrites the previous report at ``output_path`` and returns the written rows.
    """
    report = build_fleet_report(
        read_dataset(spark, input_path, "reading_id"), load_model(spark, model_path)
    )
    return Table(spark, output_path).replace(report).read()


def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each in-service engine's history coverage and its latest heuristic prediction and health band."""
    readings_path = get_table_path(data_dir, "service_readings")
    return run_fleet_report(
        spark, readings_path, None, make_unique_path(spark, "fleet")
    ).drop("complete")


def fleet_health_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each in-service engine's latest prediction and health band using the saved forest model."""
    readings_path = get_table_path(data_dir, "service_readings")
    report = run_fleet_report(
        spark,
        readings_path,
        ensure_trained_forest(spark, data_dir),
        make_unique_path(spark, "fleet"),
    )
    return report.select(
        "unit", "last_cycle", "reading_id", "complete", "predicted_rul", "band"
    )


def fleet_health_at_cycle(
    spark: SparkSession, data_dir: str, cycle: int = COMMON_AGE
) -> DataFrame:
    """Report which run-to-failure engines were flagged for maintenance at the given cycle."""
    return score_engines_at_cycle(read_table(spark, data_dir, "telemetry"), cycle)


def maintenance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten running engines with the lowest predicted RUL at each site."""
    queue = fleet.get_most_urgent_engines(
        score(_load_latest_readings(spark, data_dir)),
        read_table(spark, data_dir, "failure_reports"),
    )
    return queue.select("unit", "site", "place", "cycle", "predicted_rul", "band")


def maintenance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each running engine's due date with the saved forest model, and count those due per site and week."""
    readings, failure_reports = (
        read_table(spark, data_dir, name)
        for name in ("service_readings", "failure_reports")
    )
    return fleet.forecast_due_dates(
        readings,
        failure_reports,
        load_model(spark, ensure_trained_forest(spark, data_dir)),
    )


def daily_fleet_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running engines per day and health band."""
    scored = score(read_table(spark, data_dir, "service_readings"))
    return fleet.count_daily_engines_by_band(
        scored, read_table(spark, data_dir, "failure_reports")
    )


def active_engines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct engine count per day and health band over a trailing 30-day window."""
    return fleet.approx_count_active_engines(
        score(read_table(spark, data_dir, "service_readings"))
    )


def degradation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each engine's degradation rate as the slope of its magnitude over the last 30 cycles."""
    return fit_recent_trends(read_table(spark, data_dir, "service_readings"))


def service_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each engine's probability of failure within 30 cycles with a logistic model fitted to the histories."""
    history = with_targets(
        label_rul(read_table(spark, data_dir, "telemetry"), cap=None).filter(
            is_usable()
        )
    )
    risk = probability(fit_logistic(history, FEATURES)).alias("probability")
    latest = _load_latest_readings(spark, data_dir).select(
        "unit", "cycle", "reading_id", risk
    )
    return latest.withColumn("flag", probability_flag(F.col("probability")))


def similar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest historical neighbours of each engine's latest reading, with their RUL."""
    latest = (
        _load_latest_readings(spark, data_dir)
        .filter(all_finite(SENSORS))
        .select("unit", "reading_id", *SENSORS)
    )
    history = label_rul(read_table(spark, data_dir, "telemetry")).filter(
        is_usable(features=SENSORS)
    )
    neighbours = find_nearest_neighbours(
        latest, history.select("row_no", "rul", *SENSORS), SENSORS, "unit", "row_no"
    )
    return neighbours.select("unit", "place", "reading_id", "row_no", "distance", "rul")


def lifetime_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to fleet lifetimes and report the B10 life (the age by which 10% of engines fail)."""
    failure_reports = read_table(spark, data_dir, "failure_reports")
    fit = fit_weibull(
        compute_engine_ages(
            read_table(spark, data_dir, "service_readings"), failure_reports
        )
    )
    schema = (
        "n_failed bigint, n_running bigint, shape double, scale double, b10_life double"
    )
    return create_small_dataframe(spark, [(*fit, fit.age_when_failed(0.1))], schema)


def _load_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_readings(
        read_table(spark, data_dir, "service_readings"), "reading_id"
    )
