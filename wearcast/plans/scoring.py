"""Batch scoring: what-if scenarios, raw readings in physical units, and updates to stored scores."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions import life
from wearcast.operators.incremental import ScoreStore, compute_batch_boundaries
from wearcast.operators.lookback import fill_outages
from wearcast.operators.partitions import repartition_if_small
from wearcast.operators.scaling import apply_scaler, fit_scaler
from wearcast.operators.scoring import get_model_features, score, score_what_ifs
from wearcast.plans.forest import load_saved_forest, ensure_trained_forest
from wearcast.schema import FEATURES
from wearcast.sources import files
from wearcast.sources.datasets import (
    read_dataset,
    read_histories,
    read_table,
    get_table_path,
)
from wearcast.sources.saved_models import load_model, save_model
from wearcast.sources.store import Table
from wearcast.sources.workspace import make_unique_path

MERGE_BATCHES = 3


def run_scenario_scoring(
    spark: SparkSession, input_path: str, model_path: str | None = None
) -> DataFrame:
    """Score what-if readings and assign health bands. Omitted features default to their nominal values."""
    model = load_model(spark, model_path)
    scored = score_what_ifs(read_dataset(spark, input_path, "scenario_id"), model)
    return scored.select("scenario_id", "predicted_rul", "band", "scorer")


def run_raw_scoring(
    spark: SparkSession, input_path: str, scale_path: str, model_path: str | None = None
) -> DataFrame:
    """Convert readings from physical units to z-scores, then score them and assign health bands.

    The first run saves the means and standard deviations at ``scale_path``. Later runs reuse them so that
    a batch of worn engines does not shift the baseline.
    """
    readings = read_histories(spark, input_path)
    scaler_table = Table(spark, scale_path)
    if not scaler_table.exists():
        scaler_table.replace(fit_scaler(readings))
    return score(
        apply_scaler(readings, scaler_table.read()), load_model(spark, model_path)
    )


def run_rescoring(
    spark: SparkSession, input_path: str, model_path: str | None, output_path: str
) -> DataFrame:
    """Rescore service readings with the current model, or the heuristic if none is saved, and overwrite the scores."""
    model = load_model(spark, model_path)
    readings = repartition_if_small(
        read_dataset(spark, input_path, "reading_id"), "reading_id"
    )
    scored = score(
        readings.select("reading_id", *get_model_features(model)).dropDuplicates(
            ["reading_id"]
        ),
        model,
    )
    return (
        Table(spark, output_path)
        .replace(scored.select("reading_id", "scorer", "predicted_rul", "band"))
        .read()
    )


def run_score_merge(
    spark: SparkSession,
    input_path: str,
    model_path: str | None,
    output_path: str,
    batches: int = MERGE_BATCHES,
) -> ScoreStore:
    """Upsert scores for service readings in batches ordered by ``received_at``. Reruns skip completed batches."""
    readings = read_dataset(spark, input_path)
    store = ScoreStore(spark, output_path, load_model(spark, model_path))
    input_fingerprint = files.fingerprint(spark, input_path)
    for start, end in pairwise(
        compute_batch_boundaries(readings, F.unix_micros("received_at"), batches)
    ):
        batch_filter = f"received_at >= timestamp_micros({start}) AND received_at < timestamp_micros({end})"
        store.merge(readings.filter(batch_filter), f"{input_fingerprint}-{start}-{end}")
    return store


def run_outage_filling(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Forward-fill service readings, write them to a table that any scoring job can read, and return the rows."""
    return (
        Table(spark, output_path)
        .replace(fill_outages(read_dataset(spark, input_path, "reading_id")))
        .read()
    )


def fill_sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per engine and cycle, with missing features forward-filled within each engine."""
    return run_outage_filling(
        spark,
        get_table_path(data_dir, "service_readings"),
        make_unique_path(spark, "filled"),
    )


def fallback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading with the heuristic. Flag and risk use the unrounded estimate; band uses the rounded one."""
    estimate = F.col("estimate")
    return (
        read_table(spark, data_dir, "telemetry")
        .select("row_no", "unit", "cycle", life.magnitude().alias("magnitude"))
        .withColumn("estimate", life.heuristic_rul(F.col("magnitude")))
        .withColumn("predicted_rul", life.round_estimate(estimate))
        .withColumns(
            {"flag": life.within_horizon(estimate), "risk": life.risk_of(estimate)}
        )
        .withColumn("band", life.health_band(F.col("predicted_rul")))
        .drop("estimate")
    )


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heuristic prediction and health band for each manually entered scenario."""
    return run_scenario_scoring(spark, get_table_path(data_dir, "scenarios"))


def score_scenarios_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's prediction and health band for each manually entered scenario."""
    return run_scenario_scoring(
        spark,
        get_table_path(data_dir, "scenarios"),
        ensure_trained_forest(spark, data_dir),
    )


def score_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw readings to z-scores and add the heuristic prediction and health band."""
    scored = run_raw_scoring(
        spark,
        get_table_path(data_dir, "raw_readings"),
        make_unique_path(spark, "scale"),
    )
    return scored.select("row_no", "unit", "cycle", *FEATURES, "predicted_rul", "band")


def merge_scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored score for each engine and cycle after upserting new, late and corrected readings."""
    store = run_score_merge(
        spark,
        get_table_path(data_dir, "service_readings"),
        None,
        make_unique_path(spark, "scores"),
    )
    return store.scores.read().drop("received_at")


def model_swap_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading's score before and after the forest is published, flagging health band changes."""
    folder = make_unique_path(spark, "swap")

    def rescore(suffix: str) -> DataFrame:
        scores = run_rescoring(
            spark,
            get_table_path(data_dir, "service_readings"),
            f"{folder}/model",
            f"{folder}/scores",
        )
        return scores.toDF(
            "reading_id", f"scorer_{suffix}", f"rul_{suffix}", f"band_{suffix}"
        )

    before = rescore("before")
    save_model(spark, load_saved_forest(spark, data_dir), f"{folder}/model")
    joined = before.join(rescore("after"), "reading_id")
    return joined.withColumn("band_changed", F.expr("band_before != band_after")).drop(
        "band_before", "band_after"
    )
