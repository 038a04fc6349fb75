"""Random forest lifecycle: training, retraining, tuning, evaluation and explanation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.errors import ERROR_METRICS, mae, rmse
from wearcast.functions.life import clamp, heuristic_estimate
from wearcast.functions.values import quoted
from wearcast.models.explanations import explain_predictions
from wearcast.models.forest import (
    ForestSettings,
    feature_importance,
    fit_forest,
    tune_forest,
)
from wearcast.models.linear import solve_least_squares
from wearcast.operators.engines import get_latest_readings
from wearcast.operators.evaluation import compute_errors_by_engine
from wearcast.operators.intervals import with_prediction_intervals
from wearcast.operators.labels import (
    build_feature_array,
    is_usable,
    label_from_reports,
    label_rul,
    log_unusable_rows,
)
from wearcast.operators.lookback import with_recent_history
from wearcast.operators.moments import compute_moments
from wearcast.operators.partitions import repartition_if_small
from wearcast.operators.scoring import get_model_features, predict_rul
from wearcast.operators.splits import sides, with_holdout
from wearcast.schema import (
    FEATURES,
    drop_constant_channels,
    get_features_except,
    get_candidate_features,
    require_columns,
)
from wearcast.sources import files
from wearcast.sources.datasets import (
    read_dataset,
    read_histories,
    read_table,
    get_table_path,
    build_cast_sql,
)
from wearcast.sources.saved_models import (
    has_model,
    load_model,
    read_forest_nodes,
    save_model,
)
from wearcast.sources.workspace import (
    get_application_folder,
    materialise,
    make_unique_path,
    create_small_dataframe,
)


class Training(NamedTuple):
    """The rows used to train a forest and the number of unusable rows excluded."""

    rows: DataFrame
    n_unusable: int


class _Trial(NamedTuple):
    model: PipelineModel
    train: DataFrame
    tested: DataFrame


def build_training_rows(
    histories: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Return the labelled rows that are usable for training. Features default to all non-constant channels.

    Excluded rows still count towards their engine's lifetime.
    """
    pruned = drop_constant_channels(require_columns(histories, features or FEATURES))
    features = features or get_features_except(pruned)
    string_columns = [
        name for name, dtype in pruned.dtypes if name in features and dtype == "string"
    ]
    numeric = pruned.withColumns(
        {name: F.expr(build_cast_sql(name, "double")) for name in string_columns}
    )
    return label_rul(numeric).filter(is_usable(features=features))


def run_training(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
    all_columns: bool = False,
) -> Training:
    """Train the forest on all usable rows of CSV or Parquet histories and save it, overwriting any existing model.

    With ``all_columns``, use every column except identifiers, labels and constant channels as a feature.
    """
    histories = read_histories(spark, data_path)
    features = (
        get_candidate_features(histories)
        if all_columns
        else get_features_except(require_columns(histories))
    )
    # Take the usable row count from the fit to avoid an extra scan of every feature column.
    rows = _prepare_single_fit_rows(histories, features)
    n_rows = histories.count()
    model = fit_forest(rows, features, settings, n_rows=n_rows)
    n_unusable = log_unusable_rows(n_rows, model.stages[-1].n_rows)
    save_model(spark, model, model_path)
    return Training(rows, n_unusable)


def run_retraining(
    spark: SparkSession,
    data_path: str,
    readings_path: str,
    reports_path: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Retrain on the histories plus in-service failures, overwrite the model and return the training rows."""
    histories = build_training_rows(
        repartition_if_small(read_histories(spark, data_path), "row_no")
    )
    readings = read_dataset(spark, readings_path, "reading_id").filter(is_usable())
    failed = label_from_reports(readings, read_dataset(spark, reports_path))
    rows = histories.selectExpr(
        "'telemetry' AS source", "row_no AS row_id", "unit", "rul", *FEATURES
    ).unionByName(
        failed.selectExpr(
            "'service' AS source", "reading_id AS row_id", "unit", "rul", *FEATURES
        ).distinct()
    )
    rows = materialise(rows)
    save_model(
        spark,
        fit_forest(rows, FEATURES, settings, row_key=["source", "row_id"]),
        model_path,
    )
    return rows


def run_tuning(
    spark: SparkSession, data_path: str, model_path: str, **search
) -> DataFrame:
    """Tune hyperparameters, refit the best model on all rows and save it. Return the results for every candidate.

    ``search`` overrides the parameter ranges and the number of folds used by ``tune_forest``.
    """
    histories = repartition_if_small(read_histories(spark, data_path), "row_no")
    features = get_features_except(histories)
    rows = _materialise_training_columns(build_training_rows(histories), features)
    best, cv_errors = tune_forest(rows, features, **search)
    save_model(spark, fit_forest(rows, features, best), model_path)
    results = [
        (cfg.trees, cfg.depth, cfg.leaf_size, error, cfg == best)
        for cfg, error in cv_errors.items()
    ]
    return create_small_dataframe(
        spark,
        results,
        "trees int, depth int, leaf_size int, cv_rmse double, chosen boolean",
    )


def get_forest_path(spark: SparkSession, data_dir: str, kind: str = "forest") -> str:
    """Return the application-scoped model path, keyed by ``kind`` and the current telemetry fingerprint."""
    return get_application_folder(
        spark,
        f"{kind}-{files.fingerprint(spark, get_table_path(data_dir, 'telemetry'))}",
    )


def ensure_trained_forest(spark: SparkSession, data_dir: str) -> str:
    """Return the path from ``get_forest_path``, training the forest first if no model is saved there."""
    path = get_forest_path(spark, data_dir)
    if not has_model(spark, path):
        run_training(spark, get_table_path(data_dir, "telemetry"), path)
    return path


def load_saved_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Load the saved forest for a data folder, training it first if needed."""
    return load_model(spark, ensure_trained_forest(spark, data_dir))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's engine, target and ordered feature array, with feature names in column metadata."""
    rows = build_training_rows(read_table(spark, data_dir, "telemetry"))
    return rows.select(
        "row_no", "unit", build_feature_array(get_features_except(rows)), "rul"
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then return the reloaded model's prediction for each training row."""
    path = get_forest_path(spark, data_dir)
    rows = run_training(spark, get_table_path(data_dir, "telemetry"), path).rows
    return predict_rul(rows, load_model(spark, path)).select(
        "row_no", "unit", "cycle", "rul", "predicted_rul"
    )


def retrain_with_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with in-service failures, then return the new model's prediction for each training row."""
    input_paths = (
        get_table_path(data_dir, name)
        for name in ("telemetry", "service_readings", "failure_reports")
    )
    path = get_forest_path(spark, data_dir, "retrained-forest")
    rows = run_retraining(spark, *input_paths, path)
    return predict_rul(rows, load_model(spark, path)).select(
        "source", "row_id", "unit", "rul", "predicted_rul"
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE of each hyperparameter combination, flagging the one chosen and saved."""
    return run_tuning(
        spark,
        get_table_path(data_dir, "telemetry"),
        make_unique_path(spark, "tuned-forest"),
    )


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forest predictions for held-out engines, with the overall RMSE and MAE on every row."""
    predictions = _evaluate_on_holdout(spark, data_dir, refit=True).tested
    return _with_overall_metrics(
        predictions.select("row_no", "unit", "rul", "predicted_rul"), rmse, mae
    )


def train_history_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest with each sensor's rolling level and trend as extra features, and evaluate on held-out engines."""
    histories = drop_constant_channels(
        with_holdout(read_table(spark, data_dir, "telemetry"))
    )
    enriched = with_recent_history(histories).drop("n_window")
    enriched = materialise(
        enriched.fillna(
            0.0, [name for name in enriched.columns if name.startswith("slope_")]
        )
    )
    features = get_candidate_features(enriched.drop("held_out"))
    train, test = sides(
        _materialise_training_columns(
            build_training_rows(enriched, features), features, "held_out"
        )
    )
    path = get_forest_path(spark, data_dir, "history-forest")
    save_model(spark, fit_forest(train, features), path)
    model = load_model(spark, path)
    n_features = F.lit(len(get_model_features(model))).alias("n_features")
    scored = predict_rul(test, model).select(
        "row_no", "unit", "cycle", "rul", n_features, "predicted_rul"
    )
    return _with_overall_metrics(scored, rmse)


def rul_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90% prediction intervals for in-service engines and for the held-out rows used for calibration."""
    holdout_result = _evaluate_on_holdout(spark, data_dir)
    held_out = materialise(
        holdout_result.tested.selectExpr(
            "row_no AS row_id", "unit", "rul", "predicted_rul"
        )
    )
    latest = get_latest_readings(
        read_table(spark, data_dir, "service_readings"), "reading_id"
    )
    service_predictions = predict_rul(latest, holdout_result.model).filter("complete")
    estimates = held_out.selectExpr("'held_out' AS source", "*").unionByName(
        service_predictions.selectExpr(
            "'service' AS source", "reading_id AS row_id", "unit", "predicted_rul"
        ),
        allowMissingColumns=True,
    )
    return with_prediction_intervals(estimates, held_out)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error metrics for the constant, heuristic, linear and forest models on the same held-out engines."""
    _, train, predictions = _evaluate_on_holdout(spark, data_dir)
    moments = compute_moments(train, [*FEATURES, "rul"])
    estimates = {
        "constant": F.lit(float(moments.mean[-1])),
        "heuristic": heuristic_estimate(),
        "linear": clamp(solve_least_squares(moments, FEATURES).prediction()),
        "forest": F.col("predicted_rul"),
    }
    errors = predictions.select(
        *(
            (estimate - F.col("rul")).alias(model)
            for model, estimate in estimates.items()
        )
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.count("*").alias("n_test"),
            *(metric(F.col(model)).alias(model) for model in estimates),
        )
        for name, metric in ERROR_METRICS.items()
    ]
    return errors.agg(F.array(*metric_structs).alias("lines")).select(F.inline("lines"))


def forest_service_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's errors for each engine that failed in service. None were in its training data."""
    readings = read_table(spark, data_dir, "service_readings").select(
        "reading_id", "unit", "cycle", *FEATURES
    )
    failed = label_from_reports(
        readings, read_table(spark, data_dir, "failure_reports")
    ).distinct()
    return compute_errors_by_engine(
        predict_rul(failed, load_saved_forest(spark, data_dir))
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved forest's features by importance."""
    return feature_importance(spark, load_saved_forest(spark, data_dir))


def forest_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions, in cycles, to the latest prediction for each in-service engine."""
    path = ensure_trained_forest(spark, data_dir)
    key = ["unit", "cycle", "reading_id"]
    latest = get_latest_readings(
        read_table(spark, data_dir, "service_readings"), "reading_id"
    ).select(*key, *FEATURES)
    return explain_predictions(
        materialise(latest),
        load_model(spark, path),
        read_forest_nodes(spark, path),
        key,
    )


def _evaluate_on_holdout(
    spark: SparkSession, data_dir: str, refit: bool = False
) -> _Trial:
    """Return a forest fitted on the training split, the training rows and the predictions for held-out engines.

    The model is saved and reused within this application unless ``refit`` is set.
    """
    histories = with_holdout(read_table(spark, data_dir, "telemetry"))
    train, test = sides(_prepare_single_fit_rows(histories, FEATURES, "held_out"))
    path = get_forest_path(spark, data_dir, "held-out-forest")
    if refit or not has_model(spark, path):
        save_model(spark, model := fit_forest(train), path)
    else:
        model = load_model(spark, path)
    return _Trial(model, train, predict_rul(test, model))


def _prepare_single_fit_rows(
    histories: DataFrame, features: Sequence[str], *also: str
) -> DataFrame:
    """Prepare training rows for a single fit, which scans them a few times before binning.

    Parquet input with enough partitions to use all cores is re-read on each scan, which is cheaper than materialising
    a copy many times its size. Input that needs parsing or repartitioning is materialised once.
    """
    partitioned = repartition_if_small(histories, "row_no")
    rows = build_training_rows(partitioned, features)
    input_files = histories.inputFiles()
    if (
        partitioned is histories
        and input_files
        and all(path.endswith(".parquet") for path in input_files)
    ):
        return _select_training_columns(rows, features, *also)
    return _materialise_training_columns(rows, features, *also)


def _materialise_training_columns(
    rows: DataFrame, features: Sequence[str], *also: str
) -> DataFrame:
    """Materialise labelled rows with only the columns needed for counting, fitting and scoring."""
    return materialise(_select_training_columns(rows, features, *also))


def _select_training_columns(
    rows: DataFrame, features: Sequence[str], *also: str
) -> DataFrame:
    return rows.select("row_no", "unit", "cycle", "rul", *also, *map(quoted, features))


def _with_overall_metrics(
    scored: DataFrame, *metrics: Callable[[Column], Column]
) -> DataFrame:
    """Compute each error metric over all rows and add it as a constant column."""
    scored = materialise(scored)
    overall = scored.agg(
        *(
            metric(F.expr("predicted_rul - rul")).alias(metric.__name__)
            for metric in metrics
        )
    ).first()
    return scored.withColumns(
        {name: F.lit(value).cast("double") for name, value in overall.asDict().items()}
    )
