"""Data preparation, training and evaluation for the linear and logistic baselines on labelled histories.

All reports share one train/test split: a quarter of the engines are held out and the rest are used for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.defaults import HORIZON, RUL_CAP, SEED, TEST_FRACTION
from wearcast.functions.errors import error_metrics, rmse
from wearcast.functions.life import (
    cap_rul,
    clamp,
    probability_flag,
    risk_of,
    within_horizon,
)
from wearcast.models.asymmetric import fit_asymmetric
from wearcast.models.baselines import (
    BaselineData,
    compare_on_folds,
    compare_on_holdout,
    evaluate_linear_by_engine,
    prepare_baseline_data,
)
from wearcast.models.linear import (
    fit_linear,
    solve_least_squares,
    select_features_forward,
)
from wearcast.models.logistic import compute_class_weights, fit_logistic, probability
from wearcast.operators.bootstrap import bootstrap_error_intervals
from wearcast.operators.labels import build_feature_array, with_targets
from wearcast.operators.moments import compute_moments
from wearcast.operators.ranking import (
    compute_classifier_metrics,
    build_risk_curve,
    count_by_risk,
)
from wearcast.operators.splits import split_engines
from wearcast.schema import get_features_by_prefix, get_unit_column
from wearcast.sources.datasets import read_dataset, read_table, get_table_path
from wearcast.sources.workspace import create_small_dataframe

FOLDS = 4
SWEEP_CAPS = (100, 125, 150)
SWEEP_HORIZONS = (15, 30, 45, 60)
STAGE_CYCLES = 25
CALIBRATION_BINS = 10
SELECTION_STEPS = 8


def run_comparison(
    spark: SparkSession, data_path: str, horizon: int = HORIZON, cap: int = RUL_CAP
) -> DataFrame:
    """Compare both baselines on labelled CSV or Parquet histories in either column naming convention."""
    labelled = read_dataset(spark, data_path)
    return compare_on_holdout(labelled, get_unit_column(labelled), horizon, cap)


def run_engine_evaluation(spark: SparkSession, data_path: str) -> DataFrame:
    """Fit the linear baseline to labelled CSV or Parquet histories and evaluate it per engine."""
    labelled = read_dataset(spark, data_path)
    return evaluate_linear_by_engine(labelled, get_unit_column(labelled))


def run_split(
    spark: SparkSession,
    data_path: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split CSV or Parquet histories into training and test sets, grouped by engine."""
    histories = read_dataset(spark, data_path)
    return split_engines(histories, get_unit_column(histories), test_share, seed)


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report classification metrics for both baselines and regression errors for the linear model."""
    return run_comparison(spark, get_table_path(data_dir, "labelled_telemetry"))


def grouped_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate both baselines over four folds grouped by engine, to show sensitivity to the split."""
    return compare_on_folds(read_table(spark, data_dir, "labelled_telemetry"), FOLDS)


def baseline_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's features, selected by prefix, and the targets of both baselines."""
    labelled = read_table(spark, data_dir, "labelled_telemetry")
    features = build_feature_array(get_features_by_prefix(labelled))
    return with_targets(labelled).select(
        "row_no", "unit_number", features, "fails_soon", "capped_rul"
    )


def engine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's train/test assignment and row count."""
    train, test = run_split(spark, get_table_path(data_dir, "labelled_telemetry"))
    combined = train.withColumn("held_out", F.lit(False)).unionByName(
        test.withColumn("held_out", F.lit(True))
    )
    return combined.groupBy("unit_number", "held_out").agg(F.count("*").alias("n_rows"))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance failing and healthy rows, using only the training engines."""
    return compute_class_weights(_load_baseline_data(spark, data_dir).train)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear RUL model and return its coefficients."""
    train, _, features = _load_baseline_data(spark, data_dir)
    return fit_linear(train, features, "capped_rul").terms(spark)


def linear_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's clamped, unrounded prediction for each test row, with its flag and risk score."""
    train, test, features = _load_baseline_data(spark, data_dir)
    prediction = clamp(fit_linear(train, features, "capped_rul").prediction()).alias(
        "predicted_rul"
    )
    predicted_rul = F.col("predicted_rul")
    return test.select("row_no", "unit_number", "capped_rul", prediction).withColumns(
        {"flag": within_horizon(predicted_rul), "risk": risk_of(predicted_rul)}
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's coefficients and objective, or no rows if the training set lacks a class."""
    train, _, features = _load_baseline_data(spark, data_dir)
    model = fit_logistic(train, features)
    if model is None:
        return create_small_dataframe(
            spark,
            [],
            "term string, coefficient double, objective double, n_train bigint",
        )
    objective = F.lit(model.objective).alias("objective")
    return model.log_odds.terms(spark).select(
        "term", "coefficient", objective, "n_train"
    )


def failure_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's failure probability and flag, or no rows if the training set lacks a class."""
    train, test, features = _load_baseline_data(spark, data_dir)
    model = fit_logistic(train, features)
    return (
        test.filter(F.lit(model is not None))
        .select(
            "row_no",
            "unit_number",
            "fails_soon",
            probability(model).alias("probability"),
        )
        .withColumn("flag", probability_flag(F.col("probability")))
    )


def asymmetric_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model that minimises the asymmetric penalty, and return its coefficients and training score."""
    train, _, features = _load_baseline_data(spark, data_dir)
    model, score = fit_asymmetric(train, features, "capped_rul")
    return model.terms(spark).select(
        "term", "coefficient", F.lit(score).alias("train_score"), "n_train"
    )


def cap_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model for each RUL cap and horizon. All caps are fitted in a single pass."""
    train, test, features = _load_baseline_data(spark, data_dir)
    targets = {f"rul_{cap}": cap_rul(F.col("rul"), cap) for cap in SWEEP_CAPS}
    moments = compute_moments(train.withColumns(targets), [*features, *targets])
    predictions = []
    for target_index, cap in enumerate(SWEEP_CAPS, start=len(features)):
        model = solve_least_squares(
            moments.select([*range(len(features)), target_index]), features
        )
        predictions.append(
            F.struct(
                F.lit(cap).alias("cap"),
                clamp(model.prediction(), cap).alias("estimate"),
            )
        )
    scored = test.select("rul", F.inline(F.array(*predictions)))
    errors = scored.groupBy("cap").agg(
        rmse(F.expr("estimate - least(rul, cap)")).alias("rmse")
    )
    risk_counts = count_by_risk(
        scored.withColumn("risk", risk_of(F.col("estimate"))), ["cap"], SWEEP_HORIZONS
    )
    curve = build_risk_curve(risk_counts, ["cap"], SWEEP_HORIZONS)
    param_grid = [(cap, horizon) for cap in SWEEP_CAPS for horizon in SWEEP_HORIZONS]
    return (
        create_small_dataframe(spark, param_grid, "cap int, horizon int")
        .join(errors, "cap", "left")
        .join(
            compute_classifier_metrics(
                curve, F.expr("-risk <= horizon"), ["cap", "horizon"]
            ),
            ["cap", "horizon"],
            "left",
        )
        .selectExpr("cap", "horizon", "rmse", "coalesce(f1, 0) AS f1", "roc_auc")
    )


def error_by_life_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's test errors, binned by actual RUL."""
    stage = (F.floor(F.col("capped_rul") / STAGE_CYCLES) * STAGE_CYCLES).alias("stage")
    return (
        linear_rul(spark, data_dir)
        .groupBy(stage)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("predicted_rul").alias("mean_prediction"),
            *error_metrics(F.expr("predicted_rul - capped_rul")),
        )
    )


def metric_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the linear model's test errors by resampling whole engines."""
    return bootstrap_error_intervals(
        linear_rul(spark, data_dir), F.expr("predicted_rul - capped_rul"), "unit_number"
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed failure rate of the test rows in each of ten equal-width probability bins."""
    bin_index = F.least(
        F.floor(F.col("probability") * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
    )
    bin_stats = (
        failure_probability(spark, data_dir)
        .groupBy(bin_index.cast("int").alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("fails_soon").alias("n_failing"),
            F.avg("probability").alias("mean_probability"),
            F.avg("fails_soon").alias("failure_rate"),
        )
    )
    global_window = Window.partitionBy()
    return (
        create_small_dataframe(
            spark, [(i,) for i in range(CALIBRATION_BINS)], "bin int"
        )
        .join(bin_stats, "bin", "left")
        .fillna(0, ["n_rows", "n_failing"])
        .withColumn("total_rows", F.sum("n_rows").over(global_window))
        .withColumn("total_failing", F.sum("n_failing").over(global_window))
    )


def sensor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear model's RMSE at each step of forward feature selection, in two passes over the data."""
    train, test, features = _load_baseline_data(spark, data_dir)
    steps = list(
        select_features_forward(
            compute_moments(train, [*features, "capped_rul"]), features, SELECTION_STEPS
        )
    )
    rmse_aggs = (
        rmse(clamp(model.prediction()) - F.col("capped_rul")) for model, _ in steps
    )
    test_errors = test.agg(F.array(*rmse_aggs)).first()[0]
    rows = [
        (step + 1, list(model.coefficients)[-1], train_rmse, test_errors[step])
        for step, (model, train_rmse) in enumerate(steps)
    ]
    return create_small_dataframe(
        spark, rows, "step int, feature string, train_rmse double, test_rmse double"
    )


def _load_baseline_data(spark: SparkSession, data_dir: str) -> BaselineData:
    return prepare_baseline_data(read_table(spark, data_dir, "labelled_telemetry"))
