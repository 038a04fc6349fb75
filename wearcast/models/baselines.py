"""Compare two failure prediction baselines: a logistic classifier and a linear remaining useful life (RUL) regressor.

The regressor is evaluated as a classifier by flagging predictions within the horizon. Both models use the same
training and test engines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import (
    HORIZON,
    PROBABILITY_THRESHOLD,
    RUL_CAP,
    SEED,
    TEST_FRACTION,
)
from wearcast.functions.errors import ERROR_METRICS, error_metrics, rmse
from wearcast.functions.life import clamp, risk_of
from wearcast.models.linear import fit_linear, solve_least_squares
from wearcast.models.logistic import fit_logistic, probability
from wearcast.operators.labels import is_usable, log_unusable_rows, with_targets
from wearcast.operators.moments import Moments, compute_moments_by_fold
from wearcast.operators.ordering import number_rows
from wearcast.operators.partitions import run_concurrently
from wearcast.operators.ranking import (
    compute_classifier_metrics,
    build_risk_curve,
    count_by_risk,
)
from wearcast.operators.splits import sides, with_folds, with_holdout
from wearcast.schema import get_features_by_prefix, require_columns
from wearcast.sources.workspace import cached, materialise, create_small_dataframe

LOGISTIC = "LOGISTIC"
LINEAR = "LINEAR->flag"


class BaselineData(NamedTuple):
    """Usable train and test rows with classification and regression targets, plus the feature column names."""

    train: DataFrame
    test: DataFrame
    features: list[str]


def prepare_baseline_data(
    labelled_df: DataFrame,
    unit_col: str = "unit_number",
    horizon: int = HORIZON,
    cap: int = RUL_CAP,
) -> BaselineData:
    """Split labelled histories into train and test sets by engine, keeping rows with a label and finite features."""
    features = _features(labelled_df, unit_col)
    usable_df = with_holdout(labelled_df, unit_col).filter(
        is_usable([unit_col, "rul"], features)
    )
    return BaselineData(*sides(with_targets(usable_df, horizon, cap)), features)


def compare_on_holdout(
    labelled_df: DataFrame,
    unit_col: str = "unit_number",
    horizon: int = HORIZON,
    cap: int = RUL_CAP,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate both models on a single holdout split and return one row of metrics per model."""
    with cached(_select_model_columns(labelled_df, unit_col)) as df:
        folds_df = with_holdout(df, unit_col, test_fraction, seed).withColumn(
            "fold", F.expr("int(NOT held_out)")
        )
        return _compare_models(folds_df, [0], unit_col, horizon, cap).drop("fold")


def compare_on_folds(
    labelled_df: DataFrame,
    n_folds: int,
    unit_col: str = "unit_number",
    horizon: int = HORIZON,
    cap: int = RUL_CAP,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate both models and return one row of metrics per model and non-empty fold."""
    with cached(_select_model_columns(labelled_df, unit_col)) as df:
        return _compare_models(
            with_folds(df, n_folds, unit_col, seed), None, unit_col, horizon, cap
        )


def evaluate_linear_by_engine(
    labelled_df: DataFrame,
    unit_col: str = "unit_number",
    horizon: int = HORIZON,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Return each engine's train/test assignment and linear model RMSE, numbered by ascending engine id.

    Engine ids may be any orderable type and labels may be fractional. Only ``last_cycle`` includes unusable rows.
    """
    features = _features(labelled_df, unit_col)
    with cached(
        _select_model_columns(
            require_columns(labelled_df, ["cycle"]), unit_col, "cycle"
        )
    ) as df:
        prepared_df = with_targets(
            with_holdout(df.dropna(subset=unit_col), unit_col), horizon, cap
        )
        prepared_df = prepared_df.withColumn("usable", is_usable(["rul"], features))
        model = fit_linear(
            prepared_df.filter("usable AND NOT held_out"), features, "capped_rul"
        )
        target = F.when(F.col("usable"), F.col("capped_rul"))
        engine_metrics = materialise(
            prepared_df.groupBy(F.col(unit_col).alias("unit")).agg(
                F.max("cycle").alias("last_cycle"),
                F.max("held_out").alias("held_out"),
                F.count_if("usable").alias("n_rows"),
                F.expr("count_if(usable AND fails_soon = 1) AS n_failing"),
                F.avg(target).alias("mean_target"),
                rmse(clamp(model.prediction(), cap) - target).alias("rmse"),
            )
        )
    return number_rows(engine_metrics, [], ["unit"]).select(
        "unit", "place", *engine_metrics.columns[1:]
    )


def _select_model_columns(
    labelled_df: DataFrame, unit_col: str, *extra_cols: str
) -> DataFrame:
    """Select the columns needed to split, train and evaluate. Caching the result lets them share one input scan."""
    return labelled_df.select(
        unit_col, "rul", *extra_cols, *_features(labelled_df, unit_col)
    )


def _features(labelled_df: DataFrame, unit_col: str) -> list[str]:
    features = get_features_by_prefix(require_columns(labelled_df, [unit_col, "rul"]))
    if not features:
        raise ValueError("the labelled histories have no sensor or setting columns")
    return features


def _compare_models(
    folds_df: DataFrame,
    test_folds: Sequence[int] | None,
    unit_col: str,
    horizon: int,
    cap: int,
) -> DataFrame:
    """Return both models' metrics for each of ``test_folds``, or for every non-empty fold if it is None."""
    spark = folds_df.sparkSession
    features = _features(folds_df, unit_col)
    prepared_df = with_targets(folds_df, horizon, cap).withColumn(
        "usable", is_usable([unit_col, "rul"], features)
    )
    counts = (
        prepared_df.groupBy("fold", "usable", "fails_soon")
        .agg(F.count("*").alias("n"))
        .collect()
    )
    log_unusable_rows(
        sum(row.n for row in counts), sum(row.n for row in counts if row.usable)
    )
    test_folds = (
        sorted({row.fold for row in counts} - {None})
        if test_folds is None
        else test_folds
    )
    usable_df = prepared_df.filter("usable")
    moments_by_fold = compute_moments_by_fold(usable_df, [*features, "capped_rul"])

    def predict_fold(fold: int) -> DataFrame:
        train_moments = (
            moments for fold_id, moments in moments_by_fold.items() if fold_id != fold
        )
        linear = solve_least_squares(
            sum(train_moments, Moments.empty(len(features) + 1)), features
        )
        train_counts = [row for row in counts if row.usable and row.fold != fold]
        class_sizes = [
            sum(row.n for row in train_counts if row.fails_soon == label)
            for label in (0, 1)
        ]
        logistic = fit_logistic(
            usable_df.filter(F.col("fold") != fold), features, class_sizes=class_sizes
        )
        return usable_df.filter(F.col("fold") == fold).select(
            F.lit(fold).alias("fold"),
            "rul",
            "capped_rul",
            probability(logistic).alias("probability"),
            clamp(linear.prediction(), cap).alias("estimate"),
        )

    predictions = materialise(
        reduce(
            DataFrame.unionByName,
            run_concurrently(spark, predict_fold, test_folds or [0]),
        )
    )
    fold_model_pairs = [
        (fold, model) for fold in test_folds for model in (LOGISTIC, LINEAR)
    ]
    return _compute_model_metrics(
        create_small_dataframe(spark, fold_model_pairs, "fold int, model string"),
        predictions,
        horizon,
    )


def _compute_model_metrics(
    fold_model_pairs: DataFrame, predictions: DataFrame, horizon: int
) -> DataFrame:
    key_cols = ["fold", "model"]
    estimate = F.col("estimate")
    logistic_df = predictions.select(
        "fold",
        "rul",
        F.lit(LOGISTIC).alias("model"),
        F.col("probability").alias("risk"),
    )
    linear_df = predictions.select(
        "fold",
        "rul",
        F.lit(LINEAR).alias("model"),
        risk_of(estimate).alias("risk"),
        (estimate - F.col("capped_rul")).alias("error"),
    )
    combined_df = logistic_df.unionByName(linear_df, allowMissingColumns=True)
    errors = combined_df.groupBy(key_cols).agg(
        F.count("*").alias("n_test"), *error_metrics(F.col("error"))
    )
    is_flagged = F.col("risk") >= F.when(
        F.col("model") == LOGISTIC, PROBABILITY_THRESHOLD
    ).otherwise(-horizon)
    curve = build_risk_curve(
        count_by_risk(combined_df, key_cols, [horizon]), key_cols, [horizon]
    )
    return (
        fold_model_pairs.join(errors, key_cols, "left")
        .join(compute_classifier_metrics(curve, is_flagged, key_cols), key_cols, "left")
        .fillna(0, ["n_test", "f1"])
        .select(
            *key_cols, "n_test", "f1", "roc_auc", "average_precision", *ERROR_METRICS
        )
    )
