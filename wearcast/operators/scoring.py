"""Scoring shared by all jobs, using the trained model if available and falling back to the heuristic.

Scoring is row-wise, needs no shuffle, and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import RUL_CAP
from wearcast.functions.life import (
    clamp,
    health_band,
    heuristic_estimate,
    round_estimate,
)
from wearcast.functions.values import all_finite, compute_once, finite_sql, quoted
from wearcast.models.trees import ForestModel
from wearcast.schema import FEATURES, require_columns


def get_model_features(model: Transformer | None) -> list[str]:
    """Return the feature columns that the model's pipeline was fitted on, defaulting to the standard 16."""
    return (
        model.stages[0].getInputCols()
        if _starts_with_assembler(model)
        else list(FEATURES)
    )


def predict_rul(
    readings: DataFrame, model: Transformer | None = None, cap: float = RUL_CAP
) -> DataFrame:
    """Add a clamped and rounded ``predicted_rul``, the ``scorer`` that produced it and a ``complete`` flag.

    ``model`` is any transformer that reads the features by name and adds ``prediction``. It predicts only for
    ``complete`` readings, whose features are all finite; the heuristic skips missing feature values.
    No rows are dropped. A missing feature column raises ``MissingColumnsError``.
    """
    features = get_model_features(model)
    df = require_columns(readings, features).drop("predicted_rul", "scorer")
    df = df.withColumn("complete", all_finite(features))
    if model is None:
        scored = compute_once(df, predicted_rul=heuristic_estimate(features, cap))
        return scored.withColumn("scorer", F.lit("heuristic"))

    # Impute missing model inputs with zero. Alias the original columns so that the model cannot overwrite them,
    # and keep them top-level so that predicate pushdown and column pruning still reach the scan.
    passthrough_cols = {f"_reading_{i}": name for i, name in enumerate(df.columns)}
    inputs = df.selectExpr(
        *(f"{quoted(name)} AS {alias}" for alias, name in passthrough_cols.items()),
        *(f"coalesce({finite_sql(name)}, 0D) AS {quoted(name)}" for name in features),
        "complete AS _complete",
    )
    prediction = F.when(
        F.col("_complete"), round_estimate(clamp(F.col("prediction"), cap))
    )
    scored = compute_once(_transform(model, inputs), predicted_rul=prediction)
    restored_cols = (
        F.col(alias).alias(name) for alias, name in passthrough_cols.items()
    )
    return scored.select(
        *restored_cols, "predicted_rul", F.lit("model").alias("scorer")
    )


def score(readings: DataFrame, model: Transformer | None = None) -> DataFrame:
    """Apply ``predict_rul`` and add the health ``band`` for the rounded prediction."""
    return predict_rul(readings, model).withColumn(
        "band", health_band(F.col("predicted_rul"))
    )


def score_what_ifs(scenarios: DataFrame, model: Transformer | None = None) -> DataFrame:
    """Score manually entered readings. Null, NaN or missing features default to their baseline value of 0."""
    input_cols = set(scenarios.columns)
    imputed_features = {
        name: F.expr(
            f"nanvl(coalesce(double({quoted(name)}), 0D), 0D)"
            if name in input_cols
            else "0D"
        )
        for name in get_model_features(model)
    }
    return score(scenarios.withColumns(imputed_features), model)


def _transform(model: Transformer, df: DataFrame) -> DataFrame:
    """Apply a model, bypassing ``VectorAssembler``, which is marked nondeterministic and blocks predicate pushdown."""
    if not _starts_with_assembler(model):
        return model.transform(df)
    assembler, *stages = model.stages
    feature_array = F.array(*map(quoted, assembler.getInputCols()))
    # ForestModel reads arrays directly, so skip the per-row conversion to a vector and back.
    features = (
        feature_array
        if len(stages) == 1 and isinstance(stages[0], ForestModel)
        else array_to_vector(feature_array)
    )
    return PipelineModel(stages).transform(
        df.withColumn(assembler.getOutputCol(), features)
    )


def _starts_with_assembler(model: Transformer | None) -> bool:
    return isinstance(model, PipelineModel) and isinstance(
        model.stages[0], VectorAssembler
    )
