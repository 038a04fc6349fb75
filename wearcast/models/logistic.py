"""Class-balanced logistic regression for failure within the horizon. The label column is ``fails_soon``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import LOGISTIC_ITERATIONS
from wearcast.functions.values import all_finite
from wearcast.models.linear import LinearModel

# Tight enough for the coefficients of collinear sensors to converge to within 1e-4 of the exact solution.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log-odds of ``fails_soon``, with the final value of the training objective."""

    log_odds: LinearModel
    objective: float


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the balanced class ``weight`` for each class present."""
    return (
        _count_classes(df)
        .selectExpr(
            "stack(2, 0, healthy, 1, failing) AS (fails_soon, n_rows)",
            "healthy + failing AS total",
        )
        .filter("n_rows > 0")
        .selectExpr("fails_soon", "n_rows", "total / (2 * n_rows) AS weight")
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    max_iterations: int = LOGISTIC_ITERATIONS,
    class_sizes: Sequence[int] | None = None,
) -> LogisticModel | None:
    """Minimise the class-weighted log loss plus half the squared L2 norm; return None if a class is missing.

    MLlib minimises the mean loss, so the penalty is divided by the total weight, which equals the row count.
    Standardisation is disabled because the penalty applies to the coefficients on their original scale.
    Pass ``class_sizes`` if the healthy and failing row counts are already known.
    """
    n_healthy, n_failing = class_sizes or _count_classes(df).first()
    if not n_healthy or not n_failing:
        return None
    n_train = n_healthy + n_failing
    weight = F.when(F.col("fails_soon") == 1, n_train / (2 * n_failing)).otherwise(
        n_train / (2 * n_healthy)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled_df = assembler.transform(df.select("fails_soon", *features))
    model = LogisticRegression(
        labelCol="fails_soon",
        weightCol="weight",
        family="binomial",
        regParam=1 / n_train,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    ).fit(assembled_df.select("fails_soon", "features", weight.alias("weight")))
    log_odds = LinearModel(
        dict(zip(features, model.coefficients.toArray().tolist())),
        model.intercept,
        n_train,
    )
    return LogisticModel(log_odds, model.summary.objectiveHistory[-1] * n_train)


def probability(model: LogisticModel | None) -> Column:
    """Return the predicted probability of ``fails_soon``, or null if there is no model or a feature is not finite."""
    if model is None:
        return F.lit(None).cast("double")
    return F.when(
        all_finite(model.log_odds.coefficients),
        1 / (1 + F.exp(-model.log_odds.prediction())),
    )


def _count_classes(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "count_if(fails_soon = 0) AS healthy", "count_if(fails_soon = 1) AS failing"
    )
