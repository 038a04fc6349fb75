"""Random forest for remaining useful life (RUL): training, hyperparameter tuning and feature importance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, product

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.defaults import (
    FOREST_DEPTH,
    FOREST_LEAF_SIZE,
    FOREST_TREES,
    RUL_CAP,
    SEED,
)
from wearcast.models.growing import grow_forests
from wearcast.models.trees import ForestModel, descend
from wearcast.operators.partitions import run_concurrently, summarise
from wearcast.operators.scoring import get_model_features
from wearcast.operators.splits import with_folds
from wearcast.schema import FEATURES
from wearcast.sources.workspace import create_small_dataframe


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each level of ``depth`` costs at least one more pass over the data."""

    trees: int = FOREST_TREES
    depth: int = FOREST_DEPTH
    leaf_size: int = FOREST_LEAF_SIZE
    bins: int = 32
    seed: int = SEED


def fit_forest(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
    row_key: Sequence[str] = ("row_no",),
    n_rows: int | None = None,
) -> PipelineModel:
    """Fit a regression forest to ``rul``, considering every feature at each split.

    The pipeline includes the assembler, so features are always resolved by name. Bootstrap sampling depends only on
    the seed, the ``row_key`` and the row's values, so it is deterministic across clusters and across task retries after
    executor loss. Pass ``n_rows`` if the row count of the input, or of a table it was filtered from, is already known.
    The fitted forest's own ``n_rows`` is exact either way.
    """
    return fit_forests(rows, [settings.leaf_size], features, settings, row_key, n_rows)[
        0
    ]


def fit_forests(
    rows: DataFrame,
    leaf_sizes: Sequence[int],
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
    row_key: Sequence[str] = ("row_no",),
    n_rows: int | None = None,
) -> list[PipelineModel]:
    """Fit one forest per leaf size, as ``fit_forest`` would, but sharing the passes over the data."""
    n_rows = rows.count() if n_rows is None else n_rows
    train_params = {
        "trees": settings.trees,
        "depth": settings.depth,
        "bins": settings.bins,
        "seed": settings.seed,
    }
    forests, n_rows = grow_forests(
        rows, features, row_key, n_rows, leaf_sizes=leaf_sizes, **train_params
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    model_params = {
        "featuresCol": "_features",
        "numFeatures": len(features),
        "maxDepth": settings.depth,
    }
    return [
        PipelineModel(
            [
                assembler,
                ForestModel(
                    trees, n_rows, minInstancesPerNode=leaf_size, **model_params
                ),
            ]
        )
        for leaf_size, trees in zip(leaf_sizes, forests)
    ]


def predict_leaves(
    rows: DataFrame, model: PipelineModel, *passthrough_cols: str
) -> DataFrame:
    """Return the predicted ``leaf`` for each complete row and ``tree``, along with ``passthrough_cols``."""
    leaves = F.posexplode(vector_to_array("_leaves").cast("array<int>")).alias(
        "tree", "leaf"
    )
    return model.transform(rows, {model.stages[-1].leafCol: "_leaves"}).select(
        *passthrough_cols, leaves
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by their share of the total squared error reduction, most important first."""
    importances = dict(
        zip(
            get_model_features(model),
            model.stages[-1].featureImportances.toArray().tolist(),
        )
    )
    ranked = enumerate(sorted(importances, key=importances.get, reverse=True), start=1)
    rows = [(rank, name, importances[name]) for rank, name in ranked]
    return create_small_dataframe(
        spark, rows, "place int, feature string, importance double"
    )


def tune_forest(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    sizes: Sequence[int] = (25, 50, 100, FOREST_TREES),
    depths: Sequence[int] = (
        FOREST_DEPTH - 4,
        FOREST_DEPTH - 2,
        FOREST_DEPTH,
        FOREST_DEPTH + 2,
    ),
    leaf_sizes: Sequence[int] = (FOREST_LEAF_SIZE, 4 * FOREST_LEAF_SIZE),
    folds: int = 3,
    rmse_tolerance: float = 0.001,
) -> tuple[ForestSettings, dict[ForestSettings, float]]:
    """Grid search with cross-validation grouped by engine; return the selected settings and each candidate's RMSE.

    A smaller forest is a prefix of a larger one, and a shallower tree is a truncation of a deeper one. One forest
    per leaf size and fold therefore covers all sizes and depths, and each fold's forests are trained together.
    Every tree and level adds scoring time, so the cheapest forest whose RMSE is within the relative
    ``rmse_tolerance`` of the lowest is selected.
    """
    folds_df = with_folds(rows, folds)

    def evaluate_fold(fold: int) -> list[np.ndarray]:
        max_settings = ForestSettings(max(sizes), max(depths))
        models = fit_forests(
            folds_df.filter(f"fold != {fold}"), leaf_sizes, features, max_settings
        )
        return [
            nested_squared_errors(
                folds_df.filter(f"fold = {fold}"), model, sizes, depths
            )
            for model in models
        ]

    fold_sse = run_concurrently(rows.sparkSession, evaluate_fold, range(folds))
    pooled_rmse = np.sqrt(np.sum(fold_sse, axis=0) / rows.count())
    param_grid = (
        ForestSettings(trees, depth, leaf)
        for leaf, trees, depth in product(leaf_sizes, sizes, depths)
    )
    errors = dict(zip(param_grid, pooled_rmse.ravel().tolist()))
    candidates = [
        settings
        for settings, error in errors.items()
        if error <= pooled_rmse.min() * (1 + rmse_tolerance)
    ]
    return (
        min(
            candidates,
            key=lambda settings: (settings.trees * settings.depth, errors[settings]),
        ),
        errors,
    )


def nested_squared_errors(
    rows: DataFrame, model: PipelineModel, sizes: Sequence[int], depths: Sequence[int]
) -> np.ndarray:
    """Return the sum of squared errors (SSE) of the forest truncated to each combination of size and depth."""
    trees = model.stages[-1].shared_trees(rows.sparkSession)

    def compute_batch_sse(matrix: np.ndarray) -> np.ndarray:
        rul = matrix[:, 0]
        columns = np.ascontiguousarray(matrix[:, 1:].T)
        row_indices = np.arange(len(matrix))
        prediction_sums = np.zeros((len(depths), len(rul)))
        sse = np.zeros((len(sizes), len(depths)))
        for size, tree in enumerate(trees.value[: max(sizes)], start=1):
            path, node_values = (
                list(islice(descend(tree, columns, row_indices), max(depths) + 1)),
                tree["value"].copy(),
            )
            prediction_sums += [node_values.take(path[depth]) for depth in depths]
            if (size_mask := np.minimum(sizes, len(trees.value)) == size).any():
                predictions = (
                    np.rint(np.clip(prediction_sums / size, 0, RUL_CAP) * 10) / 10
                )
                sse[size_mask] = np.square(predictions - rul).sum(axis=1)
        return sse

    sse = summarise(
        rows, ["rul", *get_model_features(model)], compute_batch_sse, np.add
    )
    return np.zeros((len(sizes), len(depths))) if sse is None else sse
