"""Model persistence: save trained models and load them for scoring."""

from __future__ import annotations

import logging
from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wearcast.sources import files
from wearcast.sources.store import commits, new_commit

log = logging.getLogger(__name__)


class DamagedModelError(RuntimeError):
    """Raised when the model path is not empty but contains no loadable model."""


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model with its feature names, atomically replacing any previous version."""
    with new_commit(spark, path, whole=True) as commit_dir:
        model.save(commit_dir)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been committed at ``path``."""
    return bool(commits(spark, path))


def load_model(spark: SparkSession, path: str | None) -> PipelineModel | None:
    """Load the latest model at ``path``, or return None if the path is missing or empty.

    Any other load failure raises, so that a corrupt model is never mistaken for "not trained yet".
    """
    if path is None:
        return None
    if not files.list_child_names(spark, path):
        log.warning(
            "no model has been saved at %s; estimates come from the untrained heuristic",
            path,
        )
        return None
    history = commits(spark, path)
    if not history:
        raise DamagedModelError(f"{path} holds no completely saved model")
    try:
        commit_dir = history[-1].folder
        return _load_cached(
            commit_dir,
            (spark.sparkContext.applicationId, files.fingerprint(spark, commit_dir)),
        )
    except Exception as error:
        raise DamagedModelError(f"the model at {path} cannot be loaded") from error


def read_forest_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of the latest forest at ``path`` from MLlib's Parquet files. ``left`` is -1 for leaf nodes."""
    stages_dir = f"{commits(spark, path)[-1].folder}/stages"
    return spark.read.parquet(
        f"{stages_dir}/{files.list_child_names(spark, stages_dir)[-1]}/data"
    ).selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.prediction AS value",
        "nodeData.split.featureIndex AS feature",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
    )


@lru_cache(maxsize=1)
def _load_cached(folder: str, version: tuple[str, str]) -> PipelineModel:
    """Load a model and cache it until the application or model files change, as deep forests are slow to load."""
    return PipelineModel.load(folder)
