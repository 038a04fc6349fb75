"""Explain random forest predictions with per-feature decision path contributions.

Each split on the path from root to leaf changes the expected remaining useful life, and that change is attributed to
the split feature. Averaged over all trees, the root value plus the contributions equals the forest's prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.life import clamp, round_estimate
from wearcast.functions.values import all_finite, finite_sql
from wearcast.models.forest import predict_leaves
from wearcast.operators.joins import lookup_join
from wearcast.operators.partitions import repartition_for_compute
from wearcast.operators.scoring import get_model_features


def explain_predictions(
    readings: DataFrame, model: PipelineModel, nodes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per reading and feature, with its ``contribution`` in cycles and rank by magnitude (``place``).

    ``nodes`` holds the saved forest's nodes and ``key_cols`` uniquely identifies a reading. Readings with missing or
    non-finite features have no prediction, so their rows contain only the feature values.
    """
    features = get_model_features(model)
    valid_readings = readings.where(all_finite(features)).select(*key_cols, *features)
    leaf_assignments = predict_leaves(valid_readings, model, *key_cols, "prediction")
    leaf_contributions = _compute_leaf_contributions(nodes, len(features))
    mean_contributions = (
        lookup_join(
            leaf_assignments, leaf_contributions, ["tree", "leaf"], spread_by=key_cols
        )
        .groupBy(*key_cols, "prediction")
        .agg(*(F.avg(name).alias(name) for name in leaf_contributions.columns[2:]))
    )
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, {finite_sql(name)} AS value, credit_{i} AS contribution)"
        for i, name in enumerate(features)
    )
    rank_window = Window.partitionBy(*key_cols).orderBy(
        F.abs("contribution").desc(), "feature"
    )
    return (
        readings.select(*key_cols, *features)
        .join(mean_contributions, list(key_cols), "left")
        .withColumn("predicted_rul", round_estimate(clamp(F.col("prediction"))))
        .selectExpr(
            *key_cols, f"inline(array({feature_structs}))", "baseline", "predicted_rul"
        )
        .withColumn(
            "place",
            F.when(F.col("contribution").isNotNull(), F.row_number().over(rank_window)),
        )
    )


def _compute_leaf_contributions(nodes: DataFrame, n_features: int) -> DataFrame:
    """Return the root value (``baseline``) and each feature's path contribution for every ``tree`` and ``leaf``."""
    contribution_cols = [f"credit_{i}" for i in range(n_features)]

    def explain_tree(tree: pd.DataFrame) -> pd.DataFrame:
        # Leaf indices are assigned in node id order.
        tree = tree.sort_values("node", ignore_index=True)
        leaves = pd.DataFrame(
            _compute_node_contributions(tree, n_features)[tree["left"] < 0],
            columns=contribution_cols,
        )
        return leaves.assign(
            tree=tree["tree"][0], leaf=leaves.index, baseline=tree["value"][0]
        )

    schema = f"tree int, leaf int, baseline double, {', '.join(f'{name} double' for name in contribution_cols)}"
    return (
        repartition_for_compute(nodes, "tree")
        .groupBy("tree")
        .applyInPandas(explain_tree, schema)
    )


def _compute_node_contributions(tree: pd.DataFrame, n_features: int) -> np.ndarray:
    """Accumulate feature contributions from the root to each node, vectorized by level. Nodes must be sorted by id."""
    value, feature, left, right = (
        tree[name].to_numpy() for name in ("value", "feature", "left", "right")
    )
    contributions = np.zeros((len(tree), n_features))
    level_nodes = np.zeros(1, int)
    while len(split_nodes := level_nodes[left[level_nodes] >= 0]):
        parents = np.tile(split_nodes, 2)
        level_nodes = np.concatenate([left[split_nodes], right[split_nodes]])
        contributions[level_nodes] = contributions[parents]
        contributions[level_nodes, feature[parents]] += (
            value[level_nodes] - value[parents]
        )
    return contributions
