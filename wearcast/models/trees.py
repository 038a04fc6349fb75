"""Fitted random forest pipeline stage. Each tree is stored as a flat array for vectorised batch traversal."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Nodes are in breadth-first order, with the right child at left + 1. A leaf is its own left child and has an
# infinite threshold, so further traversal steps are no-ops. Gain is the split's reduction in squared error.
NODE_DTYPE = np.dtype(
    [
        ("threshold", "f8"),
        ("value", "f8"),
        ("gain", "f4"),
        ("left", "i4"),
        ("feature", "i4"),
    ]
)

# A path of this depth fits in one byte. Deeper levels have too many nodes to evaluate every split on every row.
TOP_LEVELS = 8
_BITS_IN_CACHE = 1 << 23

_BYTES_PER_PART = 1 << 23
_NODE_SCHEMA = "tree int, node int, threshold double, value double, gain float, left int, feature int"
_SAVE_NODE_EXPR = """struct(
    node AS id, value AS prediction, gain, if(left = node, -1, left) AS leftChild,
    if(left = node, -1, left + 1) AS rightChild,
    struct(feature AS featureIndex, array(threshold) AS leftCategoriesOrThreshold) AS split
) AS nodeData"""
_LOAD_NODE_EXPRS = (
    "treeID AS tree",
    "nodeData.id AS node",
    "nodeData.split.leftCategoriesOrThreshold[0] AS threshold",
    "nodeData.prediction AS value",
    "nodeData.gain AS gain",
    "if(nodeData.leftChild < 0, nodeData.id, nodeData.leftChild) AS left",
    "nodeData.split.featureIndex AS feature",
)


def downcast_indices(indices: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


def descend(
    tree: np.ndarray | Mapping,
    columns: np.ndarray,
    rows: np.ndarray,
    start: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield the node IDs reached by ``rows`` of a contiguous features-by-rows matrix after 0, 1, 2, ... steps.

    Traversal begins at the root, or at each row's node in ``start``. The memory layout may be feature-major or
    row-major. The latter is faster because each step then reads memory sequentially.
    """
    offset = tree["feature"].astype(np.intp)
    left = tree["left"].astype(np.intp)
    if columns.flags.f_contiguous:
        values = columns.T.ravel()
        rows = rows * len(columns)
    else:
        values = columns.ravel()
        offset = offset * columns.shape[1]
    threshold = np.ascontiguousarray(tree["threshold"])
    node_ids = np.zeros(len(rows), np.intp) if start is None else start
    while True:
        yield node_ids
        indices = offset.take(node_ids, mode="wrap")
        indices += rows
        goes_right = values.take(indices, mode="wrap") > threshold.take(
            node_ids, mode="wrap"
        )
        node_ids = left.take(node_ids, mode="wrap")
        node_ids += goes_right


def collect_top_splits(
    trees: Sequence[np.ndarray | Mapping], n_levels: int
) -> tuple[list, list, list]:
    """Return the distinct splits in the top levels, each tree's split IDs by level, and its end node for each path."""
    split_to_id, tree_splits, end_nodes = {}, [], []
    for tree in trees:
        node_ids, level_splits = np.zeros(1, np.intp), []
        for _ in range(n_levels):
            left, splits = tree["left"][node_ids], zip(
                tree["feature"][node_ids].tolist(), tree["threshold"][node_ids].tolist()
            )
            level_splits.append(
                np.array(
                    [
                        split_to_id.setdefault(split, len(split_to_id))
                        for split in splits
                    ]
                )
            )
            node_ids = np.concatenate([left, left + (left != node_ids)], dtype=np.intp)
        tree_splits.append(level_splits)
        end_nodes.append(node_ids)
    return list(split_to_id), tree_splits, end_nodes


def compute_top_paths(
    top: tuple[list, list, list], columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each row's path (a set bit per right branch) and each path's end node, per tree in ``collect_top_splits``.

    Node membership is a bitmap, so one operation splits many rows. Splits shared between trees are evaluated once.
    """
    splits, tree_splits, end_nodes = top
    n_levels = len(tree_splits[0])
    paths = np.zeros((len(tree_splits), columns.shape[1]), np.uint8)
    n_rows = _BITS_IN_CACHE >> n_levels
    for start in range(0, columns.shape[1] if n_levels else 0, n_rows):
        chunk = slice(start, start + n_rows)
        goes_right = np.array(
            [
                np.packbits(columns[feature, chunk] > threshold)
                for feature, threshold in splits
            ]
        )
        node_masks = np.empty((1 << n_levels, goes_right.shape[1]), np.uint8)
        for path, level_splits in zip(paths[:, chunk], tree_splits):
            node_masks[0] = 255
            for split_ids in level_splits:
                left = node_masks[: len(split_ids)]
                right = node_masks[len(split_ids) : 2 * len(split_ids)]
                goes_right.take(split_ids, axis=0, out=right, mode="wrap")
                right &= left
                if split_ids is not level_splits[-1]:
                    left ^= right
                path += np.unpackbits(
                    np.bitwise_or.reduce(right), count=len(path)
                ) * np.uint8(len(split_ids))
    return zip(paths, end_nodes)


class ForestModel(Model, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable):
    """Averages tree predictions for a vector or array column. Parameter and saved column names follow MLlib."""

    numFeatures = Param(
        Params._dummy(), "numFeatures", "the length of a feature vector"
    )
    numTrees = Param(Params._dummy(), "numTrees", "the number of trees")
    maxDepth = Param(
        Params._dummy(), "maxDepth", "the most splits from a root to a leaf"
    )
    minInstancesPerNode = Param(
        Params._dummy(), "minInstancesPerNode", "the fewest drawn rows in a leaf"
    )
    leafCol = Param(
        Params._dummy(),
        "leafCol",
        "if set, the column for the leaf that a row reaches in each tree",
    )

    def __init__(
        self, trees: Sequence[np.ndarray] = (), n_rows: int | None = None, **params
    ) -> None:
        super().__init__()
        self.trees = trees
        # Training row count. Like MLlib's training summaries, this is not saved.
        self.n_rows = n_rows
        self._broadcasts: dict[tuple[str, str], Broadcast] = {}
        self._setDefault(leafCol="")._set(numTrees=len(trees), **params)

    @property
    def getNumTrees(self) -> int:
        return self.getOrDefault(self.numTrees)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def getMinInstancesPerNode(self) -> int:
        return self.getOrDefault(self.minInstancesPerNode)

    @property
    def featureImportances(self) -> DenseVector:
        """Gain per feature, normalised within each tree and averaged over trees with at least one split."""
        n_features = self.getOrDefault(self.numFeatures)
        gains = (
            np.bincount(tree["feature"], tree["gain"], n_features)
            for tree in self.trees
        )
        importances = [gain / gain.sum() for gain in gains if gain.any()]
        return DenseVector(
            np.mean(importances, axis=0) if importances else np.zeros(n_features)
        )

    def shared_trees(self, spark: SparkSession) -> Broadcast:
        """Return the trees as a broadcast variable, created once per application."""
        return self._shared(spark, "trees", lambda: self.trees)

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    def _shared(
        self, spark: SparkSession, name: str, build: Callable[[], object]
    ) -> Broadcast:
        sc = spark.sparkContext
        if (key := (sc.applicationId, name)) not in self._broadcasts:
            self._broadcasts[key] = sc.broadcast(build())
        return self._broadcasts[key]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        depth = self.getMaxDepth()
        n_trees = len(self.trees)
        n_features = self.getOrDefault(self.numFeatures)
        forest = self._shared(
            dataset.sparkSession,
            f"scoring to depth {depth}",
            lambda: _prepare_forest(self.trees, depth),
        )

        def find_leaves(vectors: pa.Array) -> Iterator[tuple[Mapping, np.ndarray]]:
            return _find_leaf_nodes(
                forest.value,
                vectors.flatten().to_numpy().reshape(len(vectors), n_features),
            )

        @F.arrow_udf("double")
        def predict_mean(vectors: pa.Array) -> pa.Array:
            return pa.array(
                sum(
                    tree["value"].take(node_ids, mode="wrap")
                    for tree, node_ids in find_leaves(vectors)
                )
                / n_trees
            )

        @F.arrow_udf("array<double>")
        def predict_leaves(vectors: pa.Array) -> pa.Array:
            leaf_indices = [
                np.cumsum(np.isposinf(tree["threshold"])).take(node_ids) - 1.0
                for tree, node_ids in find_leaves(vectors)
            ]
            return pa.array(
                list(np.stack(leaf_indices, axis=1)), pa.list_(pa.float64())
            )

        input_col = F.col(self.getFeaturesCol())
        is_array = isinstance(dataset.select(input_col).schema[0].dataType, ArrayType)
        features = (
            input_col.cast("array<double>") if is_array else vector_to_array(input_col)
        )
        output_cols = {self.getPredictionCol(): predict_mean(features)}
        if name := self.getOrDefault(self.leafCol):
            output_cols[name] = array_to_vector(predict_leaves(features))
        return dataset.withColumns(output_cols)


def _prepare_forest(trees: Sequence[np.ndarray], depth: int) -> dict:
    """Precompute the structures used for scoring so that tasks do not rebuild them for every batch."""
    # Every worker holds a copy, so keep it compact. Thresholds are limited to a few bin edges and are stored by index.
    bin_edges = np.unique(
        np.concatenate([np.unique(tree["threshold"]) for tree in trees])
    )
    compact_trees = [
        {
            "feature": downcast_indices(tree["feature"]),
            "border": downcast_indices(np.searchsorted(bin_edges, tree["threshold"])),
            "left": downcast_indices(tree["left"]),
            "value": tree["value"].copy(),
        }
        for tree in trees
    ]
    n_levels = min(depth, TOP_LEVELS)
    return {
        "trees": compact_trees,
        "borders": bin_edges,
        "top": collect_top_splits(trees, n_levels),
        "steps_left": depth - n_levels,
    }


def _find_leaf_nodes(
    forest: dict, matrix: np.ndarray
) -> Iterator[tuple[Mapping, np.ndarray]]:
    """Yield each tree of a prepared forest with the leaf node ID for each row of a rows-by-features matrix."""
    rows = np.arange(len(matrix))
    top_paths = compute_top_paths(forest["top"], np.ascontiguousarray(matrix.T))
    for compact_tree, (paths, end_nodes) in zip(forest["trees"], top_paths):
        tree = compact_tree | {
            "threshold": forest["borders"].take(compact_tree["border"], mode="wrap")
        }
        node_ids = end_nodes.take(paths, mode="wrap")
        yield tree, next(
            islice(descend(tree, matrix.T, rows, node_ids), forest["steps_left"], None)
        )


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = self.instance.trees
        sc = self.sparkSession.sparkContext
        n_partitions = max(
            sc.defaultParallelism, sum(tree.nbytes for tree in trees) // _BYTES_PER_PART
        )
        # Send each tree as raw bytes and expand it into rows only in the task that writes it.
        trees_rdd = sc.parallelize(
            list(enumerate(trees)), min(n_partitions, len(trees))
        ).mapValues(lambda t: t.tobytes())

        def explode_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                tree = np.frombuffer(row["nodes"], NODE_DTYPE)
                ids = {
                    "tree": np.full(len(tree), row["id"], "i4"),
                    "node": np.arange(len(tree), dtype="i4"),
                }
                yield pa.record_batch(
                    ids | {name: tree[name].copy() for name in NODE_DTYPE.names}
                )

        nodes_df = self.sparkSession.createDataFrame(
            trees_rdd, "id int, nodes binary"
        ).mapInArrow(explode_nodes, _NODE_SCHEMA)
        nodes_df.selectExpr("tree AS treeID", _SAVE_NODE_EXPR).write.parquet(
            f"{path}/data"
        )


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        node_table = (
            self.sparkSession.read.parquet(f"{path}/data")
            .selectExpr(*_LOAD_NODE_EXPRS)
            .toArrow()
        )
        sizes = np.bincount(node_table["tree"].to_numpy())
        if len(sizes) != model.getNumTrees or not sizes.all():
            raise ValueError(
                f"{np.count_nonzero(sizes)} of the forest's {model.getNumTrees} trees are stored"
            )
        tree_offsets = np.cumsum(sizes) - sizes
        nodes = np.zeros(len(node_table), NODE_DTYPE)
        for batch in node_table.to_batches():
            indices = tree_offsets[batch["tree"].to_numpy()] + batch["node"].to_numpy()
            for name in NODE_DTYPE.names:
                nodes[name][indices] = batch[name].to_numpy()
        model.trees = np.split(nodes, tree_offsets[1:])
        return model
