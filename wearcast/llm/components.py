"""Connected components of an edge table, computed without collecting any component in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.batches import rebatch_by_key
from wearcast.llm.frames import stored

EDGE_SCHEMA = "node long, parent long"

_MAX_EDGES_IN_MEMORY = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its root, the smallest node in its component, returned as ``parent``.

    Edges must point from a node to a smaller parent. In each iteration, every task contracts its edges into stars,
    which merges a node's parents. Pointer jumping then redirects each edge to its parent's smallest parent, which
    halves path lengths. Edges are partitioned by their larger endpoint to avoid skew at the centre of a large star.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = rebatch_by_key(batches, "node")
        return contract_edges(
            np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            for batch in groups
        )

    while True:
        edges_by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = stored(
            edges_by_node.mapInArrow(contract_partition, EDGE_SCHEMA), "links"
        )
        endpoints = edges.unionByName(
            edges.selectExpr("parent AS node"), allowMissingColumns=True
        )
        # At convergence, each node is either a root with no parent or a leaf with exactly one parent.
        is_unconverged = (F.count("parent") > 0) & (F.count("*") > 1)
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("least"), is_unconverged.alias("unsettled")
        )
        shortcuts = stored(
            nodes.filter("unsettled").selectExpr("node AS parent", "least"), "skips"
        )
        if shortcuts.isEmpty():
            return edges
        edges = edges.join(shortcuts, "parent", "left").select(
            "node", F.coalesce("least", "parent").alias("parent")
        )


def contract_edges(edge_chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce edge arrays of shape (2, n) to fewer edges with the same connectivity, using bounded memory."""
    buffer, n_buffered = [], 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            buffer = [_to_star_edges(np.hstack(buffer))]
            n_buffered = buffer[0].shape[1]
            if n_buffered >= _MAX_EDGES_IN_MEMORY // 2:
                yield pa.record_batch(list(buffer.pop()), ["node", "parent"])
                n_buffered = 0
    if n_buffered:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(buffer))), ["node", "parent"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[np.stack([children, parents[children]])]
