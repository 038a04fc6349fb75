"""A k-nearest-neighbour join between two tables that both grow with the fleet.

The feature space is partitioned into a grid along the candidates' principal axes. The grid stores only a few split
points per axis regardless of cell count, so rows per cell stay constant as the data grows. A query first searches its
own cell for an upper bound on the distance to its k-th neighbour, then searches the cells within ``bound / slack``.

A cell holds many times ``k`` rows at any data size, so a fixed number of the nearest cells always covers about the
same fraction of a query's neighbourhood. Approximate search probes at most that many, which keeps its cost linear.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wearcast.defaults import SEED
from wearcast.operators.joins import lookup_join
from wearcast.operators.ordering import get_top_n_per_key
from wearcast.operators.partitions import as_matrix
from wearcast.sources.workspace import materialise

SLACK = 2.0
ROWS_PER_CELL = 512
MAX_CELLS = 16

# Expected size of the sample used to fit the grid. It affects the search, but not the guarantee on the result.
_SAMPLE_ROWS = 8192

# Approximate number of (query, cell) pairs that a task generates at a time.
_PROBES_PER_BATCH = 100_000


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    query_id_col: str,
    candidate_id_col: str,
    k: int = 10,
    slack: float = SLACK,
    rows_per_cell: int = ROWS_PER_CELL,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates (all, if there are fewer), with ``place`` and ``distance``.

    ``columns`` must be finite in both tables; other columns are passed through. Distances are exact Euclidean
    distances, with ties broken by the lowest ``candidate_id_col``. A ``slack`` of 1 gives an exact search. Above 1,
    a query probes only the nearest ``max_cells`` cells in its search radius, so neighbours may be slightly farther.
    """
    columns = list(columns)
    n_candidates = candidates.count()
    sample_df = candidates.select(columns).sample(
        min(1.0, _SAMPLE_ROWS / max(n_candidates, 1)), SEED
    )
    sample = as_matrix(sample_df.toArrow())
    grid = Grid.over(sample, math.ceil(n_candidates / rows_per_cell))

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(grid.cell_of(as_matrix(batch.select(columns))))
            )

    def explode_nearby_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch.select(columns))
            radii = batch["bound"].to_numpy() / slack
            cell_limits = np.where(np.isfinite(radii) & (slack > 1), max_cells, np.inf)
            for i in np.flatnonzero(np.isinf(radii)) if len(sample) >= k else ():
                # The query's own cell had fewer than k candidates; use the sample to find a radius with at least k.
                radii[i] = np.partition(
                    np.linalg.norm(sample - points[i], axis=1), k - 1
                )[k - 1]
            for point_idx, cells in grid.cells_near(points, radii, cell_limits):
                yield batch.take(point_idx).append_column("cell", pa.array(cells))

    def with_cells(df: DataFrame, assign_fn: Callable) -> DataFrame:
        return materialise(
            df.mapInArrow(assign_fn, f"{_to_schema_ddl(df)}, cell bigint")
        )

    def search(probes: DataFrame) -> DataFrame:
        return _search_cells(
            probes,
            indexed_candidates,
            columns,
            candidate_id_col,
            k,
            tile_rows=2 * rows_per_cell,
        )

    # Deduplicate query points so that each is searched only once.
    keyed_queries = materialise(
        queries.withColumn("point", F.md5(F.array(*columns).cast("string")))
    )
    points = keyed_queries.select("point", *columns).distinct()
    indexed_candidates = with_cells(candidates, assign_cells)
    same_cell_neighbours = search(
        with_cells(points.withColumn("bound", F.lit(math.inf)), assign_cells)
    )
    bounds = same_cell_neighbours.filter(F.col("place") == k).select(
        "point", F.col("distance").alias("bound")
    )
    bounded_points = points.join(bounds, "point", "left").fillna(math.inf, "bound")
    neighbours = search(with_cells(bounded_points, explode_nearby_cells))
    return lookup_join(
        keyed_queries.drop(*columns), neighbours, ["point"], spread_by=[query_id_col]
    ).drop("point")


@dataclass(frozen=True)
class Grid:
    """A spatial index defined by orthonormal axes (matrix columns) and the split points along each axis."""

    axes: np.ndarray
    cuts: list[np.ndarray]

    @classmethod
    def over(cls, sample: np.ndarray, n_cells: int) -> Grid:
        """Fit a grid of about ``n_cells`` evenly populated cells that are as close to cubic as possible."""
        sample = np.unique(sample, axis=0)
        if len(sample) < 2:
            return cls(np.eye(sample.shape[1]), [])
        variances, axes = np.linalg.eigh(np.atleast_2d(np.cov(sample.T)))
        n_bins = np.ones(len(axes), dtype=int)
        while n_bins.prod() < n_cells:
            n_bins[np.argmax(variances / n_bins**2)] += 1
        projected = (sample @ axes).T
        return cls(
            axes,
            [
                np.quantile(values, np.arange(1, n) / n)
                for values, n in zip(projected, n_bins)
            ],
        )

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell ID of each point."""
        cells = np.zeros(len(points), dtype=np.int64)
        for values, cuts in zip((points @ self.axes).T, self.cuts):
            cells = cells * (len(cuts) + 1) + np.searchsorted(cuts, values)
        return cells

    def cells_near(
        self, points: np.ndarray, radii: np.ndarray, cell_limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, cell IDs) for the cells within each point's radius, nearest first, up to its limit.

        Squared distances accumulate per axis, so the search keeps only a point's nearest partial cells at each step.
        """
        projected = points @ self.axes
        # The tolerance covers rounding error in the rotation for points on a cell boundary.
        budget = (radii + 1e-9 * (1 + np.linalg.norm(points, axis=1))) ** 2
        stack = [
            (0, np.arange(len(points)), np.zeros(len(points), dtype=np.int64), budget)
        ]
        while stack:
            axis, rows, cells, budget = stack.pop()
            if axis == len(self.cuts):
                yield rows, cells
                continue
            edges = np.concatenate([[-np.inf], self.cuts[axis], [np.inf]])
            coords = projected[rows, axis, None]
            remaining = (
                budget[:, None]
                - np.maximum(np.maximum(edges[:-1] - coords, coords - edges[1:]), 0)
                ** 2
            )
            parents, bins = np.nonzero(remaining >= 0)
            rows, cells, budget = (
                rows[parents],
                cells[parents] * (len(edges) - 1) + bins,
                remaining[parents, bins],
            )
            nearest = np.lexsort((-budget, rows))[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < cell_limits[rows]
            ]
            splits = np.searchsorted(
                rows[nearest], rows[nearest][_PROBES_PER_BATCH::_PROBES_PER_BATCH]
            )
            stack += [
                (axis + 1, rows[idx], cells[idx], budget[idx])
                for idx in np.split(nearest, splits)
                if len(idx)
            ]


def _search_cells(
    probes: DataFrame,
    candidates: DataFrame,
    columns: list[str],
    candidate_id_col: str,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Find each point's ``k`` nearest candidates in its probed cells, within its distance ``bound``.

    Skewed cells are split into tiles of at most about ``tile_rows`` probes and ``tile_rows`` candidates.
    """

    def count_salts(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(output_col)
        )

    salt_counts = materialise(
        count_salts(probes, "probe_parts").join(
            count_salts(candidates, "candidate_parts"), "cell"
        )
    )

    def group_by_tile(
        df: DataFrame, row_id_col: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        tiled = (
            lookup_join(df, salt_counts, ["cell"], spread_by=[row_id_col])
            .withColumn(salt_col, F.pmod(F.xxhash64(row_id_col), F.col(f"{salt_col}s")))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
        )
        return tiled.drop("probe_parts", "candidate_parts").groupBy(
            "cell", "probe_part", "candidate_part"
        )

    passthrough_df = candidates.drop("cell", *columns)
    passthrough_cols = passthrough_df.columns

    def search_tile(probe_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        candidate_tile = candidate_tile.sort_by(candidate_id_col)
        rows, matches, distances = _find_k_nearest(
            as_matrix(probe_tile.select(columns)),
            as_matrix(candidate_tile.select(columns)),
            probe_tile["bound"].to_numpy(),
            k,
        )
        neighbours = candidate_tile.select(passthrough_cols).take(matches)
        return neighbours.append_column(
            "point", probe_tile["point"].take(rows)
        ).append_column("distance", [distances])

    pairs = (
        group_by_tile(probes, "point", "probe_part", "candidate_part")
        .cogroup(
            group_by_tile(candidates, candidate_id_col, "candidate_part", "probe_part")
        )
        .applyInArrow(
            search_tile,
            f"{_to_schema_ddl(passthrough_df)}, point string, distance double",
        )
    )
    return get_top_n_per_key(pairs, ["point"], ["distance", candidate_id_col], k)


def _find_k_nearest(
    points: np.ndarray, candidates: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (point indices, candidate indices, distances) for each point's ``k`` nearest within its bound.

    One matrix product gives approximate distances for pruning; exact distances are computed for the remaining pairs.
    """
    if not len(points) or not len(candidates):
        return np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)
    sq_norms = (points**2).sum(axis=1), (candidates**2).sum(axis=1)
    approx_sq_dists = sq_norms[0][:, None] + sq_norms[1] - 2 * points @ candidates.T
    kth = min(k, len(candidates)) - 1
    threshold = np.minimum(
        np.partition(approx_sq_dists, kth, axis=1)[:, kth], bounds**2
    )
    rows, matches = np.nonzero(
        approx_sq_dists
        <= (threshold + 1e-12 * (sq_norms[0] + sq_norms[1].max()))[:, None]
    )
    distances = np.sqrt(
        sum(
            (points[rows, axis] - candidates[matches, axis]) ** 2
            for axis in range(points.shape[1])
        )
    )
    order = np.lexsort((matches, distances, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], matches[top_k], distances[top_k]


def _to_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
