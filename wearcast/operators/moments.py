"""Single-pass computation of column means and centred cross-products.

These are sufficient statistics for least squares, correlations and PCA, and they can be merged across disjoint
subsets of a table. Folds, feature subsets and incremental batches therefore need no rescan.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame

from wearcast.operators.partitions import summarise


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of centred cross-products)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute a non-empty matrix's moments. Shifting by the first row keeps a constant column's scatter at 0."""
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(matrix), matrix[0] + offset, shifted.T @ shifted)

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at ``indices``, in the order given."""
        return Moments(
            self.count, self.mean[list(indices)], self.scatter[np.ix_(indices, indices)]
        )


def compute_moments_by_group(
    df: DataFrame,
    columns: Sequence[str],
    group_fn: Callable[[np.ndarray], Iterable[tuple[Hashable, np.ndarray]]],
) -> dict[Hashable, Moments]:
    """Compute moments for a small, fixed set of groups. ``group_fn`` splits each batch into (key, rows) pairs."""

    def summarise_batch(matrix: np.ndarray) -> dict:
        return {
            key: astuple(Moments.of(group))
            for key, group in group_fn(matrix)
            if len(group)
        }

    def merge(left: dict, right: dict) -> dict:
        merged = {
            key: astuple(Moments(*left[key]) + Moments(*right[key]))
            for key in left
            if key in right
        }
        return left | right | merged

    return {
        key: Moments(*fields)
        for key, fields in (
            summarise(df, columns, summarise_batch, merge) or {}
        ).items()
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, which must contain only finite values."""
    moments_by_group = compute_moments_by_group(
        df, columns, lambda matrix: [("all", matrix)]
    )
    return moments_by_group.get("all", Moments.empty(len(columns)))


def compute_moments_by_fold(
    df: DataFrame, columns: Sequence[str]
) -> dict[int, Moments]:
    """Compute moments for each distinct value of ``fold``."""

    def split_by_fold(matrix: np.ndarray) -> list[tuple[int, np.ndarray]]:
        return [
            (int(fold), matrix[matrix[:, 0] == fold, 1:])
            for fold in np.unique(matrix[:, 0])
        ]

    return compute_moments_by_group(df, ["fold", *columns], split_by_fold)
