"""Parallelism helpers for repartitioning small inputs and aggregating Arrow batches with NumPy."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.values import quoted

Item = TypeVar("Item")
Summary = TypeVar("Summary")

# Per-task summaries are merged down to at most this many before being collected to the driver.
_MERGE_PARTITIONS = 64
_MAX_CONCURRENT_FITS = 4


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a freshly read table before expensive per-row work if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, partition_col)
    )


def repartition_for_compute(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to ``spark.sql.shuffle.partitions`` for work that is compute-heavy relative to its data size.

    An explicit partition count prevents adaptive query execution (AQE) from coalescing partitions by size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def summarise(
    df: DataFrame,
    columns: Sequence[str],
    batch_fn: Callable[[np.ndarray], Summary],
    merge_fn: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Reduce a DataFrame to a fixed-size summary in a single pass, or return None if it is empty.

    ``batch_fn`` receives the columns of each Arrow batch as a matrix, with nulls as NaN. Use this for sums that
    are matrix products and would otherwise need hundreds of SQL aggregates. Summaries must consist of built-in
    containers, numbers and arrays.
    """
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    return summarise_batches(
        numeric_df, lambda batch: batch_fn(as_matrix(batch)), merge_fn
    )


def summarise_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Summary],
    merge_fn: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Like ``summarise``, but for columns of any type: ``batch_fn`` receives each raw Arrow batch."""

    def merge_and_serialise(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        for first in summaries:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge_fn, summaries, first))]}
            )

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            batch_fn(batch) for batch in batches if batch.num_rows
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            pickle.loads(blob)
            for batch in batches
            for blob in batch["summary"].to_pylist()
        )

    partials = (
        df.mapInArrow(summarise_partition, "summary binary")
        .withColumn("lane", F.spark_partition_id() % _MERGE_PARTITIONS)
        .repartition("lane")
        .mapInArrow(merge_partials, "summary binary")
        .collect()
    )
    return (
        reduce(merge_fn, (pickle.loads(row.summary) for row in partials))
        if partials
        else None
    )


def as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert Arrow double columns to a matrix of shape (rows, columns), with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], dtype=float
    ).T


def run_concurrently(
    spark: SparkSession, fit_fn: Callable[[Item], Summary], items: Iterable[Item]
) -> list[Summary]:
    """Run independent fits in a thread pool so that executors stay busy between each fit's iterations."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), item)
            for item in items
        ]
        return [future.result() for future in futures]
