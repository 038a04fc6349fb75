"""First-row, top-N and running-total operations for groups that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wearcast.defaults import SEED
from wearcast.session import get_rows_per_partition

# These limit the size of the boundary sample, the list of slice boundaries and the broadcast offsets.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1000, Spark applies the limit inside every map task (``WindowGroupLimit``), so each task
    shuffles at most ``n`` rows per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order."""
    return get_top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each entry in ``totals``.

    ``order_by`` lists SQL expressions to sort by, ascending. Keys and summed values must not be null. The input
    is scanned several times, so materialise it first if it is expensive to compute.

    An ordered window would send all rows for a key to one task. Instead, the rows are range-partitioned into
    even slices that are summed independently, and a key that spans slices is offset by the totals of its
    preceding slices. Only a slice's first key can need an offset, so at most one row per slice is broadcast,
    and the input rows are shuffled once.
    """

    def with_window_sums(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(F.expr, order_by))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: F.sum(value).over(window) for name, value in totals.items()}
        )

    n_rows = df.count()
    n_slices = min(
        math.ceil(n_rows / get_rows_per_partition(df.sparkSession)), _MAX_SLICES
    )
    if n_slices <= 1:
        return with_window_sums(df, keys)

    sliced = _with_range_slices(df, [*keys, *order_by], n_rows, n_slices)
    partition_cols = [*keys, "_slice"]
    offset_cols = {name: f"_carried_{name}" for name in totals}
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(partition_cols)
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in totals.items()))
        .withColumns(
            {
                column: F.sum(column).over(preceding_slices)
                for column in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )
    return (
        with_window_sums(sliced, partition_cols)
        .join(F.broadcast(offsets), partition_cols, "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(column, F.lit(0))
                for name, column in offset_cols.items()
            }
        )
        .drop("_slice", *offset_cols.values())
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, a 1-based bigint row number per key, or across the whole table if ``keys`` is empty."""
    return with_running_totals(df, keys, order_by, {"place": F.lit(1)})


def with_history_segments(
    readings: DataFrame, rows_per_segment: int | None = None
) -> DataFrame:
    """Add ``stretch``, a segment ID that increases about every ``rows_per_segment`` rows in (unit, cycle) order.

    Long histories are split by row count, however dense or sparse their cycles are. A cycle never spans segments.
    """
    n_rows = readings.count()
    n_slices = min(
        math.ceil(
            n_rows / (rows_per_segment or get_rows_per_partition(readings.sparkSession))
        ),
        _MAX_SLICES,
    )
    if n_slices <= 1:
        return readings.withColumn("stretch", F.lit(0))
    return _with_range_slices(
        readings, ["unit", "cycle"], n_rows, n_slices
    ).withColumnRenamed("_slice", "stretch")


def _with_range_slices(
    df: DataFrame, order_by: Sequence[str], n_rows: int, n_slices: int
) -> DataFrame:
    """Add ``_slice``, an increasing ID that divides the sort order into about ``n_slices`` equal-sized ranges.

    Boundaries are sampled once and embedded in the plan as literals, and each row is assigned by binary search.
    Unlike the partition ID from a range shuffle, the slice ID is therefore stable across passes over the data.
    """
    sort_cols = (
        F.expr(expression).alias(f"term_{i}") for i, expression in enumerate(order_by)
    )
    df = df.withColumns({"_position": F.struct(*sort_cols), "_slice": F.lit(0)})
    sample = df.select("_position").sample(
        min(n_slices * _SAMPLES_PER_SLICE / n_rows, 1.0), SEED
    )
    sorted_sample = (
        sample.repartition(1)
        .sortWithinPartitions("_position")
        .select(F.to_json("_position"))
        .collect()
    )
    boundaries = [
        sort_key
        for (sort_key,) in sorted_sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    boundary_schema = ArrayType(sample.schema["_position"].dataType)
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"), boundary_schema
        )
        in_upper_half = F.when(
            F.get(midpoints, "_slice") <= F.col("_position"), 1
        ).otherwise(0)
        df = df.withColumn("_slice", 2 * F.col("_slice") + in_upper_half)
    return df.drop("_position")
