"""Seeded splits grouped by engine, so that no engine appears in both the training and test sets.

Engines are ordered by a hash of their ID and split at exact counts. Once the cutoff hashes are known, each row
is assigned to a split from its own engine ID, so the readings need no join or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.defaults import SEED, TEST_FRACTION
from wearcast.sources.workspace import materialise

# Hashes are uniform, so a three-digit hex prefix divides any fleet into 4096 evenly sized buckets.
_BUCKET_DIGITS = 3


def with_holdout(
    df: DataFrame,
    unit_col: str = "unit",
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``held_out`` flag that is true for ``ceil(test_share * n_engines)`` engines and null for a null unit."""
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    engine_hash = _hash_engine_id(unit_col, seed)
    cutoffs = _find_cutoff_hashes(
        df, unit_col, seed, [Fraction(test_share).limit_denominator()]
    )
    return df.withColumn(
        "held_out",
        engine_hash < cutoffs[0] if cutoffs else F.when(engine_hash.isNotNull(), True),
    )


def split_engines(
    df: DataFrame,
    unit_col: str = "unit",
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split by engine into (train, test) DataFrames. Rows with a null unit are excluded from both."""
    return sides(with_holdout(df, unit_col, test_share, seed))


def sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test) DataFrames using the existing ``held_out`` flag."""
    return df.filter("NOT held_out").drop("held_out"), df.filter("held_out").drop(
        "held_out"
    )


def with_folds(
    df: DataFrame, n_folds: int, unit_col: str = "unit", seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold``, null for a null unit. Fold 0 matches the holdout for ``test_share = 1 / n_folds``."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    cutoffs = _find_cutoff_hashes(
        df, unit_col, seed, [Fraction(fold, n_folds) for fold in range(1, n_folds)]
    )
    engine_hash = F.col("_rank")
    fold = sum(
        ((engine_hash >= cutoff).cast("int") for cutoff in cutoffs),
        F.when(engine_hash.isNotNull(), 0),
    )
    return (
        df.withColumn("_rank", _hash_engine_id(unit_col, seed))
        .withColumn("fold", fold)
        .drop("_rank")
    )


def _hash_engine_id(unit_col: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(unit_col).cast("string")))


def _find_cutoff_hashes(
    df: DataFrame, unit_col: str, seed: int, fractions: Sequence[Fraction]
) -> list[str]:
    """Return the hash of the first engine past each fraction of the fleet, where such an engine exists.

    A histogram identifies the bucket containing each cutoff, so only those buckets are sorted.
    """
    engines = (
        df.select(unit_col)
        .dropna()
        .distinct()
        .select(_hash_engine_id(unit_col, seed).alias("rank"))
    )
    # Caching would retain the full shuffle partition count, even with very few engines per partition.
    engines = materialise(
        engines.withColumn("bucket", F.substring("rank", 1, _BUCKET_DIGITS))
    )
    bucket_sizes = sorted(engines.groupBy("bucket").count().collect())
    n_engines = sum(size for _, size in bucket_sizes)
    locations = [
        loc
        for fraction in fractions
        if (loc := _locate_in_bucket(math.ceil(fraction * n_engines), bucket_sizes))
    ]
    if not locations:
        return []
    ranked = engines.filter(
        F.col("bucket").isin([bucket for bucket, _ in locations])
    ).withColumn(
        "place", F.row_number().over(Window.partitionBy("bucket").orderBy("rank")) - 1
    )
    candidate_rows = ranked.filter(
        F.col("place").isin([offset for _, offset in locations])
    ).collect()
    hash_by_location = {(row.bucket, row.place): row.rank for row in candidate_rows}
    return [hash_by_location[loc] for loc in locations]


def _locate_in_bucket(
    index: int, bucket_sizes: Sequence[tuple[str, int]]
) -> tuple[str, int] | None:
    """Convert a global sort index to (bucket, offset within the bucket), or None if it is out of range."""
    for bucket, size in bucket_sizes:
        if index < size:
            return bucket, index
        index -= size
    return None
