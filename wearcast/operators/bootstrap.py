"""Cluster bootstrap confidence intervals. Whole engines are resampled because their readings are not independent."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import SEED
from wearcast.functions.errors import asymmetric_penalty
from wearcast.sources.workspace import materialise

_SUM_COLUMNS = ["n_rows", "squared", "absolute", "penalty"]
_METRICS = {
    "rmse": "sqrt(try_divide(sum(squared), sum(n_rows)))",
    "mae": "try_divide(sum(absolute), sum(n_rows))",
    "mean_penalty": "try_divide(sum(penalty), sum(n_rows))",
}

# Limits the size of the broadcast draw counts, which have one entry per bucket and resample.
_MAX_BUCKETS = 4096


def bootstrap_error_intervals(
    df: DataFrame,
    error: Column,
    unit_col: str = "unit",
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = SEED,
    engines_per_bucket: int = 20_000,
) -> DataFrame:
    """Compute overall RMSE, MAE and mean penalty, each with a percentile interval from ``low`` to ``high``.

    The input is aggregated in a single pass into four sums per engine, and resamples are computed from those sums.
    """
    errors = df.select(
        F.col(unit_col).alias("engine"), error.cast("double").alias("error")
    )
    engine_sums = materialise(
        errors.groupBy("engine").agg(
            F.expr("double(count(error)) AS n_rows"),
            F.expr("sum(error * error) AS squared"),
            F.expr("sum(abs(error)) AS absolute"),
            F.sum(asymmetric_penalty(F.col("error"))).alias("penalty"),
        )
    )
    metrics = [F.expr(formula).alias(name) for name, formula in _METRICS.items()]
    observed = engine_sums.agg(F.count("*").alias("n_engines"), *metrics).first()
    n_engines = observed.n_engines
    n_buckets = min(max(math.ceil(n_engines / engines_per_bucket), 1), _MAX_BUCKETS)
    resampled = (
        _compute_resampled_sums(engine_sums, n_buckets, n_resamples, seed)
        .groupBy("resample")
        .agg(*metrics)
    )
    tail = (1 - confidence) / 2
    intervals = [
        F.struct(
            F.lit(name).alias("metric"),
            F.lit(n_engines).cast("bigint").alias("n_engines"),
            F.lit(observed[name]).cast("double").alias("value"),
            F.expr(f"percentile_disc({tail}) WITHIN GROUP (ORDER BY {name}) AS low"),
            F.expr(
                f"percentile_disc({1 - tail}) WITHIN GROUP (ORDER BY {name}) AS high"
            ),
        )
        for name in _METRICS
    ]
    return resampled.agg(F.array(*intervals).alias("intervals")).selectExpr(
        "inline(intervals)"
    )


def _compute_resampled_sums(
    engine_sums: DataFrame, n_buckets: int, n_resamples: int, seed: int
) -> DataFrame:
    """Compute partial sums for each bucket and resample.

    Sampling has two stages: draw a count per bucket, then draw that many engines within it. This is equivalent to
    uniform sampling with replacement, and each task needs only its own bucket.
    """
    bucketed = engine_sums.withColumn(
        "bucket", F.pmod(F.xxhash64("engine"), F.lit(n_buckets))
    )
    sizes = np.zeros(n_buckets, dtype=int)
    for bucket, size in bucketed.groupBy("bucket").count().collect():
        sizes[bucket] = size
    draw_counts = np.random.default_rng(seed).multinomial(
        sizes.sum(), sizes / max(sizes.sum(), 1), size=n_resamples
    )
    broadcast_counts = engine_sums.sparkSession.sparkContext.broadcast(
        draw_counts.T.astype(np.int32)
    )

    def resample_bucket(key: tuple, bucket_pdf: pd.DataFrame) -> pd.DataFrame:
        sums = bucket_pdf.sort_values("engine")[_SUM_COLUMNS].to_numpy()
        rng = np.random.default_rng([seed, 1, key[0]])
        totals = [
            np.bincount(rng.integers(len(sums), size=n_draws), minlength=len(sums))
            @ sums
            for n_draws in broadcast_counts.value[key[0]]
        ]
        return pd.DataFrame(totals, columns=_SUM_COLUMNS).assign(
            resample=range(n_resamples)
        )

    schema = f"resample int, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}"
    return bucketed.groupBy("bucket").applyInPandas(resample_bucket, schema)
