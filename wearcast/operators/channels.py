"""Channel statistics: profiles, percentiles, correlations, and drift between two tables.

Exact order statistics use counts per distinct value, which are aggregated map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, zip_longest

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.values import finite, is_finite_sql
from wearcast.operators.joins import lookup_join
from wearcast.operators.moments import Moments, compute_moments_by_group
from wearcast.operators.ordering import with_running_totals
from wearcast.operators.scaling import fit_scaler
from wearcast.schema import CHANNELS, FEATURES, SENSORS
from wearcast.sources.workspace import materialise, create_small_dataframe


def unpivot_channels(
    df: DataFrame, channels: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite ``value`` of each channel, retaining ``id_cols``.

    ``channel`` holds the index into ``channels``, which is cheaper to group by than the name.
    """
    values = df.select(
        *id_cols, F.posexplode(F.array(*channels)).alias("channel", "value")
    )
    return values.filter(is_finite_sql("value"))


def with_channel_names(
    df: DataFrame, channels: Sequence[str], output_col: str = "channel"
) -> DataFrame:
    """Replace the ``channel`` index with the channel name and rename the column to ``output_col``."""
    return df.withColumn(
        "channel", F.get(F.lit(list(channels)), "channel")
    ).withColumnRenamed("channel", output_col)


def profile_channels(df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Compute each channel's finite, missing and distinct value counts, range, mean and standard deviation."""
    value = F.col("value")
    profile = (
        unpivot_channels(df, channels)
        .groupBy("channel")
        .agg(
            F.count("*").alias("n_values"),
            F.count_distinct(value).alias("n_distinct"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("deviation"),
        )
    )
    all_channels = create_small_dataframe(
        df.sparkSession, [(index,) for index in range(len(channels))], "channel int"
    )
    return (
        with_channel_names(all_channels.join(profile, "channel", "left"), channels)
        .fillna(0, ["n_values", "n_distinct"])
        .withColumn("n_missing", df.count() - F.col("n_values"))
    )


def approx_channel_percentiles(
    df: DataFrame,
    percents: Sequence[int],
    channels: Sequence[str] = CHANNELS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the percentile for each channel and ``pct`` to within ``rank_error`` of its exact rank.

    Per-task sketches are merged by tree aggregation. Their deterministic error bound is set to half of ``rank_error``.
    """
    values = df.select(*map(finite, channels))
    counts = values.agg(*map(F.count, channels)).first()
    quantiles = values.approxQuantile(
        list(channels), [percent / 100 for percent in percents], rank_error / 2
    )
    result = [
        (channel, percent, count, value)
        for channel, count, channel_quantiles in zip(channels, counts, quantiles)
        for percent, value in zip_longest(percents, channel_quantiles)
    ]
    return create_small_dataframe(
        df.sparkSession,
        result,
        "channel string, pct int, n_values bigint, value double",
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are finite.

    Most rows are complete, so one matrix product covers all their pairs. Only the rest are processed pair by pair.
    """
    pairs = list(combinations(range(len(columns)), 2))

    def split_by_completeness(
        matrix: np.ndarray,
    ) -> Iterator[tuple[object, np.ndarray]]:
        is_complete = np.isfinite(matrix).all(axis=1)
        yield "complete", matrix[is_complete]
        incomplete_rows = matrix[~is_complete]
        for pair in pairs:
            values = incomplete_rows[:, pair]
            yield pair, values[np.isfinite(values).all(axis=1)]

    group_moments = compute_moments_by_group(df, columns, split_by_completeness)
    complete_moments = group_moments.get("complete", Moments.empty(len(columns)))
    result = []
    for i, j in pairs:
        pair_moments = complete_moments.select([i, j]) + group_moments.get(
            (i, j), Moments.empty(2)
        )
        denominator = np.sqrt(pair_moments.scatter.diagonal()).prod()
        correlation = (
            np.clip(pair_moments.scatter[0, 1] / denominator, -1, 1)
            if denominator
            else None
        )
        result.append((columns[i], columns[j], pair_moments.count, correlation))
    schema = "name_a string, name_b string, n_rows bigint, correlation double"
    return create_small_dataframe(df.sparkSession, result, schema)


def compute_deciles_by_rul(
    labelled: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles per sensor and capped ``rul``, without interpolation.

    Capping skews about half of all rows into one group, so ranks are computed with distributed running totals.
    """
    group_cols = ["channel", "rul"]
    values = unpivot_channels(labelled.dropna(subset="rul"), sensors, ["rul"])
    counts = materialise(values.groupBy(*group_cols, "value").count())
    ranked = with_running_totals(
        counts, group_cols, ["value"], {"place": F.col("count")}
    )
    sizes = counts.groupBy(group_cols).agg(F.sum("count").alias("n_values"))
    deciles = [
        F.min(
            F.when(10 * F.col("place") >= decile * F.col("n_values"), F.col("value"))
        ).alias(name)
        for name, decile in (("p10", 1), ("median", 5), ("p90", 9))
    ]
    curve = (
        lookup_join(ranked, sizes, group_cols, spread_by=["value"])
        .groupBy(*group_cols, "n_values")
        .agg(*deciles)
    )
    return with_channel_names(curve, sensors, "sensor")


def compute_drift_by_site(
    readings: DataFrame, training: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the mean ``shift`` (in training standard deviations) and exact ``ks`` statistic per site and feature.

    Two empirical CDFs differ most at, or just before, a step of either one. The training CDF is therefore only
    evaluated at the sites' values, and the training data is sorted once instead of once per site.
    """
    group_cols = ["site", "channel"]
    site_readings = readings.select("reading_id", "site", *features).dropna(
        subset="site"
    )
    site_counts = (
        unpivot_channels(
            site_readings.dropDuplicates(["reading_id", "site"]), features, ["site"]
        )
        .groupBy(*group_cols, "value")
        .count()
    )
    combined_counts = materialise(
        _with_training_ranks(site_counts, unpivot_channels(training, features))
    )
    ranked = with_running_totals(
        combined_counts, group_cols, ["value"], {"site_up_to": F.col("count")}
    )
    sizes = combined_counts.groupBy(group_cols).agg(F.sum("count").alias("n_values"))
    training_stats = fit_scaler(training, features).select(
        (F.array_position(F.lit(list(features)), F.col("feature")) - 1)
        .cast("int")
        .alias("channel"),
        "feature",
        F.col("n_values").alias("n_training"),
        "mean",
        "deviation",
    )
    gap_at_step = "abs(site_up_to / n_values - try_divide(training_up_to, n_training))"
    gap_before_step = (
        "abs((site_up_to - count) / n_values - try_divide(training_below, n_training))"
    )
    return (
        lookup_join(ranked, sizes, group_cols, spread_by=["value"])
        .join(
            F.broadcast(training_stats), "channel"
        )  # Safe to broadcast: one row per feature.
        .groupBy("site", "feature", "n_values")
        .agg(
            F.expr(
                "sum(count / n_values * try_divide(value - mean, deviation)) AS shift"
            ),
            F.expr(f"max(greatest({gap_at_step}, {gap_before_step})) AS ks"),
        )
    )


def _with_training_ranks(
    site_counts: DataFrame, training_values: DataFrame
) -> DataFrame:
    """Add the counts of training values at or below, and strictly below, each site value.

    Each training count is emitted twice, sorting once before and once after the site rows with the same value.
    """
    duplicate_expr = (
        "inline(array(struct(0 AS turn, count AS n), struct(2 AS turn, count AS n)))"
    )
    training_counts = (
        training_values.groupBy("channel", "value")
        .count()
        .selectExpr("channel", "value", duplicate_expr)
    )
    merged = site_counts.withColumn("turn", F.lit(1)).unionByName(
        training_counts, allowMissingColumns=True
    )
    totals = {
        "training_up_to": F.expr("if(turn = 0, n, 0)"),
        "training_below": F.expr("if(turn = 2, n, 0)"),
    }
    ranked = with_running_totals(
        materialise(merged), ["channel"], ["value", "turn", "site"], totals
    )
    return ranked.filter("turn = 1").drop("turn", "n")
