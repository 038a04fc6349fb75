"""Per-engine time series operations: gaps, health band episodes, warnings, removal policies and trends.

The data is skewed: one engine may account for a third of all rows. Order-dependent work therefore runs first on
segments of roughly equal row count (the ``stretch`` column), and only the segment summaries are merged per engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.defaults import MAINTENANCE_THRESHOLD
from wearcast.functions.life import health_band, magnitude
from wearcast.functions.values import all_finite, finite, quoted
from wearcast.operators.engines import deduplicate_readings, drop_null_keys
from wearcast.operators.joins import lookup_join
from wearcast.operators.ordering import get_top_n_per_key, with_history_segments
from wearcast.schema import FEATURES
from wearcast.sources.workspace import materialise


def audit_histories(
    histories: DataFrame,
    features: Sequence[str] = FEATURES,
    stretch_rows: int | None = None,
) -> DataFrame:
    """Count each engine's null-cycle and incomplete rows, and its duplicate, conflicting and missing cycles.

    Rows are compared by a 64-bit hash of their features, so the features themselves are not shuffled.
    """
    hash_inputs = ", ".join(
        f"coalesce({quoted(name)}, double('nan'))" for name in features
    )
    cycle_stats = (
        with_history_segments(histories.dropna(subset="unit"), stretch_rows)
        .withColumns(
            {
                "complete": all_finite(features),
                "content": F.expr(f"xxhash64({hash_inputs})"),
            }
        )
        .groupBy("unit", "stretch", "cycle")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(*) - count(cycle) AS n_no_cycle"),
            F.expr("count_if(NOT complete) AS n_incomplete"),
            F.expr("int(count(cycle) > 1) AS n_repeated"),
            F.expr(
                "int(count(cycle) > 1 AND min(content) < max(content)) AS n_conflicting"
            ),
        )
    )
    count_aggs = [F.sum(name).alias(name) for name in cycle_stats.columns[3:]]

    def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
        """Merge each key's cycle ranges into one, counting the missing cycles between them."""
        gap = (
            F.col("first")
            - F.lag("last").over(Window.partitionBy(keys).orderBy("first"))
            - 1
        )
        return (
            ranges.withColumn("gap", F.coalesce(gap, F.lit(0)))
            .groupBy(keys)
            .agg(
                *count_aggs,
                F.expr("sum(n_lost + gap) AS n_lost"),
                F.expr("max(greatest(longest_gap, gap)) AS longest_gap"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
            )
        )

    ranges = cycle_stats.selectExpr(
        "*", "cycle AS first", "cycle AS last", "0L AS n_lost", "0L AS longest_gap"
    )
    return merge_ranges(merge_ranges(ranges, ["unit", "stretch"]), ["unit"]).drop(
        "first", "last"
    )


def find_band_episodes(
    scored: DataFrame, row_id: str = "row_no", stretch_rows: int | None = None
) -> DataFrame:
    """Group each engine's consecutive cycles in the same health band into an ``episode``, numbered from 1.

    Cycles that are missing or have no prediction do not end an episode.
    """
    segment_keys = ["unit", "stretch"]
    segment_window = Window.partitionBy(segment_keys).orderBy("cycle")
    deduplicated = deduplicate_readings(
        scored.select("unit", "cycle", row_id, "predicted_rul"), row_id
    ).drop(row_id)
    segment_runs = materialise(
        with_history_segments(
            materialise(deduplicated.dropna(subset="predicted_rul")), stretch_rows
        )
        .withColumn("band", health_band(F.col("predicted_rul")))
        .withColumn("changed", F.col("band") != F.lag("band").over(segment_window))
        .withColumn(
            "run",
            F.count_if("changed").over(
                segment_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*segment_keys, "run", "band")
        .agg(
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("last_cycle"),
            F.count("*").alias("n_cycles"),
            F.min("predicted_rul").alias("lowest_rul"),
        )
    )
    # A segment's first run starts a new episode unless the previous segment ended in the same band.
    engine_window = Window.partitionBy("unit").orderBy("stretch")
    first_episodes = (
        segment_runs.groupBy(segment_keys)
        .agg(
            F.min_by("band", "run").alias("opening"),
            F.max_by("band", "run").alias("closing"),
            F.max("run").alias("changes"),
        )
        .withColumn(
            "opens",
            (~F.col("opening").eqNullSafe(F.lag("closing").over(engine_window))).cast(
                "int"
            ),
        )
        .select(
            *segment_keys,
            (
                F.sum(F.expr("opens + changes")).over(engine_window) - F.col("changes")
            ).alias("first_episode"),
        )
    )
    return (
        segment_runs.join(first_episodes, segment_keys)
        .groupBy("unit", F.expr("first_episode + run AS episode"), "band")
        .agg(
            F.min("first_cycle").alias("first_cycle"),
            F.max("last_cycle").alias("last_cycle"),
            F.sum("n_cycles").alias("n_cycles"),
            F.min("lowest_rul").alias("lowest_rul"),
        )
    )


def compute_warning_lead_times(
    scored: DataFrame, row_id: str = "row_no", threshold: float = MAINTENANCE_THRESHOLD
) -> DataFrame:
    """Return each failed engine's warning count and the lead times of its first and first sustained warnings.

    A cycle counts as a warning if any of its predictions is below ``threshold``. A warning is sustained if every
    later cycle with a prediction is also a warning.
    """
    flagged = drop_null_keys(scored).select(
        "unit", "cycle", row_id, (F.col("predicted_rul") < threshold).alias("warns")
    )
    engine_stats = (
        flagged.groupBy("unit", "cycle")
        .agg(F.max("warns").alias("warns"))
        .groupBy("unit")
        .agg(
            F.max("cycle").alias("failure_cycle"),
            F.count_if("warns").alias("n_warnings"),
            F.expr("max(if(NOT warns, cycle, null)) AS last_calm"),
        )
    )
    lead_time = F.when(F.col("warns"), F.col("failure_cycle") - F.col("cycle"))
    is_sustained = F.expr("last_calm IS NULL OR cycle > last_calm")
    return (
        lookup_join(flagged, engine_stats, ["unit"], spread_by=[row_id])
        .groupBy("unit", "failure_cycle", "n_warnings")
        .agg(
            F.max(lead_time).alias("first_lead"),
            F.max(F.when(is_sustained, lead_time)).alias("lasting_lead"),
        )
    )


def backtest_policies(
    scored: DataFrame, ages: Sequence[int], thresholds: Sequence[int]
) -> DataFrame:
    """Backtest ``fixed`` (age) and ``predictive`` (RUL threshold) removal policies on failed engines.

    An engine counts as removed only if the removal happens strictly before its last cycle.
    """
    removal_exprs = {("fixed", age): f"{age}L" for age in ages} | {
        ("predictive", threshold): f"min(if(predicted_rul < {threshold}, cycle, null))"
        for threshold in thresholds
    }
    engine_stats = (
        drop_null_keys(scored)
        .groupBy("unit")
        .agg(
            F.max("cycle").alias("life"),
            *(
                F.expr(f"least({removal_expr}, max(cycle)) AS flown_{i}")
                for i, removal_expr in enumerate(removal_exprs.values())
            ),
        )
    )
    outcome_structs = ", ".join(
        f"struct('{policy}' AS policy, {setting} AS setting, count_if(flown_{i} < life) AS n_removed, "
        f"count_if(flown_{i} = life) AS n_failed, coalesce(sum(flown_{i}), 0) AS cycles_flown, "
        f"coalesce(sum(life - flown_{i}), 0) AS cycles_wasted)"
        for i, (policy, setting) in enumerate(removal_exprs)
    )
    return engine_stats.selectExpr(f"array({outcome_structs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def fit_recent_trends(
    readings: DataFrame, row_id: str = "reading_id", lookback: int = 30
) -> DataFrame:
    """Return the least-squares slope and current level of each engine's magnitude over its last ``lookback`` cycles."""
    magnitudes = readings.select(
        "unit", "cycle", row_id, *map(finite, FEATURES)
    ).select("unit", "cycle", row_id, magnitude().alias("magnitude"))
    valid_readings = deduplicate_readings(magnitudes, row_id).dropna(subset="magnitude")
    latest_first_window = Window.partitionBy("unit").orderBy(F.desc("cycle"))
    return (
        get_top_n_per_key(valid_readings, ["unit"], [F.desc("cycle")], lookback)
        .withColumn("last_cycle", F.first("cycle").over(latest_first_window))
        .withColumn("offset", F.try_subtract("cycle", "last_cycle"))
        .filter(F.col("offset") > -lookback)
        .groupBy("unit", "last_cycle")
        .agg(
            F.count("*").alias("n_cycles"),
            F.regr_slope("magnitude", "offset").alias("slope"),
            F.regr_intercept("magnitude", "offset").alias("level"),
        )
    )
