"""Streaming monitoring tables: health and alerts per engine, and band counts and sensor drift per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import BANDS, MAINTENANCE_THRESHOLD
from wearcast.functions.life import health_band
from wearcast.functions.values import finite, utc_day
from wearcast.operators.engines import deduplicate_readings, drop_null_keys
from wearcast.operators.ordering import get_top_n_per_key
from wearcast.operators.scoring import predict_rul, score
from wearcast.schema import SENSORS
from wearcast.sources.store import Table
from wearcast.sources.workspace import materialise
from wearcast.streaming.sinks import StreamJob, merge_into


def track_health(
    readings: DataFrame, folder: str, model: Transformer | None = None, cycles: int = 5
) -> StreamJob:
    """Maintain each engine's latest prediction and the mean over its last ``cycles`` cycles.

    Those cycles are the engine's state, stored in the ``recent`` column. Each micro-batch is reduced map-side to
    that many cycles per engine, so an engine with many readings does not skew a single partition.
    """
    predictions_df = predict_rul(drop_null_keys(readings), model).select(
        "unit", "cycle", "reading_id", "predicted_rul"
    )

    def get_latest_cycles(df: DataFrame) -> DataFrame:
        return get_top_n_per_key(
            deduplicate_readings(df, "reading_id"), ["unit"], [F.desc("cycle")], cycles
        ).drop("place")

    def upsert_health(health_table: Table, batch_df: DataFrame, batch_id: str) -> None:
        recent_df = get_latest_cycles(batch_df)
        if health_table.exists():
            recent_df = materialise(recent_df)
            existing_df = health_table.find(recent_df.select("unit").distinct()).select(
                "unit", F.inline("recent")
            )
            recent_df = get_latest_cycles(recent_df.unionByName(existing_df))
        health_df = recent_df.groupBy("unit").agg(
            F.max("cycle").alias("last_cycle"),
            F.max_by("reading_id", "cycle").alias("reading_id"),
            F.max_by("predicted_rul", "cycle").alias("predicted_rul"),
            health_band(F.max_by("predicted_rul", "cycle")).alias("band"),
            F.avg("predicted_rul").alias("recent_rul"),
            F.collect_list(F.struct("cycle", "reading_id", "predicted_rul")).alias(
                "recent"
            ),
        )
        health_table.add(health_df, batch_id)

    return merge_into(predictions_df, folder, ["unit"], upsert_health)


def raise_alerts(
    readings: DataFrame, folder: str, model: Transformer | None = None, run: int = 3
) -> StreamJob:
    """Maintain one alert per engine, at the end of its first ``run`` consecutive cycles below the maintenance threshold.

    A reading below the threshold sets one bit in the bitmask of every run containing it, and a run alerts once all
    its bits are set. State is therefore keyed by engine and cycle, and unaffected by duplicates or arrival order.
    """
    low_rul_df = predict_rul(drop_null_keys(readings), model).filter(
        F.col("predicted_rul") < MAINTENANCE_THRESHOLD
    )
    complete_runs_df = (
        low_rul_df.withColumn("ahead", F.explode(F.lit(list(range(run)))))
        .groupBy("unit", F.try_add("cycle", "ahead").alias("alert_cycle"))
        .agg(
            F.expr("bit_or(shiftleft(1L, ahead)) AS seen"),
            F.expr("min(if(ahead = 0, predicted_rul, null)) AS predicted_rul"),
        )
        .filter(F.bit_count("seen") == run)
        .drop("seen")
    )

    def upsert_alerts(alerts_table: Table, batch_df: DataFrame, batch_id: str) -> None:
        alerts_table.keep_first(batch_df, ["alert_cycle", "predicted_rul"], batch_id)

    return merge_into(complete_runs_df, folder, ["unit"], upsert_alerts)


def count_bands(
    readings: DataFrame, folder: str, model: Transformer | None = None
) -> StreamJob:
    """Maintain reading counts per health band, UTC day and site. Late readings update the day they were measured."""
    scored_df = score(_drop_missing_time_or_site(readings), model).select(
        "reading_id", utc_day("measured_at").alias("day"), "site", "band"
    )
    band = F.col("band")
    counts_df = (
        scored_df.dropDuplicates(["reading_id"])
        .groupBy("day", "site")
        .agg(
            *(F.count_if(band == name).alias(f"n_{name}") for name in BANDS),
            F.count_if(band.isNull()).alias("n_unscored"),
        )
    )
    return merge_into(counts_df, folder, ["day", "site"])


def monitor_sensor_drift(
    readings: DataFrame,
    folder: str,
    sensors: Sequence[str] = SENSORS,
    window_days: int = 7,
    z_threshold: float = 3,
) -> StreamJob:
    """Track drift from the expected z-score scale per site, sensor and sliding window of UTC days.

    ``rms`` is near 1 for z-scores, and ``n_beyond`` counts values whose magnitude exceeds ``z_threshold``. All sensors
    share one state row per window and site, which is exploded into per-sensor rows only on output.
    """
    values_df = _drop_missing_time_or_site(readings).select(
        "reading_id", "measured_at", "site", *map(finite, sensors)
    )
    stats_sql = ", ".join(
        f"struct('{sensor}' AS sensor, count({sensor}) AS n_values, count_if(abs({sensor}) > {z_threshold}) AS n_beyond, "
        f"sqrt(try_divide(sum({sensor} * {sensor}), count({sensor}))) AS rms)"
        for sensor in sensors
    )
    drift_df = (
        values_df.dropDuplicates(["reading_id"])
        .groupBy(F.window("measured_at", f"{window_days} days", "1 day"), "site")
        .agg(F.expr(f"array({stats_sql}) AS sensors"))
        .withColumn("start", F.col("window.start"))
        .select(utc_day("start").alias("first_day"), "site", F.inline("sensors"))
        .filter("n_values > 0")
    )
    return merge_into(drift_df, folder, ["first_day", "site", "sensor"])


def _drop_missing_time_or_site(readings: DataFrame) -> DataFrame:
    return readings.filter("measured_at IS NOT NULL AND site IS NOT NULL")
