"""Fleet-level aggregations: maintenance priorities and daily health band counts.

Inputs are service readings. Running totals are computed over days rather than readings, so their size is bounded.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.defaults import BANDS, MAINTENANCE_THRESHOLD
from wearcast.functions.values import utc_day
from wearcast.operators.engines import get_latest_readings, deduplicate_readings
from wearcast.operators.joins import lookup_join
from wearcast.operators.ordering import get_first_per_key, get_top_n_per_key
from wearcast.operators.scoring import predict_rul
from wearcast.sources.workspace import materialise

_MICROS_PER_HOUR = 3_600_000_000

# With 2**14 registers, the approximate distinct count has a standard error of 0.8%.
_HLL_PRECISION = 14


def get_most_urgent_engines(
    latest: DataFrame, reports: DataFrame, per_site: int = 10
) -> DataFrame:
    """Select the latest readings with the lowest predicted RUL at each site, excluding failed engines."""
    running = latest.join(
        reports.select("unit").distinct(), "unit", "left_anti"
    ).dropna(subset="predicted_rul")
    return get_top_n_per_key(running, ["site"], ["predicted_rul", "unit"], per_site)


def forecast_due_dates(
    readings: DataFrame,
    reports: DataFrame,
    model: Transformer | None = None,
    threshold: float = MAINTENANCE_THRESHOLD,
) -> DataFrame:
    """Forecast when each running engine's latest predicted RUL will fall to ``threshold`` at its historical usage rate.

    The rate is based on its first and last timestamped cycles. ``n_due`` counts engines due at the same site in the
    same UTC week (starting Monday). The due date is null without a prediction, a timestamp or a positive rate.
    """
    timestamped = deduplicate_readings(readings, "reading_id").filter(
        "measured_at IS NOT NULL"
    )
    micros = F.unix_micros("measured_at")
    elapsed_hours = (
        F.max_by(micros, "cycle") - F.min_by(micros, "cycle")
    ) / _MICROS_PER_HOUR
    hours_per_cycle = F.try_divide(elapsed_hours, F.max("cycle") - F.min("cycle"))
    usage_rates = timestamped.groupBy("unit").agg(
        F.when(hours_per_cycle > 0, hours_per_cycle).alias("hours_per_cycle")
    )

    running = get_latest_readings(readings, "reading_id").join(
        reports.select("unit").distinct(), "unit", "left_anti"
    )
    cycles_until_due = F.when(F.col("predicted_rul") < threshold, 0).otherwise(
        F.col("predicted_rul") - threshold
    )
    micros_until_due = F.rint(
        cycles_until_due * F.col("hours_per_cycle") * _MICROS_PER_HOUR
    ).try_cast("long")
    forecasts = materialise(
        predict_rul(running, model)
        .join(usage_rates, "unit", "left")
        .selectExpr(
            "unit",
            "site",
            "cycle AS last_cycle",
            "measured_at",
            "hours_per_cycle",
            "predicted_rul",
        )
        .withColumn("due_at", F.timestamp_micros(F.try_add(micros, micros_until_due)))
        .withColumn(
            "due_week", F.date_sub(utc_day("due_at"), F.weekday(utc_day("due_at")))
        )
        .withColumn("site_key", F.xxhash64("site"))
    )
    due_counts = forecasts.groupBy("site_key", "due_week").agg(
        F.count("*").alias("n_due")
    )
    joined = lookup_join(
        forecasts, due_counts, ["site_key", "due_week"], spread_by=["unit"], how="left"
    )
    return joined.select(*forecasts.drop("site_key").columns, "n_due")


def count_daily_engines_by_band(scored: DataFrame, reports: DataFrame) -> DataFrame:
    """Count running engines per band for each UTC day with readings, using each engine's last known reading.

    To avoid cross joining engines with days, counts are running totals of deltas: +1 when an engine enters a band
    and -1 when it leaves on a later day, at its next reading or its failure report.
    """
    readings = _with_utc_day(scored).select(
        "unit", "day", "measured_at", "reading_id", "band"
    )
    daily_latest = get_first_per_key(
        readings, ["unit", "day"], [F.desc("measured_at"), "reading_id"]
    )
    retired = reports.groupBy("unit").agg(
        F.min(utc_day("reported_at")).alias("retired_on")
    )
    deltas = (
        daily_latest.withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("unit").orderBy("day"))
        )
        .join(retired, "unit", "left")
        .withColumn("running", F.expr("int(retired_on IS NULL OR day < retired_on)"))
        .selectExpr(
            "band",
            "stack(2, day, running, true, least(next_day, retired_on), -running, false) AS (day, move, measured)",
        )
        .dropna(subset="day")
    )
    net_changes = [
        F.sum(F.when(F.col("band") == band, F.col("move")).otherwise(0)).alias(band)
        for band in BANDS
    ]
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        deltas.groupBy("day")
        .agg(F.max("measured").alias("measured"), *net_changes)
        .select(
            "day",
            "measured",
            *(F.sum(band).over(cumulative_window).alias(f"n_{band}") for band in BANDS),
        )
        .filter("measured")
        .drop("measured")
    )


def approx_count_active_engines(scored: DataFrame, window_days: int = 30) -> DataFrame:
    """Return the reading count and approximate distinct engines over a trailing window, per UTC day and band.

    Each day's engines are aggregated into a HyperLogLog sketch, so the window merges sketches instead of raw rows.
    """
    readings = (
        _with_utc_day(scored).select("reading_id", "unit", "day", "band").distinct()
    )
    daily = readings.groupBy("day", "band").agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg("unit", _HLL_PRECISION).alias("engines"),
    )
    trailing_window = (
        Window.partitionBy("band")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    n_engines = F.hll_sketch_estimate(F.hll_union_agg("engines").over(trailing_window))
    return daily.select("day", "band", "n_readings", n_engines.alias("n_engines"))


def _with_utc_day(scored: DataFrame) -> DataFrame:
    valid_readings = scored.filter(
        "unit IS NOT NULL AND measured_at IS NOT NULL AND predicted_rul IS NOT NULL"
    )
    return valid_readings.withColumn("day", utc_day("measured_at"))
