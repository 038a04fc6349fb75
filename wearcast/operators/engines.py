"""Engine-level queries: cycle ranges, latest or requested readings, histories and sensor series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.values import nan_as_null
from wearcast.operators.joins import lookup_join
from wearcast.operators.ordering import get_first_per_key, number_rows
from wearcast.operators.scoring import get_model_features, predict_rul, score
from wearcast.schema import SENSORS, require_columns

# Sensors to plot when a browse request does not specify any.
DEFAULT_PLOT_SENSORS = SENSORS[:4]


def summarise_engine_cycles(
    readings: DataFrame, unit_col: str = "unit", cycle_col: str = "cycle"
) -> DataFrame:
    """Return each engine's first cycle, last cycle and ``n_rows``, which includes duplicates and null cycles."""
    return (
        readings.filter(F.col(unit_col).isNotNull())
        .groupBy(unit_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(cycle_col).alias("first_cycle"),
            F.max(cycle_col).alias("last_cycle"),
        )
    )


def drop_null_keys(
    readings: DataFrame, unit_col: str = "unit", cycle_col: str = "cycle"
) -> DataFrame:
    """Drop readings with a null unit or cycle."""
    return readings.filter(F.col(unit_col).isNotNull() & F.col(cycle_col).isNotNull())


def get_latest_readings(
    readings: DataFrame, id_col: str, unit_col: str = "unit", cycle_col: str = "cycle"
) -> DataFrame:
    """Return the row with the highest cycle for each engine, breaking ties by lowest ``id_col``."""
    return get_first_per_key(
        drop_null_keys(readings, unit_col, cycle_col),
        [unit_col],
        [F.desc(cycle_col), id_col],
    )


def deduplicate_readings(
    readings: DataFrame, id_col: str, unit_col: str = "unit", cycle_col: str = "cycle"
) -> DataFrame:
    """Deduplicate by engine and cycle, keeping the row with the lowest ``id_col``."""
    return get_first_per_key(
        drop_null_keys(readings, unit_col, cycle_col), [unit_col, cycle_col], [id_col]
    )


def get_readings_at_cycles(histories: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first row for each requested ``(unit, cycle)``. Keys with no matching reading are omitted."""
    join_keys = ["unit", "cycle"]
    matched = lookup_join(
        histories,
        drop_null_keys(requests).select(join_keys).distinct(),
        join_keys,
        spread_by=["row_no"],
    )
    return deduplicate_readings(matched, "row_no")


def filter_by_engines(histories: DataFrame, engines: DataFrame) -> DataFrame:
    """Keep only the rows whose ``unit`` appears in ``engines``."""
    return lookup_join(
        histories,
        engines.select("unit").dropna().distinct(),
        ["unit"],
        spread_by=["row_no"],
    )


def number_rows_by_cycle(histories: DataFrame) -> DataFrame:
    """Add a per-engine row number, ``place``, ordered by cycle (nulls last) and then ``row_no``."""
    return number_rows(histories, ["unit"], ["cycle IS NULL", "cycle", "row_no"])


def build_fleet_report(
    readings: DataFrame, model: Transformer | None = None
) -> DataFrame:
    """Return each in-service engine's cycle summary with the prediction and band for its latest reading."""
    require_columns(
        readings, ["reading_id", "unit", "cycle", *get_model_features(model)]
    )
    distinct_readings = (
        drop_null_keys(readings).select("unit", "cycle", "reading_id").distinct()
    )
    cycle_summary = summarise_engine_cycles(distinct_readings).withColumnRenamed(
        "n_rows", "n_readings"
    )
    latest = score(get_latest_readings(readings, "reading_id"), model)
    return cycle_summary.join(
        latest.select(
            "unit", "reading_id", "complete", "predicted_rul", "band", "scorer"
        ),
        "unit",
    )


def score_engines_at_cycle(
    histories: DataFrame, cycle: int, model: Transformer | None = None
) -> DataFrame:
    """Return the prediction and band at ``cycle``, plus the cycle summary, for each engine with a reading there."""
    scored = score(
        deduplicate_readings(histories.filter(F.col("cycle") == cycle), "row_no"), model
    )
    return scored.join(summarise_engine_cycles(histories), "unit").select(
        "unit", "row_no", "n_rows", "first_cycle", "last_cycle", "predicted_rul", "band"
    )


def resolve_browse_requests(
    requests: DataFrame, histories: DataFrame, model: Transformer | None = None
) -> DataFrame:
    """Enrich each request with its engine's cycle summary and the prediction at the requested cycle (default: last).

    Unmatched requests are kept with a null ``row_no``. Each requested reading is scored
    once, even if several requests refer to it.
    """
    request_keys = requests.select("request_id", "unit", "cycle")
    resolved = lookup_join(
        request_keys,
        summarise_engine_cycles(histories),
        ["unit"],
        spread_by=["request_id"],
        how="left",
    )
    resolved = resolved.withColumn("cycle", F.coalesce("cycle", "last_cycle"))
    scored = predict_rul(get_readings_at_cycles(histories, resolved), model)
    predictions = scored.select("unit", "cycle", "row_no", "predicted_rul", "scorer")
    return lookup_join(
        resolved, predictions, ["unit", "cycle"], spread_by=["request_id"], how="left"
    ).select(
        "request_id",
        "unit",
        "cycle",
        "row_no",
        "n_rows",
        "first_cycle",
        "last_cycle",
        "predicted_rul",
        "scorer",
    )


def get_requested_series(
    histories: DataFrame, requests: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Return one row per reading and sensor, limited to the sensors requested for that engine.

    Requests are first aggregated into one sensor bitmask per engine to avoid join fan-out.
    """
    requested_sensors = F.coalesce("sensors", F.lit(list(DEFAULT_PLOT_SENSORS)))
    mask_expr = " | ".join(
        f"if(array_contains(chosen, '{name}'), {1 << bit}L, 0L)"
        for bit, name in enumerate(sensors)
    )
    sensor_masks = (
        requests.select("unit", requested_sensors.alias("chosen"))
        .groupBy("unit")
        .agg(F.expr(f"bit_or({mask_expr}) AS choice"))
        .filter("unit IS NOT NULL AND choice != 0")
    )
    unpivoted = lookup_join(
        histories, sensor_masks, ["unit"], spread_by=["row_no"]
    ).select(
        "row_no",
        "unit",
        "cycle",
        "choice",
        F.posexplode(F.array(*sensors)).alias("bit", "value"),
    )
    sensor = F.get(F.lit(list(sensors)), "bit").alias("sensor")
    return unpivoted.filter("getbit(choice, bit) = 1").select(
        "row_no", sensor, "unit", "cycle", nan_as_null("value")
    )
