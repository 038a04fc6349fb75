"""Ingestion, labelling, auditing and browsing of run-to-failure histories."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.defaults import RUL_CAP
from wearcast.functions.values import nan_as_null
from wearcast.operators import engines
from wearcast.operators.incremental import LabelStore, compute_batch_boundaries
from wearcast.operators.labels import label_rul
from wearcast.operators.lookback import with_recent_history
from wearcast.operators.ordering import number_rows
from wearcast.operators.timelines import audit_histories
from wearcast.plans.forest import ensure_trained_forest
from wearcast.schema import CHANNELS, FEATURES, SENSORS, require_columns, standard_name
from wearcast.sources.datasets import (
    read_dataset,
    read_histories,
    read_table,
    get_table_path,
)
from wearcast.sources.saved_models import load_model
from wearcast.sources.store import Table
from wearcast.sources.workspace import materialise, make_unique_path

log = logging.getLogger(__name__)

LABEL_BATCHES = 4


class BrowseResult(NamedTuple):
    """Results for matched browse requests, and the requests with no matching reading."""

    answers: DataFrame
    unanswered: DataFrame


def run_ingestion(
    spark: SparkSession, sources: Mapping[str, str], output_path: str
) -> DataFrame:
    """Ingest named history datasets, in either naming convention, into one typed table and return the stored rows.

    Each row is tagged with its ``source``. Engine ids are cast to string if any source has string ids, and labels
    to double if any has floating-point labels. Reruns overwrite the table, so the job is idempotent.
    """
    dfs = {
        name: require_columns(
            read_histories(spark, sources[name], standard_name), ["unit"]
        )
        for name in sources
    }
    input_dtypes = {field for df in dfs.values() for field in df.dtypes}
    schema = {
        "row_no": "bigint",
        "unit": "string" if ("unit", "string") in input_dtypes else "bigint",
        "cycle": "bigint",
    }
    schema |= dict.fromkeys(CHANNELS, "double")
    schema["rul"] = (
        "double" if input_dtypes & {("rul", "double"), ("rul", "float")} else "bigint"
    )

    def align_schema(source: str) -> DataFrame:
        def build_cast_expr(name: str) -> str:
            cast_sql = (
                f"{schema[name]}({name if name in dfs[source].columns else 'null'})"
            )
            return (
                f"nanvl({cast_sql}, null) AS {name}"
                if schema[name] == "double"
                else f"{cast_sql} AS {name}"
            )

        return (
            dfs[source]
            .selectExpr(*map(build_cast_expr, schema))
            .select(F.lit(source).alias("source"), "*")
        )

    return (
        Table(spark, output_path)
        .replace(reduce(DataFrame.unionByName, map(align_schema, sources)))
        .read()
    )


def run_labelling(spark: SparkSession, data_path: str, cap: int = RUL_CAP) -> DataFrame:
    """Read CSV or Parquet histories, keeping all columns and adding ``max_cycle`` and a recomputed ``rul``.

    Raises ``DatasetNotFoundError`` if the input does not exist.
    """
    return label_rul(read_histories(spark, data_path), cap)


def run_browsing(
    spark: SparkSession,
    requests_path: str,
    data_path: str,
    model_path: str | None = None,
) -> BrowseResult:
    """Resolve browse requests against the histories. Raises ``DatasetNotFoundError`` if the histories are missing."""
    histories = read_histories(spark, data_path)
    requests = read_dataset(spark, requests_path, "request_id")
    results = materialise(
        engines.resolve_browse_requests(
            requests, histories, load_model(spark, model_path)
        )
    )
    unmatched = results.filter("row_no IS NULL").selectExpr(
        "request_id",
        "unit",
        "cycle",
        "if(n_rows IS NULL, 'unknown_engine', 'cycle_not_recorded') AS reason",
    )
    if n_unmatched := unmatched.count():
        log.warning("%d requests found no reading", n_unmatched)
    return BrowseResult(results.filter("row_no IS NOT NULL"), unmatched)


def label_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its engine's lifetime and capped remaining useful life (RUL)."""
    labelled = run_labelling(spark, get_table_path(data_dir, "telemetry"))
    return labelled.select("row_no", "unit", "cycle", "max_cycle", "rul")


def incremental_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the histories incrementally in four batches and return each row's initial and final label."""
    histories = read_table(spark, data_dir, "telemetry").select(
        "row_no", "unit", "cycle"
    )
    store = LabelStore(spark, make_unique_path(spark, "labels"))
    row_no = F.col("row_no")
    for batch_id, (start, end) in enumerate(
        pairwise(compute_batch_boundaries(histories, row_no, LABEL_BATCHES))
    ):
        store.merge(histories.filter(row_no.between(start, end - 1)), batch_id)
    return store.labels.read()


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit data quality per engine, expecting exactly one complete reading per cycle."""
    histories = read_table(spark, data_dir, "telemetry")
    if n_without_unit := histories.filter("unit IS NULL").count():
        log.warning("%d rows have no unit and belong to no history", n_without_unit)
    return audit_histories(histories)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, compute every sensor's rolling level and trend over the engine's last 30 cycles."""
    histories = read_table(spark, data_dir, "telemetry").select(
        "row_no", "unit", "cycle", *SENSORS
    )
    return with_recent_history(histories).drop(*SENSORS)


def engine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's row count and first and last cycle, numbered in ascending ``unit`` order."""
    cycle_ranges = materialise(
        engines.summarise_engine_cycles(read_table(spark, data_dir, "telemetry"))
    )
    return number_rows(cycle_ranges, [], ["unit"]).select(
        "unit", "place", "n_rows", "first_cycle", "last_cycle"
    )


def engine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of each engine in the browse requests, with rows numbered in cycle order."""
    histories = read_table(spark, data_dir, "telemetry").select(
        "unit", "row_no", "cycle", *FEATURES
    )
    requested = materialise(
        engines.filter_by_engines(
            histories, read_table(spark, data_dir, "browse_requests")
        )
    )
    return engines.number_rows_by_cycle(requested).select(
        "unit", "place", "row_no", "cycle", *map(nan_as_null, FEATURES)
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's latest reading, which is its state at failure."""
    latest = engines.get_latest_readings(
        read_table(spark, data_dir, "telemetry"), "row_no"
    )
    return latest.select("unit", "cycle", "row_no", *map(nan_as_null, FEATURES))


def browse_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engine's cycle range and the heuristic prediction for each matched browse request."""
    return _browse(spark, data_dir).answers


def browse_engines_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engine's cycle range and the saved forest's prediction for each matched browse request."""
    return _browse(spark, data_dir, ensure_trained_forest(spark, data_dir)).answers


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return browse requests with no matching reading, and the reason: unknown engine or unrecorded cycle."""
    return _browse(spark, data_dir).unanswered


def sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested sensor values by cycle, in long format for plotting."""
    requests = read_table(spark, data_dir, "browse_requests")
    return engines.get_requested_series(
        read_table(spark, data_dir, "telemetry"), requests
    )


def _browse(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> BrowseResult:
    return run_browsing(
        spark,
        get_table_path(data_dir, "browse_requests"),
        get_table_path(data_dir, "telemetry"),
        model_path,
    )
