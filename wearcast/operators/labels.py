"""Remaining useful life (RUL) labels and training row filters."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import HORIZON, RUL_CAP
from wearcast.functions.life import cap_rul, within_horizon
from wearcast.functions.values import all_finite, nan_as_null
from wearcast.operators.joins import lookup_join
from wearcast.schema import FEATURES, require_columns

log = logging.getLogger(__name__)


def compute_engine_lifetimes(
    histories: DataFrame, unit_col: str = "unit", cycle_col: str = "cycle"
) -> DataFrame:
    """Return each engine's maximum cycle as ``max_cycle``, ignoring rows with a null unit."""
    return (
        histories.filter(F.col(unit_col).isNotNull())
        .groupBy(unit_col)
        .agg(F.max(cycle_col).alias("max_cycle"))
    )


def label_rul(
    histories: DataFrame,
    cap: int | None = RUL_CAP,
    unit_col: str = "unit",
    cycle_col: str = "cycle",
    row_id_col: str = "row_no",
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``max_cycle`` and ``rul`` to every row, overwriting any existing label. ``cap=None`` disables capping.

    An engine's maximum cycle is treated as its failure, so pass complete run-to-failure histories and filter
    afterwards. The label is null if the unit or cycle is null. If the rows were derived one-to-one from a
    ``source`` that is cheaper to read, it is used to compute lifetimes and detect skewed join keys.
    """
    df = require_columns(histories, [unit_col, cycle_col, row_id_col]).drop(
        "max_cycle", "rul"
    )
    rul = F.col("max_cycle") - F.col(cycle_col)
    source = df if source is None else source
    joined = lookup_join(
        df,
        compute_engine_lifetimes(source, unit_col, cycle_col),
        [unit_col],
        [row_id_col],
        "left",
        counted_on=source,
    )
    return joined.withColumn("rul", rul if cap is None else cap_rul(rul, cap))


def get_failure_cycles(reports: DataFrame) -> DataFrame:
    """Return each reported engine's ``failure_cycle``, taking the earliest if reports conflict."""
    valid_reports = reports.dropna(subset=["unit", "failure_cycle"])
    return valid_reports.groupBy("unit").agg(
        F.min("failure_cycle").alias("failure_cycle")
    )


def label_from_reports(
    readings: DataFrame, reports: DataFrame, cap: int = RUL_CAP
) -> DataFrame:
    """Label service readings up to the reported failure cycle. Engines that are still running are excluded."""
    failed_readings = lookup_join(
        readings, get_failure_cycles(reports), ["unit"], spread_by=["reading_id"]
    )
    return (
        failed_readings.filter("cycle <= failure_cycle")
        .withColumn("rul", cap_rul(F.col("failure_cycle") - F.col("cycle"), cap))
        .drop("failure_cycle")
    )


def with_targets(
    labelled: DataFrame, horizon: int = HORIZON, cap: int = RUL_CAP
) -> DataFrame:
    """Derive the classification target ``fails_soon`` and the regression target ``capped_rul`` from ``rul``."""
    rul = F.col("rul")
    return labelled.withColumns(
        {"fails_soon": within_horizon(rul, horizon), "capped_rul": cap_rul(rul, cap)}
    )


def is_usable(
    required_cols: Sequence[str] = ("unit", "cycle"), features: Sequence[str] = FEATURES
) -> Column:
    """Return a predicate that is true when all required columns are non-null and all features are finite."""
    usable = all_finite(features)
    for name in required_cols:
        usable &= F.col(name).isNotNull()
    return usable


def log_unusable_rows(n_rows: int, n_usable: int) -> int:
    """Log and return the number of rows excluded from a fit."""
    if n_usable < n_rows:
        log.warning(
            "%d of %d rows are incomplete and cannot be used", n_rows - n_usable, n_rows
        )
    return n_rows - n_usable


def build_feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Combine the features into an array column, replacing NaN with null and storing their names as metadata."""
    return F.array(*map(nan_as_null, features)).alias(
        "features", metadata={"feature_names": list(features)}
    )
