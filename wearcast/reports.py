"""Report discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wearcast.plans import (
    backtests,
    baselines,
    channels,
    fleet,
    forest,
    histories,
    scoring,
    uploads,
)
from wearcast.streaming import backfills

Report = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (
    histories,
    forest,
    baselines,
    scoring,
    uploads,
    fleet,
    backtests,
    channels,
    backfills,
)


def reports() -> dict[str, Report]:
    """Return all reports by name. A report is a public function taking ``(spark, data_dir)`` and returning a DataFrame."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_report(function)
    }


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_report_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_report_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )
