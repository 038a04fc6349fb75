"""Shared test helpers for reading tables without Spark, running SQL, and comparing rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from wearcast.schema import FEATURES
from wearcast.sources import files
from wearcast.sources.workspace import create_small_dataframe

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)

# Force small tables through the large-data code paths, with a session time zone far from UTC.
LARGE_DATA_CONF = {
    "spark.wearcast.broadcastValues": "0",
    "spark.wearcast.rowsPerPart": "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before_commit(table: str, number: int) -> Iterator[None]:
    """Fail write ``number`` of ``table`` between writing its files and committing, and assert that the block raises."""
    original_create_marker = files.create_marker

    def create_marker_or_fail(spark: SparkSession, path: str) -> None:
        if f"/{table}/_committed/{number:08d}" in path:
            raise RuntimeError("stopped by the test")
        original_create_marker(spark, path)

    with patch.object(files, "create_marker", create_marker_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def make_uniform_readings(
    spark: SparkSession, base_schema: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with the ``base_schema`` columns plus all 16 features set to each row's last value."""
    expanded_rows = [(*row[:-1], *[row[-1]] * len(FEATURES)) for row in rows]
    return create_small_dataframe(
        spark, expanded_rows, f"{base_schema}, {FEATURE_SCHEMA}"
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def materialised_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed inside the block."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_plan_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(ClassicDataFrame, "checkpoint", record_plan_and_checkpoint):
        yield plans


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas without Spark."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (0,) if value is None else (1, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
