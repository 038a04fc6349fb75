"""Column names of engine telemetry, and the ways to pick model features from them.

Histories come in two naming dialects. The standard one has ``unit`` and ``op_setting_N``; the other has
``unit_number`` and ``operational_setting_N`` and usually supplies its own ``rul``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

CHANNELS = (
    *(f"op_setting_{n}" for n in range(1, 4)),
    *(f"sensor_{n}" for n in range(1, 22)),
)

# Channels that stay level over an engine's whole life and so say nothing about wear.
CONSTANT_CHANNELS = (
    "op_setting_3",
    "sensor_1",
    "sensor_5",
    "sensor_6",
    "sensor_10",
    "sensor_16",
    "sensor_18",
    "sensor_19",
)

# The 16 features in scoring order, and the 14 sensors among them.
FEATURES = tuple(name for name in CHANNELS if name not in CONSTANT_CHANNELS)
SENSORS = tuple(name for name in FEATURES if name.startswith("sensor_"))

# How channel names begin, in either dialect.
CHANNEL_PREFIXES = ("op_setting_", "operational_setting", "sensor_")

# Heading of the estimate in exported files.
PREDICTION_HEADING = "Predicted RUL"

READING_SCHEMA = (
    "reading_id bigint, unit bigint, cycle bigint, measured_at timestamp, received_at timestamp, "
    f"site string, {', '.join(f'{name} double' for name in FEATURES)}, remark string"
)
FAILURE_REPORT_SCHEMA = (
    "report_id bigint, unit bigint, failure_cycle bigint, reported_at timestamp"
)
UPLOAD_SCHEMA = (
    "upload_id bigint, file_name string, received_at timestamp, csv_text string"
)


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs; ``missing`` names all of them."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"required columns are absent: {', '.join(missing)}")
        self.missing = list(missing)


def missing_columns(table: DataFrame, required: Iterable[str] = FEATURES) -> list[str]:
    """The required names that the table lacks, in the order given."""
    present = set(table.columns)
    return [name for name in required if name not in present]


def require_columns(table: DataFrame, required: Iterable[str] = FEATURES) -> DataFrame:
    """Return the table, or raise before any job runs if it lacks a required column."""
    missing = missing_columns(table, required)
    if missing:
        raise MissingColumnsError(missing)
    return table


def get_features_by_prefix(
    table: DataFrame, prefixes: Sequence[str] = CHANNEL_PREFIXES
) -> list[str]:
    """The columns that begin with one of the prefixes, in the table's order."""
    return [name for name in table.columns if name.startswith(tuple(prefixes))]


def get_features_except(
    table: DataFrame, excluded: Iterable[str] = CONSTANT_CHANNELS
) -> list[str]:
    """The table's channels without the excluded ones: settings, then sensors, each by number.

    Identifiers and labels are never channels, and the order of the table's columns plays no part.
    """
    remaining = set(get_features_by_prefix(table)) - set(excluded)
    return sorted(
        remaining, key=lambda name: (name.startswith("sensor_"), len(name), name)
    )


def get_candidate_features(table: DataFrame) -> list[str]:
    """Every column but identifiers, labels and flat channels: the channels in their order, then the others by name."""
    others = set(table.columns) - {
        "row_no",
        "unit",
        "cycle",
        "max_cycle",
        "rul",
        *get_features_by_prefix(table),
    }
    return [*get_features_except(table), *sorted(others)]


def drop_constant_channels(table: DataFrame) -> DataFrame:
    """Drop the flat channels; those that are already absent are ignored."""
    return table.drop(*CONSTANT_CHANNELS)


def standard_name(name: str) -> str:
    """A column's name in the standard dialect."""
    return (
        "unit"
        if name == "unit_number"
        else name.replace("operational_setting_", "op_setting_", 1)
    )


def get_unit_column(table: DataFrame) -> str:
    """What the table's dialect calls the engine."""
    return "unit_number" if "unit_number" in table.columns else "unit"
