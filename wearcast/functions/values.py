"""Helpers for missing values, non-finite values and dates.

Spark orders NaN above every number and skips nulls in ``least`` and ``greatest``, so a missing reading can
easily be misclassified as healthy. These helpers normalise all such values to null first.

Expressions over many columns are built as SQL strings, which takes one JVM call instead of hundreds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Return SQL for the exact double value, or for a null double if the value is None."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate that is true for finite values, false for NaN and infinities, and null for null."""
    return f"abs({quoted(name)}) < double('inf')"


def finite_sql(name: str) -> str:
    """Return SQL that evaluates to the column's value if it is finite, otherwise null."""
    return f"if({is_finite_sql(name)}, {quoted(name)}, null)"


def finite(name: str) -> Column:
    """Replace NaN and infinities with null, preserving the column name."""
    return F.expr(f"{finite_sql(name)} AS {quoted(name)}")


def nan_as_null(name: str) -> Column:
    """Replace NaN with null, preserving the column name."""
    return F.expr(f"nanvl({quoted(name)}, null) AS {quoted(name)}")


def all_finite(names: Iterable[str]) -> Column:
    """Check whether all the named columns are finite. The result is never null."""
    return F.expr(
        " AND ".join(
            f"{quoted(name)} IS NOT NULL AND {is_finite_sql(name)}" for name in names
        )
    )


def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = f"unix_micros({quoted(name)})"
    return F.expr(
        f"date_from_unix_date(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY})"
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    The optimiser inlines an ordinary column's expression into downstream filters and lambdas, which would
    reparse a file or rerun a forest for every reference. A generator acts as an optimisation barrier.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
