"""Readers for input datasets: Parquet tables, or CSV files with columns resolved by header name."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.csv_text import (
    MISSING_TOKENS,
    split_cells,
    strip_byte_order_mark,
)
from wearcast.functions.values import quoted
from wearcast.schema import CHANNEL_PREFIXES
from wearcast.sources import files
from wearcast.sources.store import Table

# Types of the known non-channel columns. Unknown columns are read as strings.
_COLUMN_TYPES = {
    "row_no": "bigint",
    "reading_id": "bigint",
    "report_id": "bigint",
    "request_id": "bigint",
    "scenario_id": "bigint",
    "unit": "bigint",
    "unit_number": "bigint",
    "cycle": "bigint",
    "failure_cycle": "bigint",
    "rul": "bigint",
    "measured_at": "timestamp",
    "received_at": "timestamp",
    "reported_at": "timestamp",
}
# These columns default to bigint and are widened if the dataset contains a non-integer value for them.
_WIDER_TYPES = {"unit": "string", "unit_number": "string", "rul": "double"}


class DatasetNotFoundError(FileNotFoundError):
    """Raised when a dataset path is missing or contains no data."""

    def __init__(self, path: str):
        super().__init__(f"no dataset at {path}")


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_dataset(spark, get_table_path(data_dir, table_name))


def read_dataset(
    spark: SparkSession,
    path: str,
    row_id_col: str | None = None,
    rename: Callable[[str], str] = str,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file or directory of Parquet or CSV with headers; raise ``DatasetNotFoundError`` if there is none.

    The label column is matched case-insensitively and named ``rul``, then ``rename`` is applied to every column name.
    Jobs break ties by row ID: if ``row_id_col`` is given, rows from files without that column are assigned IDs in
    storage order, starting above the maximum ID in the other files.

    CSV data is never silently altered: a record with more fields than its header, or a value that cannot be cast to
    its column type, fails the job. One inference pass determines whether engine IDs are strings and whether labels
    are fractional, unless ``types`` declares these columns.
    """

    def normalise_name(raw_name: str) -> str:
        return rename("rul" if raw_name.lower() == "rul" else raw_name)

    if is_parquet(spark, path):
        parquet_df = read_parquet(spark, path)
        dfs = [
            parquet_df.withColumnsRenamed(
                {
                    name: normalise_name(name)
                    for name in parquet_df.columns
                    if normalise_name(name) != name
                }
            )
        ]
    else:
        paths_by_header = _group_files_by_header(spark, path)
        raw_dfs = [
            _read_csv_as_strings(spark, [*map(normalise_name, header)], paths)
            for header, paths in paths_by_header.items()
        ]
        if not raw_dfs:
            raise DatasetNotFoundError(path)
        column_types = _resolve_column_types(_union_by_name(raw_dfs), types or {})
        dfs = [
            df.selectExpr(
                *(build_cast_sql(name, column_types[name]) for name in df.columns)
            )
            for df in raw_dfs
        ]

    dfs_with_id = [df for df in dfs if row_id_col is None or row_id_col in df.columns]
    if len(dfs_with_id) < len(dfs):
        max_id = (
            _union_by_name(dfs_with_id).agg(F.max(row_id_col)).first()[0]
            if dfs_with_id
            else None
        )
        missing_id_df = _union_by_name(
            [df for df in dfs if row_id_col not in df.columns]
        )
        dfs_with_id.append(
            missing_id_df.withColumn(
                row_id_col, F.monotonically_increasing_id() + (max_id or 0) + 1
            )
        )
    return _union_by_name(dfs_with_id)


def read_histories(
    spark: SparkSession, path: str, rename: Callable[[str], str] = str
) -> DataFrame:
    """Read run-to-failure histories, adding ``row_no`` where the column is missing."""
    return read_dataset(spark, path, "row_no", rename)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot if the path holds a ``Table``, otherwise read plain Parquet."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset is a ``Table``, or its path or first data file ends in ``.parquet``."""
    if not files.exists(spark, path):
        raise DatasetNotFoundError(path)
    if path.endswith(".parquet") or Table(spark, path).exists():
        return True
    return next(files.iter_data_file_names(spark, path), "").endswith(".parquet")


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group input paths by header, because a single CSV scan maps the columns of all its files by position.

    One task per file reads only the first line. If all headers match, the file names are never collected.
    """

    def take_first_line(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return islice(batches, 1)

    header_session = spark.newSession()
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        header_session.conf.set(conf_key, 1 << 40)
    header_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    lines_df = header_session.read.text(
        _escape_glob(path), recursiveFileLookup=True
    ).select(
        strip_byte_order_mark(F.col("value")).alias("line"),
        F.col("_metadata.file_path").alias("file"),
    )
    headers_df = lines_df.filter(F.col("line").rlike(r"\S")).mapInArrow(
        take_first_line, "line string, file string"
    )
    header_paths = [
        (row.line, path) for row in headers_df.select("line").distinct().collect()
    ]
    if len(header_paths) > 1:
        header_paths = [
            (line, unquote(file_path)) for line, file_path in headers_df.collect()
        ]
    paths_by_header = defaultdict(list)
    for line, file_path in sorted(header_paths, key=lambda pair: pair[1]):
        paths_by_header[tuple(next(csv.reader([line])))].append(file_path)
    return paths_by_header


def _read_csv_as_strings(
    spark: SparkSession, columns: list[str], paths: Sequence[str]
) -> DataFrame:
    """Read CSV files that share a header as string columns, keeping the first of any duplicate column names."""
    raw_df = spark.read.option("columnPruning", False).csv(
        [_escape_glob(path) for path in paths],
        schema=", ".join(
            f"{name} string"
            for name in [*(f"cell_{i}" for i in range(len(columns))), "uneven"]
        ),
        columnNameOfCorruptRecord="uneven",
        header=True,
        escape='"',
        recursiveFileLookup=True,
        # Only string columns can contain line breaks. Files without string columns stay splittable.
        multiLine=any(_get_default_column_type(name) == "string" for name in columns),
    )
    # The parser flags every record whose field count differs from the header. Short records just have missing values.
    fields = split_cells(F.regexp_replace("uneven", r"\A[\r\n]+|[\r\n]+\z", ""))
    extra_fields = F.array_join(F.slice(fields, len(columns) + 1, F.size(fields)), "")
    error_message = F.concat_ws(
        "",
        F.lit("a CSV record has more cells than its header: "),
        "cell_0",
        F.lit(",...,"),
        extra_fields,
    )
    validated_df = raw_df.filter(
        F.when(
            F.col("uneven").isNotNull() & (extra_fields != ""),
            F.raise_error(error_message),
        ).otherwise(True)
    )
    return validated_df.select(
        *(
            F.col(f"cell_{columns.index(name)}").alias(name)
            for name in dict.fromkeys(columns)
            if name
        )
    )


def _resolve_column_types(
    raw_df: DataFrame, declared_types: Mapping[str, str]
) -> dict[str, str]:
    column_types = {
        name: declared_types.get(name, _get_default_column_type(name))
        for name in raw_df.columns
    }
    if cols_to_infer := [
        name
        for name in _WIDER_TYPES
        if name in column_types and name not in declared_types
    ]:
        checks = (
            f"bool_or({name} NOT IN {MISSING_TOKENS!r} AND {_build_bigint_cast_sql(name)} IS NULL)"
            for name in cols_to_infer
        )
        column_types |= {
            name: _WIDER_TYPES[name]
            for name, needs_widening in zip(
                cols_to_infer, raw_df.selectExpr(*checks).first()
            )
            if needs_widening
        }
    return column_types


def _get_default_column_type(name: str) -> str:
    return (
        "double"
        if name.startswith(CHANNEL_PREFIXES)
        else _COLUMN_TYPES.get(name, "string")
    )


def build_cast_sql(name: str, data_type: str) -> str:
    """Build SQL to cast a string column. Missing-value tokens become null; other invalid values fail the job."""
    column = quoted(name)
    if data_type == "string" and name not in _WIDER_TYPES:
        return column
    cast_sql = (
        _build_bigint_cast_sql(column)
        if data_type == "bigint"
        else f"try_cast({column} AS {data_type})"
    )
    error_sql = (
        f"raise_error(concat('a CSV cell is not a valid {data_type}: ', {column}))"
    )
    return f"if({column} NOT IN {MISSING_TOKENS!r}, coalesce({cast_sql}, {error_sql}), null) AS {column}"


def _build_bigint_cast_sql(column: str) -> str:
    # Tools without nullable integers write 7 as 7.0 when a column contains nulls.
    return f"coalesce(try_cast({column} AS bigint), try_cast(regexp_replace({column}, '[.]0*$', '') AS bigint))"


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
