"""Readers and writers for uploaded CSV files and their scored exports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.csv_text import join_cells
from wearcast.operators.ordering import get_first_per_key
from wearcast.operators.partitions import repartition_for_compute
from wearcast.sources.datasets import is_parquet, read_parquet
from wearcast.sources.files import create_folder, exists, full_uri, list_input_files
from wearcast.sources.store import commits, has_batch, new_commit

EXPORT_NAME = "rul_predictions.csv"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_EXPORT_INDEX = "_index"
_PATHS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 22


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads, one row per file, from a Parquet table or from raw CSV files, including empty ones.

    ``file_name`` is the path relative to the directory. ``upload_id`` is a hash of the full path, so re-uploading
    a file replaces its previous export.
    """
    if is_parquet(spark, path):
        return read_parquet(spark, path)
    return read_upload_folder(spark, path)


def read_upload_folder(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Read every file at or below a path as an upload, regardless of its extension."""
    return _as_uploads(_read_binary_files(spark, upload_dir), upload_dir).unionByName(
        read_empty_uploads(spark, upload_dir)
    )


def read_empty_uploads(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Return uploads for zero-byte files, which Spark lists but produces no rows for. No file content is read."""
    files_df = _read_binary_files(spark, upload_dir)
    empty_files_df = list_input_files(files_df).join(
        files_df.select("path"), "path", "left_anti"
    )
    return _as_uploads(
        empty_files_df.selectExpr(
            "path", "timestamp(null) AS modificationTime", "'' AS content"
        ),
        upload_dir,
    )


def read_upload_stream(
    spark: SparkSession, upload_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the CSV files in a landing directory as a stream of uploads."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _as_uploads(reader.load(upload_dir, **options), upload_dir)


def write_exports(records_df: DataFrame, path: str, batch_id: str = "") -> None:
    """Write ``(upload_id, record_no, cells)`` as one UTF-8 CSV file per upload, with record 0 as the header.

    Each file is written under ``upload_id=N`` and supersedes earlier exports of that upload. An upload arrives as
    a single column value, so it is small enough for one task to write.

    On a mounted file system, Spark's writer may fork a process to set permissions on every file and directory, and
    the driver then moves them serially. To avoid this, tasks write the files directly, along with an index.
    """
    spark = records_df.sparkSession
    if has_batch(spark, path, batch_id):
        return
    with new_commit(spark, path, whole=False, batch=batch_id) as commit_dir:
        if _is_mounted(spark, commit_dir):
            export_path = F.expr(
                "concat('upload_id=', url_encode(string(upload_id)), '/part-00000.txt')"
            )
            index_df = _write_files_lazily(
                records_df.withColumn("export_path", export_path), commit_dir
            )
            index_df.hint("rebalance").write.parquet(f"{commit_dir}/{_EXPORT_INDEX}")
        else:
            _to_sorted_csv_lines(records_df, "upload_id").write.partitionBy(
                "upload_id"
            ).text(commit_dir)


def write_named_exports(records_df: DataFrame, output_dir: str) -> None:
    """Write ``(export_path, record_no, cells)`` as one UTF-8 CSV file per path, relative to a new directory.

    Spark's writers do not support custom file names, so tasks write the files directly.
    """
    _write_files_lazily(records_df, output_dir).write.format("noop").mode(
        "append"
    ).save()


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export of each upload as ``(upload_id, csv_text)``.

    If all exports are indexed, the driver skips listing them and tasks open only the latest files.
    """

    def get_latest_exports(files_df: DataFrame) -> DataFrame:
        keyed_df = files_df.selectExpr(
            "bigint(regexp_extract(file, 'upload_id=([^/]+)/[^/]+$')) AS upload_id", "*"
        )
        # Commit directory names start with the commit number, so the latest path sorts last.
        return get_first_per_key(keyed_df, ["upload_id"], [F.desc("file")])

    commit_dirs = [commit.folder for commit in commits(spark, path)]
    index_paths = [f"{commit_dir}/{_EXPORT_INDEX}" for commit_dir in commit_dirs]
    if (
        index_paths
        and _is_mounted(spark, path)
        and all(exists(spark, index_path) for index_path in index_paths)
    ):
        index_df = spark.read.schema("export_path string").parquet(
            *index_paths, recursiveFileLookup=True
        )
        commit_name_sql = (
            "url_decode(replace(split_part(_metadata.file_path, '/', -3), '+', '%2B'))"
        )
        files_df = index_df.selectExpr(
            f"concat({commit_name_sql}, '/', export_path) AS file"
        )
        return _read_file_texts(
            repartition_for_compute(get_latest_exports(files_df), "file"), path
        )
    exports_df = spark.read.text(commit_dirs, wholetext=True, recursiveFileLookup=True)
    return get_latest_exports(
        exports_df.selectExpr("value AS csv_text", "_metadata.file_path AS file")
    ).drop("file")


def _is_mounted(spark: SparkSession, path: str) -> bool:
    return full_uri(spark, path).startswith("file:")


def _to_sorted_csv_lines(records_df: DataFrame, file_key: str) -> DataFrame:
    """Serialise each record to a CSV ``line``, partitioned by ``file_key`` and sorted in record order."""
    lines_df = records_df.select(
        file_key, "record_no", join_cells(F.col("cells")).alias("line")
    )
    return (
        repartition_for_compute(lines_df, file_key)
        .sortWithinPartitions(file_key, "record_no")
        .drop("record_no")
    )


def _write_files_lazily(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Return a DataFrame of ``export_path`` values that writes the files when evaluated.

    Each file is written to a temporary path and renamed once complete, so task retries are idempotent.
    """
    create_folder(records_df.sparkSession, output_dir)
    output_uri = full_uri(records_df.sparkSession, output_dir)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
        fs, base_path = FileSystem.from_uri(output_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["export_path"].to_pylist(), batch["line"].to_pylist())
        )
        for path, file_rows in groupby(rows, itemgetter(0)):
            parent_dir = f"{base_path}/{path}".rpartition("/")[0]
            temp_path = f"{parent_dir}/.attempt-{TaskContext.get().taskAttemptId()}"
            fs.create_dir(parent_dir)
            with fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
                stream.writelines(f"{line}\n".encode() for _, line in file_rows)
            fs.move(temp_path, f"{base_path}/{path}")
            yield path

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written_paths = write_files(batches)
        while paths := list(islice(written_paths, _PATHS_PER_BATCH)):
            yield pa.record_batch({"export_path": paths})

    return _to_sorted_csv_lines(records_df, "export_path").mapInArrow(
        write_partition, "export_path string"
    )


def _read_file_texts(files_df: DataFrame, input_dir: str) -> DataFrame:
    """Read each ``file``, a path relative to ``input_dir``, as ``(upload_id, csv_text)``."""
    input_uri = full_uri(files_df.sparkSession, input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(input_uri)
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{row['file']}") as stream:
                buffer.append({"upload_id": row["upload_id"], "content": stream.read()})
            buffered_bytes += len(buffer[-1]["content"])
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    contents_df = files_df.mapInArrow(
        read_partition, "upload_id bigint, content binary"
    )
    return contents_df.selectExpr("upload_id", "string(content) AS csv_text")


def _read_binary_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.format("binaryFile").load(input_dir, recursiveFileLookup=True)


def _as_uploads(files_df: DataFrame, upload_dir: str) -> DataFrame:
    prefix = (
        unquote(full_uri(files_df.sparkSession, upload_dir)).replace(":///", ":/") + "/"
    )
    relative_path = F.when(
        F.col("path").startswith(prefix), F.substr("path", F.lit(len(prefix) + 1))
    )
    return files_df.select(
        F.shiftrightunsigned(F.xxhash64("path"), 1).alias("upload_id"),
        F.coalesce(relative_path, F.substring_index("path", "/", -1)).alias(
            "file_name"
        ),
        F.col("modificationTime").alias("received_at"),
        F.col("content").cast("string").alias("csv_text"),
    )
