"""Streaming sources: a landing directory or a replay of a stored table."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearcast.sources.datasets import read_dataset
from wearcast.sources.files import iter_data_file_names
from wearcast.sources.store import Table
from wearcast.sources.workspace import make_unique_path

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def replay(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Stream a stored table in multiple micro-batches to backfill a job.

    A Parquet directory is streamed in place, with a bounded number of files per trigger. A table is first staged in
    a new directory only if it has too few files or has row versions to merge.
    """

    def count_files(input_dir: str) -> int:
        return len(
            list(
                islice(
                    iter_data_file_names(spark, input_dir),
                    MIN_BATCHES * MAX_FILES_PER_BATCH,
                )
            )
        )

    df = read_dataset(spark, path)
    if count_files(path) < MIN_BATCHES or Table(spark, path).exists():
        path = make_unique_path(spark, "landed")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / MIN_BATCHES)
        ).parquet(path)
    return read_parquet_stream(
        spark, path, schema or df.schema, max(count_files(path) // MIN_BATCHES, 1)
    )
