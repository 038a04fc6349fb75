"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearcast.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a session that runs on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not shared_dir and not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="wearcast-"))
    return (shared_dir or sc.getCheckpointDir()).rstrip("/")


def get_application_folder(spark: SparkSession, name: str) -> str:
    """Return a stable path in the shared directory, scoped to this Spark application."""
    return (
        f"{get_shared_folder(spark)}/wearcast-{spark.sparkContext.applicationId}/{name}"
    )


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return get_application_folder(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialise(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once and return a DataFrame backed by a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as coefficients, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
