"""SparkSession setup and wearcast-specific configuration. The jobs also work with any other session."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative fits and micro-batches build many small query plans; these settings reduce the per-plan overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wearcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, without separate executor processes."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_max_broadcast_values(spark: SparkSession) -> int:
    """Return the broadcast join threshold in values (rows times columns). The default is about 32 MB."""
    return int(spark.conf.get("spark.wearcast.broadcastValues", "4000000"))


def get_rows_per_partition(spark: SparkSession) -> int:
    """Return the target rows per partition when splitting a skewed key for a join or sort."""
    return int(spark.conf.get("spark.wearcast.rowsPerPart", "100000"))
