"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators.ordering import get_first_per_key
from wearcast.session import get_max_broadcast_values
from wearcast.sources.files import full_uri
from wearcast.sources.workspace import make_unique_path

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared folder and read it back.

    Like a checkpoint, the result survives executor loss, and downstream steps benefit from column pruning. Joins
    against it reshuffle both sides, which lets adaptive query execution split skewed partitions.
    """
    path = make_unique_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that tasks can open with PyArrow."""
    scheme, location = full_uri(spark, path).split(":", 1)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small enough, or a sort-merge join otherwise.

    Triggers a count. Intended for materialised tables of numbers and row keys.
    """
    is_small = 2 * df.count() * len(df.columns) <= get_max_broadcast_values(
        df.sparkSession
    )
    return F.broadcast(df) if is_small else df.hint("merge")


def row_key(id_col: str = "doc_id") -> Column:
    """Build a non-null join key that distinguishes different texts even when their ids are null or equal."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64("text").alias("content"))


def alias_passthrough_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns except ``required_cols`` to avoid name collisions with an operator's own columns."""
    names = (name.lower() for name in df.columns)
    return df.toDF(
        *(
            name if name in required_cols else f"aside_{index}"
            for index, name in enumerate(names)
        )
    )


def restore_passthrough_columns(
    rows: DataFrame, original: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns``, selecting the original columns followed by ``result_cols``.

    A result column replaces any original column with the same name.
    """
    names = [name.lower() for name in original.columns]
    columns = [
        F.col(
            name
            if name in result_cols or f"aside_{index}" not in rows.columns
            else f"aside_{index}"
        ).alias(original_name)
        for index, (name, original_name) in enumerate(zip(names, original.columns))
    ]
    return rows.select(*columns, *(name for name in result_cols if name not in names))


def filter_and_deduplicate(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked ``stays`` in ``keep_flags``, deduplicated by row key (``document``).

    ``keep_flags`` must have one row per input row. Only dropped or duplicated keys are joined to the documents.
    """
    key_counts = keep_flags.groupBy("document", "stays").count()
    affected_keys = stored(
        key_counts.filter("NOT stays OR count > 1").drop("count"), "duplicates"
    )
    keyed = alias_passthrough_columns(documents, "doc_id", "text").withColumn(
        "document", row_key()
    )
    deduplicated = keyed.join(
        broadcast_if_small(affected_keys), "document", "left_anti"
    )
    if not (duplicate_keys := affected_keys.filter("stays")).isEmpty():
        duplicates = keyed.join(
            broadcast_if_small(duplicate_keys), "document", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            get_first_per_key(
                duplicates, ["document"], [F.to_json(F.struct(*duplicates.columns))]
            )
        )
    return restore_passthrough_columns(deduplicated, documents)
