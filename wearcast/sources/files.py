"""File operations missing from the DataFrame API, implemented on the cluster's Hadoop file system."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves to the same location on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # A long-running stream creates many thousands of entries, so fetch them from the JVM as a single string:
    # {parent/first,parent/second}
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return (
        sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:]) if listing else []
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def iter_data_file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of non-hidden files at or below a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if not (name := entry.getPath().getName()).startswith(("_", ".")):
            yield from (
                iter_data_file_names(spark, entry.getPath().toString())
                if entry.isDirectory()
                else [name]
            )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a DataFrame, including empty files that produce no rows.

    The result is built from Spark's file index in the JVM, without passing the listing through Python.
    """
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris_jdf, spark).selectExpr(
        "url_decode(replace(replace(value, '+', '%2B'), ':///', ':/')) AS path"
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of a dataset's file metadata, which changes when files are added or rewritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]
