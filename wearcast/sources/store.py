"""Crash-safe storage with atomic commits on plain Parquet.

Spark's overwrite mode deletes the old data before the new data is written. Here every write goes to its own
directory and is committed by a marker file, so readers always see the latest complete snapshot and nothing is
ever deleted. Each location supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from wearcast.functions.values import quoted
from wearcast.operators.joins import lookup_join
from wearcast.operators.ordering import get_first_per_key
from wearcast.sources import files
from wearcast.sources.workspace import materialise

# Compact a partition once it has more than this many live commits, to limit how many a read must merge.
COMPACT_AFTER = 32

# Number of consecutive IDs per key range. In very large tables, multiple ranges share a partition.
IDS_PER_RANGE = 1000
_MAX_PARTITIONS = 4096


class Commit(NamedTuple):
    """A completed write. A ``whole`` commit supersedes all earlier ones; ``batch`` identifies its input batch."""

    folder: str
    number: int
    whole: bool
    batch: str


def commits(spark: SparkSession, path: str) -> list[Commit]:
    """List the commits at ``path``, oldest first."""
    history = []
    for name in files.list_child_names(spark, f"{path}/_committed"):
        number, commit_type, _, batch = name.split("-", 3)
        history.append(
            Commit(f"{path}/commit={name}", int(number), commit_type == "whole", batch)
        )
    return history


@contextmanager
def new_commit(
    spark: SparkSession,
    path: str,
    whole: bool,
    batch: str = "",
    history: Sequence[Commit] | None = None,
) -> Iterator[str]:
    """Yield a new output directory and commit it if the block exits without an error.

    Pass ``history`` to avoid listing the existing commits again.
    """
    previous_commits = commits(spark, path) if history is None else history
    number = previous_commits[-1].number + 1 if previous_commits else 1
    name = f"{number:08d}-{'whole' if whole else 'part'}-{uuid.uuid4().hex[:8]}-{batch}"
    yield f"{path}/commit={name}"
    files.create_marker(spark, f"{path}/_committed/{name}")


def has_batch(spark: SparkSession, path: str, batch: str) -> bool:
    """Return whether the batch has been committed at ``path``."""
    return bool(batch) and any(commit.batch == batch for commit in commits(spark, path))


class Table:
    """A Parquet table that supports overwrite, append and, given a ``key``, upsert.

    Upserts are merge-on-read: only changed rows are written, and reads return the latest version of each key. A keyed
    table is partitioned by ranges of the ``ranged_by`` columns, by default the first key column. A batch reads, and
    eventually compacts, only the partitions it affects; compaction drops rows that fail the ``retain`` predicate.

    Each commit records the key and the live directories, so readers need only the path. Writes with a ``batch`` ID
    are idempotent. The commit history is listed once between consecutive writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        ranged_by: Sequence[str] = (),
        retain: str = "true",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._key = list(key)
        self._ranged_by = list(ranged_by or key[:1])
        self._retain = retain

    @property
    def key(self) -> list[str]:
        """The primary key columns; empty for an append-only table."""
        return self._key or self._state["key"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._history)

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        is_committed = bool(batch) and any(
            commit.batch == batch for commit in self._history
        )
        if is_committed:
            self._forget()
        return is_committed

    def read(self) -> DataFrame:
        """Read the latest snapshot, including commits made by other writers."""
        self._forget()
        try:
            return self._current(list(self._state["live"]))
        finally:
            self._forget()

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows matching ``keys_df``, which holds distinct values of ``ranged_by`` and other immutable columns."""
        partition_ids = (
            keys_df.select(_build_partition_key(keys_df, self._state["ranged_by"]))
            .distinct()
            .collect()
        )
        return self._current(
            [f"key_range={partition_id}" for (partition_id,) in partition_ids], keys_df
        )

    def replace(self, rows: DataFrame, batch: str = "") -> Table:
        """Overwrite the table with ``rows``."""
        try:
            if not self.has_batch(batch):
                self._write(rows, batch, superseded=list(self._state["live"]))
        finally:
            self._forget()
        return self

    def add(self, rows: DataFrame, batch: str = "") -> Table:
        """Append ``rows``, or upsert them if the table has a key. Upserted rows must be unique per key."""
        try:
            if not self.has_batch(batch):
                self._write(rows, batch)
            partitions_to_compact = [
                partition
                for partition, commit_dirs in self._state["live"].items()
                if len(commit_dirs) > COMPACT_AFTER
            ]
            if self.key and partitions_to_compact:
                self._write(
                    self._current(partitions_to_compact).filter(self._retain),
                    superseded=partitions_to_compact,
                )
        finally:
            self._forget()
        return self

    def keep_first(
        self, rows: DataFrame, order_by: Sequence[Column | str], batch: str = ""
    ) -> Table:
        """Upsert ``rows``, keeping the first row per key by ``order_by`` across incoming and existing rows."""
        updates_df = get_first_per_key(rows, self.key, order_by)
        if self.exists() and not self.has_batch(batch):
            incoming_df = materialise(updates_df).withColumn("_offered", F.lit(True))
            existing_df = self.find(incoming_df.select(self.key)).withColumn(
                "_offered", F.lit(False)
            )
            merged_df = get_first_per_key(
                incoming_df.unionByName(existing_df), self.key, [*order_by, "_offered"]
            )
            updates_df = merged_df.filter("_offered").drop("_offered")
        return self.add(updates_df, batch)

    @cached_property
    def _history(self) -> list[Commit]:
        return commits(self.spark, self.path)

    @cached_property
    def _state(self) -> dict:
        """The table metadata: key, schema and the ``live`` commit directories of each partition."""
        if not self._history:
            return {"key": [], "ranged_by": [], "live": {}}
        return json.loads(
            files.read_text(self.spark, f"{self._history[-1].folder}/_table.json")
        )

    def _forget(self) -> None:
        vars(self).pop("_history", None)
        vars(self).pop("_state", None)

    def _write(
        self, rows: DataFrame, batch: str = "", superseded: Sequence[str] | None = None
    ) -> None:
        superseded_partitions = set(superseded or ())
        live_commits = {
            partition: commit_dirs
            for partition, commit_dirs in self._state["live"].items()
            if partition not in superseded_partitions
        }
        ranged_by = (
            self._state["ranged_by"]
            if live_commits
            else self._ranged_by or self._state["ranged_by"]
        )
        metadata = {
            "key": self.key,
            "ranged_by": ranged_by,
            "schema": rows.schema.jsonValue(),
            "live": live_commits,
        }
        is_full_overwrite = superseded is not None and not live_commits
        with new_commit(
            self.spark, self.path, is_full_overwrite, batch, self._history
        ) as commit_dir:
            if ranged_by:
                partitioned_df = rows.withColumn(
                    "key_range", _build_partition_key(rows, ranged_by)
                )
                partitioned_df.hint("rebalance", "key_range").write.partitionBy(
                    "key_range"
                ).parquet(commit_dir)
                written_partitions = [
                    name
                    for name in files.list_child_names(self.spark, commit_dir)
                    if name.startswith("key_range=")
                ]
            else:
                rows.write.parquet(commit_dir)
                written_partitions = [""]
            live_commits.update(
                {
                    partition: [
                        *live_commits.get(partition, []),
                        commit_dir.rpartition("/")[2],
                    ]
                    for partition in written_partitions
                }
            )
            files.write_text(
                self.spark, f"{commit_dir}/_table.json", json.dumps(metadata)
            )
        self._history.append(
            Commit(
                commit_dir,
                self._history[-1].number + 1 if self._history else 1,
                is_full_overwrite,
                batch,
            )
        )
        self._state = metadata

    def _current(
        self, partitions: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not self._history:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(self._state["schema"])
        live_commits = {
            partition: self._state["live"][partition]
            for partition in partitions
            if partition in self._state["live"]
        }
        paths = [
            f"{self.path}/{commit_dir}/{partition}"
            for partition, commit_dirs in live_commits.items()
            for commit_dir in commit_dirs
        ]
        versions_df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        if keys_df is not None and paths:
            versions_df = lookup_join(
                versions_df,
                keys_df,
                keys_df.columns,
                spread_by=self.key or schema.names,
            )
        if self.key and len(paths) > len(live_commits):
            versions_df = get_first_per_key(versions_df, self.key, [F.desc("commit")])
        return versions_df.select(*map(quoted, schema.names))


def _build_partition_key(rows: DataFrame, ranged_by: Sequence[str]) -> Column:
    """Build a partition key that co-locates integer IDs by range, dates by month and strings by prefix."""

    def build_range_expr(name: str) -> Column:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, IntegralType):
            return F.expr(f"{quoted(name)} div {IDS_PER_RANGE}")
        return (
            F.trunc(name, "month")
            if isinstance(data_type, DateType)
            else F.left(name, F.length(name) - 3)
        )

    return F.pmod(F.xxhash64(*map(build_range_expr, ranged_by)), F.lit(_MAX_PARTITIONS))
