"""Streaming sinks that write each micro-batch exactly once to a table stored alongside the checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearcast.sources.store import Table

# Without a watermark, state grows unbounded, so it is kept on disk in RocksDB with changelog checkpointing.
# Tracking the row count would cost a read for every write. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a callable that reads the output written so far."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint, with an optional trigger, e.g. ``processingTime="1 minute"``."""
        unset_keys = [
            key for key in _STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return (self.writer.trigger(**trigger) if trigger else self.writer).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def append_to(stream: DataFrame, folder: str) -> StreamJob:
    """Append the stream's rows to ``folder/table``. Spark's file sink commits each batch exactly once."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    writer = stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(stream.schema).parquet(path)
    )


def merge_into(
    stream: DataFrame,
    folder: str,
    key_cols: list[str],
    merge_fn: Callable[[Table, DataFrame, str], object] = Table.add,
) -> StreamJob:
    """Pass each batch's new or updated rows to ``merge_fn``, which by default upserts them into ``folder/table``.

    ``merge_fn`` must end by writing to the table with the given batch ID; that write marks the batch as committed.
    """
    table = Table(stream.sparkSession, f"{folder}/table", key_cols)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint's batch 0 cannot collide with the old one's.
        batch_id = f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"
        if table.has_batch(batch_id):
            # The query stopped between the table and checkpoint commits: replay only to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            merge_fn(table, batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return StreamJob(
        stream.sparkSession, writer.foreachBatch(process_batch), table.read
    )
