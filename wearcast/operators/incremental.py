"""Incremental batch updates to stored tables, writing only new or changed rows."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.defaults import RUL_CAP
from wearcast.operators.engines import drop_null_keys
from wearcast.operators.labels import label_rul
from wearcast.operators.scoring import score
from wearcast.sources.store import Table
from wearcast.sources.workspace import materialise


def compute_batch_boundaries(
    df: DataFrame, position: Column, n_batches: int
) -> list[int]:
    """Return boundaries that split an integer column's range into equal-width, half-open intervals."""
    low, high = (
        value or 0 for value in df.agg(F.min(position), F.max(position)).first()
    )
    return [
        low + (batch * (high - low + 1) + n_batches - 1) // n_batches
        for batch in range(n_batches + 1)
    ]


class ScoreStore:
    """Stores one score per engine and cycle, and quarantines readings with a null unit or cycle."""

    def __init__(
        self, spark: SparkSession, path: str, model: Transformer | None = None
    ):
        self.scores = Table(
            spark, f"{path}/scores", key=["unit", "cycle"], ranged_by=["unit", "cycle"]
        )
        self.quarantine = Table(spark, f"{path}/quarantine", key=["reading_id"])
        self.model = model

    def merge(self, readings: DataFrame, batch_id: str) -> None:
        """Upsert a batch, keeping the most recently received reading per key regardless of batch order.

        Scores are written last, so a batch interrupted before that write is reprocessed on retry.
        """
        if self.scores.has_batch(batch_id):
            return
        self.quarantine.add(
            readings.filter("unit IS NULL OR cycle IS NULL").dropDuplicates(
                ["reading_id"]
            ),
            batch_id,
        )
        scored = score(drop_null_keys(readings), self.model).select(
            "unit",
            "cycle",
            "reading_id",
            "received_at",
            "site",
            "remark",
            "predicted_rul",
            "band",
        )
        self.scores.keep_first(
            scored, [F.desc("received_at"), F.desc("reading_id")], batch_id
        )


class LabelStore:
    """Stores labelled histories that arrive incrementally. Each row also retains its initial label."""

    def __init__(self, spark: SparkSession, path: str, cap: int = RUL_CAP):
        self.labels = Table(spark, path, key=["row_no"])
        self.open_rows = Table(
            spark,
            f"{path}/open",
            key=["row_no"],
            ranged_by=["unit"],
            retain=f"rul < {cap}",
        )
        self.cap = cap

    def merge(self, histories: DataFrame, batch_id: int) -> None:
        """Insert a batch of new rows and relabel existing rows for engines whose last cycle increased.

        Labels never decrease, so a label at the cap is final. Rows below the cap are an engine's most recent cycles
        and include its highest so far. Only these need relabelling, regardless of history length, so they are kept in
        ``open_rows``. That table is written last, so a batch interrupted before that write is reprocessed on retry.
        """
        if self.open_rows.has_batch(str(batch_id)):
            return
        null_label = F.lit(None).cast("bigint")
        df = histories.withColumns(
            {"batch": F.lit(batch_id), "first_rul": null_label, "rul": null_label}
        )
        if self.open_rows.exists():
            existing = self.open_rows.find(histories.select("unit").dropna().distinct())
            df = df.unionByName(materialise(existing.filter(F.col("rul") < self.cap)))
        is_new = F.col("batch") == batch_id
        changed = materialise(
            label_rul(df.withColumnRenamed("rul", "old_rul"), self.cap)
            .filter(is_new | (F.col("rul") != F.col("old_rul")))
            .withColumn(
                "first_rul", F.when(is_new, F.col("rul")).otherwise(F.col("first_rul"))
            )
        )
        self.labels.add(changed.select(df.columns), str(batch_id))
        self.open_rows.add(
            changed.filter(F.least("old_rul", "rul") < self.cap).select(df.columns),
            str(batch_id),
        )
