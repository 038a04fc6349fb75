"""Streaming jobs that score readings and uploads, evaluate predictions, and refit the linear model."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import RUL_CAP
from wearcast.functions.errors import asymmetric_penalty
from wearcast.functions.life import cap_rul
from wearcast.models.linear import solve_least_squares
from wearcast.operators import uploads
from wearcast.operators.engines import drop_null_keys
from wearcast.operators.labels import is_usable, with_targets
from wearcast.operators.moments import Moments, compute_moments
from wearcast.operators.scoring import get_model_features, predict_rul, score
from wearcast.schema import get_features_by_prefix
from wearcast.sources.store import Table
from wearcast.sources.upload_files import read_empty_uploads, write_exports
from wearcast.sources.workspace import cached, materialise, create_small_dataframe
from wearcast.streaming.sinks import StreamJob, append_to, merge_into

_MICROS_PER_HOUR = 3_600_000_000
_SALTS_PER_PARTITION = 4
_SALTS_WITHOUT_BACKLOG = 32


def score_feed(
    readings: DataFrame, folder: str, model: Transformer | None = None
) -> StreamJob:
    """Append each reading's predicted RUL and band to a table, dropping duplicates however late they arrive."""
    passthrough_cols = ["reading_id", "unit", "cycle", "site", "remark"]
    # Spark does not prune columns below a streaming deduplication, so unused ones would be read and shuffled.
    required_cols = {
        name.lower() for name in (*passthrough_cols, *get_model_features(model))
    }
    pruned_df = readings.drop(
        *(name for name in readings.columns if name.lower() not in required_cols)
    )
    scored_df = score(pruned_df.dropDuplicates(["reading_id"]), model)
    return append_to(
        scored_df.select(
            *passthrough_cols, "complete", "predicted_rul", "band", "scorer"
        ),
        folder,
    )


def score_upload_stream(
    files: DataFrame,
    folder: str,
    model: Transformer | None = None,
    inbox: str | None = None,
) -> StreamJob:
    """Score uploaded files and record each one in the upload ledger.

    Accepted files are exported to ``folder/exports`` and rejected files are stored in ``folder/quarantine``.

    The streaming source emits no row for a zero-byte file. Pass the landing directory as ``inbox`` to have each
    batch also include any empty files that are not yet in the ledger.
    """

    def merge_batch(ledger: Table, batch_df: DataFrame, batch_id: str) -> None:
        if inbox:
            empty_files_df = materialise(
                read_empty_uploads(batch_df.sparkSession, inbox)
            )
            if ledger.exists():
                empty_files_df = empty_files_df.join(
                    ledger.find(empty_files_df.select("upload_id")),
                    "upload_id",
                    "left_anti",
                )
            batch_df = batch_df.unionByName(empty_files_df)
        with cached(uploads.score_lines(batch_df, model)) as scored_df:
            status_df = materialise(uploads.compute_statuses_from_lines(scored_df))
            Table(ledger.spark, f"{folder}/quarantine").add(
                uploads.get_rejected_uploads(batch_df, status_df), batch_id
            )
            accepted_df = uploads.filter_accepted_lines(scored_df, status_df)
            write_exports(
                uploads.build_export_lines(accepted_df), f"{folder}/exports", batch_id
            )
            file_names_df = batch_df.select("upload_id", "file_name")
            ledger.add(
                uploads.build_upload_ledger(status_df, accepted_df).join(
                    file_names_df, "upload_id"
                ),
                batch_id,
            )

    return merge_into(files, folder, ["upload_id"], merge_batch)


def join_failure_reports(
    readings: DataFrame,
    reports: DataFrame,
    folder: str,
    model: Transformer | None = None,
    lookback_hours: int = 720,
    backlog: DataFrame | None = None,
) -> StreamJob:
    """Append the actual RUL and the penalty for each prediction within a failure report's lookback window.

    Either side may arrive first. The join is salted to reduce state skew: an engine's readings are hashed across
    salt values, and the far rarer reports are replicated to each. Given a ``backlog`` of landed readings, an engine's
    salt count is proportional to its share of them, so most get one. Otherwise, every engine gets a fixed count.
    """
    with_salt_count = _build_salt_count_lookup(
        Table(readings.sparkSession, f"{folder}/parts"), backlog
    )
    predictions_df = with_salt_count(
        predict_rul(drop_null_keys(readings), model)
        .select("reading_id", "unit", "cycle", "measured_at", "predicted_rul")
        .dropna()
        .dropDuplicates(["reading_id"])
    ).withColumn("salt", F.pmod(F.hash("reading_id"), "n_parts"))
    failures_df = with_salt_count(
        reports.dropna(subset=["unit", "failure_cycle"])
    ).selectExpr(
        "report_id",
        "unit AS failed_unit",
        "failure_cycle",
        "reported_at",
        "explode(sequence(0, n_parts - 1)) AS failed_salt",
    )
    join_condition = F.expr(
        "unit = failed_unit AND salt = failed_salt AND cycle <= failure_cycle AND measured_at <= reported_at "
        f"AND unix_micros(reported_at) - unix_micros(measured_at) <= {lookback_hours * _MICROS_PER_HOUR}"
    )
    matched_df = predictions_df.join(failures_df, join_condition).select(
        "report_id",
        "reading_id",
        "unit",
        cap_rul(F.expr("failure_cycle - cycle")).alias("rul"),
        "predicted_rul",
    )
    return append_to(
        matched_df.withColumn(
            "penalty", asymmetric_penalty(F.expr("predicted_rul - rul"))
        ),
        folder,
    )


def refit_linear(
    labelled: DataFrame, folder: str, unit_col: str = "unit_number", cap: int = RUL_CAP
) -> StreamJob:
    """After each batch, publish the least-squares fit to all usable rows so far.

    The state consists of the running moments, which take a few kilobytes. It is written atomically with the
    coefficients, one row per term, so the two always stay consistent.
    """
    features = get_features_by_prefix(labelled)
    training_df = with_targets(
        labelled.filter(is_usable([unit_col, "rul"], features)), cap=cap
    )
    schema = "term string, coefficient double, n_train bigint, mean double, scatter array<double>"
    terms = [*features, "intercept"]

    def merge_batch(model_table: Table, batch_df: DataFrame, batch_id: str) -> None:
        moments = compute_moments(batch_df, [*features, "capped_rul"])
        if model_table.exists():
            stored_rows = sorted(
                model_table.read().collect(), key=lambda row: terms.index(row.term)
            )
            means, scatter = (
                np.array([row[name] for row in stored_rows])
                for name in ("mean", "scatter")
            )
            moments = Moments(stored_rows[0].n_train, means, scatter) + moments
        model = solve_least_squares(moments, features)
        state = zip(
            terms,
            [*model.coefficients.values(), model.intercept],
            moments.mean,
            moments.scatter,
        )
        records = [
            (term, coefficient, moments.count, mean, scatter)
            for term, coefficient, mean, scatter in state
        ]
        model_table.replace(
            create_small_dataframe(model_table.spark, records, schema).coalesce(1),
            batch_id,
        )

    return merge_into(training_df, folder, ["term"], merge_batch)


def _build_salt_count_lookup(
    salt_table: Table, backlog: DataFrame | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the salt count, ``n_parts``, by joining on ``unit``.

    The counts are persisted because they must stay the same across restarts. The row with a null unit holds the
    default for engines that are not listed.
    """
    if not salt_table.exists():
        n_rows = 0 if backlog is None else backlog.count()
        salt_counts_df = create_small_dataframe(
            salt_table.spark,
            [(None, 1 if n_rows else _SALTS_WITHOUT_BACKLOG)],
            "unit long, n_parts long",
        )
        if n_rows:
            total_salts = _SALTS_PER_PARTITION * int(
                salt_table.spark.conf.get("spark.sql.shuffle.partitions")
            )
            unit_salts_df = backlog.groupBy("unit").agg(
                F.ceil(F.count("unit") * total_salts / n_rows).alias("n_parts")
            )
            salt_counts_df = salt_counts_df.unionByName(
                unit_salts_df.filter("n_parts > 1")
            )
        salt_table.replace(salt_counts_df)
    salt_counts_df = salt_table.read()
    default_salt_count = salt_counts_df.filter("unit IS NULL").first().n_parts
    # The lookup lists fewer engines than the total number of salts, which bounds the broadcast size.
    return lambda df: df.join(F.broadcast(salt_counts_df), "unit", "left").fillna(
        default_salt_count, "n_parts"
    )
