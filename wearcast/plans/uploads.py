"""Validation, preview, scoring and export of uploaded CSV files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import uploads
from wearcast.plans.forest import ensure_trained_forest
from wearcast.sources.datasets import get_table_path
from wearcast.sources.saved_models import load_model
from wearcast.sources.store import Table, commits, new_commit
from wearcast.sources.upload_files import (
    EXPORT_NAME,
    read_exports,
    read_upload_folder,
    read_uploads,
    write_exports,
    write_named_exports,
)
from wearcast.sources.workspace import materialise, make_unique_path


class ExportResult(NamedTuple):
    """The output folder and manifest of an export run."""

    folder: str
    manifest: DataFrame


def run_upload_scoring(
    spark: SparkSession, input_path: str, model_path: str | None, output_path: str
) -> DataFrame:
    """Score uploaded files with the saved model, or the heuristic if there is none, and return the scored records.

    Each accepted file is exported under ``output_path/exports``. An invalid file is rejected in full and recorded
    in the ``output_path/rejected`` table with the reason and all missing features. The ``output_path/manifest``
    table lists each file's name, status and export folder.
    """
    files = read_uploads(spark, input_path)
    statuses, lines = _validate_and_score(files, load_model(spark, model_path))
    file_metadata = files.drop("csv_text")
    Table(spark, f"{output_path}/rejected").replace(
        uploads.get_rejected_uploads(file_metadata, statuses)
    )
    write_exports(uploads.build_export_lines(lines), f"{output_path}/exports")
    export_folder = commits(spark, f"{output_path}/exports")[-1].folder.removeprefix(
        f"{output_path}/"
    )
    export_path = F.when(
        F.col("status") == "ok",
        F.concat(F.lit(f"{export_folder}/upload_id="), "upload_id"),
    )
    manifest = file_metadata.join(statuses, "upload_id").withColumn(
        "export_path", export_path
    )
    Table(spark, f"{output_path}/manifest").replace(manifest)
    return uploads.select_scored_records(lines)


def run_folder_export(
    spark: SparkSession, input_path: str, model_path: str | None, output_path: str
) -> ExportResult:
    """Score a folder of files, and export each accepted one as ``<its name>/rul_predictions.csv``.

    Every run makes a new delivery folder below ``output_path`` that supersedes the one before, so the exports in it
    are exactly those that its ``_manifest`` names. The manifest accounts for every file, and its figures come from
    reading the exports back.
    """
    files = read_upload_folder(spark, input_path)
    statuses, lines = _validate_and_score(files, load_model(spark, model_path))
    export_path = F.when(
        F.col("status") == "ok", F.concat("file_name", F.lit(f"/{EXPORT_NAME}"))
    )
    file_metadata = files.select("upload_id", "file_name").join(statuses, "upload_id")
    file_metadata = materialise(file_metadata.withColumn("export_path", export_path))
    with new_commit(spark, output_path, whole=True) as folder:
        write_named_exports(
            uploads.build_export_lines(lines).join(file_metadata, "upload_id"), folder
        )
        export_stats = uploads.summarise_exports(read_upload_folder(spark, folder))
        manifest = file_metadata.join(
            export_stats.withColumnRenamed("file_name", "export_path"),
            "export_path",
            "left",
        )
        columns = [
            "file_name AS stored_name",
            "status",
            "missing",
            "export_path",
            "n_exported",
            "mean_rul",
        ]
        manifest.selectExpr(*columns).write.parquet(f"{folder}/_manifest/files")
    return ExportResult(folder, spark.read.parquet(f"{folder}/_manifest/files"))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status, missing features and record count."""
    return uploads.compute_upload_statuses(_load_uploads(spark, data_dir))


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each readable upload, without validating its features."""
    return uploads.preview_uploads(_load_uploads(spark, data_dir))


def upload_scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted upload is z-scored, as scoring requires."""
    return uploads.check_scaling(_load_uploads(spark, data_dir))


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted uploads with the heuristic fallback, export them and return the scored records."""
    folder = make_unique_path(spark, "uploads")
    return run_upload_scoring(
        spark, get_table_path(data_dir, "uploads"), f"{folder}/model", folder
    ).drop("complete")


def score_uploads_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted uploads with the saved forest, export them and return the scored records."""
    model_path = ensure_trained_forest(spark, data_dir)
    scored = run_upload_scoring(
        spark,
        get_table_path(data_dir, "uploads"),
        model_path,
        make_unique_path(spark, "uploads"),
    )
    return scored.select(
        "upload_id", "record_no", "complete", "predicted_rul", "scorer"
    )


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scored uploads and read the records back, with their original columns and predictions."""
    folder = make_unique_path(spark, "uploads")
    run_upload_scoring(spark, get_table_path(data_dir, "uploads"), None, folder)
    return uploads.parse_upload_records(read_exports(spark, f"{folder}/exports"))


def _validate_and_score(
    files: DataFrame, model: Transformer | None
) -> tuple[DataFrame, DataFrame]:
    """Return each file's validation status and the scored lines of accepted files, parsing the input only once."""
    lines = materialise(uploads.score_lines(files, model))
    statuses = materialise(uploads.compute_statuses_from_lines(lines))
    return statuses, uploads.filter_accepted_lines(lines, statuses)


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_uploads(spark, get_table_path(data_dir, "uploads"))
