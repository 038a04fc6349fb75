"""Validate, parse and score uploaded CSV files, each using its own header.

An upload is one row whose ``csv_text`` holds the whole file. The task that reads it only splits it into chunks of
records. The chunks are repartitioned across tasks for parsing, validation and scoring, so a very large file neither
causes a straggler nor exhausts a task's memory, and a malformed file cannot affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import MAINTENANCE_THRESHOLD
from wearcast.functions import csv_text
from wearcast.functions.values import compute_once, quoted
from wearcast.operators.joins import lookup_join
from wearcast.operators.partitions import repartition_for_compute
from wearcast.operators.scoring import get_model_features, predict_rul
from wearcast.schema import FEATURES, PREDICTION_HEADING

# An absolute z-score above this is extreme. A file is considered scaled if at most one value in ten is extreme.
EXTREME_Z_SCORE = 6
VALUES_PER_EXTREME = 10

PREVIEW_RECORDS = 5
CHUNK_RECORDS = 500

_PADDED_CELLS_EXPR = "concat(cells, array_repeat('', width - size(cells))) AS cells"

# A file is readable if it has a header and no line has an unclosed quote or more cells than the header.
_IS_READABLE_EXPR = "(closed AND size(cells) <= width) <=> true"


def compute_upload_statuses(
    uploads: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each upload's ``status`` and, if it is readable, its ``missing`` features and ``n_records``.

    The status is the first match among ``unreadable``, ``missing_columns``, ``bad_value`` (a feature cell
    that is neither a number nor a missing-value token) and ``ok``.
    """
    return compute_statuses_from_lines(_parse_feature_lines(uploads, features))


def check_scaling(uploads: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Check whether each accepted upload's feature values look like z-scores rather than physical units."""
    abs_values = "transform(feature_cells, cell -> abs(try_cast(cell AS double)))"
    lines = compute_once(
        _parse_feature_lines(uploads, features),
        sizes=F.expr(f"filter({abs_values}, x -> x <= double('inf'))"),
    )
    statuses = compute_statuses_from_lines(
        lines,
        F.expr("sum(size(sizes)) AS n_values"),
        F.expr(f"sum(size(filter(sizes, x -> x > {EXTREME_Z_SCORE}))) AS n_extreme"),
        F.expr("max(array_max(sizes)) AS max_abs"),
    )
    looks_scaled = (
        f"n_extreme * {VALUES_PER_EXTREME} <= nullif(n_values, 0) AS looks_scaled"
    )
    return statuses.filter("status = 'ok'").selectExpr(
        "upload_id", "n_values", "n_extreme", "max_abs", looks_scaled
    )


def preview_uploads(uploads: DataFrame, n_records: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the header and first records of every readable file, without validating its columns or values."""
    preview_expr = f"if(record_no BETWEEN 1 AND {n_records}, struct(record_no, header, {_PADDED_CELLS_EXPR}), null)"
    return (
        _lines(uploads)
        .groupBy("upload_id")
        .agg(
            F.expr(f"bool_and({_IS_READABLE_EXPR}) AS readable"),
            F.expr(f"collect_list({preview_expr}) AS first_records"),
        )
        .filter("readable")
        .select("upload_id", F.inline("first_records"))
    )


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Return ``(upload_id, record_no, header, cells)`` for every record. Assumes the files are readable."""
    return (
        _lines(uploads)
        .filter("record_no > 0")
        .selectExpr("upload_id", "record_no", "header", _PADDED_CELLS_EXPR)
    )


def get_rejected_uploads(uploads: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the rejected uploads with their status and all their missing features."""
    return uploads.join(
        statuses.filter("status != 'ok'").select("upload_id", "status", "missing"),
        "upload_id",
    )


def score_lines(uploads: DataFrame, model: Transformer | None = None) -> DataFrame:
    """Return one row per line with its validation results and prediction. The header is ``record_no`` 0.

    The files are parsed only once. ``compute_statuses_from_lines`` derives the statuses from this result, and
    ``select_scored_records``, ``build_export_lines`` and ``build_upload_ledger`` use it after ``filter_accepted_lines``.
    """
    features = get_model_features(model)
    lines = _parse_feature_lines(
        uploads,
        features,
        unit_at=_find_header_index(F.lit("unit")),
        cycle_at=_find_header_index(F.lit("cycle")),
        prediction_at=F.coalesce(
            _find_header_index(F.lit(PREDICTION_HEADING)), F.size("header")
        ),
    )
    feature_exprs = (
        f"try_cast(get(feature_cells, {i}) AS double) AS {quoted(name)}"
        for i, name in enumerate(features)
    )
    base_exprs = [
        "upload_id",
        "record_no",
        _PADDED_CELLS_EXPR,
        "unit_at",
        "cycle_at",
        "prediction_at",
    ]
    return predict_rul(
        lines.selectExpr(
            *base_exprs, "readable", "absent", "bad_value", *feature_exprs
        ),
        model,
    ).drop(*features)


def compute_statuses_from_lines(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the same statuses as ``compute_upload_statuses`` from already parsed lines."""
    is_readable = F.bool_and("readable")
    missing_features = F.flatten(F.collect_list("absent"))
    status = (
        F.when(~is_readable, "unreadable")
        .when(F.size(missing_features) > 0, "missing_columns")
        .when(F.bool_or("bad_value"), "bad_value")
        .otherwise("ok")
    )
    return lines.groupBy("upload_id").agg(
        status.alias("status"),
        F.when(is_readable, missing_features).alias("missing"),
        F.when(is_readable, F.max("record_no")).alias("n_records"),
        *extra_aggs,
    )


def filter_accepted_lines(lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Keep only the lines of accepted uploads."""
    accepted_ids = statuses.filter("status = 'ok'").select("upload_id")
    return lookup_join(lines, accepted_ids, ["upload_id"], spread_by=["record_no"])


def select_scored_records(lines: DataFrame) -> DataFrame:
    """Select each record's prediction, ``unit`` and ``cycle``, plus its ``cells`` if the file has neither column."""

    def get_cell_or_null(index_col: str) -> Column:
        cell = F.get("cells", index_col)
        return F.when(~csv_text.is_missing(cell), cell)

    return lines.filter("record_no > 0").select(
        "upload_id",
        "record_no",
        get_cell_or_null("unit_at").alias("unit"),
        get_cell_or_null("cycle_at").alias("cycle"),
        F.expr("if(unit_at IS NULL AND cycle_at IS NULL, cells, null) AS cells"),
        "complete",
        "predicted_rul",
        "scorer",
    )


def build_export_lines(lines: DataFrame) -> DataFrame:
    """Append the prediction to the uploaded cells for export, or overwrite the prediction column if it exists."""
    prediction = F.coalesce(F.col("predicted_rul").cast("string"), F.lit(""))
    cell = F.when(F.col("record_no") == 0, PREDICTION_HEADING).otherwise(prediction)
    before = F.expr("slice(cells, 1, prediction_at)")
    after = F.expr("slice(cells, prediction_at + 2, size(cells))")
    return lines.select(
        "upload_id", "record_no", F.concat(before, F.array(cell), after).alias("cells")
    )


def summarise_exports(exports: DataFrame) -> DataFrame:
    """Return the record count and mean prediction per ``file_name`` for exports that were read back."""
    lines = _lines(exports, prediction_at=_find_header_index(F.lit(PREDICTION_HEADING)))
    stats = lines.groupBy("upload_id").agg(
        F.max("record_no").alias("n_exported"),
        F.expr("avg(try_cast(get(cells, prediction_at) AS double)) AS mean_rul"),
    )
    return (
        exports.select("upload_id", "file_name")
        .join(stats, "upload_id")
        .drop("upload_id")
    )


def build_upload_ledger(statuses: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's status, its scored, unscored and maintenance counts, and its lowest predicted RUL."""
    prediction = F.col("predicted_rul")
    counts = (
        select_scored_records(lines)
        .groupBy("upload_id")
        .agg(
            F.count(prediction).alias("n_scored"),
            F.count_if(prediction.isNull()).alias("n_unscored"),
            F.count_if(prediction < MAINTENANCE_THRESHOLD).alias("n_maintenance"),
            F.min(prediction).alias("lowest_rul"),
        )
    )
    ledger = statuses.select("upload_id", "status").join(counts, "upload_id", "left")
    return ledger.fillna(0, ["n_scored", "n_unscored", "n_maintenance"])


def _lines(uploads: DataFrame, **header_exprs: Column) -> DataFrame:
    """Parse uploads into one row per line, with ``record_no``, unpadded ``cells`` and whether quotes are ``closed``.

    Each row also has the ``header``, its ``width`` and the ``header_exprs`` columns, which are computed once per
    chunk. An empty file produces one row of nulls.
    """
    text = csv_text.strip_byte_order_mark(F.col("csv_text"))
    chunks = uploads.withColumn("heading", csv_text.first_record(text)).select(
        "upload_id",
        "heading",
        F.posexplode_outer(csv_text.split_chunks(text, CHUNK_RECORDS)).alias(
            "chunk", "text"
        ),
    )
    with_header = compute_once(
        repartition_for_compute(chunks, "upload_id", "chunk"),
        header=csv_text.split_cells(F.col("heading")),
    )
    records = compute_once(with_header, width=F.size("header"), **header_exprs).select(
        "*",
        F.posexplode_outer(csv_text.split_records(F.col("text"))).alias(
            "place", "record"
        ),
    )
    return compute_once(
        records, cells=csv_text.split_cells(F.col("record"))
    ).withColumns(
        {
            "record_no": F.expr(f"chunk * {CHUNK_RECORDS}L + place"),
            "closed": ~csv_text.has_unclosed_quote(F.col("record")),
        }
    )


def _parse_feature_lines(
    uploads: DataFrame, features: Sequence[str], **header_exprs: Column
) -> DataFrame:
    """Extend ``_lines`` with each record's ``feature_cells``, in feature order, and its validation flags.

    The header row lists the file's missing features in ``absent``.
    """
    feature_names = F.lit(list(features))
    feature_indices = F.transform(feature_names, _find_header_index)
    lines = _lines(
        uploads,
        feature_places=feature_indices,
        absent=F.array_except(feature_names, "header"),
        **header_exprs,
    )
    cells_expr = (
        "if(record_no > 0, transform(feature_places, at -> get(cells, at)), array())"
    )
    has_bad_value = F.exists(
        "feature_cells",
        lambda cell: ~csv_text.is_number(cell) & ~csv_text.is_missing(cell),
    )
    return lines.withColumn("feature_cells", F.expr(cells_expr)).withColumns(
        {
            "readable": F.expr(_IS_READABLE_EXPR),
            "absent": F.expr("if(record_no = 0, absent, null)"),
            "bad_value": has_bad_value,
        }
    )


def _find_header_index(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or null if not found."""
    return (F.nullif(F.array_position("header", name), F.lit(0)) - 1).cast("int")
