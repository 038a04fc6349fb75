"""Test upload processing against a character-by-character reference CSV parser."""

import csv
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.odd_fleet import HEADER, UPLOADS, make_csv_record
from tests.support import load, get_physical_plan, collect_sorted_tuples
from wearcast.operators.uploads import preview_uploads, parse_upload_records
from wearcast.plans import uploads
from wearcast.sources.store import Table
from wearcast.sources.upload_files import read_exports
from wearcast.sources.workspace import create_small_dataframe
from wearcast.streaming.backfills import stream_score_uploads


@pytest.fixture
def files(data_dir):
    return brute_force.uploads(data_dir)


def test_edge_case_files_get_expected_status(spark, odd_dir):
    results = collect_sorted_tuples(uploads.validate_uploads(spark, odd_dir))
    assert [status for _, status, _, _ in results] == [status for status, _ in UPLOADS]
    assert ["op_setting_2", "sensor_21"] in [missing for _, _, missing, _ in results]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('a,,""\n\r \\\ufeff', max_size=14), min_size=100, max_size=100))
def test_parsing_matches_reference_for_arbitrary_text(spark, texts):
    upload_rows = list(enumerate([*texts, *(f",,,,\n{text}" for text in texts)]))
    expected = [
        (file.id, record_no, file.header, cells)
        for file in (brute_force.Upload(*row) for row in upload_rows)
        for record_no, cells in enumerate(file.records, start=1)
    ]
    with patch("wearcast.operators.uploads.CHUNK_RECORDS", 2):
        records_df = preview_uploads(
            create_small_dataframe(
                spark, upload_rows, "upload_id bigint, csv_text string"
            ),
            n_records=99,
        )
    assert collect_sorted_tuples(records_df) == expected


def test_large_file_is_parsed_in_parallel_and_preserves_record_order(spark):
    text = "n,note\n" + "".join(
        f'{record_no},"two\nlines"\n\n' for record_no in range(1, 20_001)
    )
    records_df = parse_upload_records(
        create_small_dataframe(spark, [(1, text)], "upload_id bigint, csv_text string")
    )
    result_pdf = records_df.selectExpr(
        "record_no", "bigint(cells[0]) AS n", "spark_partition_id() AS task"
    ).toPandas()
    assert len(result_pdf) == 20_000 and result_pdf["record_no"].equals(result_pdf["n"])
    assert result_pdf["task"].value_counts(normalize=True).max() < 1 / 3


def test_validation(spark, data_dir, files):
    expected = [
        (
            file.id,
            file.status,
            file.missing,
            None if file.status == "unreadable" else len(file.records),
        )
        for file in files
    ]
    assert collect_sorted_tuples(uploads.validate_uploads(spark, data_dir)) == expected


def test_preview(spark, data_dir, files):
    expected = [
        (file.id, n + 1, file.header, cells)
        for file in files
        for n, cells in enumerate(file.records[:5])
    ]
    assert collect_sorted_tuples(uploads.upload_preview(spark, data_dir)) == expected


def test_scaling_check(spark, data_dir, files):
    expected = []
    for file in (file for file in files if file.status == "ok"):
        abs_values = [abs(value) for values in file.values for value in values]
        n_outliers = sum(abs_value > 6 for abs_value in abs_values)
        is_scaled = n_outliers <= len(abs_values) / 10 if abs_values else None
        expected.append(
            (
                file.id,
                len(abs_values),
                n_outliers,
                max(abs_values, default=None),
                is_scaled,
            )
        )
    assert (
        collect_sorted_tuples(uploads.upload_scaling_check(spark, data_dir)) == expected
    )


def test_scores(spark, data_dir, files):
    expected = []
    for file in files:
        for record_no, (cells, estimate) in enumerate(
            zip(file.records, file.estimates), start=1
        ):
            expected_cells = None if {"unit", "cycle"} & set(file.header) else cells
            identifiers = file.cell(cells, "unit"), file.cell(cells, "cycle")
            expected.append(
                (
                    file.id,
                    record_no,
                    *identifiers,
                    expected_cells,
                    estimate,
                    "heuristic",
                )
            )
    assert collect_sorted_tuples(uploads.score_uploads(spark, data_dir)) == expected


def test_exports_preserve_all_cells(spark, data_dir, files):
    expected = []
    for file in files:
        for record_no, (cells, estimate) in enumerate(
            zip(file.records, file.estimates), start=1
        ):
            rul_index = [*file.header, "Predicted RUL"].index("Predicted RUL")
            header, cells = list(file.header), list(cells)
            header[rul_index : rul_index + 1] = ["Predicted RUL"]
            cells[rul_index : rul_index + 1] = [
                "" if estimate is None else f"{estimate:.1f}"
            ]
            expected.append((file.id, record_no, header, cells))
    assert (
        collect_sorted_tuples(uploads.export_predictions(spark, data_dir)) == expected
    )


def test_streaming_upload_ledger(spark, data_dir, files):
    expected = []
    for file in files:
        scores = [estimate for estimate in file.estimates if estimate is not None]
        counts = (
            len(scores),
            len(file.estimates) - len(scores),
            sum(estimate < 30 for estimate in scores),
        )
        expected.append((file.id, file.status, *counts, min(scores, default=None)))
    assert collect_sorted_tuples(stream_score_uploads(spark, data_dir)) == expected


def test_export_is_empty_when_all_files_are_rejected(spark, odd_dir, tmp_path):
    load(odd_dir, "uploads").tail(3).to_parquet(tmp_path / "uploads.parquet")
    assert uploads.export_predictions(spark, str(tmp_path)).isEmpty()


def test_rescoring_an_export_is_idempotent(spark, odd_dir, tmp_path):
    uploads.run_upload_scoring(
        spark, f"{odd_dir}/uploads.parquet", None, f"{tmp_path}/first"
    )
    exports_df = read_exports(spark, f"{tmp_path}/first/exports")
    assert exports_df.count() == [status for status, _ in UPLOADS].count("ok")
    exports_df.selectExpr("*", "'export.csv' AS file_name").write.parquet(
        f"{tmp_path}/again"
    )
    uploads.run_upload_scoring(spark, f"{tmp_path}/again", None, f"{tmp_path}/second")
    assert collect_sorted_tuples(
        read_exports(spark, f"{tmp_path}/second/exports")
    ) == collect_sorted_tuples(exports_df)


def test_folder_scoring_overwrites_export_when_file_changes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "short.csv").write_text(HEADER.removesuffix(",sensor_20,sensor_21"))
    for level in ("0", "1"):
        (input_dir / "good.csv").write_text(
            f'{HEADER},note\n{make_csv_record(level)},"é, ""x"""\n', encoding="utf-8"
        )
        uploads.run_upload_scoring(
            spark, str(input_dir), str(tmp_path / "no-model"), str(output_dir)
        )
    ((_, text),) = collect_sorted_tuples(read_exports(spark, f"{output_dir}/exports"))
    (row,) = csv.DictReader(text.splitlines())
    assert (row["note"], row["Predicted RUL"]) == ('é, "x"', "46.0")
    rejected_df = Table(spark, f"{output_dir}/rejected").read()
    assert collect_sorted_tuples(rejected_df, "file_name", "missing") == [
        ("short.csv", ["sensor_20", "sensor_21"])
    ]


def test_manifest_lists_every_file_with_its_export_path(spark, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "output"
    (input_dir / "late").mkdir(parents=True)
    (input_dir / "late" / "a+b 100%.csv").touch()
    (input_dir / "good (é).csv").write_text(f"{HEADER}\n{make_csv_record('1')}\n")
    uploads.run_upload_scoring(spark, str(input_dir), None, str(output_dir))
    valid_file, empty_file = collect_sorted_tuples(
        Table(spark, f"{output_dir}/manifest").read(),
        "file_name",
        "status",
        "export_path",
    )
    assert (valid_file[:2], empty_file) == (
        ("good (é).csv", "ok"),
        ("late/a+b 100%.csv", "unreadable", None),
    )
    (export_file,) = (output_dir / valid_file[2]).glob("part-*")
    assert export_file.read_text().endswith(",46.0\n")


def test_folder_export_contains_exactly_the_files_in_its_manifest(spark, tmp_path):
    def export_and_verify():
        export_dir, manifest_df = uploads.run_folder_export(
            spark, str(input_dir), None, f"{tmp_path}/output"
        )
        export_paths = sorted(
            str(path.relative_to(export_dir))
            for path in Path(export_dir).rglob("*.csv")
            if path.is_file()
        )
        assert export_paths == [
            path
            for (path,) in collect_sorted_tuples(manifest_df, "export_path")
            if path
        ]
        return collect_sorted_tuples(
            manifest_df,
            "stored_name",
            "status",
            "export_path",
            "n_exported",
            "mean_rul",
        )

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"{HEADER}\n{make_csv_record('0')}\n{make_csv_record('NA')}\n{make_csv_record('1')}"
    )
    (input_dir / "b.csv").write_text(HEADER)
    (input_dir / "c.csv").touch()
    assert export_and_verify() == [
        ("a.csv", "ok", "a.csv/rul_predictions.csv", 3, (125 + 46) / 2),
        ("b.csv", "ok", "b.csv/rul_predictions.csv", 0, None),
        ("c.csv", "unreadable", None, None, None),
    ]
    for name in "ab":
        (input_dir / f"{name}.csv").write_text("unit\n1")
    assert [status for _, status, *_ in export_and_verify()] == [
        "missing_columns",
        "missing_columns",
        "unreadable",
    ]


def test_each_export_is_written_as_one_file_and_indexed(spark, odd_dir, tmp_path):
    uploads.run_upload_scoring(spark, f"{odd_dir}/uploads.parquet", None, str(tmp_path))
    (commit_dir,) = tmp_path.glob("exports/commit=*")
    written_paths = sorted(
        (str(path.relative_to(commit_dir)),)
        for path in commit_dir.glob("upload_id=*/*")
    )
    assert len(written_paths) == [status for status, _ in UPLOADS].count("ok")
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{commit_dir}/_index"))
        == written_paths
    )


def test_indexed_exports_skip_file_listing_and_match_spark_writer(
    spark, odd_dir, tmp_path
):
    def export_and_read():
        uploads.run_upload_scoring(
            spark, f"{odd_dir}/uploads.parquet", None, f"{tmp_path}/out put"
        )
        return read_exports(spark, f"{tmp_path}/out put/exports")

    indexed_df = export_and_read()
    assert (
        "FileScan text" not in get_physical_plan(indexed_df)
        and len(indexed_df.inputFiles()) == 1
    )
    with patch("wearcast.sources.upload_files._is_mounted", return_value=False):
        assert collect_sorted_tuples(export_and_read()) == collect_sorted_tuples(
            indexed_df
        )
    assert collect_sorted_tuples(
        read_exports(spark, f"{tmp_path}/out put/exports")
    ) == collect_sorted_tuples(indexed_df)
