"""Test CSV and Parquet reads that resolve columns by name, and feature selection on the loaded data."""

import gzip

import pytest

from tests.support import assert_same_rows, load, collect_sorted_tuples
from wearcast import schema
from wearcast.operators.fleet import approx_count_active_engines
from wearcast.operators.scoring import score
from wearcast.plans import fleet, histories
from wearcast.sources.datasets import (
    DatasetNotFoundError,
    read_dataset,
    read_histories,
    read_table,
)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [1] 100%.csv").write_text(
        "row_no,unit,cycle,sensor_2\n1,7,1,0.5\n2,7,NA,NaN\n"
    )
    (tmp_path / "b.csv").write_text(
        '\ufeff"sensor_2",cycle,RUL,row_no,unit\r\n-1e-2,2.0,9,3,8\r\n\r\n,3,,4,null'
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"unit,row_no,sensor_2,sensor_2\n9,5,inf,3\n")
    )
    (tmp_path / "empty.csv").touch()
    df = read_histories(spark, str(tmp_path)).select(
        "row_no", "unit", "cycle", "sensor_2", "rul"
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert collect_sorted_tuples(df) == [
        (1, 7, 1, 0.5, None),
        (2, 7, None, None, None),
        (3, 8, 2, -0.01, 9),
        (4, None, 3, None, None),
        (5, 9, None, float("inf"), None),
    ]


def test_missing_row_numbers_are_assigned_in_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('unit,cycle,remark\n1,9,"two\nlines"\n1,3,NA\n')
    df = read_histories(spark, str(tmp_path / "a.csv"))
    assert collect_sorted_tuples(df, "row_no", "cycle", "remark") == [
        (1, 9, "two\nlines"),
        (2, 3, "NA"),
    ]


def test_existing_row_numbers_are_preserved_when_another_file_has_none(spark, tmp_path):
    (tmp_path / "a.csv").write_text("unit,cycle\n1,1\n1,2\n")
    (tmp_path / "b.csv").write_text("row_no,unit,cycle\n1,2,1\n200,2,2\n")
    df = read_histories(spark, str(tmp_path))
    assert collect_sorted_tuples(df, "row_no", "unit", "cycle") == [
        (1, 2, 1),
        (200, 2, 2),
        (201, 1, 1),
        (202, 1, 2),
    ]


@pytest.mark.parametrize(
    "text",
    ['note,unit,cycle\n"a\nb",1,1\nc,1,3\n', 'unit,cycle,note\n1,1,"a\nb"\n1,3,c\n'],
)
def test_multiline_strings_are_parsed_in_any_column_position(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    assert collect_sorted_tuples(
        histories.run_labelling(spark, str(tmp_path)), "note", "rul"
    ) == [("a\nb", 2), ("c", 0)]


@pytest.mark.parametrize(
    ("last_name", "record"),
    [
        ("sensor_2", "1,1,1,0,5"),
        ("sensor_2", "1,1,1,0,,5"),
        ("note", '1,1,1,"a,\nb",5'),
    ],
)
def test_extra_fields_raise_regardless_of_column_pruning(
    spark, tmp_path, last_name, record
):
    (tmp_path / "a.csv").write_text(
        f"row_no,unit,cycle,{last_name}\n2,1,2,0\n{record}\n"
    )
    df = read_dataset(spark, str(tmp_path), types={"unit": "bigint"})
    for action in (df.collect, df.select("cycle").collect, df.count):
        with pytest.raises(Exception, match="more cells than its header"):
            action()


@pytest.mark.parametrize("last_name", ["sensor_2", "note"])
def test_short_records_and_trailing_commas_parse_without_data_loss(
    spark, tmp_path, last_name
):
    (tmp_path / "a.csv").write_text(f"unit,cycle,{last_name}\r\n1\r\n1,2,,,\r\n")
    assert collect_sorted_tuples(read_dataset(spark, str(tmp_path))) == [
        (1, None, None),
        (1, 2, None),
    ]


def test_string_engine_ids_and_fractional_labels_load_unchanged(spark, tmp_path):
    (tmp_path / "a.csv").write_text("unit,cycle,RUL\n007,1,3\nNA,2,\n")
    (tmp_path / "b.csv").write_text("RUL,cycle,unit\n10.5,1,E-1\n")
    expected = [(None, None), ("007", 3.0), ("E-1", 10.5)]
    assert (
        collect_sorted_tuples(read_histories(spark, str(tmp_path)), "unit", "rul")
        == expected
    )
    ingested_df = histories.run_ingestion(
        spark, {"both": str(tmp_path)}, f"{tmp_path}/_table"
    )
    assert collect_sorted_tuples(ingested_df, "unit", "rul") == expected


def test_non_numeric_channel_value_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("unit,sensor_2\n1,offline\n")
    with pytest.raises(Exception, match="not a valid double: offline"):
        read_dataset(spark, str(tmp_path)).collect()


def test_missing_file_or_empty_directory_raises_dataset_not_found(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(DatasetNotFoundError, match="no dataset"):
            histories.run_labelling(spark, str(path))


def test_labelling_overwrites_existing_label_and_preserves_channels(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "RUL,cycle,unit,sensor_1\n-1,1,2,0.5\n-1,170,2,0.6\n-1,200,2,0.7\n-1,5,,0.8\n"
    )
    labelled_df = histories.run_labelling(spark, str(tmp_path))
    assert collect_sorted_tuples(labelled_df, "sensor_1", "rul") == [
        (0.5, 125),
        (0.6, 30),
        (0.7, 0),
        (0.8, None),
    ]


def test_ingestion_normalises_source_schemas_and_is_idempotent(spark, tmp_path):
    (tmp_path / "a.csv").write_text("unit,cycle,op_setting_1\n1,1,0.25\n")
    (tmp_path / "b.csv").write_text(
        "RUL,operational_setting_1,unit_number\n300,0.75,1\n"
    )
    sources = {name: str(tmp_path / f"{name}.csv") for name in "ab"}
    for _ in range(2):
        ingested_df = histories.run_ingestion(spark, sources, str(tmp_path / "table"))
    assert ingested_df.columns == [
        "source",
        "row_no",
        "unit",
        "cycle",
        *schema.CHANNELS,
        "rul",
    ]
    assert collect_sorted_tuples(
        ingested_df, "source", "unit", "op_setting_1", "rul"
    ) == [("a", 1, 0.25, None), ("b", 1, 0.75, 300)]
    assert collect_sorted_tuples(
        read_dataset(spark, str(tmp_path / "table"))
    ) == collect_sorted_tuples(ingested_df)


def test_csv_and_parquet_readings_produce_same_reports(spark, odd_dir, tmp_path):
    path = str(tmp_path / "readings.csv")
    load(odd_dir, "service_readings").iloc[:, ::-1].to_csv(path, index=False)
    report = fleet.run_fleet_report(spark, path, None, str(tmp_path / "report")).drop(
        "complete"
    )
    assert_same_rows(report.toArrow(), fleet.fleet_health(spark, odd_dir).toArrow())
    active_counts = approx_count_active_engines(score(read_dataset(spark, path)))
    assert_same_rows(
        active_counts.toArrow(), fleet.active_engines_approx(spark, odd_dir).toArrow()
    )


def test_error_lists_all_missing_features_in_scoring_order(spark, odd_dir):
    readings = read_table(spark, odd_dir, "service_readings").drop(
        "sensor_21", "op_setting_2"
    )
    with pytest.raises(schema.MissingColumnsError) as exc_info:
        score(readings)
    assert exc_info.value.missing == ["op_setting_2", "sensor_21"]


def test_feature_selection_by_exclusion_ignores_column_order_and_missing_channels(
    spark, odd_dir
):
    telemetry = read_table(spark, odd_dir, "telemetry")
    reordered_df = telemetry.select(telemetry.columns[::-1]).drop("sensor_5")
    assert schema.get_features_except(reordered_df) == list(schema.FEATURES)
    assert schema.get_features_by_prefix(
        schema.drop_constant_channels(reordered_df), ["sensor_"]
    ) == list(schema.SENSORS[::-1])


def test_unmatched_requests_are_reported_with_reason(spark, odd_dir, tmp_path):
    (tmp_path / "requests.csv").write_text("unit,cycle\n1,\n1,5000\n404,1\n,1\n99,\n")
    matched_df, unmatched_df = histories.run_browsing(
        spark, str(tmp_path), f"{odd_dir}/telemetry.parquet"
    )
    assert collect_sorted_tuples(matched_df, "request_id", "cycle") == [
        (1, 10**12 + 99)
    ]
    assert [
        reason
        for _, reason in collect_sorted_tuples(unmatched_df, "request_id", "reason")
    ] == [
        "cycle_not_recorded",
        "unknown_engine",
        "unknown_engine",
        "cycle_not_recorded",
    ]
