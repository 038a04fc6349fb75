"""End-to-end CLI tests, from argument parsing to output tables."""

import shutil

import pytest

from tests.odd_fleet import HEADER, make_csv_record
from tests.support import collect_sorted_tuples
from wearcast.cli import main
from wearcast.sources.store import Table


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands ``@name`` to a table path and ``OUT`` to an empty temporary directory."""

    def expand_arg(arg):
        return (
            f"{odd_dir}/{arg[1:]}.parquet"
            if arg.startswith("@")
            else arg.replace("OUT", str(tmp_path))
        )

    return lambda line: main([expand_arg(arg) for arg in line.split()])


@pytest.mark.parametrize(
    ("line", "tables"),
    [
        (
            "ingest OUT --source rig @telemetry --source bought @labelled_telemetry",
            [""],
        ),
        ("label @telemetry OUT --cap 100", [""]),
        ("split @labelled_telemetry OUT --test-share 0.5", ["train", "test"]),
        ("browse @browse_requests @telemetry OUT", ["answers", "unanswered"]),
        ("score-uploads @uploads OUT", ["scores", "rejected", "manifest"]),
        ("fill-outages @service_readings OUT", [""]),
        ("evaluate-engines @labelled_telemetry OUT", [""]),
        ("score-scenarios @scenarios OUT", [""]),
        ("score-raw @raw_readings OUT/scale OUT/scores", ["scale", "scores"]),
        ("rescore @service_readings OUT", [""]),
        ("merge-scores @service_readings OUT", ["scores", "quarantine"]),
        ("wear-index @telemetry OUT", [""]),
    ],
)
def test_commands_write_output_tables(spark, run, tmp_path, line, tables):
    assert run(line) == 0
    assert all(Table(spark, str(tmp_path / name)).read().count() for name in tables)


def test_fleet_report_uses_model_after_training(spark, run, tmp_path):
    def get_report_scorer():
        assert run("fleet-health @service_readings OUT/report --model OUT/model") == 0
        return Table(spark, f"{tmp_path}/report").read().first().scorer

    assert get_report_scorer() == "heuristic"
    assert run("train @telemetry OUT/model --trees 3 --depth 2") == 0
    assert get_report_scorer() == "model"


def test_follow_processes_backlog_and_show_prints_table(run, odd_dir, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{odd_dir}/service_readings.parquet", tmp_path / "in")
    assert run("follow alerts OUT/in OUT/alerts") == 0
    assert run("show OUT/alerts/table") == 0
    assert "alert_cycle" in capsys.readouterr().out


def test_csv_uploads_are_scored_incrementally(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in (
        ("good.csv", f"{HEADER}\n{make_csv_record('2')}"),
        ("empty.csv", ""),
        ("short.csv", "unit\n1"),
    ):
        (tmp_path / "in" / name).write_text(text)
        assert run("follow uploads OUT/in OUT/uploads") == 0
    manifest = Table(spark, f"{tmp_path}/uploads/table").read()
    assert collect_sorted_tuples(manifest, "status", "lowest_rul") == [
        ("missing_columns", None),
        ("ok", 16.9),
        ("unreadable", None),
    ]
    quarantine = Table(spark, f"{tmp_path}/uploads/quarantine").read()
    assert collect_sorted_tuples(quarantine, "file_name") == [
        ("empty.csv",),
        ("short.csv",),
    ]


def test_report_runs_by_name(run, odd_dir, capsys):
    assert run(f"report regression_metrics {odd_dir}") == 0
    assert "asymmetric_score" in capsys.readouterr().out


def test_missing_dataset_logs_error_and_exits_nonzero(run, caplog):
    assert run("compare OUT/absent.csv --horizon 20") == 2
    assert "no dataset at" in caplog.text
