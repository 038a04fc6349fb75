"""Tests for stored tables and their incremental update jobs, including idempotency and failure recovery."""

from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_uniform_readings,
    run_sql,
    stopping_before_commit,
    collect_sorted_tuples,
)
from wearcast.definitions import get_sql_definitions
from wearcast.operators.incremental import LabelStore, ScoreStore
from wearcast.plans.scoring import run_raw_scoring, run_score_merge
from wearcast.sources import store
from wearcast.sources.datasets import read_table
from wearcast.sources.store import Table, commits
from wearcast.sources.workspace import (
    make_unique_path,
    get_shared_folder,
    create_small_dataframe,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key int, value string")


def test_replace_does_not_affect_existing_readers_or_unrelated_files(
    spark, pairs, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path))
    old_snapshot_df = table.replace(pairs((1, "old"))).read()
    assert collect_sorted_tuples(table.replace(pairs((2, "new"))).read()) == [
        (2, "new")
    ]
    assert collect_sorted_tuples(old_snapshot_df) == [(1, "old")]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_write_preserves_last_committed_version(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path)).replace(pairs((1, "old")))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr(
                "int(id) AS key", "if(id = 8, raise_error('lost'), 'new') AS value"
            )
        )
    assert collect_sorted_tuples(table.read()) == [(1, "old")]


def test_append_is_idempotent_per_batch_id(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in ("a-1", "a-2", "a-1"):
        table.add(pairs((1, batch_id)), batch_id)
    assert collect_sorted_tuples(table.read()) == [(1, "a-1"), (1, "a-2")]


def test_upserts_survive_compaction_and_are_readable_without_specifying_key(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = Table(spark, str(tmp_path), ["key"])
    for batch_id, key in zip("abcd", (1, 2, 1, 2)):
        table.add(pairs((key, batch_id)), batch_id)
    table.add(pairs((1, "a")), "a")
    assert [commit.whole for commit in commits(spark, str(tmp_path))] == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == [
        (1, "c"),
        (2, "d"),
    ]


def test_keep_first_writes_only_inserted_or_updated_rows(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), ["key"]).keep_first(
        pairs((1, "b"), (2, "b"), (3, "b")), ["value"]
    )
    table.keep_first(pairs((1, "a"), (2, "b"), (3, "c"), (4, "z"), (4, "y")), ["value"])
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (4, "y"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(commits(spark, table.path)[-1].folder), "key", "value"
    ) == [(1, "a"), (4, "y")]


def test_single_engine_batch_reads_and_rewrites_only_its_partition(
    spark, tmp_path, monkeypatch
):
    def make_readings(*units, reading_id):
        schema = "reading_id bigint, unit bigint, cycle bigint, received_at timestamp, site string, remark string"
        return make_uniform_readings(
            spark,
            schema,
            [(reading_id, unit, 1, None, None, None, 0.5) for unit in units],
        )

    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    score_store = ScoreStore(spark, str(tmp_path))
    score_store.merge(make_readings(5, 1005, 2005, reading_id=1), "first")
    (target_file,) = (
        Table(spark, score_store.scores.path)
        .find(make_readings(1005, reading_id=0).select("unit", "cycle"))
        .inputFiles()
    )
    other_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("scores/*/*/*.parquet")
        if file.parent.name not in target_file
    }
    assert len(other_files) == 2

    for file in other_files:
        file.write_text(
            "damaged on purpose for this test, so that reading it would fail"
        )
    for reading_id in (2, 3):
        with patch.object(store, "commits", wraps=commits) as commits_spy:
            score_store.merge(
                make_readings(1005, reading_id=reading_id), str(reading_id)
            )
        assert [call.args[1] for call in commits_spy.call_args_list] == [
            score_store.scores.path,
            score_store.quarantine.path,
        ]
    for file, content in other_files.items():
        file.write_bytes(content)

    commit_dirs = sorted(tmp_path.glob("scores/commit=*"))
    assert [
        len(list(commit_dir.glob("key_range=*"))) for commit_dir in commit_dirs
    ] == [3, 1, 1, 1]
    assert len(score_store.scores.read().inputFiles()) == 3
    assert collect_sorted_tuples(score_store.scores.read(), "unit", "reading_id") == [
        (5, 1),
        (1005, 3),
        (2005, 1),
    ]


def test_handles_string_keys_null_keys_and_empty_batches(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), ["value"]).add(pairs())
    assert table.read().dtypes == pairs().dtypes and table.read().isEmpty()
    table.keep_first(pairs((2, "E-1"), (2, "E-12345")), ["key"]).keep_first(
        pairs((1, "E-1"), (3, "E-12345")), ["key"]
    )
    assert collect_sorted_tuples(
        table.add(pairs((7, None))).add(pairs((8, None))).read()
    ) == [(1, "E-1"), (2, "E-12345"), (8, None)]


def test_score_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    readings_df = read_table(spark, odd_dir, "service_readings")
    score_store = ScoreStore(spark, str(tmp_path))
    for batch_id, predicate in enumerate(
        ["reading_id >= 900", "reading_id < 2000", "reading_id >= 900"]
    ):
        score_store.merge(readings_df.filter(predicate), str(batch_id))
    expected = run_sql(get_sql_definitions()["merge_scored_readings"], odd_dir)
    assert_same_rows(score_store.scores.read().drop("received_at").toArrow(), expected)
    null_key_df = (
        readings_df.filter("unit IS NULL OR cycle IS NULL")
        .select("reading_id")
        .distinct()
    )
    assert collect_sorted_tuples(
        score_store.quarantine.read(), "reading_id"
    ) == collect_sorted_tuples(null_key_df)


def test_interrupted_merge_resumes_from_uncommitted_batch(spark, odd_dir, tmp_path):
    def merge():
        return run_score_merge(
            spark, f"{odd_dir}/service_readings.parquet", None, str(tmp_path)
        )

    with stopping_before_commit("scores", 2):
        merge()
    assert len(commits(spark, f"{tmp_path}/scores")) == 1
    assert Table(spark, f"{tmp_path}/scores").read().count() > 0
    scores_df = merge().scores.read().drop("received_at")
    assert len(commits(spark, f"{tmp_path}/scores")) == 3
    assert_same_rows(
        scores_df.toArrow(),
        run_sql(get_sql_definitions()["merge_scored_readings"], odd_dir),
    )


def test_later_cycle_relabels_only_rows_below_rul_cap(spark, tmp_path):
    def make_batch(*rows):
        return create_small_dataframe(
            spark, rows, "row_no bigint, unit bigint, cycle bigint"
        )

    label_store = LabelStore(spark, f"{tmp_path}/labels")
    label_store.merge(make_batch((1, 7, 1), (2, 7, 200), (3, 8, 5), (4, None, 5)), 0)
    second_batch_df = make_batch((5, 7, 210), (6, 8, 2))
    with stopping_before_commit("labels", 2):
        label_store.merge(second_batch_df, 1)
    for _ in range(2):
        label_store.merge(second_batch_df, 1)
    labels = collect_sorted_tuples(
        label_store.labels.read(), "row_no", "first_rul", "rul"
    )
    assert labels == [
        (1, 125, 125),
        (2, 0, 10),
        (3, 0, 0),
        (4, None, None),
        (5, 0, 0),
        (6, 3, 3),
    ]
    rewritten_df = spark.read.parquet(
        commits(spark, label_store.labels.path)[-1].folder
    )
    assert collect_sorted_tuples(rewritten_df, "row_no") == [(2,), (5,), (6,)]
    assert collect_sorted_tuples(label_store.open_rows.read(), "row_no") == [
        (2,),
        (3,),
        (5,),
        (6,),
    ]


def test_raw_scoring_reuses_saved_scaling_parameters(spark, odd_dir, tmp_path):
    first_run_df = run_raw_scoring(
        spark, f"{odd_dir}/raw_readings.parquet", f"{tmp_path}/scale"
    )
    read_table(spark, odd_dir, "raw_readings").filter("cycle > 50").write.parquet(
        f"{tmp_path}/worn"
    )
    second_run_df = run_raw_scoring(spark, f"{tmp_path}/worn", f"{tmp_path}/scale")
    assert collect_sorted_tuples(second_run_df) == collect_sorted_tuples(
        first_run_df.filter(F.col("cycle") > 50)
    )


def test_workspace_paths_use_session_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get(
        "spark.checkpoint.dir", get_shared_folder(spark)
    )
    assert make_unique_path(spark, "scores").startswith(get_shared_folder(spark))
    assert make_unique_path(spark, "scores") != make_unique_path(spark, "scores")


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    # Mock a Spark session running on a cluster.
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
