"""Tests that results are unchanged when a task fails after producing its output and is retried."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from corpus_pipeline import run
from tests.support import assert_same_rows, session_settings
from wearcast.llm import reports


@contextmanager
def failing_first_attempts(log: Path) -> Iterator[None]:
    """Fail partition 0 of each ``mapInArrow`` stage once, after its last batch. Each failure creates a marker file in ``log``."""
    original_map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def fail_after_output(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.partitionId() == task_context.attemptNumber() == 0:
                (log / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("failed by the test")

        return original_map_in_arrow(df, fail_after_output, schema)

    with patch.object(DataFrame, "mapInArrow", map_in_arrow_with_failure):
        yield


@pytest.mark.parametrize(
    "job",
    [
        reports.token_files,
        reports.exact_dedup,
        reports.substring_dedup,
        reports.quality_scores,
        run,
    ],
)
def test_task_retries_produce_same_rows(spark, sample_dir, tmp_path, job):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        expected = job(spark, sample_dir).toArrow()
        with failing_first_attempts(tmp_path):
            actual = job(spark, sample_dir).toArrow()
    assert any(tmp_path.iterdir())
    assert_same_rows(actual, expected)
