"""Test conversion of shared directory paths to URIs that tasks can open with PyArrow."""

from unittest.mock import patch

import pytest
from pyarrow.fs import FileSystem

from wearcast.llm import frames


def test_local_path_with_special_characters(spark, tmp_path):
    path = str(tmp_path / "100% of ä #1")
    assert FileSystem.from_uri(frames.to_pyarrow_uri(spark, path))[1] == path


@pytest.mark.parametrize(
    ("in_spark", "in_tasks"),
    [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs"), ("gs", "gs")],
)
def test_maps_remote_uri_schemes(spark, in_spark, in_tasks):
    # This is a dummy location; the test never connects to it.
    location = "://example/shared/s3a:folder"
    with patch.object(frames, "full_uri", lambda _, path: path):
        assert frames.to_pyarrow_uri(spark, in_spark + location) == in_tasks + location
