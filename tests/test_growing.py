"""Tests for tree training: split selection and computational cost."""

from dataclasses import replace
from itertools import islice
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import GroupedData

from tests.support import collect_sorted_tuples
from wearcast.models import growing
from wearcast.models.forest import ForestSettings, fit_forest, fit_forests
from wearcast.models.trees import descend
from wearcast.plans.forest import build_training_rows
from wearcast.sources.datasets import read_table
from wearcast.sources.saved_models import DamagedModelError, load_model, save_model

DEEP_FOREST_SETTINGS = ForestSettings(trees=3, depth=7, leaf_size=1)


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return build_training_rows(read_table(spark, odd_dir, "telemetry"))


def test_job_count_is_independent_of_tree_count(spark, rows):
    def count_jobs(n_trees):
        sc = spark.sparkContext
        job_group = f"forest of {n_trees} trees"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        fit_forest(rows, settings=replace(DEEP_FOREST_SETTINGS, trees=n_trees))
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(200) == count_jobs(2)


def test_trees_are_independent_of_block_count(rows):
    with patch("wearcast.models.growing.ROWS_PER_BLOCK", rows.count() // 3):
        multi_block_trees = (
            fit_forest(rows.repartition(8), settings=DEEP_FOREST_SETTINGS)
            .stages[-1]
            .trees
        )
    single_block_trees = (
        fit_forest(rows, settings=DEEP_FOREST_SETTINGS).stages[-1].trees
    )
    assert [tree.tolist() for tree in multi_block_trees] == [
        tree.tolist() for tree in single_block_trees
    ]
    assert (
        len({tree.tobytes() for tree in single_block_trees})
        == DEEP_FOREST_SETTINGS.trees
    )


def test_fits_step_function_with_fractional_and_negative_labels_exactly_in_gain_order(
    spark,
):
    grid_df = spark.range(3000).selectExpr(
        "id AS row_no", "id % 3 AS noise", "id % 5 AS a", "id % 7 AS b"
    )
    grid_df = grid_df.selectExpr(
        "*", "double(if(a > 1, 40.5, -3) + if(b > 4, 2.25, 0)) AS rul"
    )
    model = fit_forest(grid_df, ["noise", "a", "b"], DEEP_FOREST_SETTINGS)
    assert collect_sorted_tuples(
        model.transform(grid_df), "row_no", "prediction"
    ) == collect_sorted_tuples(grid_df, "row_no", "rul")
    for tree in model.stages[-1].trees:
        assert tree[tree["gain"] > 0][["feature", "threshold"]].tolist() == [
            (1, 1.5),
            (2, 4.5),
            (2, 4.5),
        ]


def test_splits_respect_minimum_leaf_size(spark):
    imbalanced_df = spark.range(2000).selectExpr(
        "id AS row_no", "int(id < 40) AS a", "if(id < 40, 0, 100) AS rul"
    )
    for leaf_size, n_nodes in ((10, 3), (100, 1)):
        trees = (
            fit_forest(
                imbalanced_df, ["a"], replace(DEEP_FOREST_SETTINGS, leaf_size=leaf_size)
            )
            .stages[-1]
            .trees
        )
        assert {len(tree) for tree in trees} == {n_nodes}


def test_bitmap_routing_matches_tree_traversal(rows):
    trees = (
        fit_forest(rows, settings=replace(DEEP_FOREST_SETTINGS, depth=9, leaf_size=10))
        .stages[-1]
        .trees
    )
    columns = np.random.default_rng(1).normal(size=(16, 70_001))
    for steps in (0, 1, 5, 8):
        for tree, (paths, path_to_node) in zip(
            trees, growing._iter_top_paths(trees, columns, steps), strict=True
        ):
            expected_nodes = next(
                islice(descend(tree, columns, np.arange(70_001)), steps, None)
            )
            np.testing.assert_array_equal(path_to_node[paths], expected_nodes)


@pytest.mark.parametrize("scale", [0, 1, -1, 300, 0.25, 10**9])
def test_aggregation_and_packing_preserve_counts_and_label_sums(scale):
    labels = np.random.default_rng(2).integers(-20, 126, size=(400, 4, 3)) * float(
        scale
    )
    packed_stats = (
        growing._pack_label_stats(labels.ravel()).reshape(labels.shape).sum(axis=0)
    )
    counts, label_sums = growing._unpack_histograms(
        growing._pack_histograms(growing._unpack_label_stats(packed_stats))
    ).swapaxes(0, 1)
    np.testing.assert_array_equal(counts, np.full((4, 3), 400))
    np.testing.assert_array_equal(label_sums, labels.sum(axis=0))


def test_tree_group_count_limits_block_reads_while_using_all_cores():
    layouts = [(1, 8), (2, 8), (2, 6), (2, 12), (120, 12), (1, 1000)]
    assert [
        growing._choose_tree_group_count(200, n_blocks, n_cores)
        for n_blocks, n_cores in layouts
    ] == [8, 4, 6, 6, 4, 200]


def test_load_model_avoids_regrouping_nodes_and_rejects_incomplete_forest(
    spark, rows, tmp_path
):
    save_model(
        spark, model := fit_forest(rows, settings=DEEP_FOREST_SETTINGS), str(tmp_path)
    )
    with patch.object(GroupedData, "applyInArrow", side_effect=AssertionError):
        loaded_model = load_model(spark, str(tmp_path))
    assert [tree.tolist() for tree in loaded_model.stages[-1].trees] == [
        tree.tolist() for tree in model.stages[-1].trees
    ]

    max(
        tmp_path.glob("*/stages/1_*/data/*.parquet"),
        key=lambda part_file: part_file.stat().st_size,
    ).unlink()
    with pytest.raises(DamagedModelError):
        load_model(spark, str(tmp_path))


def test_fitting_multiple_leaf_sizes_adds_no_jobs(spark, rows):
    def fit_and_count_jobs(*leaf_sizes):
        sc = spark.sparkContext
        job_group = f"leaves of {leaf_sizes}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        models = fit_forests(rows, leaf_sizes, settings=DEEP_FOREST_SETTINGS)
        sc.setLocalProperty("spark.jobGroup.id", None)
        forests = [
            [tree.tolist() for tree in model.stages[-1].trees] for model in models
        ]
        return forests, len(sc.statusTracker().getJobIdsForGroup(job_group))

    (small_leaf_forests, n_jobs), (large_leaf_forests, _) = fit_and_count_jobs(
        1
    ), fit_and_count_jobs(30)
    assert small_leaf_forests != large_leaf_forests
    assert fit_and_count_jobs(1, 30) == (
        small_leaf_forests + large_leaf_forests,
        n_jobs,
    )
