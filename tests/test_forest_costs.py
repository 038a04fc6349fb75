"""Storage, network and compute costs of training, saving and scoring a forest. Optimisations must not change results."""

import pickle
import tracemalloc
from functools import partial
from itertools import islice
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from tests.support import (
    assert_same_rows,
    make_uniform_readings,
    materialised_plans,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)
from wearcast.models import growing, trees
from wearcast.models.forest import ForestSettings, fit_forest
from wearcast.models.trees import NODE_DTYPE, ForestModel, descend
from wearcast.operators.scoring import predict_rul, score_what_ifs
from wearcast.operators.splits import with_holdout
from wearcast.plans import forest
from wearcast.schema import FEATURES
from wearcast.sources.datasets import read_table, get_table_path
from wearcast.sources.saved_models import load_model, save_model
from wearcast.streaming.feeds import read_parquet_stream
from wearcast.streaming.scoring import score_feed


@pytest.fixture
def many_files_dir(spark, odd_dir, tmp_path):
    """Yield a directory with the telemetry from `odd_dir` split into enough files to use all cores."""
    telemetry_df = read_table(spark, odd_dir, "telemetry").repartition(
        2 * spark.sparkContext.defaultParallelism
    )
    telemetry_df.write.parquet(str(tmp_path / "telemetry.parquet"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        yield str(tmp_path)


def get_tree_nodes(model):
    return [tree.tolist() for tree in model.stages[-1].trees]


def test_training_does_not_materialise_large_parquet_table(
    spark, odd_dir, many_files_dir, tmp_path
):
    def train(data_dir, model_path):
        training = forest.run_training(
            spark,
            get_table_path(data_dir, "telemetry"),
            model_path,
            ForestSettings(2, 2),
        )
        return (
            get_tree_nodes(load_model(spark, model_path)),
            collect_sorted_tuples(training.rows),
            training.n_unusable,
        )

    with materialised_plans() as plans:
        in_place_result = train(many_files_dir, str(tmp_path / "in-place"))
    assert not any("sensor" in plan for plan in plans)
    assert in_place_result == train(odd_dir, str(tmp_path / "copied"))


def make_random_tree(depth, seed=0):
    """Build a perfect binary tree with random splits over 16 features and 31 possible thresholds."""
    rng = np.random.default_rng(seed)
    n_splits = 2**depth - 1
    nodes = np.zeros(2 * n_splits + 1, NODE_DTYPE)
    nodes["left"], nodes["threshold"], nodes["value"] = (
        range(len(nodes)),
        np.inf,
        rng.uniform(0, 125, len(nodes)),
    )
    splits = nodes[:n_splits]
    splits["left"], splits["feature"] = 2 * np.arange(n_splits) + 1, rng.integers(
        16, size=n_splits
    )
    splits["threshold"], splits["gain"] = rng.integers(
        -15, 16, n_splits
    ) / 10, rng.random(n_splits)
    return nodes


def traverse_tree(tree, columns, steps):
    return next(
        islice(descend(tree, columns, np.arange(columns.shape[1])), steps, None)
    )


@pytest.mark.parametrize(("depth", "steps_walked"), [(0, 0), (3, 0), (8, 0), (12, 4)])
def test_scoring_traverses_only_lower_levels_and_matches_full_traversal(
    depth, steps_walked
):
    random_trees = [make_random_tree(levels, seed=levels) for levels in (0, 2, 9, 12)]
    features = np.random.default_rng(2).normal(size=(1003, 16)).round(1)
    features[:3] = [[np.nan], [np.inf], [-np.inf]]
    prepared_forest = trees._prepare_forest(random_trees, depth)
    assert prepared_forest["steps_left"] == steps_walked
    for tree, (_, leaf_ids) in zip(
        random_trees, trees._find_leaf_nodes(prepared_forest, features), strict=True
    ):
        np.testing.assert_array_equal(leaf_ids, traverse_tree(tree, features.T, depth))


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_blocks_are_split_into_small_slices(spark):
    df = spark.range(150_000).selectExpr(
        "xxhash64(id) AS lot", "double(id % 126) AS c0", "double(id % 2) AS c1"
    )
    slices = growing._blocks(df, np.array([[0.5, np.inf]]), 1).collect()
    assert [labels.nbytes for _, _, labels, _ in slices] == [65_536, 65_536, 18_928]
    assert all(
        (bin_indices[0] == labels % 2).all() for _, _, labels, bin_indices in slices
    )


def test_trees_are_independent_of_slice_count(spark):
    label_expr = "if(id < 2500, id % 126, id / 4) AS rul"
    df = spark.range(3000).selectExpr(
        "id AS row_no", "id % 31 AS a", "id % 17 AS b", "id % 5 AS c", label_expr
    )
    settings = ForestSettings(trees=2, depth=10, leaf_size=1, bins=8)
    with patch.object(growing, "_ROWS_IN_CACHE", 701):
        multi_slice_model = fit_forest(df, ["a", "b", "c"], settings)
    assert get_tree_nodes(multi_slice_model) == get_tree_nodes(
        fit_forest(df, ["a", "b", "c"], settings)
    )


def make_random_forest(*depths):
    random_trees = [make_random_tree(depth, seed) for seed, depth in enumerate(depths)]
    stage = ForestModel(
        random_trees,
        featuresCol="_features",
        numFeatures=len(FEATURES),
        maxDepth=max(depths),
    )
    return PipelineModel(
        [VectorAssembler(inputCols=list(FEATURES), outputCol="_features"), stage]
    )


@pytest.mark.parametrize("kept_in_the_plan", ["48m", "0"])
def test_saving_does_not_broadcast_forest(spark, tmp_path, kept_in_the_plan):
    model = make_random_forest(0, 5, 9, 3, 9)
    with (
        session_settings(
            spark,
            {"spark.sql.execution.arrow.localRelationThreshold": kept_in_the_plan},
        ),
        patch.object(trees, "_BYTES_PER_PART", 30_000),
        patch.object(SparkContext, "broadcast", side_effect=AssertionError),
    ):
        save_model(spark, model, str(tmp_path))
    assert get_tree_nodes(load_model(spark, str(tmp_path))) == get_tree_nodes(model)


def test_model_leaderboard_does_not_materialise_telemetry(
    spark, odd_dir, many_files_dir, tmp_path
):
    read_table(spark, odd_dir, "telemetry").coalesce(1).write.parquet(
        str(tmp_path / "one" / "telemetry.parquet")
    )
    with patch.object(
        forest, "fit_forest", partial(fit_forest, settings=ForestSettings(2, 2))
    ):
        with materialised_plans() as plans:
            in_place_result = forest.model_leaderboard(spark, many_files_dir).toArrow()
        assert not any("sensor" in plan for plan in plans)
        assert_same_rows(
            in_place_result,
            forest.model_leaderboard(spark, str(tmp_path / "one")).toArrow(),
        )


def test_holdout_task_count_scales_with_fleet_size(spark):
    sc = spark.sparkContext
    job_group = "holding out a quarter"
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        flagged_df = with_holdout(spark.range(400, numPartitions=2).toDF("unit"))
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert flagged_df.filter("held_out").count() == 100
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < 20
    )


def test_streaming_scoring_prunes_unused_columns(spark, odd_dir, tmp_path):
    model = make_random_forest(3, 9)
    readings_df = read_table(spark, odd_dir, "service_readings")
    readings_df.write.parquet(str(tmp_path / "landing"))
    job = score_feed(
        read_parquet_stream(spark, str(tmp_path / "landing"), readings_df.schema),
        str(tmp_path / "scores"),
        model,
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    scan = (
        query._jsq.streamingQuery().lastExecution().sparkPlan().collectLeaves().head()
    )
    assert set(scan.schema().fieldNames()) == {
        "reading_id",
        "unit",
        "cycle",
        "site",
        "remark",
        *FEATURES,
    }
    batch_df = predict_rul(readings_df.dropDuplicates(["reading_id"]), model)
    assert collect_sorted_tuples(
        job.result(), "reading_id", "predicted_rul"
    ) == collect_sorted_tuples(batch_df, "reading_id", "predicted_rul")


def test_routing_state_is_compact_and_not_collected_after_last_pass(spark):
    df = spark.range(4000).selectExpr("id AS row_no", "id % 8 AS a", "id % 8 AS rul")
    with patch.object(
        RDD, "collectAsMap", autospec=True, side_effect=RDD.collectAsMap
    ) as collect_spy:
        model = fit_forest(df, ["a"], ForestSettings(trees=2, depth=3))
    assert collect_spy.call_count == 3
    assert [len(tree) for tree in get_tree_nodes(model)] == [15, 15]

    nodes = make_random_tree(11)
    route = growing._build_routing_state(
        {"nodes": nodes, "summed": np.arange(2047, 4095, 2)}, 32
    )
    assert route["left"].tolist() == nodes["left"].tolist()
    assert sum(array.nbytes for array in route.values()) < 5 * len(nodes)


def test_scoring_skips_vector_assembly(spark):
    model = make_random_forest(4, 10)
    readings_df = make_uniform_readings(
        spark, "id long", [(i, i / 7 - 2) for i in range(30)]
    ).repartition(2)
    scored_df = predict_rul(readings_df, model)
    assert "UDF(" not in get_physical_plan(scored_df)
    pipeline_predictions = [
        value
        for _, value in collect_sorted_tuples(
            model.transform(readings_df), "id", "prediction"
        )
    ]
    actual = [
        value for _, value in collect_sorted_tuples(scored_df, "id", "predicted_rul")
    ]
    assert actual == np.round(pipeline_predictions, 1).tolist()


def test_scoring_broadcasts_forest_once_at_under_half_its_size(spark):
    model = make_random_forest(12, 12, 12, 12)
    scenarios_df = make_uniform_readings(spark, "id long", [(1, 0.5), (2, None)])
    model_trees = model.stages[-1].trees
    with patch.object(
        SparkContext, "broadcast", autospec=True, side_effect=SparkContext.broadcast
    ) as broadcast_spy:
        first, second = (
            collect_sorted_tuples(
                score_what_ifs(scenarios_df, model), "id", "predicted_rul"
            )
            for _ in range(2)
        )
    assert broadcast_spy.call_count == 1
    assert (
        len(pickle.dumps(broadcast_spy.call_args.args[1]))
        < sum(tree.nbytes for tree in model_trees) / 2
    )
    expected = np.mean(
        [
            tree["value"][traverse_tree(tree, np.tile([0.5, 0.0], (16, 1)), 12)]
            for tree in model_trees
        ],
        axis=0,
    )
    assert first == second == list(zip((1, 2), expected.round(1)))


@pytest.mark.parametrize(
    ("n_different", "bounded"), [(20_000, [True]), (3, [True, False])]
)
def test_bin_edge_sampling_filters_before_sorting_and_falls_back_on_duplicates(
    spark, n_different, bounded
):
    hashes_df = spark.range(20_000).selectExpr(f"xxhash64(id % {n_different}) AS lot")
    with patch.object(
        type(hashes_df), "toArrow", autospec=True, side_effect=type(hashes_df).toArrow
    ) as to_arrow_spy:
        sample = growing._sample_by_lowest_hash(hashes_df, 20_000, 500)
    assert sample["lot"].to_pylist() == [
        row_hash for (row_hash,) in collect_sorted_tuples(hashes_df)[:500]
    ]
    assert [
        "Filter" in get_physical_plan(call.args[0])
        for call in to_arrow_spy.call_args_list
    ] == bounded


def make_random_route(depth, seed):
    """Build routing state for a perfect tree on 32 bins, with the last level's left children marked for aggregation."""
    nodes = make_random_tree(depth, seed)
    nodes["threshold"] = np.rint(nodes["threshold"] * 10 + 15)
    return growing._build_routing_state(
        {"nodes": nodes, "summed": np.arange(2**depth - 1, len(nodes), 2)}, 32
    )


def make_random_slice(n_rows):
    rng = np.random.default_rng(3)
    row_hashes = rng.integers(2**64, size=n_rows, dtype=np.uint64)
    labels = rng.integers(126, size=n_rows, dtype="u1")
    return row_hashes, labels, rng.integers(32, size=(16, n_rows), dtype="u1")


def compute_group_histograms(routes, steps, slices):
    """Return each tree's packed histograms for one block, bootstrapping every tree from the unmodified row hashes."""
    fake_broadcast = SimpleNamespace(value=dict(enumerate(routes)))
    multipliers = np.ones(len(routes), np.uint64)
    n_rows = sum(len(row_hashes) for row_hashes, _, _ in slices)
    records = [(0, (0, *block_slice)) for block_slice in slices]
    return {
        tree_id: result["sums"]
        for tree_id, result in growing._compute_block_histograms(
            fake_broadcast, multipliers, 1, steps, 32, n_rows, records
        )
    }


def test_histogram_pass_uses_under_one_byte_per_row_per_tree():
    routes = [make_random_route(2, seed) for seed in range(50)]
    slices = [make_random_slice(50_000)] * 16
    _, peak_bytes = measure_peak_memory(
        lambda: compute_group_histograms(routes, 2, slices)
    )
    assert peak_bytes < 50 * 800_000


@pytest.mark.parametrize("scale", [1, -0.25])
@pytest.mark.parametrize("steps", [0, 2, 8, 9, 11])
def test_histograms_match_brute_force_regardless_of_tree_batching(steps, scale):
    routes, (row_hashes, labels, bin_indices) = [
        make_random_route(steps, seed) for seed in range(5)
    ], make_random_slice(20_000)
    labels, weights = (
        labels * float(scale),
        growing._BOOTSTRAP_COUNTS[row_hashes >> np.uint64(48)],
    )
    slices = [
        (row_hashes[rows], labels[rows], bin_indices[:, rows])
        for rows in np.array_split(np.arange(20_000), 3)
    ]
    with patch.object(growing, "_CELLS_SIDE_BY_SIDE", 300_000):
        histograms = compute_group_histograms(routes, steps, slices)
    for tree_id, route in enumerate(routes):
        expected = np.zeros((16, 2, 32, len(route["left"])))
        node_ids = traverse_tree(route, bin_indices, steps)
        for (counts, label_sums), feature_bins in zip(expected, bin_indices):
            np.add.at(counts, (feature_bins, node_ids), weights)
            np.add.at(label_sums, (feature_bins, node_ids), weights * labels)
        np.testing.assert_array_equal(
            growing._unpack_histograms(histograms[tree_id]),
            expected[..., route["summed"]],
        )


def test_histograms_of_similar_labels_pack_to_one_bit_per_cell_plus_two_bytes_if_nonempty():
    rng = np.random.default_rng(4)
    shape = (16, 32, 500)
    counts = rng.integers(1, 40, shape) * (rng.random(shape) < 0.4)
    label_sums = counts * rng.integers(20, 126, 500) + rng.integers(-20, 21, shape) * (
        counts > 0
    )
    packed = growing._pack_histograms(
        histograms := np.stack([counts, label_sums], axis=1)
    )
    assert len(pickle.dumps(packed)) < counts.size / 8 + 2.05 * np.count_nonzero(counts)
    np.testing.assert_array_equal(growing._unpack_histograms(packed), histograms)


def test_shuffled_histograms_are_unioned_with_trees_without_intermediate_python_rdd(
    spark,
):
    df = spark.range(4000).selectExpr("id AS row_no", "id % 8 AS a", "id % 8 AS rul")
    with patch.object(
        RDD, "groupByKey", autospec=True, side_effect=RDD.groupByKey
    ) as group_by_key_spy:
        fit_forest(df, ["a"], ForestSettings(trees=2, depth=2))
    post_shuffle_lineage, _ = (
        group_by_key_spy.call_args.args[0]
        .toDebugString()
        .decode()
        .split("ShuffledRDD", 1)
    )
    assert "Union" in post_shuffle_lineage
    assert "PythonRDD[" not in post_shuffle_lineage


def test_training_counts_usable_rows_without_rescanning_features(
    spark, many_files_dir, tmp_path
):
    dataframe_cls = type(spark.range(0))
    data_path = get_table_path(many_files_dir, "telemetry")
    with patch.object(
        dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
    ) as count_spy:
        training = forest.run_training(
            spark, data_path, str(tmp_path / "model"), ForestSettings(2, 2)
        )
    assert not any(
        "sensor" in get_physical_plan(call.args[0].groupBy().count())
        for call in count_spy.call_args_list
    )
    assert (
        0
        < training.n_unusable
        == spark.read.parquet(data_path).count() - training.rows.count()
    )


def test_overestimated_row_count_does_not_change_forest_or_reported_count(spark):
    df = spark.range(20_000).selectExpr(
        "id AS row_no", "sin(id) AS a", "int(60 + 60 * sin(id)) AS rul"
    )
    exact_model, bounded_model = (
        fit_forest(df, ["a"], ForestSettings(2, 3), n_rows=n_rows)
        for n_rows in (None, 2_500_000)
    )
    assert get_tree_nodes(bounded_model) == get_tree_nodes(exact_model)
    assert bounded_model.stages[-1].n_rows == exact_model.stages[-1].n_rows == 20_000
    for n_rows in (None, 20_000):
        with pytest.raises(ValueError, match="no rows"):
            fit_forest(df.filter("a > 1"), ["a"], n_rows=n_rows)


@pytest.mark.parametrize(
    ("n_lots", "n_blocks"), [(8_500_000, 9), (1000, 8), (10**9, 10)]
)
def test_block_count_tracks_usable_rows_and_is_clamped_when_duplicates_skew_estimate(
    n_lots, n_blocks
):
    lowest_hashes = pa.chunked_array(
        [[rank * 2**64 // n_lots - 2**63 for rank in range(1, 501)]]
    )
    assert growing._estimate_block_count(lowest_hashes, 10_000_000) == n_blocks
