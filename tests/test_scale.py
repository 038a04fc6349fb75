"""Tests that skewed keys are distributed across tasks and query plans avoid unnecessary reads and shuffles."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    materialised_plans,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)
from wearcast.models.forest import ForestSettings, fit_forest
from wearcast.operators.engines import build_fleet_report
from wearcast.operators.joins import lookup_join
from wearcast.operators.ordering import (
    number_rows,
    with_running_totals,
    with_history_segments,
)
from wearcast.operators.scoring import predict_rul
from wearcast.operators.splits import split_engines
from wearcast.operators.timelines import audit_histories, find_band_episodes
from wearcast.plans.forest import build_training_rows
from wearcast.reports import reports
from wearcast.sources.datasets import read_table


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a quarter have a null key."""
    return spark.range(20_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 100 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, as_if_large, skewed, how
):
    lookup_df = spark.range(60).selectExpr("id AS key", "-id AS fact")
    joined_df = lookup_join(skewed, lookup_df, ["key"], ["id"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_small_lookup_table_is_broadcast_without_shuffle(spark, skewed):
    plan = get_physical_plan(
        lookup_join(skewed, spark.range(60).toDF("key"), ["key"], ["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_sum_without_partition_skew(
    spark, as_if_large, skewed, keys
):
    df = skewed.dropna()
    totals_df = with_running_totals(df, keys, ["-id"], {"total": F.col("id")})
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy(*keys).orderBy(F.desc("id")))
    )
    assert collect_sorted_tuples(totals_df, "id", "total") == collect_sorted_tuples(
        expected_df, "id", "total"
    )
    partition_ids = totals_df.withColumn("task", F.spark_partition_id()).toPandas()[
        "task"
    ]
    assert partition_ids.value_counts(normalize=True).max() < 1 / 4


def test_row_numbers_are_correct_at_maximum_slice_count(spark):
    with session_settings(spark, {"spark.wearcast.rowsPerPart": "1"}):
        numbered_df = number_rows(spark.range(300_000), [], ["id"])
        assert numbered_df.where("place != id + 1").isEmpty()


def test_timelines_are_independent_of_segment_size(spark, odd_dir):
    telemetry_df = read_table(spark, odd_dir, "telemetry")
    assert collect_sorted_tuples(
        audit_histories(telemetry_df, stretch_rows=3)
    ) == collect_sorted_tuples(audit_histories(telemetry_df))
    scored_df = predict_rul(telemetry_df)
    assert collect_sorted_tuples(
        find_band_episodes(scored_df, stretch_rows=3)
    ) == collect_sorted_tuples(find_band_episodes(scored_df))


@pytest.mark.parametrize(
    "name", ["latest_reading", "maintenance_queue", "degradation_rate"]
)
def test_window_group_limits_are_applied_before_shuffle(spark, sample_dir, name):
    plan_lines = get_physical_plan(reports()[name](spark, sample_dir)).splitlines()
    final_limit_indices = [
        i
        for i, line in enumerate(plan_lines)
        if re.search("WindowGroupLimit.*Final", line)
    ]
    assert final_limit_indices
    assert all(
        re.search("WindowGroupLimit.*Partial", plan_lines[i + 3])
        for i in final_limit_indices
    )


@pytest.mark.parametrize(
    "name", ["fallback_scores", "score_scenarios", "baseline_targets", "linear_rul"]
)
def test_row_wise_reports_avoid_shuffles_and_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(reports()[name](spark, sample_dir))
    )


def test_train_test_split_does_not_join_or_shuffle_readings(spark, sample_dir):
    for split_df in split_engines(read_table(spark, sample_dir, "telemetry")):
        assert not re.search("Exchange|Join", get_physical_plan(split_df))


def test_reports_prune_columns_and_push_down_filters(spark, sample_dir):
    labelling_plan = get_physical_plan(reports()["label_histories"](spark, sample_dir))
    assert (
        "ReadSchema: struct<row_no:bigint,unit:bigint,cycle:bigint>" in labelling_plan
    )
    assert "EqualTo(cycle,170)" in get_physical_plan(
        reports()["fleet_health_at_cycle"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "regression_metrics",
        "error_by_engine",
        "classification_metrics",
        "threshold_curve",
        "band_confusion",
    ],
)
def test_backtests_read_only_key_columns_for_lifetimes_and_skew_detection(
    spark, as_if_large, odd_dir, name
):
    with materialised_plans() as plans:
        reports()[name](spark, odd_dir)
    assert "ReadSchema: struct<unit:bigint,cycle:bigint>" in plans[0]
    assert "ReadSchema: struct<unit:bigint>" in plans[1]


def test_model_scoring_preserves_column_pruning_and_filter_pushdown(spark, odd_dir):
    model = fit_forest(
        build_training_rows(read_table(spark, odd_dir, "telemetry")),
        settings=ForestSettings(2, 2),
    )
    readings_df = read_table(spark, odd_dir, "service_readings")
    assert "remark" not in get_physical_plan(build_fleet_report(readings_df, model))
    assert "EqualTo(unit,3)" in get_physical_plan(
        predict_rul(readings_df, model).where("unit = 3")
    )


def test_long_sparse_history_is_split_into_balanced_segments(spark):
    sparse_df = spark.range(20_000).selectExpr("1L AS unit", "id * 1000000 AS cycle")
    segment_sizes = [
        size
        for _, size in with_history_segments(sparse_df, 1000)
        .groupBy("stretch")
        .count()
        .collect()
    ]
    assert 10 <= len(segment_sizes) <= 40 and max(segment_sizes) < 2500


def test_history_features_avoid_materialisation_and_post_window_shuffle(
    spark, as_if_large, odd_dir
):
    with materialised_plans() as intermediate_plans:
        final_plan = get_physical_plan(reports()["history_features"](spark, odd_dir))
    assert not any("sensor" in plan for plan in intermediate_plans)
    assert not re.search("Exchange|Join", final_plan[: final_plan.index("Window")])
