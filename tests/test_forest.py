"""Test random forest accuracy on training and holdout engines, and every job that scores with the saved model."""

from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.feature import SQLTransformer

from tests import brute_force
from tests.support import (
    make_uniform_readings,
    load,
    materialised_plans,
    session_settings,
    collect_sorted_tuples,
)
from wearcast.models.explanations import _compute_node_contributions
from wearcast.models.forest import ForestSettings, fit_forest, nested_squared_errors
from wearcast.operators.scoring import get_model_features, predict_rul, score_what_ifs
from wearcast.plans import fleet, forest, histories, scoring, uploads
from wearcast.schema import FEATURES, MissingColumnsError
from wearcast.sources.datasets import read_table
from wearcast.sources.saved_models import DamagedModelError, load_model, save_model
from wearcast.streaming.backfills import stream_score_forest

FEATURE_COLUMNS = list(FEATURES)
SMALL_FOREST_SETTINGS = ForestSettings(trees=4, depth=3)


@pytest.fixture(scope="module")
def usable(odd_dir):
    return brute_force.filter_finite_rows(
        brute_force.load_histories(odd_dir), ["rul", *FEATURES]
    ).sort_values("row_no")


@pytest.fixture(scope="module")
def failed_in_service(odd_dir):
    failure_cycles = (
        load(odd_dir, "failure_reports").groupby("unit")["failure_cycle"].min()
    )
    readings = (
        load(odd_dir, "service_readings")
        .drop_duplicates("reading_id")
        .sort_values("reading_id")
    )
    readings["rul"] = (readings["unit"].map(failure_cycles) - readings["cycle"]).clip(
        upper=125
    )
    return brute_force.filter_finite_rows(readings.query("rul >= 0"), FEATURES)


@pytest.fixture(scope="module")
def trained(spark, odd_dir):
    return forest.train_forest(spark, odd_dir).toPandas().sort_values("row_no")


@pytest.fixture(scope="module")
def trees(spark, odd_dir, trained):
    """Load the saved trees without Spark, each as a dict of nodes keyed by node ID."""
    model_dir = Path(forest.get_forest_path(spark, odd_dir).removeprefix("file:"))
    nodes_df = pd.read_parquet(max(model_dir.glob("*/stages/1_*/data")))
    return [
        {node["id"]: node for node in nodes}
        for _, nodes in nodes_df.groupby("treeID")["nodeData"]
    ]


@pytest.fixture(scope="module")
def held_out(spark, odd_dir):
    return forest.forest_holdout(spark, odd_dir).orderBy("row_no").toPandas()


def get_decision_path(tree, feature_values):
    path = [tree[0]]
    while (node := path[-1])["leftChild"] >= 0:
        goes_left = (
            feature_values[node["split"]["featureIndex"]]
            <= node["split"]["leftCategoriesOrThreshold"][0]
        )
        path.append(tree[node["leftChild" if goes_left else "rightChild"]])
    return path


def estimates(trees, feature_matrix):
    """Compute a reference prediction for each row by traversing the saved trees; incomplete rows yield NaN."""
    return [
        (
            np.mean([get_decision_path(tree, row)[-1]["prediction"] for tree in trees])
            if np.isfinite(row).all()
            else np.nan
        )
        for row in np.asarray(feature_matrix, float).tolist()
    ]


def assert_matches_rounded(actual, expected):
    np.testing.assert_allclose(np.asarray(actual, float), expected, atol=0.05 + 1e-9)
    np.testing.assert_array_equal(actual, np.round(actual, 1))


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def linear_rmse(df):
    return rms(
        brute_force.predict_linear(
            df[FEATURE_COLUMNS],
            brute_force.fit_least_squares(df[FEATURE_COLUMNS], df["rul"]),
        )
        - df["rul"]
    )


def test_training_uses_all_valid_rows_and_outperforms_linear_baseline(
    usable, trained, trees
):
    keys = ["row_no", "unit", "cycle", "rul"]
    np.testing.assert_array_equal(trained[keys], usable[keys])
    assert len(trees) == 200
    assert_matches_rounded(
        trained["predicted_rul"], estimates(trees, usable[FEATURE_COLUMNS])
    )
    assert rms(trained["predicted_rul"] - trained["rul"]) < linear_rmse(usable)


def test_training_is_independent_of_csv_row_and_column_order(
    spark, odd_dir, usable, tmp_path
):
    telemetry = load(odd_dir, "telemetry")
    telemetry.drop(columns="sensor_5").iloc[::-1, ::-1].to_csv(
        tmp_path / "histories.csv", index=False
    )
    train_df, n_invalid = forest.run_training(
        spark,
        str(tmp_path / "histories.csv"),
        str(tmp_path / "model"),
        SMALL_FOREST_SETTINGS,
    )
    loaded_model = load_model(spark, str(tmp_path / "model"))
    assert (get_model_features(loaded_model), n_invalid) == (
        FEATURE_COLUMNS,
        len(telemetry) - len(usable),
    )
    reference_model = fit_forest(
        forest.build_training_rows(read_table(spark, odd_dir, "telemetry")).repartition(
            3
        ),
        settings=SMALL_FOREST_SETTINGS,
    )
    assert collect_sorted_tuples(
        predict_rul(train_df, loaded_model)
    ) == collect_sorted_tuples(predict_rul(train_df, reference_model))


def test_load_model_returns_none_if_missing_and_raises_if_corrupt(
    spark, odd_dir, tmp_path
):
    assert (
        load_model(spark, str(tmp_path)) is None
        and load_model(spark, str(tmp_path / "absent")) is None
    )
    train_df = forest.build_training_rows(read_table(spark, odd_dir, "telemetry"))
    for features in (FEATURE_COLUMNS, ["sensor_4"]):
        save_model(
            spark, fit_forest(train_df, features, SMALL_FOREST_SETTINGS), str(tmp_path)
        )
    assert get_model_features(load_model(spark, str(tmp_path))) == ["sensor_4"]

    for part_file in max(tmp_path.glob("*/stages/1_*/data")).glob("*.parquet"):
        part_file.write_text("damaged on purpose for this test")
    for path in (tmp_path, tmp_path / "_committed"):
        with pytest.raises(DamagedModelError):
            load_model(spark, str(path))


def test_predict_rul_accepts_any_transformer(spark):
    model = SQLTransformer(
        statement="SELECT *, 100 * sensor_2 AS prediction FROM __THIS__"
    )
    readings = make_uniform_readings(
        spark,
        "prediction string",
        [("a", -1.0), ("b", 0.3333), ("c", 2.0), ("d", None)],
    )
    actual = collect_sorted_tuples(
        predict_rul(readings, model), "prediction", "sensor_2", "predicted_rul"
    )
    assert actual == [
        ("a", -1.0, 0.0),
        ("b", 0.3333, 33.3),
        ("c", 2.0, 125.0),
        ("d", None, None),
    ]


def test_fleet_report_matches_reference_predictions(spark, odd_dir, trees):
    latest_readings = brute_force.load_latest_readings(odd_dir)
    report = fleet.fleet_health_forest(spark, odd_dir).orderBy("unit").toPandas()
    np.testing.assert_array_equal(
        report[["unit", "last_cycle", "reading_id"]],
        latest_readings[["unit", "cycle", "reading_id"]],
    )
    assert_matches_rounded(
        report["predicted_rul"], estimates(trees, latest_readings[FEATURE_COLUMNS])
    )
    assert report["complete"].equals(report["band"].notna())


def test_browse_results_match_reference_predictions(spark, odd_dir, trees):
    matched_df = histories.browse_engines_forest(spark, odd_dir)
    keys = ["request_id", "row_no"]
    assert collect_sorted_tuples(matched_df, *keys) == collect_sorted_tuples(
        histories.browse_engines(spark, odd_dir), *keys
    )
    actual = matched_df.toPandas().drop_duplicates(["row_no", "predicted_rul"])
    readings = load(odd_dir, "telemetry").set_index("row_no").loc[actual["row_no"]]
    assert_matches_rounded(
        actual["predicted_rul"], estimates(trees, readings[FEATURE_COLUMNS])
    )


def test_rmse_per_engine_for_in_service_failures(
    spark, odd_dir, trees, failed_in_service
):
    errors = (
        np.round(estimates(trees, failed_in_service[FEATURE_COLUMNS]), 1)
        - failed_in_service["rul"]
    )
    expected = (
        errors.groupby(failed_in_service["unit"]).agg(["size", rms]).reset_index()
    )
    np.testing.assert_allclose(
        collect_sorted_tuples(
            forest.forest_service_errors(spark, odd_dir), "unit", "n_rows", "rmse"
        ),
        expected,
    )


def test_scenario_scores_match_reference_predictions(spark, odd_dir, trees):
    scenarios = load(odd_dir, "scenarios").sort_values("scenario_id")
    scored_df = (
        scoring.score_scenarios_forest(spark, odd_dir).orderBy("scenario_id").toPandas()
    )
    assert_matches_rounded(
        scored_df["predicted_rul"],
        estimates(trees, scenarios[FEATURE_COLUMNS].fillna(0)),
    )
    assert set(scored_df["scorer"]) == {"model"}


def test_upload_scores_match_reference_predictions(spark, odd_dir, trees):
    records = [
        values for upload in brute_force.uploads(odd_dir) for values in upload.values
    ]
    scored_df = (
        uploads.score_uploads_forest(spark, odd_dir)
        .orderBy("upload_id", "record_no")
        .toPandas()
    )
    assert_matches_rounded(
        scored_df["predicted_rul"], estimates(trees, pd.DataFrame(records))
    )
    assert scored_df["complete"].equals(scored_df["predicted_rul"].notna())


def test_rescoring_after_model_swap_matches_streaming_scores(spark, odd_dir, trees):
    readings = (
        load(odd_dir, "service_readings")
        .drop_duplicates("reading_id")
        .sort_values("reading_id")
    )
    rescored_df = (
        scoring.model_swap_rescore(spark, odd_dir).orderBy("reading_id").toPandas()
    )
    assert set(zip(rescored_df["scorer_before"], rescored_df["scorer_after"])) == {
        ("heuristic", "model")
    }
    assert_matches_rounded(
        rescored_df["rul_before"], 125 * np.exp(-brute_force.magnitudes(readings))
    )
    assert_matches_rounded(
        rescored_df["rul_after"], estimates(trees, readings[FEATURE_COLUMNS])
    )
    band_delta = (rescored_df["rul_before"] // 30).clip(upper=2) - (
        rescored_df["rul_after"] // 30
    ).clip(upper=2)
    np.testing.assert_array_equal(
        rescored_df["band_changed"].astype(float), np.sign(band_delta.abs())
    )
    streamed_df = stream_score_forest(spark, odd_dir).orderBy("reading_id").toPandas()
    np.testing.assert_array_equal(
        streamed_df[["reading_id", "predicted_rul"]],
        rescored_df[["reading_id", "rul_after"]],
    )


def test_feature_importance_favours_sensors_over_noise_features(spark, odd_dir, trees):
    ranks, features, importances = zip(
        *collect_sorted_tuples(forest.forest_feature_importance(spark, odd_dir))
    )
    assert ranks == tuple(range(1, 17)) and set(features) == set(FEATURES)
    assert list(importances) == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert (
        sum(
            importance
            for name, importance in zip(features, importances)
            if name.startswith("op_setting")
        )
        < 0.02
    )


def test_feature_contributions_match_decision_paths(spark, odd_dir, trees):
    explanations = (
        forest.forest_explanations(spark, odd_dir)
        .toPandas()
        .set_index(["unit", "feature"])
    )
    latest_readings = brute_force.load_latest_readings(odd_dir).set_index("unit")[
        FEATURE_COLUMNS
    ]
    assert len(explanations) == latest_readings.size
    for unit, feature_values in latest_readings.iterrows():
        unit_df = explanations.loc[unit].loc[FEATURE_COLUMNS]
        if not np.isfinite(feature_values).all():
            assert unit_df[["contribution", "predicted_rul"]].isna().all(axis=None)
            continue
        contributions = np.zeros(len(FEATURE_COLUMNS))
        for path in (
            get_decision_path(tree, feature_values.to_numpy()) for tree in trees
        ):
            for parent, child in zip(path, path[1:]):
                contributions[parent["split"]["featureIndex"]] += (
                    child["prediction"] - parent["prediction"]
                ) / len(trees)
        np.testing.assert_allclose(unit_df["contribution"], contributions, atol=1e-9)
        assert_matches_rounded(
            unit_df["predicted_rul"], unit_df["baseline"] + contributions.sum()
        )


def test_node_contributions_accumulate_by_level_in_unbalanced_tree():
    nodes = [
        (50.0, 1, 1, 2),
        (20.0, 0, -1, -1),
        (70.0, 0, 3, 4),
        (60.0, 1, 5, 6),
        (90.0, 0, -1, -1),
    ]
    tree = pd.DataFrame(
        [*nodes, (55.0, 0, -1, -1), (64.0, 0, -1, -1)],
        columns=["value", "feature", "left", "right"],
    )
    assert _compute_node_contributions(tree, 2).tolist() == [
        [0, 0],
        [0, -30],
        [0, 20],
        [-10, 20],
        [20, 20],
        [-10, 15],
        [-10, 24],
    ]
    assert _compute_node_contributions(tree[1:2], 2).tolist() == [[0, 0]]


def test_forest_outperforms_mean_baseline_on_holdout_engines(
    spark, odd_dir, usable, held_out
):
    train_df = usable[usable["fold"] > 0]
    test_df = usable[usable["fold"] == 0]
    np.testing.assert_array_equal(
        held_out[["row_no", "unit", "rul"]], test_df[["row_no", "unit", "rul"]]
    )
    coefficients = brute_force.fit_least_squares(
        train_df[FEATURE_COLUMNS], train_df["rul"]
    )
    predictions = {
        "constant": train_df["rul"].mean(),
        "heuristic": np.round(125 * np.exp(-brute_force.magnitudes(test_df)), 1),
        "linear": brute_force.predict_linear(
            test_df[FEATURE_COLUMNS], coefficients
        ).clip(0, 125),
        "forest": held_out["predicted_rul"].to_numpy(),
    }
    leaderboard = (
        forest.model_leaderboard(spark, odd_dir).toPandas().set_index("metric")
    )
    for model_name, prediction in predictions.items():
        errors = prediction - test_df["rul"]
        expected = (
            rms(errors),
            errors.abs().mean(),
            brute_force.asymmetric_penalties(errors).sum(),
        )
        np.testing.assert_allclose(
            leaderboard.loc[["rmse", "mae", "asymmetric_score"], model_name], expected
        )
    np.testing.assert_allclose(
        held_out[["rmse", "mae"]].drop_duplicates(),
        [leaderboard.loc[["rmse", "mae"], "forest"]],
    )
    assert leaderboard.loc["rmse", "forest"] < 0.5 * leaderboard.loc["rmse", "constant"]
    assert set(leaderboard["n_test"]) == {len(test_df)}


def test_retraining_adds_only_readings_up_to_reported_failure(
    spark, odd_dir, usable, failed_in_service
):
    service_df = failed_in_service.rename(columns={"reading_id": "row_no"})
    expected = pd.concat([service_df, usable])
    actual = (
        forest.retrain_with_failures(spark, odd_dir)
        .toPandas()
        .sort_values(["source", "row_id"])
    )
    assert actual["source"].tolist() == ["service"] * len(service_df) + [
        "telemetry"
    ] * len(usable)
    np.testing.assert_array_equal(
        actual[["row_id", "unit", "rul"]], expected[["row_no", "unit", "rul"]]
    )
    assert rms(actual["predicted_rul"] - actual["rul"]) < linear_rmse(expected)


def test_retraining_replaces_saved_model(spark, odd_dir, tmp_path):
    input_paths = [
        f"{odd_dir}/{name}.parquet"
        for name in ("telemetry", "service_readings", "failure_reports")
    ]
    forest.run_training(spark, input_paths[0], str(tmp_path), SMALL_FOREST_SETTINGS)
    forest.run_retraining(
        spark, *input_paths, str(tmp_path), ForestSettings(trees=2, depth=2)
    )
    assert load_model(spark, str(tmp_path)).stages[-1].getNumTrees == 2


def test_training_is_independent_of_core_and_partition_counts(
    spark, sample_dir, tmp_path
):
    def train_and_predict(parallelism):
        with (
            patch.object(SparkContext, "defaultParallelism", parallelism),
            session_settings(spark, {"spark.sql.shuffle.partitions": str(parallelism)}),
        ):
            train_df = forest.run_training(
                spark,
                f"{sample_dir}/telemetry.parquet",
                str(tmp_path),
                SMALL_FOREST_SETTINGS,
            ).rows
            return collect_sorted_tuples(
                predict_rul(train_df, load_model(spark, str(tmp_path))),
                "row_no",
                "predicted_rul",
            )

    assert train_and_predict(1) == train_and_predict(6)


def test_extra_columns_can_be_used_as_features(spark, odd_dir, tmp_path):
    telemetry = load(odd_dir, "telemetry")
    telemetry.assign(**{"oil level": telemetry["sensor_4"], "features": 1}).to_csv(
        tmp_path / "histories.csv", index=False
    )
    forest.run_training(
        spark,
        f"{tmp_path}/histories.csv",
        f"{tmp_path}/model",
        SMALL_FOREST_SETTINGS,
        all_columns=True,
    )
    model = load_model(spark, f"{tmp_path}/model")
    assert get_model_features(model) == [*FEATURE_COLUMNS, "features", "oil level"]
    with pytest.raises(MissingColumnsError, match="features, oil level"):
        predict_rul(read_table(spark, odd_dir, "telemetry"), model)


def test_predictions_are_close_to_clipped_linear_baseline(
    spark, odd_dir, usable, trained
):
    coefficients = brute_force.fit_least_squares(usable[FEATURE_COLUMNS], usable["rul"])
    model = forest.load_saved_forest(spark, odd_dir)
    for table_name, scorer in (
        ("service_readings", predict_rul),
        ("scenarios", score_what_ifs),
    ):
        scored_df = (
            scorer(read_table(spark, odd_dir, table_name), model)
            .where("complete")
            .toPandas()
        )
        inliers = scored_df[(scored_df[FEATURE_COLUMNS].abs() < 6).all(axis=1)]
        linear_predictions = brute_force.predict_linear(
            inliers[FEATURE_COLUMNS], coefficients
        ).clip(0, 125)
        assert (inliers["predicted_rul"] - linear_predictions).abs().mean() < 20


def test_rolling_features_reduce_prediction_jitter(spark, odd_dir, usable, held_out):
    def compute_jitter(df):
        return (
            df.sort_values(["cycle", "row_no"])
            .groupby("unit")["predicted_rul"]
            .diff()
            .abs()
            .mean()
        )

    actual = forest.train_history_forest(spark, odd_dir).orderBy("row_no").toPandas()
    np.testing.assert_array_equal(
        actual[["row_no", "unit", "rul"]], held_out[["row_no", "unit", "rul"]]
    )
    assert set(actual["n_features"]) == {44}
    np.testing.assert_allclose(
        actual["rmse"], rms(actual["predicted_rul"] - actual["rul"])
    )
    assert actual["rmse"][0] < 0.85 * rms(
        usable.query("fold > 0")["rul"].mean() - actual["rul"]
    )
    assert compute_jitter(actual) < compute_jitter(
        actual.assign(predicted_rul=held_out["predicted_rul"])
    )


def test_prediction_intervals_match_residual_quantiles_per_band(
    spark, odd_dir, held_out
):
    actual = forest.rul_intervals(spark, odd_dir).orderBy("row_id").toPandas()
    calibration_df = actual.query("source == 'held_out'")
    service_df = actual.query("source == 'service'")
    np.testing.assert_array_equal(
        calibration_df[["row_id", "predicted_rul"]],
        held_out[["row_no", "predicted_rul"]],
    )
    latest_readings = brute_force.filter_finite_rows(
        brute_force.load_latest_readings(odd_dir), FEATURES
    )
    assert (
        service_df["row_id"].tolist() == sorted(latest_readings["reading_id"])
        and service_df["rul"].isna().all()
    )
    for _, band_df in actual.groupby("band"):
        residuals = np.sort((band_df["rul"] - band_df["predicted_rul"]).dropna())
        for bound, quantile_numerator in (("low", 1), ("high", 19)):
            margin = residuals[-(-quantile_numerator * len(residuals) // 20) - 1]
            np.testing.assert_allclose(
                band_df[bound],
                (band_df["predicted_rul"] + margin).clip(0, 125),
                atol=1e-9,
            )
        assert band_df["rul"].between(
            band_df["low"], band_df["high"]
        ).sum() >= 0.9 * len(residuals)


def test_depth_truncated_forest_matches_shallow_forest_error(spark, odd_dir):
    train_df = forest.build_training_rows(read_table(spark, odd_dir, "telemetry"))
    shallow_model, deep_model = (
        fit_forest(train_df, settings=ForestSettings(trees=4, depth=depth))
        for depth in (2, 7)
    )
    sse_expr = "sum(pow(predicted_rul - rul, 2))"
    expected = [
        predict_rul(train_df, model).selectExpr(sse_expr).first()[0]
        for model in (shallow_model, deep_model)
    ]
    np.testing.assert_allclose(
        nested_squared_errors(train_df, deep_model, [4], [2, 7]), [expected], rtol=1e-5
    )


def test_first_n_trees_match_smaller_forest_error_without_materialising_leaves(
    spark, odd_dir
):
    train_df = forest.build_training_rows(read_table(spark, odd_dir, "telemetry"))
    small_model, large_model = (
        fit_forest(train_df, settings=ForestSettings(trees=n_trees, depth=3))
        for n_trees in (2, 5)
    )
    expected = [
        predict_rul(train_df, model)
        .selectExpr("sum(pow(predicted_rul - rul, 2))")
        .first()
        for model in (small_model, large_model)
    ]
    with materialised_plans() as plans:
        np.testing.assert_allclose(
            nested_squared_errors(train_df, large_model, [2, 5], [3]), expected
        )
    assert not plans


def test_tuning_searches_full_grid_and_saves_best_model(spark, odd_dir, tmp_path):
    search_params = {
        "sizes": (2, 8),
        "depths": (1, 4),
        "leaf_sizes": (1, 600),
        "folds": 2,
    }
    cv_results = forest.run_tuning(
        spark, f"{odd_dir}/telemetry.parquet", str(tmp_path), **search_params
    )
    assert collect_sorted_tuples(
        cv_results.where("chosen"), "trees", "depth", "leaf_size"
    ) == [(8, 4, 1)]
    assert cv_results.orderBy("cv_rmse").first().chosen and cv_results.count() == 8
    saved_model = load_model(spark, str(tmp_path)).stages[-1]
    assert (
        saved_model.getNumTrees,
        saved_model.getMaxDepth(),
        saved_model.getMinInstancesPerNode(),
    ) == (8, 4, 1)


def test_grid_includes_defaults_and_best_model_is_no_worse_within_tolerance(
    spark, odd_dir
):
    cv_results = (
        forest.forest_tuning(spark, odd_dir)
        .toPandas()
        .set_index(["trees", "depth", "leaf_size"])
    )
    defaults = ForestSettings()
    (best_rmse,) = cv_results.query("chosen")["cv_rmse"]
    assert len(cv_results) == np.prod(cv_results.index.levshape)
    assert (
        best_rmse
        <= 1.001
        * cv_results.loc[
            (defaults.trees, defaults.depth, defaults.leaf_size), "cv_rmse"
        ]
    )
