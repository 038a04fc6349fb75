"""Test the linear and logistic baselines against NumPy reference implementations."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import load, collect_sorted_tuples
from wearcast.models.asymmetric import fit_asymmetric
from wearcast.models.linear import fit_linear
from wearcast.plans import baselines
from wearcast.plans.fleet import service_failure_risk
from wearcast.schema import FEATURES
from wearcast.streaming.backfills import stream_linear_refit


class ReferenceBaselines(NamedTuple):
    rows: pd.DataFrame
    features: list[str]

    def sides(self, fold=0):
        return (
            self.rows[self.rows["fold"] != fold],
            self.rows[self.rows["fold"] == fold],
        )

    def estimates(self, fold=0, cap=125, features=None):
        (train, test), features = self.sides(fold), features or self.features
        terms = brute_force.fit_least_squares(
            train[features], train["rul"].clip(upper=cap)
        )
        estimate = brute_force.predict_linear(test[features], terms).clip(0, cap)
        return test.assign(
            estimate=estimate, error=estimate - test["rul"].clip(upper=cap)
        )

    def probabilities(self, fold=0, horizon=30):
        train, test = self.sides(fold)
        terms, _ = brute_force.fit_logistic(
            train[self.features], train["rul"] <= horizon
        )
        return brute_force.sigmoid(
            brute_force.predict_linear(test[self.features], terms)
        )

    def scoreboard(self, fold=0, horizon=30, cap=125):
        test = self.estimates(fold, cap)
        probability = self.probabilities(fold, horizon)
        labels = test["rul"] <= horizon
        error = test["error"]

        def compute_classification_metrics(flagged, risk):
            auc_metrics = brute_force.roc_auc(
                labels, risk
            ), brute_force.average_precision(labels, risk)
            return len(test), brute_force.f1(labels, flagged), *auc_metrics

        regression_metrics = (
            rms(error),
            error.abs().mean(),
            brute_force.asymmetric_penalties(error).sum(),
        )
        return [
            pytest.approx(
                (
                    "LINEAR->flag",
                    *compute_classification_metrics(
                        test["estimate"] <= horizon, -test["estimate"]
                    ),
                    *regression_metrics,
                )
            ),
            pytest.approx(
                (
                    "LOGISTIC",
                    *compute_classification_metrics(probability >= 0.5, probability),
                    None,
                    None,
                    None,
                )
            ),
        ]


def load_reference_baselines(data_dir):
    telemetry = load(data_dir, "labelled_telemetry").sort_values("row_no")
    features = [
        name
        for name in telemetry
        if name.startswith(("operational_setting", "sensor_"))
    ]
    telemetry["fold"] = brute_force.assign_folds(telemetry["unit_number"])
    return ReferenceBaselines(
        brute_force.filter_finite_rows(telemetry, ["unit_number", "rul", *features]),
        features,
    )


@pytest.fixture
def problem(data_dir):
    return load_reference_baselines(data_dir)


def rms(errors):
    return np.sqrt(np.mean(errors**2))


def get_model_terms(report_df, features):
    return report_df.toPandas().set_index("term").loc[[*features, "intercept"]]


def test_linear_fit_is_the_shortest_least_squares_solution(spark, data_dir, problem):
    train, _ = problem.sides()
    terms = get_model_terms(baselines.linear_fit(spark, data_dir), problem.features)
    expected = brute_force.fit_least_squares(
        train[problem.features], train["rul"].clip(upper=125)
    )
    np.testing.assert_allclose(terms["coefficient"], expected, atol=1e-8)
    assert terms.loc["sensor_1", "coefficient"] == 0
    assert set(terms["n_train"]) == {len(train)}


@pytest.fixture
def collinear_dir(odd_dir, tmp_path):
    """Write telemetry with two collinear sensors, so the least-squares solution is not unique."""
    telemetry = load(odd_dir, "labelled_telemetry").astype(
        {"unit_number": "Int64", "rul": "Int64"}
    )
    telemetry.assign(sensor_10=2 * telemetry["sensor_4"]).to_parquet(
        tmp_path / "labelled_telemetry.parquet"
    )
    return str(tmp_path)


def test_linear_fit_preserves_precision_with_large_offset(spark):
    df = spark.range(1000).selectExpr(
        "1e9 + id / 1024 AS x", "1e-9 * (id % 7) AS z", "id + id % 7 AS y"
    )
    assert fit_linear(df, ["x", "z"], "y").coefficients == pytest.approx(
        {"x": 1024, "z": 1e9}
    )


def test_streaming_refit_matches_batch_fit(spark, data_dir, problem):
    terms = get_model_terms(stream_linear_refit(spark, data_dir), problem.features)
    expected = brute_force.fit_least_squares(
        problem.rows[problem.features], problem.rows["rul"].clip(upper=125)
    )
    np.testing.assert_allclose(terms["coefficient"], expected, atol=1e-8)
    assert set(terms["n_train"]) == {len(problem.rows)}


def test_linear_estimates(spark, data_dir, problem):
    expected = [
        (
            row.row_no,
            row.unit_number,
            min(row.rul, 125),
            row.estimate,
            row.estimate <= 30,
            -row.estimate,
        )
        for row in problem.estimates().itertuples()
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(baselines.linear_rul(spark, data_dir)),
        expected,
        atol=1e-8,
    )


def test_logistic_fit_reaches_the_minimum(spark, data_dir, problem):
    train, _ = problem.sides()
    terms = get_model_terms(baselines.logistic_fit(spark, data_dir), problem.features)
    expected, min_objective = brute_force.fit_logistic(
        train[problem.features], train["rul"] <= 30
    )
    np.testing.assert_allclose(terms["coefficient"], expected, atol=1e-4)
    np.testing.assert_allclose(
        terms[["objective", "n_train"]], [[min_objective, len(train)]] * 25
    )


def test_failure_probabilities(spark, data_dir, problem):
    expected = [
        (row.row_no, row.unit_number, row.rul <= 30, probability, probability >= 0.5)
        for row, probability in zip(
            problem.sides()[1].itertuples(), problem.probabilities()
        )
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(baselines.failure_probability(spark, data_dir)),
        expected,
        atol=1e-4,
    )


def test_calibration(spark, data_dir, problem):
    probability = problem.probabilities()
    labels = problem.sides()[1]["rul"].to_numpy() <= 30
    bins = collect_sorted_tuples(baselines.probability_calibration(spark, data_dir))
    assert len(bins) == 10
    for bin_index, row in enumerate(bins):
        in_bin = np.minimum(np.floor(10 * probability), 9) == bin_index
        means = (
            (probability[in_bin].mean(), labels[in_bin].mean())
            if in_bin.any()
            else (None, None)
        )
        expected = (
            bin_index,
            in_bin.sum(),
            labels[in_bin].sum(),
            *means,
            len(labels),
            labels.sum(),
        )
        assert row == pytest.approx(expected, abs=1e-4)


def test_logistic_fit_is_empty_without_positive_labels(spark, odd_dir, tmp_path):
    load(odd_dir, "labelled_telemetry").query("rul > 30").to_parquet(
        tmp_path / "labelled_telemetry.parquet"
    )
    assert baselines.logistic_fit(spark, str(tmp_path)).isEmpty()
    assert baselines.failure_probability(spark, str(tmp_path)).isEmpty()
    assert collect_sorted_tuples(
        baselines.balanced_weights(spark, str(tmp_path)), "fails_soon", "weight"
    ) == [(0, 0.5)]
    assert (
        collect_sorted_tuples(
            baselines.compare_baselines(spark, str(tmp_path)), "f1", "roc_auc"
        )
        == [(0, None)] * 2
    )


def test_comparison(spark, data_dir, problem):
    assert (
        collect_sorted_tuples(baselines.compare_baselines(spark, data_dir))
        == problem.scoreboard()
    )


def test_comparison_from_csv_with_custom_horizon_and_cap(
    spark, odd_dir, tmp_path, caplog
):
    telemetry = load(odd_dir, "labelled_telemetry")
    problem = load_reference_baselines(odd_dir)
    telemetry.drop(columns="row_no").rename(columns={"rul": "RUL"}).to_csv(
        tmp_path / "labelled.csv", index=False
    )
    comparison_df = baselines.run_comparison(
        spark, str(tmp_path / "labelled.csv"), horizon=20, cap=90
    )
    assert collect_sorted_tuples(comparison_df) == problem.scoreboard(
        horizon=20, cap=90
    )
    assert (
        f"{len(telemetry) - len(problem.rows)} of {len(telemetry)} rows" in caplog.text
    )


def test_cross_validation(spark, data_dir, problem):
    rows = collect_sorted_tuples(baselines.grouped_cross_validation(spark, data_dir))
    assert [row[0] for row in rows] == [0, 0, 1, 1, 2, 2, 3, 3]
    assert [row[1:] for row in rows] == [
        metrics for fold in range(4) for metrics in problem.scoreboard(fold)
    ]


def test_cap_and_horizon_sweep(spark, data_dir, problem):
    expected = []
    for cap in (100, 125, 150):
        test = problem.estimates(cap=cap)
        for horizon in (15, 30, 45, 60):
            labels = test["rul"] <= horizon
            f1 = brute_force.f1(labels, test["estimate"] <= horizon)
            expected.append(
                (
                    cap,
                    horizon,
                    rms(test["error"]),
                    f1,
                    brute_force.roc_auc(labels, -test["estimate"]),
                )
            )
    np.testing.assert_allclose(
        collect_sorted_tuples(baselines.cap_horizon_sweep(spark, data_dir)), expected
    )


def test_errors_by_life_stage(spark, data_dir, problem):
    test = problem.estimates()
    expected = [
        (
            stage,
            len(group),
            group["estimate"].mean(),
            rms(error),
            error.abs().mean(),
            brute_force.asymmetric_penalties(error).sum(),
        )
        for stage, group in test.groupby(test["rul"].clip(upper=125) // 25 * 25)
        for error in [group["error"]]
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(baselines.error_by_life_stage(spark, data_dir)), expected
    )


def test_sensor_selection(spark, data_dir, problem):
    train, _ = problem.sides()
    target = train["rul"].clip(upper=125)

    def compute_train_rmse(features):
        return rms(
            brute_force.predict_linear(
                train[features], brute_force.fit_least_squares(train[features], target)
            )
            - target
        )

    selected, expected = [], []
    for step in range(1, 9):
        candidates = (name for name in problem.features if name not in selected)
        selected.append(
            min(
                candidates,
                key=lambda name: round(compute_train_rmse([*selected, name]), 9),
            )
        )
        test_rmse = rms(problem.estimates(features=selected)["error"])
        expected.append(
            pytest.approx((step, selected[-1], compute_train_rmse(selected), test_rmse))
        )
    assert (
        collect_sorted_tuples(baselines.sensor_selection(spark, data_dir)) == expected
    )


def test_no_step_improves_the_asymmetric_fit(spark, data_dir, problem):
    train, _ = problem.sides()
    terms = get_model_terms(baselines.asymmetric_fit(spark, data_dir), problem.features)
    errors = brute_force.predict_linear(
        train[problem.features], terms["coefficient"].to_numpy()
    )
    errors -= train["rul"].clip(upper=125).to_numpy()
    score = brute_force.asymmetric_penalties(errors).sum()
    np.testing.assert_allclose(
        terms[["train_score", "n_train"]], [[score, len(train)]] * 25
    )
    assert terms.loc["sensor_1", "coefficient"] == 0

    directions, singular_values, _ = np.linalg.svd(
        train[problem.features].assign(intercept=1.0), full_matrices=False
    )
    step_sizes = np.outer([-1, 0, 1], np.geomspace(1e-2, 1e3, 25)).ravel()
    for direction in np.tile(directions.T[singular_values > 1e-6], (3, 1)):
        candidate_errors = errors + step_sizes[:, None] * direction
        errors = candidate_errors[
            brute_force.asymmetric_penalties(candidate_errors).sum(axis=1).argmin()
        ]
    assert score <= brute_force.asymmetric_penalties(errors).sum() * (1 + 1e-4)


def test_asymmetric_fit_converges_to_nondifferentiable_minimum(spark):
    df = spark.range(100).selectExpr(
        "double(id % 10) AS x", "3 * (id % 10) + if(id < 10, 5, 0) AS y"
    )
    model, score = fit_asymmetric(df, ["x"], "y")
    assert (model.coefficients["x"], model.intercept) == pytest.approx((3, 0), abs=1e-3)
    assert score == pytest.approx(10 * np.expm1(5 / 13), rel=1e-3)


@pytest.mark.parametrize(
    "check",
    [
        test_linear_fit_is_the_shortest_least_squares_solution,
        test_logistic_fit_reaches_the_minimum,
        test_sensor_selection,
        test_no_step_improves_the_asymmetric_fit,
    ],
)
def test_fits_with_collinear_sensors(spark, collinear_dir, check):
    check(spark, collinear_dir, load_reference_baselines(collinear_dir))


def test_confidence_intervals(spark, data_dir, problem):
    test = problem.estimates()
    losses = pd.DataFrame(
        {"rows": 1, "mae": test["error"].abs(), "rmse": test["error"] ** 2}
    )
    engine_totals = (
        losses.assign(mean_penalty=brute_force.asymmetric_penalties(test["error"]))
        .groupby(test["unit_number"])
        .sum()
    )
    bootstrap_indices = np.random.default_rng(0).integers(
        len(engine_totals), size=(50_000, len(engine_totals))
    )
    bootstrap_indices[0] = range(len(engine_totals))
    rows = collect_sorted_tuples(baselines.metric_confidence(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (metric, len(engine_totals)) for metric in ("mae", "mean_penalty", "rmse")
    ]
    for metric, _, value, ci_lower, ci_upper in rows:
        resampled = engine_totals[metric].to_numpy()[bootstrap_indices].sum(
            axis=1
        ) / engine_totals["rows"].to_numpy()[bootstrap_indices].sum(axis=1)
        resampled = np.sqrt(resampled) if metric == "rmse" else resampled
        bounds = np.quantile(resampled, [0.005, 0.05, 0.95, 0.995]) + [
            -1e-6,
            1e-6,
            -1e-6,
            1e-6,
        ]
        assert value == pytest.approx(resampled[0])
        assert bounds[0] <= ci_lower <= bounds[1] and bounds[2] <= ci_upper <= bounds[3]
    assert collect_sorted_tuples(baselines.metric_confidence(spark, data_dir)) == rows


def test_failure_risk_of_engines_in_service(spark, data_dir):
    features = list(FEATURES)
    history = brute_force.filter_finite_rows(
        brute_force.load_histories(data_dir), ["rul", *features]
    )
    terms, _ = brute_force.fit_logistic(history[features], history["rul"] <= 30)
    latest_readings = brute_force.load_latest_readings(data_dir).replace(
        [np.inf, -np.inf], np.nan
    )
    probability = brute_force.sigmoid(
        brute_force.predict_linear(latest_readings[features], terms)
    )
    expected = latest_readings[["unit", "cycle", "reading_id"]].assign(
        probability=probability, flag=np.floor(probability + 0.5)
    )
    np.testing.assert_allclose(
        service_failure_risk(spark, data_dir).orderBy("unit").toPandas(),
        expected,
        atol=1e-4,
    )
