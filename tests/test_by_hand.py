"""Test small cases against hand-computed results, and time-series operations against pandas references."""

from datetime import date, datetime, timezone

import numpy as np
import pytest

from tests.support import make_uniform_readings, load, collect_sorted_tuples
from wearcast.operators.channels import compute_drift_by_site
from wearcast.operators.fleet import count_daily_engines_by_band, forecast_due_dates
from wearcast.operators.intervals import with_prediction_intervals
from wearcast.operators.timelines import backtest_policies, compute_warning_lead_times
from wearcast.plans.fleet import run_fleet_report
from wearcast.plans.histories import history_features
from wearcast.plans.scoring import fill_sensor_outages, run_outage_filling
from wearcast.schema import FEATURES, SENSORS
from wearcast.sources.workspace import create_small_dataframe


def march_timestamp(day, hour=12):
    return datetime(2024, 3, day, hour, tzinfo=timezone.utc)


@pytest.fixture
def scored(spark):
    """Engine 1 enters the warning state at cycle 60, recovers at 70 and stays in it from 80. Engine 2 never warns."""
    rows = [
        (1, 10, 90.0),
        (1, 60, 29.9),
        (1, 70, 30.0),
        (1, 80, 10.0),
        (1, 100, None),
        (2, 40, 50.0),
        (None, 5, 1.0),
    ]
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    return create_small_dataframe(
        spark,
        numbered_rows,
        "row_no bigint, unit bigint, cycle bigint, predicted_rul double",
    )


def test_compute_warning_lead_times(scored):
    assert collect_sorted_tuples(compute_warning_lead_times(scored)) == [
        (1, 100, 2, 40, 20),
        (2, 40, 0, None, None),
    ]


def test_backtest_policies(scored):
    assert collect_sorted_tuples(
        backtest_policies(scored, ages=[30, 40], thresholds=[20])
    ) == [
        ("fixed", 30, 2, 0, 30 + 30, 70 + 10),
        ("fixed", 40, 1, 1, 40 + 40, 60),
        ("predictive", 20, 1, 1, 80 + 40, 20),
    ]


def test_count_daily_engines_by_band(spark):
    readings = [
        (1, march_timestamp(1, 8), "healthy"),
        (1, march_timestamp(1, 23), "inspection"),
        (2, march_timestamp(1), "healthy"),
    ]
    readings += [
        (2, march_timestamp(3), "maintenance"),
        (3, march_timestamp(5), "healthy"),
        (2, march_timestamp(6), "healthy"),
    ]
    schema = "reading_id bigint, predicted_rul double, unit bigint, measured_at timestamp, band string"
    banded_df = create_small_dataframe(
        spark,
        [(reading_id, 1.0, *row) for reading_id, row in enumerate(readings)],
        schema,
    )
    failure_reports = create_small_dataframe(
        spark, [(2, march_timestamp(5))], "unit bigint, reported_at timestamp"
    )
    counts_by_day = {
        day.day: tuple(counts)
        for day, *counts in collect_sorted_tuples(
            count_daily_engines_by_band(banded_df, failure_reports)
        )
    }
    assert counts_by_day == {1: (0, 1, 1), 3: (1, 1, 0), 5: (0, 1, 1), 6: (0, 1, 1)}


def test_compute_drift_by_site(spark):
    train_df = create_small_dataframe(
        spark, [(-2.0,), (0.0,), (2.0,), (None,)], "sensor_2 double"
    )
    rows = [
        (1, "calm", -2.0),
        (2, "calm", 2.0),
        (2, "calm", 2.0),
        (3, "hot", 3.0),
        (4, "hot", np.inf),
        (5, None, 9.0),
    ]
    readings = create_small_dataframe(
        spark, rows, "reading_id bigint, site string, sensor_2 double"
    )
    actual = collect_sorted_tuples(
        compute_drift_by_site(readings, train_df, ["sensor_2"]),
        "site",
        "n_values",
        "shift",
        "ks",
    )
    assert actual == [
        ("calm", 2, 0, pytest.approx(1 / 2 - 1 / 3)),
        ("hot", 1, pytest.approx(1.5), 1),
    ]


def test_forecast_due_dates(spark, as_if_large):
    # A sensor value of 1 predicts an RUL of 46 cycles, 16 above the band threshold; a value of 2 predicts 16.9.
    rows = [
        (1, 10, march_timestamp(1), "north", 0.0),
        (1, 12, march_timestamp(2), None, 1.0),
        (1, 12, march_timestamp(9), "late", 2.0),
    ]
    rows += [
        (2, 1, march_timestamp(3, 23), None, 0.0),
        (2, 2, march_timestamp(4, 0), None, 2.0),
    ]
    rows += [
        (3, 1, march_timestamp(2), "north", 1.0),
        (3, 2, march_timestamp(1), "north", 1.0),
    ]
    rows += [
        (4, 1, march_timestamp(1), "north", 1.0),
        (4, 2, march_timestamp(2), "north", None),
        (5, 1, march_timestamp(1), "north", 1.0),
    ]
    schema = "reading_id bigint, unit bigint, cycle bigint, measured_at timestamp, site string"
    readings = make_uniform_readings(
        spark, schema, [(reading_id, *row) for reading_id, row in enumerate(rows)] * 2
    )
    actual = (
        forecast_due_dates(
            readings, create_small_dataframe(spark, [(5,), (None,)], "unit bigint")
        )
        .orderBy("unit")
        .toArrow()
    )
    assert actual.select(
        ["hours_per_cycle", "predicted_rul", "due_at", "due_week", "n_due"]
    ).to_pydict() == {
        "hours_per_cycle": [12, 1, None, 24],
        "predicted_rul": [46, 16.9, 46, None],
        "due_at": [march_timestamp(10), march_timestamp(4, 0), None, None],
        "due_week": [date(2024, 3, 4), date(2024, 3, 4), None, None],
        "n_due": [2, 2, None, None],
    }


def test_with_prediction_intervals(spark):
    holdout_df = create_small_dataframe(
        spark, [(rul, 10.5) for rul in range(40)], "rul bigint, predicted_rul double"
    )
    predictions = create_small_dataframe(
        spark, [(2.0,), (20.1,), (99.0,)], "predicted_rul double"
    )
    assert collect_sorted_tuples(
        with_prediction_intervals(predictions, holdout_df), "low", "high"
    ) == [(0, 28.5), (0, 125), (10.6, 46.6)]


def test_rolling_means_and_slopes_match_pandas(spark, data_dir):
    histories = load(data_dir, "telemetry").dropna(subset=["unit", "cycle"])
    actual = history_features(spark, data_dir).toPandas()
    assert sorted(actual["row_no"]) == sorted(histories["row_no"])
    block_boundary_rows = actual[(actual["cycle"] % 480).isin([479, 0, 1, 28, 29])]
    for row in [
        *actual.sample(150, random_state=1).to_dict("records"),
        *block_boundary_rows.to_dict("records"),
    ]:
        window = histories[
            (histories["unit"] == row["unit"])
            & (row["cycle"] - histories["cycle"]).between(0, 29)
        ]
        assert row["n_window"] == len(window)
        for sensor in SENSORS:
            x, y = window[["cycle", sensor]].to_numpy()[np.isfinite(window[sensor])].T
            slope = np.polyfit(x - row["cycle"], y, 1)[0] if len(set(x)) > 1 else np.nan
            expected = pytest.approx(
                [y.mean() if len(y) else np.nan, slope], abs=1e-9, nan_ok=True
            )
            assert [row[f"mean_{sensor}"], row[f"slope_{sensor}"]] == expected


def test_sensor_outages_are_forward_filled(spark, data_dir):
    readings = load(data_dir, "service_readings").dropna(subset=["unit", "cycle"])
    readings = readings.sort_values(["unit", "cycle", "reading_id"]).drop_duplicates(
        ["unit", "cycle"]
    )
    is_finite = np.isfinite(readings[list(FEATURES)])
    filled_values = (
        readings[list(FEATURES)].where(is_finite).groupby(readings["unit"]).ffill()
    )
    last_valid_cycles = (
        is_finite.mul(readings["cycle"], axis=0)
        .where(is_finite)
        .groupby(readings["unit"])
        .ffill()
    )
    fill_ages = last_valid_cycles.rsub(readings["cycle"], axis=0).fillna(0)

    actual = fill_sensor_outages(spark, data_dir).orderBy("unit", "cycle").toPandas()
    np.testing.assert_array_equal(actual["reading_id"], readings["reading_id"])
    np.testing.assert_array_equal(actual[list(FEATURES)], filled_values)
    np.testing.assert_array_equal(actual["n_filled"], (fill_ages > 0).sum(axis=1))
    np.testing.assert_array_equal(actual["oldest_fill"], fill_ages.max(axis=1))
    np.testing.assert_array_equal(actual["complete"], filled_values.notna().all(axis=1))


def test_filled_readings_can_be_scored(spark, odd_dir, tmp_path):
    filled_df = run_outage_filling(
        spark, f"{odd_dir}/service_readings.parquet", f"{tmp_path}/filled"
    )
    report = run_fleet_report(spark, f"{tmp_path}/filled", None, f"{tmp_path}/report")
    assert collect_sorted_tuples(report, "unit") == collect_sorted_tuples(
        filled_df.select("unit").distinct()
    )
