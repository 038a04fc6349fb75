"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_uniform_readings, collect_sorted_tuples
from wearcast.functions import errors, life
from wearcast.functions.values import all_finite, double_sql, utc_day
from wearcast.operators.scoring import score, score_what_ifs
from wearcast.schema import FEATURES
from wearcast.sources.workspace import create_small_dataframe

NAN, INF = math.nan, math.inf


def apply_column_function(spark, func, values, data_type="double"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(func(F.col("x"))).collect()]


def test_clamp_returns_null_for_missing_estimates(spark):
    assert apply_column_function(
        spark, life.clamp, [-3, 7.25, 130, INF, -INF, NAN, None]
    ) == [0, 7.25, 125, 125, 0, None, None]


def test_cap_rul_applies_only_upper_bound(spark):
    assert apply_column_function(
        spark, life.cap_rul, [-4, 125, 126, None], "bigint"
    ) == [-4, 125, 125, None]


def test_rounding_matches_numpy_at_and_near_ties(spark):
    ties = (np.arange(1250) + 0.5) / 10
    values = np.concatenate([ties, np.nextafter(ties, 0), np.nextafter(ties, 200)])
    assert (
        apply_column_function(spark, life.round_estimate, values)
        == np.round(values, 1).tolist()
    )


def test_rul_of_30_is_within_horizon_but_in_inspection_band(spark):
    rul_values = [29.9, 30, 30.04, 59.9, 60, NAN, None]
    assert apply_column_function(spark, life.within_horizon, rul_values) == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    expected_bands = [
        "maintenance",
        "inspection",
        "inspection",
        "inspection",
        "healthy",
        None,
        None,
    ]
    assert apply_column_function(spark, life.health_band, rul_values) == expected_bands


def test_probability_flag_threshold_is_inclusive(spark):
    assert apply_column_function(spark, life.probability_flag, [0.4999, 0.5, None]) == [
        0,
        1,
        None,
    ]


def test_risk_of_zero_rul_is_not_negative_zero(spark):
    assert [
        str(risk) for risk in apply_column_function(spark, life.risk_of, [0, 12.5])
    ] == ["0.0", "-12.5"]


def test_heuristic_scores_uniform_readings(spark):
    readings_df = make_uniform_readings(
        spark, "id int", list(enumerate([0, 0.5, -1, 2, 8, INF, NAN, None]))
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            score(readings_df), "id", "predicted_rul", "band", "complete"
        )
    ] == [
        (125.0, "healthy", True),
        (75.8, "healthy", True),
        (46.0, "inspection", True),
        (16.9, "maintenance", True),
        (0.0, "maintenance", True),
        (0.0, "maintenance", False),
        (None, None, False),
        (None, None, False),
    ]


def test_missing_features_are_skipped_in_readings_and_zero_filled_in_scenarios(spark):
    reading_df = make_uniform_readings(spark, "id int", [(1, None)]).withColumn(
        "op_setting_1", F.lit(1.0)
    )
    assert score(reading_df).first().predicted_rul == 46.0
    assert score_what_ifs(reading_df).first().predicted_rul == 117.4
    assert score_what_ifs(reading_df.drop(*FEATURES[1:])).first().predicted_rul == 117.4


def test_error_metrics(spark):
    df = create_small_dataframe(
        spark, [(10.0,), (-13.0,), (0.0,), (None,)], "error double"
    )
    assert tuple(
        df.agg(*errors.error_metrics(F.col("error"))).first()
    ) == pytest.approx((9.469248, 7.666667, 2 * (math.e - 1)))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(0.01, 125), min_size=1))
def test_overestimate_is_penalised_more_than_equal_underestimate(spark, magnitudes):
    assert all(
        apply_column_function(
            spark,
            lambda x: (errors.asymmetric_penalty(x) > errors.asymmetric_penalty(-x))
            & (errors.asymmetric_penalty(-x) > 0),
            magnitudes,
        )
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1))
def test_doubles_round_trip_through_sql(spark, values):
    assert (
        spark.sql(f"SELECT array({', '.join(map(double_sql, values))})").first()[0]
        == values
    )


def test_all_finite_is_never_null(spark):
    assert apply_column_function(
        spark, lambda _: all_finite(["x"]), [1, NAN, -INF, None]
    ) == [True, False, False, False]


def test_utc_day_ignores_session_time_zone(spark, as_if_large):
    timestamps = [
        *map(
            datetime.fromisoformat, ["2025-03-01 23:59+00:00", "1969-12-31 12:00+00:00"]
        ),
        None,
    ]
    assert apply_column_function(
        spark, lambda _: utc_day("x"), timestamps, "timestamp"
    ) == [date(2025, 3, 1), date(1969, 12, 31), None]
