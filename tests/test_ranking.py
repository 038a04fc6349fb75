"""Tests for exact and approximate ranking metrics."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from wearcast.operators.ranking import (
    compute_classifier_metrics,
    approx_auc_metrics,
    build_risk_curve,
    count_by_risk,
)
from wearcast.plans.backtests import ranking_metrics_approx
from wearcast.sources.workspace import create_small_dataframe


def make_risk_df(spark, labels, risks):
    rows = [
        (0 if is_positive else 99, risk) for is_positive, risk in zip(labels, risks)
    ]
    return create_small_dataframe(spark, rows, "rul int, risk double")


def compute_metrics(spark, labels, risks):
    curve_df = build_risk_curve(count_by_risk(make_risk_df(spark, labels, risks)))
    return tuple(
        compute_classifier_metrics(curve_df, F.col("risk") >= 0.5)
        .select("f1", "roc_auc", "average_precision")
        .first()
    )


def test_tied_risks_share_one_threshold(spark):
    metrics = compute_metrics(
        spark, [1, 0, 1, 1, 0, 0, 0, 1], [0.9, 0.8, 0.8, 0.4, 0.4, 0.4, 0.1, None]
    )
    assert metrics == pytest.approx((2 / 3, 19 / 24, 13 / 18))


@pytest.mark.parametrize(("positive", "f1"), [([], 0), ([0, 0], 0), ([1, 1], 2 / 3)])
def test_auc_metrics_are_null_when_a_class_is_absent(spark, positive, f1):
    assert compute_metrics(spark, positive, [0.1, 0.9]) == (f1, None, None)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.booleans(), st.sampled_from([-1.0, -0.0, 0.0, 0.5, 0.75, float("inf")])
        )
    )
)
def test_metrics_match_brute_force(spark, rows):
    labels, risks = map(np.array, zip((True, 0.0), (False, 0.5), *rows))
    expected = (
        brute_force.f1(labels, risks >= 0.5),
        brute_force.roc_auc(labels, risks),
        brute_force.average_precision(labels, risks),
    )
    assert compute_metrics(spark, labels, risks) == pytest.approx(expected)


def test_approx_auc_metrics_are_within_tolerance(spark, data_dir):
    histories_pdf = brute_force.load_histories(data_dir)
    histories_pdf = histories_pdf.assign(
        risk=brute_force.magnitudes(histories_pdf)
    ).dropna(subset=["life", "risk"])
    approx_metrics = ranking_metrics_approx(spark, data_dir).collect()
    assert sorted(row.horizon for row in approx_metrics) == [15, 30, 45, 60]
    for row in approx_metrics:
        labels = histories_pdf["life"] <= row.horizon
        assert (row.n_positive, row.n_negative) == (labels.sum(), (~labels).sum())
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(labels, histories_pdf["risk"]), abs=0.002
        )
        assert row.average_precision == pytest.approx(
            brute_force.average_precision(labels, histories_pdf["risk"]), abs=0.005
        )


def test_risks_below_bin_resolution_are_ranked_exactly(spark):
    df = make_risk_df(spark, np.arange(100) >= 80, 1 + np.arange(100) * 1e-9)
    assert tuple(
        approx_auc_metrics(df, [30]).select("roc_auc", "average_precision").first()
    ) == (1, 1)
