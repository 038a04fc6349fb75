"""Tests for the quality classifier: agreement with NumPy references and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import load, collect_sorted_tuples
from wearcast.llm import reports
from wearcast.llm.quality import (
    STATISTICS,
    FourierFeatureMap,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
    compute_text_statistics,
)
from wearcast.sources.workspace import create_small_dataframe

# Every fourth document is synthetic spam.
ROWS = [
    (
        n,
        (
            generate_text(n, 20 + n % 90)
            if n % 4
            else f"{generate_text(n, 2).upper()}!! $ " * (n % 30 + 5)
        ),
    )
    for n in range(100, 300)
]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(3, 2, (30, 6))
    features = FourierFeatureMap.draw(np.full(6, 3.0), np.full(6, 2.0), 20_000, seed=1)(
        points
    )
    squared_distances = (((points[:, None] - points) / 2) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 12), abs=0.03
    )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=14))
def test_calibration_matches_isotonic_regression(targets):
    n = len(targets)
    _, fitted = fit_isotonic_curve(
        np.array([[1, i, target] for i, target in enumerate(targets)], float)
    )
    expected = [
        max(
            min(np.mean(targets[start : end + 1]) for end in range(i, n))
            for start in range(i + 1)
        )
        for i in range(n)
    ]
    assert fitted == pytest.approx(expected)


def test_text_statistics_match_hand_computed_values(spark):
    actual = compute_text_statistics(
        make_documents(spark, [(0, "other text"), (1, "Go go go go\n42 | longer.")])
    ).collect()[1]
    expected_ratios = {
        "upper_case": 1 / 24,
        "digits": 2 / 24,
        "symbols": 1 / 24,
        "short_words": 4 / 7,
    }
    expected_ratios |= {
        "words_without_letters": 2 / 7,
        "commonest_word": 2 / 7,
        "repeated_pairs": 1 / 6,
        "repeated_phrases": 0,
    }
    assert {name: actual[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )
    assert np.expm1([actual.log_words, actual.log_word_length]) == pytest.approx(
        [7, 18 / 7]
    )


def test_aggregated_normal_equations_match_ridge_solution(spark):
    stats_df = compute_text_statistics(make_documents(spark, ROWS))
    model = fit_quality_model(
        stats_df,
        labels(spark, [(n, int(n % 4 > 0)) for n, _ in ROWS]),
        n_features=40,
        ridge=0.5,
    )
    stats_pdf = stats_df.toPandas()
    features = model.features(stats_pdf[list(STATISTICS)].to_numpy())
    target = (stats_pdf.doc_id % 4 > 0) - 0.75
    assert model.weights == pytest.approx(
        np.linalg.solve(features.T @ features + 0.5 * np.eye(40), features.T @ target)
    )


def test_handles_edge_case_rows_and_labels(spark):
    stats_df = compute_text_statistics(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS + ROWS), "score")
    )
    label_rows = [(n, int(n % 4 > 0)) for n, _ in ROWS[:150]] + [
        (101, 1),
        (None, 0),
        (4, None),
        (5, 7),
        (1, 1),
        (999, 0),
    ]
    scores = collect_sorted_tuples(
        score_quality(stats_df, fit_quality_model(stats_df, labels(spark, label_rows)))
    )
    assert len(scores) == len(EDGE_CASE_ROWS + ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert all((dict(scores)[n] >= 0.7) == (n % 4 > 0) for n, _ in ROWS[150:])


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_handles_empty_or_single_class_labels(spark, marks, score):
    stats_df = compute_text_statistics(
        make_documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    )
    model = fit_quality_model(stats_df, labels(spark, marks))
    assert collect_sorted_tuples(score_quality(stats_df, model)) == [
        (1, score),
        (2, score),
        (3, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    stats_df = compute_text_statistics(make_documents(spark, []))
    assert (
        score_quality(
            stats_df, fit_quality_model(stats_df, labels(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_pdf = (
        reports.quality_scores(spark, sample_dir).toPandas().set_index("doc_id")
    )
    labels_pdf = load(sample_dir, "labels")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out in scores_pdf.held_out.items()
    )
    held_out_pdf = labels_pdf.join(scores_pdf, on="doc_id").query("held_out")
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.85

    labels_pdf.loc[held_out_pdf.index, "quality"] = 1 - held_out_pdf.quality
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    load(sample_dir, "documents").assign(lang=None, source=None).to_parquet(
        tmp_path / "documents.parquet"
    )
    rescored_pdf = (
        reports.quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    assert (rescored_pdf.score - scores_pdf.score).abs().max() < 1e-6
