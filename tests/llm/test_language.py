"""Test language identification against a set-based n-gram kernel, and check accuracy on held-out documents."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import load, collect_sorted_tuples
from wearcast.llm import reports
from wearcast.llm.language import fit_language_model, identify_languages

TRAINING_ROWS = [
    (n, generate_text(n, 3 + n % 40, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 30, 100)
]


def test_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(spark):
    def extract_ngrams(text):
        padded = f"  {text}    "
        return {
            padded[i : i + length] for length in (1, 2, 3) for i in range(len(text) + 4)
        }

    def compute_kernel(texts):
        train_ngrams = [extract_ngrams(text) for _, text, _ in TRAINING_ROWS]
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in train_ngrams]
                for a in map(extract_ngrams, texts)
            ]
        )

    texts = [
        f"{generate_text(n, 6, 'aa')} {generate_text(n, n, 'bb')}" for n in range(1, 12)
    ]
    targets = np.array(
        [[lang == name for name in SYLLABLES] for *_, lang in TRAINING_ROWS]
    )
    expected_scores = compute_kernel(texts) @ np.linalg.solve(
        compute_kernel([text for _, text, _ in TRAINING_ROWS]) + 0.1 * np.eye(90),
        targets,
    )
    model = fit_language_model(
        make_documents(spark, TRAINING_ROWS), longest_gram=3, ridge=0.1
    )
    predictions = (
        identify_languages(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .toPandas()
    )
    assert predictions.score.to_numpy() == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-3
    )
    assert predictions.lang_pred.tolist() == [
        list(SYLLABLES)[index] for index in expected_scores.argmax(axis=1)
    ]


def test_edge_case_rows_and_unseen_script(spark, as_if_large):
    unlabelled = [
        (*row, None)
        for row in [
            *EDGE_CASE_ROWS,
            (20, "12 ... 🙂"),
            (21, "漢字かな交じり文" * 9),
            (22, generate_text(1, 9, "cc")),
        ]
    ]
    docs = add_conflicting_columns(
        make_documents(
            spark, TRAINING_ROWS + TRAINING_ROWS[:5] + unlabelled + [(30, None, "dd")]
        ),
        "score",
    )
    model = fit_language_model(docs, sample_per_language=20, n_landmarks=30)
    predictions = identify_languages(docs, model)
    actual = {row.doc_id: (row.lang_pred, row.score) for row in predictions.collect()}
    assert model.languages == ("aa", "bb", "cc")
    assert [actual[doc_id] for doc_id in (1, 2, 3, 20, 30)] == [("und", 0)] * 5
    assert (actual[8][0], actual[None][0], actual[22][0]) == ("aa", "aa", "cc")
    assert actual[21][0] in model.languages and actual[21][1] < 0.3 < actual[22][1]
    assert_conflicting_columns_preserved(predictions)
    refitted_model = fit_language_model(
        docs.repartition(7), sample_per_language=20, n_landmarks=30
    )
    assert refitted_model.weights == pytest.approx(model.weights)


def test_no_training_data(spark):
    docs = make_documents(spark, [(1, "some text", None)])
    assert collect_sorted_tuples(
        identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0)]
    assert (
        identify_languages(
            make_documents(spark, []), fit_language_model(make_documents(spark, []))
        ).count()
        == 0
    )


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="landmark"):
        fit_language_model(make_documents(spark, TRAINING_ROWS), n_landmarks=2)


def test_sample_data_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = reports.languages(spark, sample_dir).toPandas().set_index("doc_id")
    docs = load(sample_dir, "documents")
    held_out_docs = docs.join(predictions, on="doc_id").query("held_out")
    assert (held_out_docs.lang_pred == held_out_docs.lang).mean() >= 0.97

    docs.loc[held_out_docs.index, "lang"] = "wrong"
    docs.to_parquet(tmp_path / "documents.parquet")
    rerun_predictions = (
        reports.languages(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    assert rerun_predictions.lang_pred.to_dict() == predictions.lang_pred.to_dict()
