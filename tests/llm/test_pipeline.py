"""Tests that each pipeline stage removes exactly the documents injected for it."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from corpus_pipeline import STAGES, keep_known_languages, run
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
)
from tests.support import load, collect_sorted_tuples
from wearcast.llm.frames import stored

BENCHMARK_ITEM = generate_text(7777, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 700, lang), lang, f"site {n % 3}")
    for n, lang in enumerate(["aa", "bb"] * 20, 100)
]


@pytest.fixture
def folder(tmp_path):
    pd.DataFrame({"item_id": [1], "text": [BENCHMARK_ITEM]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_injected_documents(spark, folder):
    footer = generate_text(1, 8)
    rows = [
        (n, f"{text}\n{footer}", lang, source) for n, text, lang, source in CLEAN_ROWS
    ]
    rows += [
        (1, "12345 ...", "aa", None),
        (2, generate_text(2, 99, "cc"), None, None),
        (3, footer, "aa", "site 0"),
    ]
    rows += [
        (200, CLEAN_ROWS[0][1].upper(), "aa", None),
        (201, f"{CLEAN_ROWS[1][1]} ka", "bb", None),
    ]
    rows += [
        (
            4,
            f"{generate_text(4, 300)} {BENCHMARK_ITEM} {generate_text(5, 300)}",
            "aa",
            None,
        )
    ]
    docs_df = make_documents(spark, rows)
    remaining_ids = {row[0] for row in rows}
    for (name, stage), injected_ids in zip(STAGES, [{1, 2}, {3}, {200, 201}, {4}]):
        filtered_df, remaining_ids = (
            stored(stage(spark, docs_df, folder), name),
            remaining_ids - injected_ids,
        )
        assert filtered_df.dtypes == docs_df.dtypes and [
            doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")
        ] == sorted(remaining_ids), name
        docs_df = filtered_df
    assert collect_sorted_tuples(docs_df) == [(*row, len(row[1])) for row in CLEAN_ROWS]

    segments = (
        STAGES[-1][1](spark, docs_df, folder).orderBy("doc_id", "start").collect()
    )
    packed_ids = np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist()
    assert packed_ids == [
        token for _, text, *_ in CLEAN_ROWS for token in reference_token_ids(text)
    ]


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", {1, 2, 3}),
        ("line_dedup", set()),
        ("simhash_near_dedup", {2, 3}),
        ("decontamination", set()),
    ],
)
def test_filters_handle_edge_case_rows(spark, folder, name, gone):
    docs_df = add_conflicting_columns(
        make_documents(
            spark, CLEAN_ROWS + [(*row, None, None) for row in EDGE_CASE_ROWS]
        ),
        "score",
        "n_lines_removed",
    )
    filtered_df = dict(STAGES)[name](spark, docs_df, folder)
    actual = filtered_df.toArrow()
    assert filtered_df.dtypes == docs_df.dtypes
    assert {None, 1, 2, 3, 8, 10, 11, *range(100, 140)}.difference(
        actual["doc_id"].to_pylist()
    ) == gone
    assert actual["doc_id"].to_pylist().count(10) == (
        1 if name == "simhash_near_dedup" else 2
    )
    assert all(
        actual[column].unique().to_pylist() == [column]
        for column in ("score", "n_lines_removed")
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_packing_handles_edge_case_rows(spark, folder):
    segments_df = dict(STAGES)["packing"](
        spark,
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "ids", "offset"),
        folder,
    )
    assert sum(
        length for (length,) in collect_sorted_tuples(segments_df, "length")
    ) == sum(len(reference_token_ids(text)) for _, text in EDGE_CASE_ROWS)


def test_packing_limits_arrow_batch_size(spark, folder):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    dict(STAGES)["packing"](spark, make_documents(spark, []), folder)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('word ', 20000) AS text"
    )
    assert max(
        collect_sorted_tuples(texts_df.mapInArrow(get_batch_sizes, "size long"))
    ) < (3_000_000,)


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    docs_df = make_documents(
        spark, [(1, "text", None), (2, "123", None), (3, None, None)]
    )
    assert collect_sorted_tuples(
        keep_known_languages(spark, docs_df, folder), "doc_id"
    ) == [(1,)]


def test_empty_input_returns_no_rows(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).count() == 0


def test_retains_most_sample_documents_and_removes_most_duplicates(spark, sample_dir):
    docs_pdf = load(sample_dir, "documents")
    retained_pdf = docs_pdf[
        docs_pdf.doc_id.isin(run(spark, sample_dir).select("doc_id").toPandas().doc_id)
    ]
    assert len(retained_pdf) > 0.8 * len(docs_pdf)
    assert retained_pdf.text.duplicated().sum() < 0.1 * docs_pdf.text.duplicated().sum()
