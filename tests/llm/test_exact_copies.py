"""Test that fingerprint-based deduplication finds exactly the duplicate texts at any hash collision rate."""

import hashlib
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    fold,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples
from wearcast.llm import exact_copies, golomb, reports
from wearcast.llm.definitions import EXACT_DEDUP_SQL
from wearcast.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from wearcast.llm.frames import stored


@given(st.lists(st.integers(0, 2**62), min_size=1))
def test_golomb_encoding_round_trips(numbers):
    assert golomb.decode(golomb.encode(np.sort(numbers))).tolist() == sorted(numbers)


def test_golomb_encoded_size_is_close_to_gap_entropy():
    numbers = np.sort(np.random.default_rng(1).integers(0, 10_000 * 1024, 10_000))
    assert 8 * len(golomb.encode(numbers)) / len(numbers) < 11.7


@pytest.mark.parametrize("false_suspect_rate", [0.001, 50])
def test_edge_case_rows_and_skewed_duplicate_group(spark, any_size, false_suspect_rate):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "É"),
        (21, "é"),
        *((n, generate_text(n, 5) if n % 3 else "Hot text") for n in range(100, 900)),
    ]
    docs = add_conflicting_columns(make_documents(spark, rows), "keep_id", "digest")
    actual = collect_sorted_tuples(
        find_exact_duplicates(docs, false_suspect_rate=false_suspect_rate).drop(
            "document"
        )
    )
    expected = []
    for doc_id, text in rows:
        group = [
            other_id for other_id, other_text in rows if fold(other_text) == fold(text)
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = hashlib.sha256(fold(text).encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_dedup_keeps_one_unchanged_row_per_text(spark, any_size):
    docs = add_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_ROWS, *((n, "Hot text") for n in range(100, 400))]
        ),
        "stays",
    )
    deduplicated = drop_exact_duplicates(docs, find_exact_duplicates(docs))
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (1, 4)} - {
        (None, generate_text(10, 80))
    } | {(399, "Hot text")}
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(
        collect_sorted_tuples(deduplicated, "doc_id", "text"), key=repr
    ) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(deduplicated)


def test_text_is_stored_only_for_duplicate_candidates(spark):
    stored_tables = {}
    rows = [(n, f"text {min(n, 1990)}") for n in range(2000)]
    with patch.object(
        exact_copies,
        "stored",
        lambda df, name: stored_tables.setdefault(name, stored(df, name)),
    ):
        find_exact_duplicates(make_documents(spark, rows))
    assert 10 <= stored_tables["screened"].filter("suspect IS NOT NULL").count() <= 25


def test_case_sensitive_matching(spark):
    duplicates = find_exact_duplicates(
        make_documents(spark, [(1, "a"), (2, "A"), (3, "a")]), fold_case=False
    )
    assert collect_sorted_tuples(duplicates, "doc_id", "keep_id") == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_empty_input(spark):
    duplicates = find_exact_duplicates(make_documents(spark, []))
    assert (
        duplicates.count()
        == drop_exact_duplicates(make_documents(spark, []), duplicates).count()
        == 0
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        reports.exact_dedup(spark, sample_dir).toArrow(),
        run_sql(EXACT_DEDUP_SQL, sample_dir),
    )
