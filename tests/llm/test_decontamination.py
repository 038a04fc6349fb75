"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import load, collect_sorted_tuples
from wearcast.llm import reports
from wearcast.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from wearcast.sources.workspace import create_small_dataframe


def make_benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def brute_force_matches(rows, items, threshold=0.8):
    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[i:] for i in range(5))))

    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := extract_shingles(text))
    ]
    shingled_docs = ((doc_id, extract_shingles(text)) for doc_id, text in rows)
    pairs = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
    )
    return sorted(pair for pair in pairs if pair[2] >= threshold)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_partial_overlaps_match_brute_force_across_item_and_document_sizes(
    spark, threshold
):
    rng = random.Random(5)
    template = "which of the following is true about"
    items = [
        (n, f"{template if n % 2 else ''} {generate_text(n, 5 + n * n // 12, 'bb')}")
        for n in range(60)
    ]
    rows = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        item_prefix = " ".join(words[: round(len(words) * rng.uniform(0.4, 1.1))])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 0, 10, 1500]))} {item_prefix}",
            )
        )
    matches = find_benchmark_matches(
        make_documents(spark, rows), make_benchmark(spark, items), threshold
    )
    expected = brute_force_matches(rows, items, threshold)
    assert (
        collect_sorted_tuples(matches, "doc_id", "item_id", "containment") == expected
    )
    assert any(containment == threshold for *_, containment in expected)


def test_edge_case_documents_and_benchmark_items(spark, any_size):
    long_doc_excerpt = " ".join(dict(EDGE_CASE_ROWS)[8].split()[59_980:59_990])
    uppercase_variant = dict(EDGE_CASE_ROWS)[10].upper().replace(" ", ",\n")
    items = [
        (1, long_doc_excerpt),
        (1, long_doc_excerpt),
        (2, uppercase_variant),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, "and again and"),
    ]
    docs = add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "containment")
    matches = find_benchmark_matches(
        docs, make_benchmark(spark, [*items, (None, generate_text(12, 50))])
    )
    expected = [(None, 2), (-(1 << 62), 6), (8, 1), (10, 2), (11, None)]
    assert collect_sorted_tuples(matches, "doc_id", "item_id") == expected

    report = contamination_report(docs, matches)
    assert (
        sorted(row.contaminated for row in report.collect())
        == [False] * 11 + [True] * 6
    )
    clean_docs = drop_contaminated(docs, matches)
    assert collect_sorted_tuples(
        clean_docs.filter("doc_id = 11 OR doc_id IS NULL"), "text"
    ) == sorted([(generate_text(11, 50),), (generate_text(13, 50),)])
    assert_conflicting_columns_preserved(clean_docs)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(1, 9))]), ([(1, generate_text(1, 9))], [])],
)
def test_empty_documents_or_benchmark(spark, rows, items):
    assert (
        find_benchmark_matches(
            make_documents(spark, rows), make_benchmark(spark, items)
        ).count()
        == 0
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    docs = load(sample_dir, "documents")
    items = load(sample_dir, "benchmark")
    expected = brute_force_matches(
        zip(docs.doc_id, docs.text), zip(items.item_id, items.text)
    )
    report = reports.benchmark_contamination(spark, sample_dir).collect()
    assert len(report) == len(docs) and expected
    assert sorted(
        (row.doc_id, item_id) for row in report for item_id in row.item_ids
    ) == [pair[:2] for pair in expected]
