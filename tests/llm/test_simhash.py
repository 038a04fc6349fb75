"""Tests that anchor-based SimHash matching finds the same connected components as an all-pairs comparison."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    group_by_hamming_distance,
    generate_text,
    reference_simhash,
    add_conflicting_columns,
)
from tests.support import load, collect_sorted_tuples
from wearcast.llm import reports
from wearcast.llm.components import find_component_roots
from wearcast.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from wearcast.sources.workspace import create_small_dataframe


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_bits(value: int, bits: list[int]) -> int:
    return value ^ sum(1 << bit for bit in bits)


def assert_links_match_brute_force(spark, fingerprints, max_distance, **options):
    fingerprints = {to_signed_int64(value) for value in fingerprints}
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    groups = group_by_hamming_distance(fingerprints, max_distance)
    expected = sorted(
        (value, min(group)) for value, group in groups.items() if value != min(group)
    )
    assert (
        collect_sorted_tuples(
            find_component_roots(
                link_fingerprints(fingerprints_df, max_distance, **options)
            )
        )
        == expected
    )


def brute_force_components(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = group_by_hamming_distance(fingerprints, 4)
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(groups[value], doc_id)
    return [
        (row[0], value, min_doc_ids.get(groups[value]))
        for row, value in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_links_match_brute_force_for_all_high_low_bit_splits(spark, distance):
    rng, fingerprints = random.Random(distance), []
    for n_low_bits in range(6):
        for n_high_bits in range(6 - n_low_bits):
            for value in (rng.getrandbits(64) for _ in range(30)):
                fingerprints += [
                    value,
                    flip_bits(
                        value,
                        rng.sample(range(32), n_low_bits)
                        + rng.sample(range(32, 64), n_high_bits),
                    ),
                ]
    assert_links_match_brute_force(spark, fingerprints, distance)


def test_tiling_skewed_anchors_preserves_components(spark, as_if_large):
    rng = random.Random(1)
    centre = rng.getrandbits(32)
    low_halves = [
        flip_bits(centre, rng.sample(range(6), rng.randint(0, 2))) for _ in range(400)
    ]
    fingerprints = [rng.getrandbits(32) << 32 | low_half for low_half in low_halves]
    fingerprints += [
        flip_bits(value, rng.sample(range(6), 2) + rng.sample(range(32, 64), 2))
        for value in fingerprints
    ]
    assert_links_match_brute_force(spark, fingerprints, 4, tile_side=60)


def test_finds_component_roots_in_chain_and_star_graphs(spark, as_if_large):
    chain_nodes = random.Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain_nodes, chain_nodes[1:])] + [
        (2000, n) for n in range(1000, 1500)
    ]
    roots_df = find_component_roots(
        create_small_dataframe(spark, edges, "node long, parent long")
    )
    assert collect_sorted_tuples(roots_df) == [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1500), 2000]
    ]


def test_deduplicates_edge_case_rows(spark, any_size):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, f"{generate_text(99, 600)} {n}") for n in range(100, 130)),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, rows), "component_id")
    groups_df = find_near_duplicate_groups(docs_df)
    expected = [
        (doc_id, to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in brute_force_components(rows)
    ]
    assert sorted(
        collect_sorted_tuples(groups_df, "doc_id", "fingerprint", "component_id"),
        key=repr,
    ) == sorted(expected, key=repr)

    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    expected_ids = [None, -(1 << 62), 1, 4, 6, 7, 8, 9, 10, 11, 11, 100, (1 << 63) - 1]
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == expected_ids
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicates(
            make_documents(spark, []),
            find_near_duplicate_groups(make_documents(spark, [])),
        ).count()
        == 0
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs_pdf = load(sample_dir, "documents")
    expected = brute_force_components(list(zip(docs_pdf.doc_id, docs_pdf.text)))
    assert collect_sorted_tuples(reports.simhash_groups(spark, sample_dir)) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
