"""Test that sequence packing follows the sum-of-squares bin packing rule and places every token exactly once."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
)
from tests.support import load, collect_sorted_tuples
from wearcast.llm import reports
from wearcast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    split_to_reduce_padding,
    pack_pieces,
    pack_sum_of_squares,
)


def assert_contiguous(chunks: pd.DataFrame, group_col: str, offset_col: str) -> None:
    chunks = chunks.sort_values([group_col, offset_col])
    assert (
        chunks.groupby(group_col).length.cumsum() - chunks.length == chunks[offset_col]
    ).all()


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_step_minimises_sum_of_squares_and_breaks_ties_by_fullest_bin(lengths):
    def compute_placement_cost(level: int, length: int) -> int:
        counts = Counter(fill_levels.values())
        counts.update({level: -1, level + length: 1})
        return sum(
            count**2 for bin_level, count in counts.items() if 0 < bin_level < 12
        )

    fill_levels = {}
    for length, bin_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, int), 12)
    ):
        feasible_levels = [
            level for level in {0, *fill_levels.values()} if level + length <= 12
        ]
        assert (
            offset
            == fill_levels.get(bin_id, 0)
            == min(
                feasible_levels,
                key=lambda level: (compute_placement_cost(level, length), -level),
            )
        )
        fill_levels[bin_id] = offset + length


@given(
    st.lists(st.integers(1, 12), min_size=1, max_size=80),
    st.sampled_from([0, 0.1, math.inf]),
)
def test_splitting_bounds_padding_and_places_each_token_once(
    lengths, max_padding_ratio
):
    bin_ids, offsets = pack_sum_of_squares(np.array(lengths), 12)
    segments = split_to_reduce_padding(
        np.array(lengths), bin_ids, offsets, 12, max_padding_ratio
    ).T.tolist()
    source_positions = sorted(
        (chunk_index, start + n)
        for chunk_index, start, length, _, _ in segments
        for n in range(length)
    )
    assert source_positions == [
        (chunk_index, n)
        for chunk_index, length in enumerate(lengths)
        for n in range(length)
    ]
    packed_positions = sorted(
        (bin_id, offset + n)
        for _, _, length, bin_id, offset in segments
        for n in range(length)
    )
    fill_levels = Counter(bin_id for bin_id, _ in packed_positions)
    assert (
        packed_positions
        == [(bin_id, n) for bin_id in fill_levels for n in range(fill_levels[bin_id])]
        and max(fill_levels.values()) <= 12
    )
    max_bins = max(
        math.ceil(sum(lengths) / 12), sum(lengths) / 12 * (1 + max_padding_ratio)
    )
    assert len(fill_levels) <= max_bins
    assert len(segments) == len(lengths) or len(set(bin_ids)) > max_bins


def test_large_duplicate_group_has_low_padding(spark, any_size):
    token_ids = reference_token_ids(generate_text(1, 30))
    capacity = 2 * len(token_ids) - 9
    chunks = chunk_documents(
        make_documents(spark, [(n, generate_text(1, 30)) for n in range(600)]), capacity
    )
    actual = (
        pack_pieces(add_conflicting_columns(chunks, "skipped", "taken"), capacity)
        .toPandas()
        .sort_values(["doc_id", "start"])
    )
    assert np.frombuffer(b"".join(actual.ids), "<u4").tolist() == token_ids * 600
    assert_contiguous(actual, "sequence_id", "offset")
    assert_contiguous(actual, "doc_id", "start")
    sequence_lengths = actual.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() == capacity
        and len(sequence_lengths) * capacity <= 1.01 * sequence_lengths.sum()
    )
    assert set(actual.skipped) == {"skipped"} and set(actual.taken) == {"taken"}


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        pack_sum_of_squares(np.array([9]), 8)


def test_edge_case_rows_are_packed_intact_regardless_of_partitioning(
    spark, as_if_large
):
    chunks = add_conflicting_columns(
        chunk_documents(
            add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "length"),
            100,
        ),
        "offset",
    )
    packed = pack_pieces(chunks, 100, pieces_per_lane=300)
    actual = packed.toPandas()
    expected = Counter(
        (
            doc_id is None,
            start,
            len(token_ids),
            np.array(token_ids[start : start + 100], "<u4").tobytes(),
        )
        for doc_id, token_ids in (
            (doc_id, reference_token_ids(text)) for doc_id, text in EDGE_CASE_ROWS
        )
        for start in range(0, len(token_ids), 100)
    )
    assert (
        Counter(zip(actual.doc_id.isna(), actual.start, actual.doc_tokens, actual.ids))
        == expected
    )
    assert_contiguous(actual, "sequence_id", "offset")
    assert actual.groupby("sequence_id").length.sum().max() == 100
    assert_conflicting_columns_preserved(packed)
    assert collect_sorted_tuples(
        pack_pieces(chunks.repartition(5), 100, pieces_per_lane=300)
    ) == collect_sorted_tuples(packed)


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b", 13)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    packed = pack_pieces(chunk_documents(make_documents(spark, [(1, text)]), 16), 16)
    sequence = assemble_sequences(packed, 16, pad_id=7).first()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == reference_token_ids(text) + [7] * padding
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(chunk_documents(make_documents(spark, [])))
        ).count()
        == 0
    )


def test_sample_data_has_low_padding(spark, sample_dir):
    tokens_by_doc = {
        row.doc_id: np.array(reference_token_ids(row.text), "<u4")
        for row in load(sample_dir, "documents").itertuples()
    }
    chunks = reports.packed_pieces(spark, sample_dir).toPandas()
    assert_contiguous(chunks, "sequence_id", "offset")
    assert_contiguous(chunks, "doc_id", "start")
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for chunk in chunks.itertuples():
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
            len(token_ids),
        )
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.98 * 2048
