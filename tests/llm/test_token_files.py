"""Tests that token files round-trip the exact ids the tokenizer produces for each full text."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
)
from tests.support import load, collect_sorted_tuples
from wearcast.llm import reports
from wearcast.llm.token_files import (
    ShardReader,
    from_planes,
    read_token_files,
    to_planes,
    write_token_files,
)


@given(st.lists(st.integers(0, 2**24 - 1), min_size=1), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, plane_bits):
    planes = to_planes(np.array(ids), 3, plane_bits)
    assert len(planes) == 24 // plane_bits
    assert from_planes(planes, len(ids), plane_bits).tolist() == ids


def test_each_plane_holds_one_byte_or_bit_per_id():
    assert to_planes(np.array([0x0102, 0x0304]), 2, 8).tolist() == [[2, 4], [1, 3]]
    assert to_planes(np.array([1, 2, 3]), 1, 1)[:3].tolist() == [
        [0b1010_0000],
        [0b0110_0000],
        [0],
    ]


@pytest.mark.parametrize(
    ("vocabulary", "plane_bits"), [("word_bpe_49k.json", 8), ("byte_bpe_50k.json", 1)]
)
def test_edge_case_rows_round_trip_in_order(
    spark, as_if_large, tmp_path, vocabulary, plane_bits
):
    output_dir = str(tmp_path / "token files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    docs_df = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "ids", "start"
    )
    write_token_files(
        docs_df, output_dir, tokenizer_file, chunk_ids=1001, plane_bits=plane_bits
    )

    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    expected_ids = [
        reference_token_ids(text, tokenizer_file) for _, text in sorted_rows
    ]
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in sorted_rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected_ids
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected_ids))
    )
    assert len(list((tmp_path / "token files").glob("*.planes"))) > 1


def test_shard_reader_supports_random_access_and_detects_corruption(spark, tmp_path):
    write_token_files(
        make_documents(spark, [(1, generate_text(1, 3000))]),
        str(tmp_path),
        chunk_ids=500,
    )
    (shard_file,), expected_ids = tmp_path.glob("*.planes"), reference_token_ids(
        generate_text(1, 3000)
    )
    # Deliberately corrupt the first chunk.
    corrupted = bytearray(shard_file.read_bytes())
    corrupted[40] ^= 0xFF
    reader = ShardReader(pa.BufferReader(bytes(corrupted)))
    assert reader.read(990, 2222).tolist() == expected_ids[990:2222]
    assert len(corrupted) < 2 * len(expected_ids)
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 10)
    with pytest.raises(IndexError):
        reader.read(0, len(expected_ids) + 1)
    with pytest.raises(ValueError, match="complete shard"):
        ShardReader(pa.BufferReader(bytes(corrupted[:-1])))


def test_ignores_uncommitted_files_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "shard-000000-unfinished.planes").write_bytes(b"made up for the test")
    write_token_files(make_documents(spark, [(1, None)]), str(tmp_path))
    assert collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    ) == [(1, 0, 1)]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, [(2, "other")]), str(tmp_path))


def test_shard_count_scales_with_corpus_size(spark, tmp_path):
    write_token_files(
        make_documents(spark, [(n, "a b") for n in range(600)]),
        str(tmp_path),
        documents_per_shard=50,
    )
    shard_sizes = [
        len(ShardReader(pa.BufferReader(shard_file.read_bytes())).doc_ids)
        for shard_file in tmp_path.glob("*.planes")
    ]
    assert len(shard_sizes) == 12 and sum(shard_sizes) == 600 and max(shard_sizes) <= 60


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_token_files_match_reference_tokenizer(spark, sample_dir):
    docs_pdf = load(sample_dir, "documents").sort_values("doc_id")
    ids = [np.array(reference_token_ids(text), "<u4") for text in docs_pdf.text]
    expected = zip(
        docs_pdf.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_sorted_tuples(reports.token_files(spark, sample_dir)) == list(
        expected
    )
