"""Tests that per-word encoding matches full-text encoding by the ``tokenizers`` library."""

import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from tests.llm.corpus import reference_token_ids
from wearcast.llm.tokens import Encoder, default_tokenizer_file

TEXT_FRAGMENTS = [
    *"a s t A J H I S É ß İ Σ ς ǅ ж Ж 漢 \u1100 \u1161 🙂 1 . , ' 's ) »".split(),
    *"word Word <|endoftext|> <|Endoftext|> <|".split(),
    *" \t\n\r\v\f\x00\x1c\x85\xa0\u2028\u0301\u030c\u0331\u1dca",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


def assert_matches_reference_tokenizer(encoder, texts, tokenizer_file=None):
    expected = [reference_token_ids(text, tokenizer_file) for text in texts]
    encoded_slices = list(
        encoder.encode([pa.record_batch({"text": pa.array(texts, pa.string())})])
    )
    assert [token for _, ids, _ in encoded_slices for token in ids] == [
        token for ids in expected for token in ids
    ]
    assert [count for *_, counts in encoded_slices for count in counts] == list(
        map(len, expected)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    )
)
@example([" J\u030c H\u0331 J\u1dca\u030c", "ends in a", ". begins with a stop"])
def test_matches_reference_for_arbitrary_texts(encoder, texts):
    assert encoder.is_by_word
    assert_matches_reference_tokenizer(encoder, texts)


def test_matches_reference_for_all_code_points_through_cyrillic(encoder):
    assert_matches_reference_tokenizer(
        encoder, [f"{c} A{c} {c}{c}. x{c}y, {c}a" for c in map(chr, range(0x540))]
    )


def test_incompatible_tokenizers_fall_back_to_full_text_encoding(spark, tmp_path):
    phrase_tokenizer = Tokenizer.from_file(default_tokenizer_file())
    phrase_tokenizer.add_special_tokens([AddedToken("The end.", normalized=False)])
    phrase_tokenizer.save(f"{tmp_path}/with-phrase.json")
    for tokenizer_file in (
        f"{tmp_path}/with-phrase.json",
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    ):
        assert not (fallback_encoder := Encoder(spark, tokenizer_file)).is_by_word
        assert_matches_reference_tokenizer(
            fallback_encoder, ["Two  words. The end."], tokenizer_file
        )
