"""Encode full texts as token ids using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wearcast.llm.batches import Words, sizes_to_offsets, iter_row_and_text_slices

ID_TYPE = np.dtype("<u4")
END_ID = 1
VOCABULARY_FILE = "word_bpe_49k.json"

_SLICE_BYTES = 1 << 22
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40
# Latin, Greek and Cyrillic letters, whose normalization does not depend on adjacent letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Lowest UTF-8 lead byte of any combining mark.
_FIRST_MARK_BYTE = 0xCC
_PROBE_TEXT = "  The quick,\tBrown fox's.  12 naïve\r\n\njumps...\v(Twice!)\fÜber McCoy e.g., ΟΔΟΣ Жук unabridgedly "


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer file, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ids at the offsets into binary values of packed little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Encoder:
    """Tokenizes documents on executors, without adding special tokens, and appends ``end_id`` to each.

    The tokenizer is loaded on the driver and broadcast. If it is case-insensitive, drops whitespace and splits
    punctuation from letters, texts can be encoded word by word. Each worker then caches token ids per word and only
    tokenizes cache misses, which is several times cheaper. A probe text containing all the special tokens checks
    whether the tokenizer supports this. If not, encoding falls back to the full, unmodified texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | None = None,
        end_id: int = END_ID,
    ):
        tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer_file())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._spellings = _spellings(tokenizer)
        special_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = [f"{_PROBE_TEXT} {special_tokens} {special_tokens.title()}"]
        per_word_ids, _ = _encode_by_word(
            tokenizer, self._spellings, {}, pa.array(probe)
        )
        self.is_by_word = np.array_equal(per_word_ids, _encode(tokenizer, probe)[0])
        # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
        self._worker_state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (rows, concatenated token ids, per-row token counts) for each size-limited slice of the input."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch, texts in iter_row_and_text_slices(batches, _SLICE_BYTES):
            tokenizer, word_cache = self._worker_state.value
            if self.is_by_word:
                ids, counts = _encode_by_word(
                    tokenizer, self._spellings, word_cache, texts
                )
            else:
                ids, counts = _encode(tokenizer, texts.to_pylist())
            yield batch, np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _flatten_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE), np.fromiter(
        map(len, encoded), np.int64
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return _flatten_ids([_encode_text(tokenizer, text) for text in texts])


def _encode_by_word(
    tokenizer: Tokenizer,
    char_map: dict[str, str],
    word_cache: dict[str, bytes],
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(_normalize_texts(texts))
    vocabulary, codes = words.vocabulary()
    distinct_words = vocabulary.to_numpy(zero_copy_only=False)
    cached_ids = pa.array(list(map(word_cache.get, distinct_words)), pa.large_binary())
    is_cache_miss = cached_ids.is_null()
    new_words = distinct_words[is_cache_miss.to_numpy(zero_copy_only=False)]
    new_ids = _encode_words(tokenizer, char_map, new_words).cast(pa.large_binary())
    new_entries = zip(new_words, new_ids.to_numpy(zero_copy_only=False))
    cacheable_entries = (
        entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
    )
    word_cache.update(islice(cacheable_entries, _MAX_CACHED_WORDS - len(word_cache)))

    ordered_ids = pc.replace_with_mask(cached_ids, is_cache_miss, new_ids).take(codes)
    offsets = (
        sizes_to_offsets(pc.binary_length(ordered_ids).to_numpy())[words.offsets]
        // ID_TYPE.itemsize
    )
    return np.frombuffer(
        ordered_ids.buffers()[2] or b"", ID_TYPE, offsets[-1]
    ), np.diff(offsets)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Reduce word cardinality by lowercasing word-initial ASCII capitals and splitting off periods and commas."""
    padded = np.frombuffer(
        b" %b "
        % b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)),
        np.uint8,
    )
    prev_bytes = padded[:-2]
    text_bytes = padded[1:-1]
    next_bytes = padded[2:]
    # Skip capitals followed by a combining mark, which may compose with the lowercase letter but not the uppercase.
    is_initial_capital = (
        (prev_bytes <= ord(" "))
        & (text_bytes - ord("A") < 26)
        & (next_bytes < _FIRST_MARK_BYTE)
    )
    punct_indices = np.flatnonzero(
        (prev_bytes - ord("a") < 26)
        & ((text_bytes == ord(".")) | (text_bytes == ord(",")))
    )
    normalized = np.insert(
        text_bytes + is_initial_capital * np.uint8(ord("a") - ord("A")),
        punct_indices,
        ord(" "),
    )
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    offsets += np.searchsorted(punct_indices, offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
    )


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter to its normalized form, excluding letters that the pre-tokenizer splits on."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    pre_tokenized = (
        tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(f"a{c}a")
        )
        for c in _LETTERS
    )
    return {
        letter: pieces[0][0][1:-1]
        for letter, pieces in zip(_LETTERS, pre_tokenized)
        if len(pieces) == 1
    }


def _encode_words(
    tokenizer: Tokenizer, char_map: dict[str, str], words: Iterable[str]
) -> pa.Array:
    """Return each word's token ids. Words fully covered by ``char_map`` need no splitting and skip pre-tokenization."""
    is_mappable = frozenset(char_map).issuperset
    translation_table = str.maketrans(char_map)
    tokenize = tokenizer.model.tokenize
    encoded = [
        (
            [token.id for token in tokenize(word.translate(translation_table))]
            if is_mappable(word)
            else _encode_text(tokenizer, word)
        )
        for word in words
    ]
    ids, counts = _flatten_ids(encoded)
    return ids_to_binary_array(ids, sizes_to_offsets(counts))
