"""Arrow and NumPy helpers for batches of text: size-bounded slicing, word splitting and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Processing a slice uses tens of bytes per byte of text, so this limit bounds task memory.
SLICE_BYTES = 1 << 21

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def compute_slice_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) slices totalling at most ``max_size``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
            start + 1,
        )
        yield start, stop
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in slices of bounded byte size and row count. Nulls become empty strings."""
    texts = texts.fill_null("")
    for start, stop in compute_slice_bounds(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 512, max_bytes
    ):
        yield texts[start:stop]


def iter_row_and_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slice each batch by the size of its ``text`` column and yield (rows, texts) pairs."""
    for batch in batches:
        start = 0
        for texts in iter_text_slices(batch["text"], max_bytes):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    pending = None
    for batch in batches:
        if batch.num_rows:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            last_key_start = find_run_starts(batch[key].to_numpy())[-1]
            pending = batch.slice(last_key_start)
            if last_key_start:
                yield batch.slice(0, last_key_start)
    if pending is not None:
        yield pending


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_GOLDEN_RATIO)
    return values ^ (values >> np.uint64(29))


class Words:
    """A flattened array of the words in a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        raw_offsets = sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
        self.flat = tokens.filter(pa.array(is_nonempty))
        self.offsets = raw_offsets - np.searchsorted(
            np.flatnonzero(~is_nonempty), raw_offsets
        )
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def spelled(self, starts: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
        """Return each n-gram as UTF-8 bytes, with words joined by single spaces. Sizes must be at least 1."""
        all_words = pa.LargeListArray.from_arrays(
            [0, len(self.flat)], self.flat.cast(pa.large_binary())
        )
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        byte_offsets = sizes_to_offsets(pc.binary_length(self.flat).to_numpy() + 1)
        return (
            joined[a:b]
            for a, b in zip(
                byte_offsets[starts].tolist(),
                (byte_offsets[starts + sizes] - 1).tolist(),
            )
        )


def hash_words(vocabulary: pa.Array, indices: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each word, given the output of ``Words.vocabulary``."""
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[indices]


class RunHasher:
    """Polynomial rolling hash that uses prefix sums over word hashes to hash any n-gram in constant time."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64))

        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * compute_powers(_GOLDEN_RATIO))]
        )
        self._inverse_powers = compute_powers(pow(_GOLDEN_RATIO, -1, 1 << 64))

    def at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the n-grams with the given start indices and sizes."""
        return mix64(
            (self._sums[starts + sizes] - self._sums[starts])
            * self._inverse_powers[starts]
        )

    def every(self, size: int) -> np.ndarray:
        """Return the hash of every sliding window of ``size`` words."""
        window_sums = self._sums[size:] - self._sums[:-size]
        return mix64(window_sums * self._inverse_powers[: len(window_sums)])
