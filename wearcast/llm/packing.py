"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) tracks the number of open bins (sequences) at
each fill level. Each piece is assigned to the level that minimises the sum of the squared counts. This keeps a few
bins open at every level, so most later pieces find an exact fit.

No algorithm packs every length distribution well: pieces of 1,100 tokens leave nearly half of 2,048 empty. When a
large group of duplicates makes such a length common, just enough pieces are split afterwards to fill the gaps.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.batches import sizes_to_offsets, concat_ranges
from wearcast.llm.frames import (
    broadcast_if_small,
    restore_passthrough_columns,
    alias_passthrough_columns,
    stored,
)
from wearcast.llm.tokens import END_ID, ID_TYPE, Encoder, ids_to_binary_array

SEQUENCE_LENGTH = 2048
PIECES_PER_BUCKET = 8192
MAX_PADDING_RATIO = 0.01

_NO_WINDOW = 1 << 30


def chunk_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into full-length pieces and a remainder.

    Returns doc_id, ``start`` within the document, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit). Null or empty text produces one piece containing the end id. Each row is treated as a document, even
    if its doc_id is null or duplicated. Other columns are ignored.
    """
    encoder = Encoder(documents.sparkSession, tokenizer_file, end_id)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, token_counts in encoder.encode(batches):
            n_pieces = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
            starts = concat_ranges(np.zeros_like(token_counts), n_pieces) * capacity
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
            }
            yield pa.record_batch(
                columns
                | {
                    "doc_tokens": token_counts[row_indices],
                    "ids": ids_to_binary_array(ids, sizes_to_offsets(lengths)),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_lane: int = PIECES_PER_BUCKET,
    max_padding_ratio: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Pieces are hash-partitioned into buckets of about ``pieces_per_lane``, each packed independently in hash order.
    No source or long document can skew a bucket, and the result does not depend on the input partitioning.
    Packing uses only the lengths; the assignments are joined back to the materialised pieces afterwards.

    Each bucket ends up with at most ``max_padding_ratio`` padding positions per token, or with the minimum number
    of sequences that can hold its tokens. A piece split to achieve this produces one row per part, with its own
    ``start``, ``length`` and ``ids``. Pass ``math.inf`` to disable splitting.

    Sequence ids are unique but not consecutive. Duplicate rows are each packed, ties between fill levels go to the
    fullest bin, and empty input gives empty output. Other columns pass through unless an output column has the
    same name.
    """
    df = alias_passthrough_columns(pieces, "doc_id", "start", "length", "ids")
    key_columns = {
        "piece": F.monotonically_increasing_id(),
        "turn": F.xxhash64("doc_id", "start", "length"),
        "tie": F.xxhash64(*(F.col(name).cast("string") for name in df.columns)),
    }
    df = stored(df.withColumns(key_columns), "pieces")
    n_buckets = max(math.ceil(df.count() / pieces_per_lane), 1)
    bucketed = df.select(
        *key_columns, "length", F.pmod("turn", F.lit(n_buckets)).alias("lane")
    )

    def assign_sequences(bucket: pa.Table) -> pa.Table:
        order = np.lexsort((bucket["tie"].to_numpy(), bucket["turn"].to_numpy()))
        lengths = bucket["length"].to_numpy()[order]
        initial_packing = _pack_bucket(lengths, capacity)
        piece_indices, part_starts, part_lengths, bin_ids, offsets = (
            split_to_reduce_padding(
                lengths, *initial_packing, capacity, max_padding_ratio
            )
        )
        parts = {
            "piece": bucket["piece"].take(order[piece_indices]),
            "skipped": part_starts,
            "taken": part_lengths,
        }
        return pa.table(
            parts
            | {
                "sequence_id": (bucket["lane"][0].as_py() << 32) + bin_ids,
                "offset": offsets,
            }
        )

    schema = "piece long, skipped long, taken long, sequence_id long, offset long"
    assignments = stored(
        bucketed.groupBy("lane").applyInArrow(assign_sequences, schema), "places"
    )
    part_start = F.col("skipped")
    part_length = F.col("taken")
    ids = F.substring(
        "ids", part_start * ID_TYPE.itemsize + 1, part_length * ID_TYPE.itemsize
    )
    packed = df.join(broadcast_if_small(assignments), "piece")
    packed = packed.withColumns(
        {"start": F.col("start") + part_start, "length": part_length, "ids": ids}
    )
    return restore_passthrough_columns(packed, pieces, "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the start ``offsets`` of its pieces, and the padded ``ids``.

    A sequence whose length is a power of two already has a shape that batches well, and is not padded.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids, capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    output_ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        output_ids.alias("ids"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to bins in input order. Returns each piece's bin id and its offset within the bin."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece must have 1 to {capacity} ids")
    # Empty and full bins are not open, so the counts at levels 0 and ``capacity`` stay 0.
    level_counts = np.zeros(capacity + 1, np.int32)
    open_bins: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        candidate_counts = level_counts[: capacity - length + 1]
        cost_deltas = np.where(
            candidate_counts > 0,
            2 * (level_counts[length:] - candidate_counts) + 2,
            _NO_WINDOW,
        )
        cost_deltas[0] = 2 * level_counts[length] + 1
        cost_deltas[-1] -= 1
        level = len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())
        if level:
            bin_id = open_bins[level].pop()
            level_counts[level] -= 1
        else:
            bin_id, n_bins = n_bins, n_bins + 1
        if level + length < capacity:
            open_bins[level + length].append(bin_id)
            level_counts[level + length] += 1
        bin_ids.append(bin_id)
        offsets.append(level)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def split_to_reduce_padding(
    lengths: np.ndarray,
    bin_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    max_padding_ratio: float,
) -> np.ndarray:
    """Redistribute pieces from the emptiest bins into the largest gaps of the others until padding is low enough.

    Returns an array with one column per part: piece index, start within the piece, length, bin id and bin offset.
    """
    fill_levels = np.bincount(bin_ids, lengths).astype(np.int64)
    min_bins = fill_levels.sum() / capacity
    n_retained = max(
        math.ceil(min_bins),
        math.floor(min(min_bins * (1 + max_padding_ratio), len(fill_levels))),
    )
    dropped_bins, retained_bins = np.split(
        np.argsort(fill_levels, kind="stable"), [len(fill_levels) - n_retained]
    )
    is_moved = np.isin(bin_ids, dropped_bins)
    unmoved = np.stack(
        [np.arange(len(lengths)), np.zeros_like(lengths), lengths, bin_ids, offsets]
    )[:, ~is_moved]

    # Compute cumulative offsets for the moved pieces and for the gaps, then split at every piece or gap boundary.
    piece_starts = sizes_to_offsets(lengths[is_moved])
    gap_starts = sizes_to_offsets(capacity - fill_levels[retained_bins])
    boundaries = np.union1d(piece_starts, gap_starts[gap_starts < piece_starts[-1]])
    piece_indices, gap_indices = (
        np.searchsorted(starts, boundaries[:-1], "right") - 1
        for starts in (piece_starts, gap_starts)
    )
    offsets_in_piece = boundaries[:-1] - piece_starts[piece_indices]
    offsets_in_gap = boundaries[:-1] - gap_starts[gap_indices]
    moved = np.stack(
        [
            np.flatnonzero(is_moved)[piece_indices],
            offsets_in_piece,
            np.diff(boundaries),
            retained_bins[gap_indices],
            fill_levels[retained_bins[gap_indices]] + offsets_in_gap,
        ]
    )
    return np.hstack([unmoved, moved])


def _pack_bucket(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack a bucket's pieces in input order, then repack the bins that remain partially filled.

    The second pass takes their pieces longest first, and its result is used only if it needs fewer bins.
    """
    bin_ids, offsets = pack_sum_of_squares(lengths, capacity)
    is_open = np.bincount(bin_ids, lengths) < capacity
    repack_indices = np.flatnonzero(is_open[bin_ids])
    repack_indices = repack_indices[np.argsort(-lengths[repack_indices], kind="stable")]
    new_bin_ids, new_offsets = pack_sum_of_squares(lengths[repack_indices], capacity)
    if new_bin_ids.max(initial=0) + 1 < is_open.sum():
        bin_ids[repack_indices], offsets[repack_indices] = (
            len(is_open) + new_bin_ids,
            new_offsets,
        )
    return np.unique(bin_ids, return_inverse=True)[1], offsets
