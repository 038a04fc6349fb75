"""Near-duplicate detection using SimHash and an anchor-point similarity join (Afrati et al., 2014).

Anchors are the codewords of a covering code. Every value has a home anchor within the covering radius, so any value
within Hamming distance ``t`` of it is within radius + ``t`` of that anchor. Each fingerprint is replicated to all
anchors in that range, and each anchor compares its home fingerprints with all the fingerprints it receives.

A code over all 64 bits would need about 130,000 replicas per fingerprint at distance 4, so each half is covered
separately: fingerprints within 4 bits differ by at most 2 in the low half or at most 1 in the high half. The code
is the 32-bit Hamming code, i.e. the words whose set-bit positions XOR to zero. It has covering radius 1 and
2**27 anchors, and needs about 190 replicas of 17 bytes each. The join has no false negatives.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.batches import (
    Words,
    concat_ranges,
    find_run_starts,
    compute_slice_bounds,
    iter_text_slices,
    rebatch_by_key,
)
from wearcast.llm.components import EDGE_SCHEMA, find_component_roots, contract_edges
from wearcast.llm.frames import (
    broadcast_if_small,
    filter_and_deduplicate,
    row_key,
    stored,
)
from wearcast.operators.joins import lookup_join
from wearcast.operators.partitions import repartition_for_compute

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 4096

_HASH_SEED = 42
_HALF_BITS = 32
_MAX_SUPPORTED_DISTANCE = 7
# Skew detection only counts halves shared by more fingerprints than this. The rest add a bounded load per anchor.
_HALF_SKEW_THRESHOLD = 8
_COMPARISONS_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per document: ``document`` (row key), doc_id, ``fingerprint``, ``first`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest doc_id in
    the connected component, and ``first`` is that document's row key. Fingerprints are deduplicated before the join,
    and anchors that receive more than ``tile_side`` fingerprints are split across tasks.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_size`` words forms one
    shingle. Null, empty and blank texts get fingerprint 0 and are matched normally. Duplicate rows are preserved,
    and null doc_ids sort last. Empty input returns no rows. Other columns are ignored.
    """
    if shingle_size < 1 or not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {_MAX_SUPPORTED_DISTANCE}"
        )

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    compute_fingerprints(chunk, shingle_size)
                    for chunk in iter_text_slices(texts)
                ]
            )
        )

    hashed_df = documents.select(
        row_key().alias("document"),
        fingerprint(F.col("text").cast("string")).alias("fingerprint"),
    )
    hashed_df = stored(hashed_df, "fingerprints")
    sort_key = F.struct(F.col("document.id").isNull().alias("is_unnamed"), "document")
    nodes = hashed_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
    )
    nodes = stored(nodes, "distinct-fingerprints")

    roots = find_component_roots(
        link_fingerprints(nodes.select("fingerprint"), max_distance, tile_side)
    )
    nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = nodes.withColumn("root", F.coalesce("parent", "fingerprint"))
    groups = nodes.groupBy("root").agg(
        F.min("first")["document"].alias("first"), F.sum("n_rows").alias("n_rows")
    )
    duplicate_groups = groups.filter("n_rows > 1").drop("n_rows")
    members = lookup_join(
        nodes.select("fingerprint", "root"), duplicate_groups, ["root"], ["fingerprint"]
    ).drop("root")
    return (
        lookup_join(hashed_df, members, ["fingerprint"], ["document"], "left")
        .withColumn("first", F.coalesce("first", "document"))
        .selectExpr(
            "document",
            "document.id AS doc_id",
            "fingerprint",
            "first",
            "first.id AS component_id",
        )
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one copy of the first document in each ``find_near_duplicate_groups`` group, with all columns unchanged."""
    return filter_and_deduplicate(
        documents, groups.withColumn("stays", F.col("document") == F.col("first"))
    )


def compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute each text's SimHash: the bitwise strict majority of its shingles' XXH64 hashes, as a signed integer."""
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingles = words.spelled(
        concat_ranges(words.offsets[:-1], n_shingles),
        np.minimum(words.counts, shingle_size)[text_indices],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        "<u8",
        len(text_indices),
    )

    # Building a histogram per byte and converting it to bit counts takes 8 passes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return edges spanning the exact connected components of fingerprints within Hamming distance ``max_distance``.

    Skewed anchors are salted into a grid of tiles. Home fingerprints hash to a row and all fingerprints to a column,
    so every pair still shares a tile. Tasks emit spanning stars rather than all matching pairs.
    """
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    half_values = [
        F.pmod("fingerprint", F.lit(1 << _HALF_BITS)),
        F.shiftrightunsigned("fingerprint", _HALF_BITS),
    ]
    halves = F.posexplode(F.array(*half_values[: len(thresholds)])).alias(
        "half", "value"
    )

    frequent_halves = (
        distinct_df.select(halves)
        .groupBy("half", "value")
        .count()
        .filter(F.col("count") > _HALF_SKEW_THRESHOLD)
    )
    grid_sizes = (
        _replicate_to_anchors(frequent_halves, thresholds)
        .groupBy("anchor")
        .agg(
            F.ceil(F.sum(F.when(F.col("is_home"), F.col("count"))) / tile_side).alias(
                "n_rows"
            ),
            F.ceil(F.sum("count") / tile_side).alias("n_columns"),
        )
        .filter("n_columns > 1")
        .fillna(1)
    )
    replicas = _replicate_to_anchors(
        repartition_for_compute(distinct_df, "fingerprint").select(
            "fingerprint", halves
        ),
        thresholds,
    )
    replicas = replicas.join(
        broadcast_if_small(stored(grid_sizes, "crowded-anchors")), "anchor", "left"
    )

    width = F.col("n_columns")
    row_start = F.pmod(F.hash("fingerprint"), "n_rows") * width
    column = F.pmod(F.xxhash64("fingerprint"), width)
    column_tiles = F.sequence(column, F.col("n_rows") * width - 1, width)
    row_tiles = F.sequence(row_start, row_start + width - 1)
    tiles = F.when(width.isNull(), F.array(F.lit(0))).when(
        F.col("is_home"), F.array_union(column_tiles, row_tiles)
    )
    in_home_row = width.isNull() | F.col("tile").between(
        row_start, row_start + width - 1
    )
    cells = replicas.withColumn(
        "tile", F.explode(tiles.otherwise(column_tiles))
    ).select(
        (F.shiftleft("tile", _HALF_BITS + 1) + F.col("anchor")).alias("cell"),
        (F.col("is_home") & in_home_row).alias("is_home"),
        "fingerprint",
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(
        partial(_compare_in_cells, max_distance=max_distance), EDGE_SCHEMA
    )


def _replicate_to_anchors(halves: DataFrame, thresholds: list[int]) -> DataFrame:
    """Replicate each (half, value) row to every ``anchor`` in range, flagging the nearest with ``is_home``."""
    flip_masks = F.from_json(
        F.lit(json.dumps([_build_flip_masks(1 + t) for t in thresholds])),
        "array<array<array<long>>>",
    )
    replicas = halves.select(
        "*",
        F.posexplode(flip_masks[F.col("half")][_syndrome(F.col("value"))]).alias(
            "rank", "flip"
        ),
    )
    anchor = F.shiftleft(F.col("half").cast("long"), _HALF_BITS) + F.col(
        "value"
    ).bitwiseXOR(F.col("flip"))
    return replicas.withColumns({"anchor": anchor, "is_home": F.col("rank") == 0})


def _syndrome(value: Column) -> Column:
    """Return the XOR of the set-bit positions in a 32-bit half. Anchors are the values with syndrome 0."""
    parity_masks = [
        sum(1 << position for position in range(_HALF_BITS) if position >> bit & 1)
        for bit in range(5)
    ]
    return reduce(
        add,
        (
            F.bit_count(value.bitwiseAND(mask)) % 2 * (1 << bit)
            for bit, mask in enumerate(parity_masks)
        ),
    )


def _build_flip_masks(max_flips: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to ``max_flips`` bits that yield an anchor, fewest bits first."""
    masks_by_syndrome = [[] for _ in range(_HALF_BITS)]
    for n_bits in range(max_flips + 1):
        for positions in combinations(range(_HALF_BITS), n_bits):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return masks_by_syndrome


def _compare_in_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def iter_matching_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        fingerprints = batch["fingerprint"].to_numpy()
        bounds = np.append(find_run_starts(batch["cell"].to_numpy()), len(fingerprints))
        home_indices = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
        cell_indices = np.searchsorted(bounds, home_indices, "right") - 1
        starts = bounds[cell_indices]
        sizes = bounds[cell_indices + 1] - bounds[cell_indices]
        for lo, hi in compute_slice_bounds(sizes, _COMPARISONS_PER_BATCH):
            left = np.repeat(fingerprints[home_indices[lo:hi]], sizes[lo:hi])
            right = fingerprints[concat_ranges(starts[lo:hi], sizes[lo:hi])]
            # A matching pair appears at both home anchors, so only emit it at the larger fingerprint's anchor.
            is_match = (left > right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield np.stack([left[is_match], right[is_match]])

    return contract_edges(
        pairs
        for batch in rebatch_by_key(batches, "cell")
        for pairs in iter_matching_pairs(batch)
    )
