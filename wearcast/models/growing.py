"""Level-wise training of bagged regression trees on Spark, with one pass over the data per level for all trees.

Rows are cached in blocks of bounded size, with features encoded as bin indices. Each task builds label histograms by
node and bin for one block and a group of trees. The histograms are shuffled by tree and merged to select the splits.
Only the smaller of two sibling nodes is aggregated; the other's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.values import quoted
from wearcast.models.trees import (
    NODE_DTYPE,
    TOP_LEVELS,
    downcast_indices,
    compute_top_paths,
    collect_top_splits,
)
from wearcast.operators.partitions import as_matrix

# Every block shuffles a histogram for every node, so blocks are as large as task memory comfortably allows.
ROWS_PER_BLOCK = 1_000_000
_ROWS_IN_CACHE = 1 << 16
_CELLS_IN_CACHE = 1 << 15
_CELLS_SIDE_BY_SIDE = 3_500_000
_TREES_PER_TASK = 50
_HISTOGRAMS_PER_REDUCER = 50
# The sample is only used to compute bin edges, as in MLlib. The trees are trained on all rows.
_BINNING_SAMPLE_SIZE = 10_000
# Lookup table from 16 random bits to a row's bootstrap count, which is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_IN_BAG_THRESHOLD = np.uint64(int(np.searchsorted(_BOOTSTRAP_COUNTS, 1)) << 48)


def grow_forests(
    rows: DataFrame,
    features: Sequence[str],
    row_key: Sequence[str],
    n_rows: int,
    *,
    trees: int,
    depth: int,
    leaf_sizes: Sequence[int],
    bins: int,
    seed: int,
) -> tuple[list[list[np.ndarray]], int]:
    """Train one forest per leaf size and return the node arrays of each forest's trees, plus the exact row count.

    ``n_rows`` only needs to be an upper bound. All forests share the same passes over the data. Each split maximises
    the reduction in squared error of ``rul`` over all features and bins.
    """
    if trees < 1 or depth < 0 or min(leaf_sizes) < 1 or bins < 2:
        raise ValueError(
            "a forest needs a tree, two bins, a row in each leaf and a depth that is not negative"
        )
    value_cols = [
        F.col(quoted(name)).cast("double").alias(f"c{i}")
        for i, name in enumerate(["rul", *features])
    ]
    hashed_df = rows.select(
        F.xxhash64(F.lit(seed), *row_key, *value_cols).alias("lot"), *value_cols
    )
    sample = _sample_by_lowest_hash(
        hashed_df, n_rows, max(_BINNING_SAMPLE_SIZE, bins * bins)
    )
    if not len(sample):
        raise ValueError("there are no rows to train the forest on")
    borders = np.array(
        [
            _compute_bin_edges(column, bins)
            for column in as_matrix(sample.drop_columns(["lot", "c0"])).T
        ]
    )
    sc = rows.sparkSession.sparkContext
    n_blocks = _estimate_block_count(sample["lot"], n_rows)
    # Tree IDs are consecutive across all forests, ordered by forest.
    n_trees = trees * len(leaf_sizes)
    lanes = min(
        trees, _choose_tree_group_count(n_trees, n_blocks, sc.defaultParallelism)
    )
    n_reducers = min(
        n_trees,
        max(
            sc.defaultParallelism,
            math.ceil(n_trees * n_blocks / _HISTOGRAMS_PER_REDUCER),
        ),
    )
    multipliers = np.random.default_rng(seed % 2**64).integers(
        2**64, size=trees, dtype=np.uint64
    ) | np.uint64(1)

    def grow_level(
        remaining_levels: int, group: tuple[int, Iterable[dict]]
    ) -> tuple[int, dict]:
        tree_id, records = group
        return tree_id, _split_level(
            leaf_sizes[tree_id // trees], remaining_levels, records
        )

    with ExitStack() as cleanup:
        # The slices are already bytes. Serialising them again would force a copy for every task in every pass.
        blocks = _blocks(hashed_df, borders, n_blocks).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        cleanup.callback(blocks.unpersist)
        n_rows = blocks.map(lambda block_slice: len(block_slice[1])).sum()
        work = sc.parallelize(list(range(lanes)), lanes).cartesian(blocks)
        routes, level = (
            dict.fromkeys(
                range(n_trees), _build_routing_state(_init_tree_state(), bins)
            ),
            None,
        )
        for steps in range(max(depth, 1)):
            routes_bc = sc.broadcast(routes)
            cleanup.callback(routes_bc.destroy)
            histograms = work.mapPartitions(
                partial(
                    _compute_block_histograms,
                    routes_bc,
                    multipliers,
                    lanes,
                    steps,
                    bins,
                    n_rows // n_blocks,
                )
            )
            histograms = histograms.partitionBy(n_reducers, int)
            previous_level, records = level, (
                histograms if level is None else histograms.union(level)
            )
            level = records.groupByKey(n_reducers, int).map(
                partial(grow_level, depth - steps), preservesPartitioning=True
            )
            # No pass follows the last level, so skip persisting it and building its routing state.
            if steps + 1 >= depth:
                break
            # Unless the serialisers match, the union sends all histograms through a second Python worker per core.
            level = level._reserialize(histograms._jrdd_deserializer)
            cleanup.callback(level.persist(StorageLevel.DISK_ONLY).unpersist)
            routes = level.mapValues(
                lambda tree: _build_routing_state(tree, bins)
            ).collectAsMap()
            if previous_level is not None:
                previous_level.unpersist()
            if not any(len(route["summed"]) for route in routes.values()):
                break
        fitted_trees = level.mapValues(
            lambda tree: _bins_to_thresholds(tree["nodes"], borders)
        ).collectAsMap()
        level.cleanShuffleDependencies()
    return [
        [fitted_trees[offset + i] for i in range(trees)]
        for offset in range(0, n_trees, trees)
    ], n_rows


def _choose_tree_group_count(trees: int, n_blocks: int, cores: int) -> int:
    """Choose a small number of tree groups (lanes) that still fills the last wave of tasks.

    Each task loads one block and aggregates it for one lane.
    """
    waves = math.ceil(math.ceil(trees / _TREES_PER_TASK) * n_blocks / cores)
    return min(trees, waves * cores // n_blocks)


def _sample_by_lowest_hash(
    hashed_df: DataFrame, n_rows: int, sample_size: int
) -> pa.Table:
    """Return up to ``sample_size`` rows with the lowest hashes (the ``lot`` column).

    A full sort would send ``sample_size`` rows from every task to a single one. Hashes are uniform, so filtering on a
    threshold first leaves only slightly more than that in total. If too few remain, the rows are counted, as ``n_rows``
    may be a large overestimate. The fallback to a full sort is only needed if duplicate rows caused the shortfall.
    """
    if (
        threshold := 2**64 * (sample_size + sample_size // 4) // max(n_rows, 1) - 2**63
    ) < 2**63:
        sample = (
            hashed_df.filter(F.col("lot") < threshold)
            .orderBy("lot")
            .limit(sample_size)
            .toArrow()
        )
        if len(sample) == sample_size:
            return sample
        if (actual_count := hashed_df.count()) < n_rows:
            return _sample_by_lowest_hash(hashed_df, actual_count, sample_size)
    return hashed_df.orderBy("lot").limit(sample_size).toArrow()


def _estimate_block_count(lowest_hashes: pa.ChunkedArray, n_rows: int) -> int:
    """Estimate the block count for at most ``n_rows`` rows from the density of their lowest hashes.

    Duplicate rows share a hash and can bias the estimate, so at least 80% of ``n_rows`` is always assumed.
    """
    estimated_rows = (
        len(lowest_hashes) * 2**64 / (lowest_hashes[-1].as_py() + 2**63 + 1)
    )
    return math.ceil(min(max(estimated_rows, 0.8 * n_rows), n_rows) / ROWS_PER_BLOCK)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of approximately equal-frequency bins, padded with infinity for unused bins."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > bins:
        midranks = (np.cumsum(counts) - counts / 2)[1:-1]
        edges = edges[
            np.unique(
                np.searchsorted(midranks, np.arange(1, bins) * len(values) / bins)
            )
        ]
    return np.pad(edges, (0, bins - len(edges)), constant_values=np.inf)


def _blocks(hashed_df: DataFrame, borders: np.ndarray, n_blocks: int) -> RDD:
    """Bin the features and repartition the rows into one partition per block, stored as slices.

    Each slice holds the block ID, row hashes, labels and a features-by-rows matrix of bin indices. Slices are small
    so that no pass has to allocate block-sized buffers in either the JVM or the Python worker.
    """

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *columns = matrix = as_matrix(
                batch.select(range(1, batch.num_columns))
            ).T
            if not np.isfinite(labels).all() or np.isnan(matrix).any():
                raise ValueError(
                    "the forest cannot be trained on rows with a missing label or feature"
                )
            bin_ids = np.array(
                [*map(np.searchsorted, borders, columns)],
                np.min_scalar_type(borders.shape[1]),
            )
            if np.array_equal(
                uint8_labels := labels.clip(0, 255).astype(np.uint8), labels
            ):
                labels = uint8_labels
            yield pa.record_batch(
                {"piece": [pickle.dumps((batch["lot"].to_numpy(), labels, bin_ids))]}
            )

    def build_slices(block_id: int, pickled_batches: Iterable) -> Iterator[tuple]:
        if arrays := [pickle.loads(row.piece) for row in pickled_batches]:
            hashes, labels, bin_ids = (
                np.concatenate(chunks, axis=-1) for chunks in zip(*arrays)
            )
            # Rows with similar RUL take similar paths through the trees, so sorting by label reduces cache misses.
            # Small integer labels sum exactly in any order. Others need a deterministic order, so break ties by hash.
            order = (
                labels.argsort(kind="stable")
                if labels.dtype == np.uint8
                else np.lexsort((hashes, labels))
            )
            for rows in np.split(
                order, range(_ROWS_IN_CACHE, len(order), _ROWS_IN_CACHE)
            ):
                yield block_id, hashes[rows].view(np.uint64), labels[
                    rows
                ], bin_ids.take(rows, axis=1)

    return (
        hashed_df.mapInArrow(bin_batches, "piece binary")
        .repartition(n_blocks)
        .rdd.mapPartitionsWithIndex(build_slices)
    )


def _compute_block_histograms(
    routes: Broadcast,
    multipliers: np.ndarray,
    lanes: int,
    steps: int,
    bins: int,
    n_rows: int,
    work: Iterable[tuple],
) -> Iterator[tuple[int, dict]]:
    """Yield a block's in-bag row counts and label sums by feature, node and bin, for each tree in a lane."""
    if (first := next(work := iter(work), None)) is None:
        return
    lane, (block_id, *_) = first
    groups = _group_equivalent_trees(routes.value, len(multipliers), lane, lanes)
    # Consume the whole partition even if the lane is idle, otherwise Spark will not reuse the Python worker.
    _, hashes, labels, bin_ids = zip(
        *(block_slice for _, block_slice in chain([first], work))
    )
    if not groups:
        return
    active_routes = [routes.value[tree_ids[0]] for tree_ids in groups]
    n_features = len(bin_ids[0])
    top_steps = min(steps, TOP_LEVELS)
    n_nodes = np.array([len(route["summed"]) for route in active_routes])
    top_splits = collect_top_splits(active_routes, top_steps)
    # While there are few nodes, build joint histograms over pairs of features, which halves the work.
    use_pairs = steps <= TOP_LEVELS and n_nodes.max() * bins * bins <= min(
        _CELLS_IN_CACHE // 2, n_rows // 8
    )
    n_columns, width = (
        (math.ceil(n_features / 2), bins * bins) if use_pairs else (n_features, bins)
    )

    def prepare_slice(
        hashes: np.ndarray, label_stats: np.ndarray, bin_ids: np.ndarray
    ) -> tuple:
        columns = (
            bin_ids[:n_columns].astype(np.min_scalar_type(width)) * bins
            + bin_ids[-n_columns:]
            if use_pairs
            else bin_ids
        )
        paths = [
            path
            for path, _ in _iter_top_paths(
                active_routes, bin_ids, top_steps, top_splits
            )
        ]
        return paths, hashes, label_stats, np.ascontiguousarray(columns.T)

    label_stats = np.split(
        _pack_label_stats(np.concatenate(labels)), np.cumsum([*map(len, labels)])[:-1]
    )
    # With small histograms, process each slice for all trees while it is in the CPU cache, then discard its paths.
    # At deeper levels, keep the paths in memory and process the trees sequentially.
    slices = map(prepare_slice, hashes, label_stats, bin_ids)
    group_batches = [list(range(len(groups)))]
    if n_nodes.sum() * n_columns * width > _CELLS_SIDE_BY_SIDE:
        slices = list(slices)
        group_batches = [[group] for group in range(len(groups))]
    for batch in group_batches:
        buffer = np.zeros(
            (n_nodes[batch].sum(), n_columns * width), label_stats[0].dtype
        )
        histograms = [
            chunk.reshape(n_columns, -1)
            for chunk in np.split(buffer, np.cumsum(n_nodes[batch])[:-1])
        ]
        locators = [
            _make_node_locator(
                active_routes[group],
                top_splits[2][group],
                steps,
                bins,
                n_features,
                width,
            )
            for group in batch
        ]
        for paths, *row_arrays in slices:
            for group, sums, locate_nodes in zip(batch, histograms, locators):
                _accumulate_slice(
                    sums,
                    partial(locate_nodes, paths[group]),
                    multipliers[groups[group][0] % len(multipliers)],
                    *row_arrays,
                )
        for group, sums in zip(batch, histograms):
            sums = (
                _marginalize_pair_histograms(sums, n_features, bins)
                if use_pairs
                else sums.reshape(n_features, -1, bins)
            )
            packed = _pack_histograms(_unpack_label_stats(sums.swapaxes(1, 2)))
            yield from (
                (tree_id, {"block": block_id, "sums": packed})
                for tree_id in groups[group]
            )


def _accumulate_slice(
    sums: np.ndarray,
    locate_nodes: Callable,
    multiplier: np.uint64,
    hashes: np.ndarray,
    label_stats: np.ndarray,
    row_bins: np.ndarray,
) -> None:
    """Add a slice's rows to a tree's histograms in place, weighted by their bootstrap counts."""
    random_bits = hashes * multiplier
    rows, node_offsets = locate_nodes(random_bits >= _IN_BAG_THRESHOLD, row_bins)
    weighted_stats = label_stats.take(rows, mode="wrap")
    weighted_stats *= _BOOTSTRAP_COUNTS.take(
        (random_bits.take(rows, mode="wrap") >> np.uint64(48)).view(np.int64),
        mode="wrap",
    )
    for histogram, column in zip(sums, row_bins.take(rows, axis=0, mode="wrap").T):
        indices = column.astype(np.intp)
        indices += node_offsets
        np.add.at(histogram, indices, weighted_stats)


def _marginalize_pair_histograms(
    sums: np.ndarray, n_features: int, bins: int
) -> np.ndarray:
    """Reduce joint histograms of feature pairs to histograms indexed by feature, node and bin."""
    pairs = sums.reshape(len(sums), -1, bins, bins)
    return np.concatenate(
        [
            np.einsum("fnab->fna", pairs[: n_features - len(pairs)]),
            np.einsum("fnab->fnb", pairs),
        ]
    )


def _group_equivalent_trees(
    routes: dict[int, dict], forest_size: int, lane: int, lanes: int
) -> list[list[int]]:
    """Group a lane's unfinished trees by bootstrap sample and splits so far, so each group can share histograms."""
    groups = {}
    for tree_id, route in routes.items():
        if tree_id % forest_size % lanes == lane and len(route["summed"]):
            groups.setdefault(
                (tree_id % forest_size, *(array.tobytes() for array in route.values())),
                [],
            ).append(tree_id)
    return list(groups.values())


def _make_node_locator(
    route: dict,
    end_nodes: np.ndarray,
    steps: int,
    bins: int,
    n_features: int,
    width: int,
) -> Callable:
    """Build a function that returns a slice's in-bag rows in ``summed`` nodes, and those nodes' histogram offsets."""
    node_offsets = np.full(len(route["left"]), -1)
    node_offsets[route["summed"]] = np.arange(len(route["summed"])) * width
    is_summed = node_offsets >= 0
    # Keep a row if its path ends in a node that is being aggregated or that is split further.
    path_mask = (
        (is_summed[end_nodes] | (route["left"][end_nodes] != end_nodes))
        .tobytes()
        .ljust(256, b"\0")
    )
    # Bit-pack each node's left child, threshold complement and feature into one integer, so one lookup fetches all.
    # Adding a row's bin overflows the threshold field and carries into the child index exactly when the row goes right.
    bin_bits = bins.bit_length()
    feature_bits = n_features.bit_length()
    left, threshold, feature = (
        route[name].astype(np.intp) for name in ("left", "threshold", "feature")
    )
    packed_splits = (
        (((left + 1) << bin_bits) - 1 - threshold) << feature_bits
    ) + feature
    path_lookup = (packed_splits if steps > TOP_LEVELS else node_offsets)[end_nodes]

    def locate_nodes(
        path: np.ndarray, in_bag: np.ndarray, row_bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (rows,) = (
            in_bag & np.frombuffer(path.tobytes().translate(path_mask), bool)
        ).nonzero()
        current = path.take(rows, mode="wrap")
        if steps <= TOP_LEVELS:
            return rows, path_lookup.take(current, mode="wrap")
        row_offsets = rows * n_features
        for step in range(TOP_LEVELS, steps):
            current = (path_lookup if step == TOP_LEVELS else packed_splits).take(
                current, mode="wrap"
            )
            indices = current & ((1 << feature_bits) - 1)
            indices += row_offsets
            current >>= feature_bits
            current += row_bins.take(indices, mode="wrap")
            current >>= bin_bits
        (selected,) = is_summed.take(current, mode="wrap").nonzero()
        return rows.take(selected, mode="wrap"), node_offsets.take(
            current.take(selected, mode="wrap"), mode="wrap"
        )

    return locate_nodes


def _iter_top_paths(
    routes: Sequence[dict],
    bin_ids: np.ndarray,
    steps: int,
    top_splits: tuple | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tree, yield every row's path through the first ``steps`` levels and each path's end node.

    Pass ``top_splits`` to reuse the result of ``collect_top_splits``.
    """
    return compute_top_paths(top_splits or collect_top_splits(routes, steps), bin_ids)


def _pack_label_stats(labels: np.ndarray) -> np.ndarray:
    """Pack each label with a count of one into a single number, so that one scatter-add accumulates both.

    Small integer labels use the upper 32 bits of an int64. Other labels use the imaginary part of a complex number.
    """
    max_sum = int(_BOOTSTRAP_COUNTS[-1]) * max(np.abs(labels).sum(), len(labels))
    if max_sum < 2**31 and np.array_equal(packed := labels.astype(np.int64), labels):
        packed <<= 32
        packed += 1
        return packed
    return 1 + 1j * labels


def _unpack_label_stats(label_stats: np.ndarray) -> np.ndarray:
    """Unpack statistics aggregated by feature, bin and node into counts and label sums for each feature."""
    is_complex = np.iscomplexobj(label_stats)
    sums = np.empty((2, *label_stats.shape), float if is_complex else np.int32)
    sums[0], sums[1] = (
        (label_stats.real, label_stats.imag)
        if is_complex
        else (label_stats, label_stats >> 32)
    )
    return sums.swapaxes(0, 1)


def _split_level(
    leaf_size: int, remaining_levels: int, records: Iterable[dict]
) -> dict:
    """Grow a tree by one level, given its current state and the histograms from all blocks."""
    tree = next((record for record in records if "nodes" in record), _init_tree_state())
    blocks = sorted(
        (record for record in records if "block" in record), key=itemgetter("block")
    )
    if not blocks:
        return tree
    nodes = tree["nodes"].copy()
    node_ids = tree["summed"]
    merged_sums = _unpack_histograms(blocks[0]["sums"]).astype(float)
    for record in blocks[1:]:
        merged_sums += _unpack_histograms(record["sums"])
    sums_by_side = [merged_sums]
    if len(nodes) == 1:
        nodes["value"] = merged_sums[0, 1].sum() / max(merged_sums[0, 0].sum(), 1)
    else:
        node_ids = np.concatenate(
            [node_ids, np.where(node_ids % 2, node_ids + 1, node_ids - 1)]
        )
        sums_by_side.append(_unpack_histograms(tree["sums"]) - merged_sums)

    feature, best_sums = (
        np.concatenate(chunks, axis=-1)
        for chunks in zip(*(_select_best_features(s, leaf_size) for s in sums_by_side))
    )
    gains = _compute_split_gains(best_sums[None], leaf_size)[:, 0]
    to_split = np.flatnonzero((gains.max(axis=0) > 0) & (remaining_levels > 0))
    feature = feature[to_split]
    split_bin = gains.argmax(axis=0)[to_split]
    left = len(nodes) + 2 * np.arange(len(to_split))
    gain = gains[split_bin, to_split]
    for name, value in (
        ("feature", feature),
        ("threshold", split_bin),
        ("left", left),
        ("gain", gain),
    ):
        nodes[name][node_ids[to_split]] = value

    best_sums = np.ascontiguousarray(best_sums.take(to_split, axis=2).swapaxes(1, 2))
    left_mask = np.arange(best_sums.shape[2]) <= split_bin[:, None]
    child_counts, label_sums = (
        best_sums[:, :, None] * np.stack([left_mask, ~left_mask], axis=1)
    ).sum(axis=3)
    can_grow = (child_counts.max(axis=1) >= 2 * leaf_size) & (remaining_levels > 1)
    side, position = np.divmod(to_split[can_grow], merged_sums.shape[3])
    parent_sums = [
        sums.take(position[side == i], axis=3, mode="wrap")
        for i, sums in enumerate(sums_by_side)
    ]
    return {
        "nodes": np.concatenate(
            [nodes, _leaves(len(nodes), (label_sums / child_counts).ravel())]
        ),
        "summed": (left + child_counts.argmin(axis=1))[can_grow],
        "sums": _pack_histograms(np.concatenate(parent_sums, axis=3)),
    }


def _select_best_features(
    sums: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature with the highest split gain for each node, along with that feature's histogram."""
    batch_size = max(_CELLS_IN_CACHE // sums[0].size, 1)
    gains = [
        _compute_split_gains(sums[start : start + batch_size], leaf_size).max(axis=0)
        for start in range(0, len(sums), batch_size)
    ]
    feature = np.concatenate(gains).argmax(axis=0)
    return feature, sums[feature, :, :, np.arange(len(feature))].transpose(1, 2, 0)


def _compute_split_gains(sums: np.ndarray, leaf_size: int) -> np.ndarray:
    """Compute the squared error reduction from splitting after each bin, indexed by bin, feature and node."""
    cumulative = sums.transpose(2, 1, 0, 3).copy()
    # Vectorising across nodes is several times faster than ``cumsum``, which processes one node at a time.
    for previous, current in pairwise(cumulative):
        current += previous
    (n_left, y_left), (n, y) = cumulative.swapaxes(0, 1), cumulative[-1]
    n_right = n - n_left
    gain = (y_left * n - y * n_left) ** 2 / np.maximum(n_left * n_right * n, 1)
    gain *= np.minimum(n_left, n_right) >= leaf_size
    return gain


def _init_tree_state() -> dict:
    """Return a tree's initial training state: its ``nodes`` and the node IDs to aggregate next (``summed``).

    Below the root, the state also holds the histograms of those nodes' parents (``sums``).
    """
    return {"nodes": _leaves(0, np.zeros(1)), "summed": np.zeros(1, int)}


def _leaves(first: int, values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["left"], nodes["threshold"], nodes["value"] = (
        first + np.arange(len(values)),
        np.inf,
        values,
    )
    return nodes


def _build_routing_state(tree: dict, bins: int) -> dict:
    """Extract the minimal tree state that tasks need to route rows to nodes."""
    nodes = tree["nodes"]
    split_bin = np.minimum(nodes["threshold"], bins).astype(np.min_scalar_type(bins))
    feature = downcast_indices(nodes["feature"])
    left = downcast_indices(nodes["left"])
    return {
        "feature": feature,
        "threshold": split_bin,
        "left": left,
        "summed": downcast_indices(tree["summed"]),
    }


def _bins_to_thresholds(nodes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Return a copy of the nodes with split thresholds converted from bin indices to feature values."""
    nodes, is_split = nodes.copy(), np.isfinite(nodes["threshold"])
    nodes["threshold"][is_split] = borders[
        nodes["feature"][is_split], nodes["threshold"][is_split].astype(int)
    ]
    return nodes


def _pack_histograms(sums: np.ndarray) -> tuple:
    """Compress histograms losslessly. Empty cells take one bit, and most others two bytes.

    Integer label sums are stored as zigzag-encoded residuals from the count times the node's mean.
    """
    with np.errstate(invalid="ignore"):
        int_sums = sums.astype(np.int32, copy=False)
    is_integral = int_sums is sums or np.array_equal(int_sums, sums)
    counts, label_sums = (int_sums if is_integral else sums).swapaxes(0, 1)
    indices = np.flatnonzero(nonzero_mask := (counts != 0) | (label_sums != 0))
    packed_counts = (
        nonzero_mask.shape,
        np.packbits(nonzero_mask),
        _encode_uint8(counts.take(indices, mode="wrap").astype(np.int64)),
    )
    if not is_integral:
        return *packed_counts, label_sums.take(indices, mode="wrap"), None
    means = np.rint(
        label_sums[0].sum(axis=0) / np.maximum(counts[0].sum(axis=0), 1)
    ).astype(np.int32)
    residuals = (label_sums - counts * means).take(indices, mode="wrap")
    return (
        *packed_counts,
        _encode_uint8(((residuals << 1) ^ (residuals >> 31)).view(np.uint32)),
        means,
    )


def _unpack_histograms(packed: tuple) -> np.ndarray:
    shape, nonzero_bitmap, encoded_counts, encoded_sums, means = packed
    indices = np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))
    counts, label_sums = sums = np.zeros(
        (2, *shape), float if means is None else np.int32
    )
    counts.ravel()[indices] = _decode_uint8(*encoded_counts, sums.dtype)
    if means is None:
        label_sums.ravel()[indices] = encoded_sums
    else:
        zigzag = _decode_uint8(*encoded_sums, np.uint32)
        label_sums.ravel()[indices] = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int32)
        label_sums += counts * means
    return sums.swapaxes(0, 1)


def _encode_uint8(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as one byte each. The sentinel 255 refers to the next entry of an overflow array."""
    return np.minimum(values, 255).astype(np.uint8), downcast_indices(
        values.take(np.flatnonzero(values >= 255))
    )


def _decode_uint8(
    encoded: np.ndarray, overflow: np.ndarray, kind: np.dtype
) -> np.ndarray:
    values = encoded.astype(kind)
    values[np.flatnonzero(encoded == 255)] = overflow.astype(kind)
    return values
