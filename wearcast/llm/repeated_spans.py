"""Remove long repeated spans by compacting the corpus's de Bruijn graph.

Each n-gram of ``window`` words is an edge from the node for its first ``window - 1`` words to the node for its
last, and each document is a walk. An edge is repeated if it is traversed more than once. It branches if its
occurrences do not all have the same predecessor and successor edges.

1. Find repeated edges, coarse to fine. Consecutive edges with the same minimizer (the minimum hash among their
   shorter n-grams) are grouped into one segment. Equal edges have equal minimizers, so a unique minimizer rules
   out its whole segment, and segments are repeated and nonbranching if all that share their minimizer have the
   same words and context. Only unresolved segments are rechecked with longer minimizers, and finally edge by edge.
   Each check is an aggregate joined back to the locations, so no task collects all occurrences of a span.
2. Merge adjacent nonbranching segments in each document into maximal paths. Branching edges stay separate. Path
   boundaries depend only on the graph, so they are the same for every occurrence.
3. Verify each occurrence against the source text, and count it only if another has the same words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.batches import (
    RunHasher,
    Words,
    concat_ranges,
    iter_row_and_text_slices,
    find_run_starts,
    mix64,
    hash_words,
)
from wearcast.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    stored,
)
from wearcast.operators.partitions import repartition_for_compute

WINDOW_WORDS = 35

# Location of a run of edges: document key, row number within that key, first word index and edge count.
_LOCATION_COLUMNS = ("doc", "copy", "first", "n_edges")
_LOCATION_SCHEMA = "doc long, copy int, first long, n_edges long"
_SPAN_REMOVAL_SCHEMA = (
    "struct<text string, spans array<struct<first long, n_words long>>>"
)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_spans(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and
    all occurrences are removed. The remaining text keeps its spacing. Every row is returned, with ``removed_spans``
    (first word, word count) and ``n_removed`` added. ``finish`` can narrow the result before it is materialised.

    Null, empty and short texts are unchanged. Each row is a separate document, even if its doc_id is null or
    duplicated, so duplicate rows count as repeats of each other. Empty input gives empty output. Other columns
    pass through unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("window must be positive")
    keyed = alias_passthrough_columns(documents, "doc_id", "text").withColumn(
        "text", F.col("text").cast("string")
    )
    keyed = keyed.withColumn(
        "doc",
        F.coalesce(F.col("doc_id").try_cast("long"), F.xxhash64("doc_id", "text")),
    )
    # Shuffle the texts only once. Partitions that do not fit in memory are reread from the same shuffle output.
    texts = repartition_for_compute(keyed, "doc").withColumn(
        "copy", F.row_number().over(Window.partitionBy("doc").orderBy("text"))
    )
    texts.persist(StorageLevel.MEMORY_ONLY)
    try:
        paths = _merge_adjacent_segments(
            _find_repeated_edges(texts.select("doc", "copy", "text"), window)
        )
        verified = _verify_repeated_runs(
            _attach_runs(texts.select("doc", "copy", "text"), paths), window
        )
        cleaned = _remove_runs(
            _attach_runs(texts, repartition_for_compute(verified, "doc"), "left"),
            window,
        )
        result = finish(
            restore_passthrough_columns(
                cleaned, documents, "text", "removed_spans", "n_removed"
            )
        )
        return stored(alias_passthrough_columns(result), "without-repeats").toDF(
            *result.columns
        )
    finally:
        texts.unpersist()


def _find_repeated_edges(texts: DataFrame, window: int) -> DataFrame:
    """Return the locations of all repeated edges, as nonbranching segments and single edges flagged ``branch``."""
    full_text_run = F.struct(
        F.lit(0).cast("long").alias("first"), F.lit(1 << 40).alias("n_edges")
    )
    unresolved = texts.withColumn("runs", F.array(full_text_run))
    resolved = []
    for seed_words in sorted({max(window // 3, 1), window - window // 6, window}):
        schema = f"{_LOCATION_SCHEMA}, key long, reading long"
        segments = unresolved.mapInArrow(
            partial(_segment_by_minimizer, window=window, seed_words=seed_words), schema
        )
        key_stats = segments.groupBy("key").agg(
            F.count("*").alias("n_places"),
            (F.min("reading") != F.max("reading")).alias("branch"),
        )
        key_stats = stored(
            key_stats.filter("n_places > 1").drop("n_places"), "repeated-keys"
        )
        repeated = stored(
            segments.join(key_stats, "key").select(*_LOCATION_COLUMNS, "branch"),
            "repeated-stretches",
        )
        resolved.append(
            repeated if seed_words == window else repeated.filter("NOT branch")
        )
        unresolved = _attach_runs(
            texts, repartition_for_compute(repeated.filter("branch"), "doc")
        )
    return reduce(DataFrame.unionByName, resolved)


def _merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Merge adjacent nonbranching segments into maximal paths."""
    doc_window = Window.partitionBy("doc", "copy").orderBy("first")
    previous_end = F.lag(
        F.when(~F.col("branch"), F.col("first") + F.col("n_edges"))
    ).over(doc_window)
    return (
        repartition_for_compute(segments, "doc")
        .withColumn(
            "begins_path", F.col("branch") | ~F.col("first").eqNullSafe(previous_end)
        )
        .withColumn(
            "path",
            F.count_if("begins_path").over(
                doc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("doc", "copy", "path")
        .agg(F.min("first").alias("first"), F.sum("n_edges").alias("n_edges"))
    )


def _verify_repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs whose source words have the same SHA-256 digest (first 128 bits) as another run's."""

    def hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_row_and_text_slices(batches):
            words = Words(batch_texts)
            row_indices, run_starts, n_edges = _flatten_runs(batch)
            span_bytes = words.spelled(
                words.offsets[row_indices] + run_starts, n_edges + window - 1
            )
            digests = pa.array(
                [hashlib.sha256(span).digest()[:16] for span in span_bytes], pa.binary()
            )
            yield _build_location_batch(
                batch, row_indices, first=run_starts, n_edges=n_edges, digest=digests
            )

    spans = stored(
        texts.mapInArrow(hash_runs, f"{_LOCATION_SCHEMA}, digest binary"), "paths"
    )
    duplicate_digests = stored(
        spans.groupBy("digest").count().filter("count > 1").select("digest"),
        "confirmed-paths",
    )
    return spans.join(duplicate_digests, "digest", "left_semi")


def _remove_runs(texts: DataFrame, window: int) -> DataFrame:
    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_runs_udf(
        texts: pa.Array, run_starts: pa.Array, n_edges: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (texts, run_starts, n_edges)
            )
        )
        results = [
            (
                {}
                if text is None
                else _remove_word_ranges(text, starts, starts + n + window - 1)
            )
            for text, starts, n in rows
        ]
        span_type = pa.struct({"first": pa.int64(), "n_words": pa.int64()})
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    text_to_clean = F.when(F.size("runs") > 0, F.col("text"))
    return (
        texts.withColumn(
            "cut", remove_runs_udf(text_to_clean, "runs.first", "runs.n_edges")
        )
        .withColumns(
            {
                "text": F.coalesce("cut.text", "text"),
                "removed_spans": F.coalesce("cut.spans", F.array()),
            }
        )
        .withColumn(
            "n_removed",
            F.aggregate(
                "removed_spans.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
        )
    )


def _remove_word_ranges(text: str, starts: np.ndarray, stops: np.ndarray) -> dict:
    """Remove sorted, possibly overlapping word ranges from a text, along with their trailing whitespace."""
    group_starts = np.flatnonzero(np.append(True, starts[1:] > stops[:-1]))
    starts, stops = starts[group_starts], np.maximum.reduceat(stops, group_starts)
    text_bytes = text.encode()
    byte_values = np.frombuffer(b" " + text_bytes, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text_bytes)
    )
    cleaned_bytes = b"".join(
        text_bytes[start:stop]
        for start, stop in zip(
            [0, *word_offsets[stops]], [*word_offsets[starts], len(text_bytes)]
        )
    )
    return {
        "text": cleaned_bytes.decode(),
        "spans": list(zip(starts.tolist(), (stops - starts).tolist())),
    }


def _attach_runs(
    texts: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each text to its locations as a sorted ``runs`` array, whose size is bounded by the text's word count."""
    runs = locations.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("first", "n_edges", "copy"))).alias("runs")
    )
    joined = texts.join(runs.hint("shuffle_hash"), "doc", how)
    return joined.withColumn(
        "runs", F.filter("runs", lambda run: run["copy"] == F.col("copy"))
    )


def _segment_by_minimizer(
    batches: Iterable[pa.RecordBatch], window: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Split each row's runs into segments of consecutive edges that share a minimizer.

    ``key`` is the minimizer. ``reading`` is a hash of the segment's words plus one word of context on each side.
    """
    for batch, texts in iter_row_and_text_slices(batches):
        words = Words(texts)
        row_indices, run_starts, n_edges = _flatten_runs(batch)
        n_edges = np.clip(
            words.counts[row_indices] - window + 1 - run_starts, 0, n_edges
        )
        edges = concat_ranges(words.offsets[row_indices] + run_starts, n_edges)
        if not len(edges):
            continue
        word_hashes = hash_words(*words.vocabulary())
        hasher = RunHasher(word_hashes)
        seed_hashes = hasher.every(seed_words)
        minimizer_indices = _sliding_argmin(seed_hashes, window - seed_words + 1)[edges]

        group_starts = find_run_starts(minimizer_indices, edges - np.arange(len(edges)))
        starts = edges[group_starts]
        n_edges = np.diff(group_starts, append=len(edges))
        stops = starts + n_edges + window - 1
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        left_context = word_hashes[starts - 1] * (starts > words.offsets[row_indices])
        right_context = word_hashes[stops % len(word_hashes)] * (
            stops < words.offsets[row_indices + 1]
        )
        segment_hashes = mix64(
            mix64(hasher.at(starts, stops - starts) ^ left_context) ^ right_context
        ).view(np.int64)
        keys = seed_hashes[minimizer_indices[group_starts]].view(np.int64)
        yield _build_location_batch(
            batch,
            row_indices,
            first=starts - words.offsets[row_indices],
            n_edges=n_edges,
            key=keys,
            reading=segment_hashes,
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the first."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width = covered_width + step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def _flatten_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first word index and edge count of every run."""
    row_indices = np.repeat(
        np.arange(batch.num_rows), pc.list_value_length(batch["runs"]).to_numpy()
    )
    runs = batch["runs"].flatten()
    return row_indices, runs.field("first").to_numpy(), runs.field("n_edges").to_numpy()


def _build_location_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row_indices),
            "copy": batch["copy"].take(row_indices),
            **columns,
        }
    )
