"""Finding benchmark items inside documents by size-partitioned MinHash, with built-in functions only.

An item's containment in a document is the share of the item's distinct word shingles that the document has.
Jaccard similarity cannot find a short item in a long document, as it falls with the document's length. But each
of an item's minimum hashes is in the document with a probability equal to the containment, at any length.

1. Items are partitioned by their number of shingles. A partition's upper size fixes how many minimum hashes its
   sketches hold: more than an item may lack at the threshold, so that no match is missed.
2. A document's own size tells which partitions it could contain at all. Its sketch is its lowest hashes, up to
   the highest one in those partitions' sketches.
3. A document and an item whose sketches share enough hashes are a candidate pair.
4. Candidates are verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wearcast.llm.frames import (
    broadcast_if_small,
    restore_passthrough_columns,
    row_key,
    alias_passthrough_columns,
    stored,
)

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
MIN_ITEM_WORDS = 3

_WORD = r"[\p{L}\p{M}\p{N}]+"
# The largest item of a partition is at most this many times the size of its smallest.
_PARTITION_GROWTH = 1.3
# Sketches have this many hashes more than an item may lack, so that one chance hit makes no candidate.
_EXTRA_SKETCH_HASHES = 2
# A shingle that more items share is part of a template. It enters a sketch only if the item has too few others.
_MAX_ITEMS_PER_SHINGLE = 16


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    fewest_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Every pair of a document and an item (item_id, text) with a ``containment`` of at least the threshold.

    Returns ``document`` (its row key), doc_id, item_id and ``containment``. Words are runs of letters and digits,
    lower-cased, so case, punctuation and spacing do not hide an item. An item too short for one shingle must occur
    whole, and one with fewer than ``fewest_item_words`` cannot be told from chance and matches nothing.

    Null and empty texts match nothing. Null ids are reported as they are, and repeated rows give their pair once.
    If either table is empty there are no pairs. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or fewest_item_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and numbers of words positive"
        )
    widths = range(min(fewest_item_words, shingle_words), shingle_words + 1)
    items = stored(
        _build_item_shingles(benchmark, widths, fewest_item_words), "item-shingles"
    )
    sketches = stored(_build_item_sketches(items, threshold), "item-sketches")
    # Sizes grow geometrically from partition to partition, so there are under a hundred of each width.
    partitions = (
        sketches.groupBy("width", "partition")
        .agg(F.min("size").alias("least"), F.max("hash").alias("top"))
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]

    texts = documents.select(row_key().alias("document"), "text")
    candidates = stored(
        _build_shingles(texts, "document", widths)
        .filter(F.col("hash") <= _max_sketch_hash(partitions, threshold))
        .join(broadcast_if_small(sketches.select("hash", "item", "needed")), "hash")
        .groupBy("document", "item", "needed")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter(F.col("hits") >= F.col("needed"))
        .select("document", "item"),
        "candidates",
    )

    suspects = texts.join(
        broadcast_if_small(candidates.select("document")), "document", "left_semi"
    )
    present = _build_shingles(suspects, "document", widths).join(
        broadcast_if_small(items.select("hash")), "hash", "left_semi"
    )
    return (
        candidates.join(items, "item")
        .join(
            present.select("document", "shingle").hint("merge"),
            ["document", "shingle"],
            "left_semi",
        )
        .groupBy("document", "item", "item_id", "size")
        .count()
        .selectExpr(
            "document",
            "document.id AS doc_id",
            "item_id",
            "count / size AS containment",
        )
        .filter(F.col("containment") >= threshold)
    )


def contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per document: doc_id, whether it is ``contaminated``, its ``item_ids`` and their top ``containment``."""
    found = matches.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    report = documents.select("doc_id", row_key().alias("document")).join(
        found, "document", "left"
    )
    return report.select(
        "doc_id",
        F.col("containment").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """The documents that are in none of the matches, unchanged and with all their columns."""
    contaminated = broadcast_if_small(
        stored(matches.select("document").distinct(), "contaminated")
    )
    keyed = alias_passthrough_columns(documents, "doc_id", "text").withColumn(
        "document", row_key()
    )
    return restore_passthrough_columns(
        keyed.join(contaminated, "document", "left_anti"), documents
    )


def _build_shingles(texts: DataFrame, key: str, widths: Sequence[int]) -> DataFrame:
    """Every run of words of each width: the key, the text's ``n_words``, ``width``, ``hash`` and ``shingle``."""
    split = texts.select(
        key, F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0).alias("words")
    )
    split = split.withColumn("n_words", F.size("words"))

    def of_width(width: int) -> DataFrame:
        names = [f"word_{place}" for place in range(width)]
        n_runs = F.greatest(F.col("n_words") - width + 1, F.lit(0))
        runs = F.arrays_zip(
            *(F.slice("words", place + 1, n_runs) for place in range(width))
        )
        return split.select(key, "n_words", F.inline(runs).alias(*names)).select(
            key,
            "n_words",
            F.lit(width).alias("width"),
            F.xxhash64(*names).alias("hash"),
            F.concat_ws(" ", *names).alias("shingle"),
        )

    return reduce(DataFrame.unionByName, map(of_width, widths))


def _build_item_shingles(
    benchmark: DataFrame, widths: range, fewest_words: int
) -> DataFrame:
    """Each item's distinct shingles, with their number as ``size``. ``item`` is a key of fixed width."""
    return (
        _build_shingles(
            benchmark.select(row_key("item_id").alias("key"), "text"), "key", widths
        )
        .filter(
            (F.col("n_words") >= fewest_words)
            & (F.col("width") == F.least("n_words", F.lit(widths[-1])))
        )
        .select(
            F.xxhash64("key").alias("item"),
            F.col("key.id").alias("item_id"),
            "width",
            "hash",
            "shingle",
        )
        .distinct()
        .withColumn("size", F.count("*").over(Window.partitionBy("item")))
    )


def _build_item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Each item's minimum hashes, and how many of them a document that reaches the threshold must have."""

    def may_lack(size: Column) -> Column:
        return F.floor((1 - threshold) * size + 1e-9)

    templates = items.groupBy("hash").agg(
        (F.count("*") > _MAX_ITEMS_PER_SHINGLE).alias("is_template")
    )
    length = (
        may_lack(F.pow(_PARTITION_GROWTH, F.col("partition") + 1))
        + _EXTRA_SKETCH_HASHES
    )
    return (
        items.join(templates.filter("is_template"), "hash", "left")
        .withColumn("partition", F.floor(F.log(_PARTITION_GROWTH, "size")))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("item").orderBy("is_template", "hash")
            ),
        )
        .filter(F.col("rank") <= length)
        .withColumn("needed", F.least(length, "size") - may_lack(F.col("size")))
        .select("width", "partition", "size", "hash", "item", "needed")
    )


def _max_sketch_hash(partitions: Sequence[Row], threshold: float) -> Column:
    """The highest hash in the sketches of those partitions whose items a document is large enough to contain."""
    ceiling = F.when(F.lit(False), F.lit(0).cast("long"))
    n_shingles = F.col("n_words") - F.col("width") + 1
    for partition in sorted(partitions, key=lambda partition: -partition.top):
        fits = (F.col("width") == partition.width) & (
            n_shingles / partition.least >= threshold
        )
        ceiling = ceiling.when(fits, partition.top)
    return ceiling
