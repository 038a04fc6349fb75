"""Exact deduplication by an exchange of Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition hashes its texts to short fingerprints, sorts and compresses them, and sends each reducer (the
   ``owner`` column) those in its range. This takes about three bytes per document.
2. Each reducer replies with a bitmap of the fingerprints it received more than once.
3. Each partition reads its bitmaps from the shared folder. Texts with unique fingerprints never leave their task.
   Only duplicate candidates are shuffled and compared byte by byte, so hash collisions add traffic without
   affecting correctness. Each task shuffles a given text once, regardless of how many copies it holds.
4. Duplicate groups are joined back to their rows on SHA-256, without the texts. The join salts large groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm import golomb
from wearcast.llm.batches import iter_row_and_text_slices, find_run_starts
from wearcast.llm.frames import filter_and_deduplicate, row_key, stored, to_pyarrow_uri
from wearcast.operators.joins import lookup_join
from wearcast.sources.workspace import make_unique_path

FALSE_POSITIVE_RATE = 0.001

_MIN_REDUCERS = 32
_FINGERPRINTS_PER_REDUCER = 4_000_000
_FINGERPRINTS_PER_FLUSH = 4_000_000


def find_exact_duplicates(
    documents: DataFrame,
    fold_case: bool = True,
    false_suspect_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return each row's ``document`` (row key), doc_id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared and hashed as bytes, after lower-casing A-Z if ``fold_case`` is set. The largest doc_id in
    each duplicate group is kept. ``false_suspect_rate`` is the false positive rate: the fraction of unique texts
    that are shuffled unnecessarily. It affects performance only.

    Null text is treated as empty. Duplicate rows are counted individually, and every row with the retained doc_id
    is marked kept. A null doc_id is kept only if its group has no non-null id. Empty input produces no rows. Other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n_documents = texts.count()
    n_reducers = max(math.ceil(n_documents / _FINGERPRINTS_PER_REDUCER), _MIN_REDUCERS)
    exchange = _FingerprintExchange(
        n_reducers,
        max(math.ceil(n_documents / false_suspect_rate / n_reducers), 1),
        fold_case,
    )

    bitmaps_path = make_unique_path(texts.sparkSession, "bitmaps")
    messages = texts.mapInArrow(exchange.send, "sender long, owner long, code binary")
    replies = messages.groupBy("owner").applyInArrow(
        _build_reducer_replies, "sender long, owner long, code binary, repeated binary"
    )
    replies.repartition("sender").write.partitionBy("sender").parquet(bitmaps_path)

    bitmaps_uri = to_pyarrow_uri(texts.sparkSession, bitmaps_path)
    keyed = texts.select(row_key().alias("document"), "text")
    schema = "document struct<id long, content long>, digest binary, suspect binary"
    screened = stored(
        keyed.mapInArrow(lambda batches: exchange.screen(batches, bitmaps_uri), schema),
        "screened",
    )
    screened = screened.withColumn("doc_id", F.col("document.id"))

    duplicate_groups = (
        screened.filter(F.col("suspect").isNotNull())
        .groupBy("digest", "suspect")
        .agg(F.max("doc_id").alias("last"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("suspect")
    )
    keep_id = F.coalesce("last", "doc_id")
    return lookup_join(
        screened.drop("suspect"), duplicate_groups, ["digest"], ["doc_id"], "left"
    ).select(
        "document",
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, with all columns unchanged.

    Duplicate rows are returned once. If the retained doc_id has texts that differ in case, each variant is kept.
    """
    return filter_and_deduplicate(
        documents, dedup_results.withColumnRenamed("kept", "stays")
    )


class _FingerprintExchange:
    """Map side of the fingerprint exchange. Reducer ``n`` handles the range starting at ``n * range_size``."""

    def __init__(self, n_reducers: int, range_size: int, fold_case: bool):
        self._n_owners = n_reducers
        self._owner_range = range_size
        self._fold_case = fold_case

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this partition's encoded fingerprints as messages to the reducers."""
        buffer, n_buffered = [], 0
        for _, texts in iter_row_and_text_slices(batches):
            buffer.append(self._fingerprints(self._normalised(texts)))
            n_buffered += len(texts)
            if n_buffered >= _FINGERPRINTS_PER_FLUSH:
                yield self._messages(np.concatenate(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield self._messages(np.concatenate(buffer))

    def screen(
        self, batches: Iterable[pa.RecordBatch], bitmaps_uri: str
    ) -> Iterator[pa.RecordBatch]:
        """Compute each row's digest, keeping its text unless the partition's bitmaps mark it as unique.

        A unique fingerprint belongs to exactly one row in the table. A row that has changed partition since its
        fingerprint was sent therefore just becomes an extra duplicate candidate.
        """
        unique_fingerprints = self._cleared(
            f"{bitmaps_uri}/sender={TaskContext.get().partitionId()}"
        )
        for rows, texts in iter_row_and_text_slices(batches):
            normalised = self._normalised(texts)
            fingerprints = self._fingerprints(normalised)
            is_unique = (
                unique_fingerprints[np.searchsorted(unique_fingerprints, fingerprints)]
                == fingerprints
            )
            digests = [hashlib.sha256(text).digest() for text in normalised]
            candidate_texts = pa.array(normalised, pa.binary(), mask=is_unique)
            yield pa.record_batch(
                {
                    "document": rows["document"],
                    "digest": digests,
                    "suspect": candidate_texts,
                }
            )

    def _cleared(self, partition_uri: str) -> np.ndarray:
        """Return the partition's globally unique fingerprints, sorted, then a sentinel above all fingerprints."""
        filesystem, path = FileSystem.from_uri(partition_uri)
        unique_chunks = [[self._n_owners * self._owner_range]]
        if filesystem.get_file_info(path).type != FileType.NotFound:
            for reply in pq.read_table(
                path, filesystem=filesystem, partitioning=None, use_threads=False
            ).to_pylist():
                sent = reply["owner"] * self._owner_range + golomb.decode(reply["code"])
                unique_chunks.append(
                    sent[
                        np.unpackbits(
                            np.frombuffer(reply["repeated"], np.uint8), count=len(sent)
                        )
                        == 0
                    ]
                )
        return np.sort(np.concatenate(unique_chunks))

    def _normalised(self, texts: pa.Array) -> np.ndarray:
        normalised = pc.ascii_lower(texts) if self._fold_case else texts
        return normalised.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    def _fingerprints(self, texts: np.ndarray) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)
        )
        return (hashes % np.uint64(self._n_owners * self._owner_range)).astype(np.int64)

    def _messages(self, fingerprints: np.ndarray) -> pa.RecordBatch:
        # Two occurrences are enough to flag a duplicate, and the cap keeps large groups from overloading a reducer.
        distinct, counts = np.unique(fingerprints, return_counts=True)
        reducer_ids, offsets = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), self._owner_range
        )
        run_starts = find_run_starts(reducer_ids)
        payloads = [golomb.encode(chunk) for chunk in np.split(offsets, run_starts[1:])]
        sender_ids = np.full(len(run_starts), TaskContext.get().partitionId())
        return pa.record_batch(
            {"sender": sender_ids, "owner": reducer_ids[run_starts], "code": payloads}
        )


def _build_reducer_replies(messages: pa.Table) -> pa.Table:
    """Append a duplicate bitmap to each message. Tasks are stateless, so replies include the encoded fingerprints."""
    decoded = [golomb.decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(chunk) for chunk in decoded])[:-1]
    )
    return messages.append_column(
        "repeated", pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    )
