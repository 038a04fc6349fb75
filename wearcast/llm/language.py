"""Language identification with a string kernel.

The blended spectrum of a text is the set of its character n-grams of every length up to ``longest_gram``, hashed
to 20 bits. The presence kernel of two texts is the size of the intersection of their spectra, divided by the
geometric mean of the two sizes. One-versus-rest kernel ridge regression is fitted in the span of a few landmark
texts (the Nyström method), so each text is compared with the landmarks rather than the full training set.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.batches import find_run_starts, iter_text_slices
from wearcast.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    stored,
)
from wearcast.llm.ridge import ridge_inverse
from wearcast.operators.ordering import get_top_n_per_key
from wearcast.operators.partitions import summarise_batches
from wearcast.sources.workspace import create_small_dataframe

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
N_LANDMARKS = 512
SAMPLE_PER_LANGUAGE = 3000
RIDGE_PENALTY = 0.01

_BUCKET_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A slice has at most 256 texts, so a text index and a bucket can be packed into 32 bits.
_SLICE_BYTES = 1 << 17
_BUCKETS_PER_BATCH = 1 << 13
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Fitted regression model. The landmark spectra are premultiplied into ``weights``, one row per bucket."""

    languages: tuple[str, ...]
    longest_gram: int
    buckets: np.ndarray
    weights: np.ndarray


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script, or false if it is null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    documents: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    n_landmarks: int = N_LANDMARKS,
    longest_gram: int = MAX_NGRAM_LENGTH,
    ridge: float = RIDGE_PENALTY,
) -> LanguageModel | None:
    """Fit a classifier for ``lang`` on the full text of up to ``sample_per_language`` documents per language.

    Rows are sampled by a hash of doc_id, and the first few per language become landmarks, so the model is
    independent of partitioning. Rows with a null lang or no letters are excluded, and duplicate rows count once.
    Returns None if no training data remains. Other columns are ignored.
    """
    sample = _sample_training_data(documents, sample_per_language, n_landmarks)
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return None
    buckets, landmarks = _build_landmarks(
        sample.filter(F.col("place") <= n_landmarks // len(languages)), longest_gram
    )
    scales = 1 / np.sqrt(np.bitwise_count(landmarks).sum(axis=1, dtype=float))
    # The broadcast matrix is at most 2**20 buckets by n_landmarks bits, regardless of corpus size.
    landmarks_bc = documents.sparkSession.sparkContext.broadcast(
        (buckets, np.ascontiguousarray(landmarks.T))
    )

    def unpack_landmark_rows(indices: np.ndarray) -> np.ndarray:
        return (
            landmarks_bc.value[1][indices >> 3]
            >> (indices[:, None] & 7).astype(np.uint8)
            & 1
        ).astype(np.float32)

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        kernel = (
            _project_ngram_vectors(
                batch["text"], longest_gram, landmarks_bc.value[0], unpack_landmark_rows
            )
            * scales
        )
        one_hot_labels = batch["lang"].to_numpy(zero_copy_only=False)[
            :, None
        ] == np.array(languages, object)
        return kernel.T @ np.hstack([kernel, one_hot_labels])

    sums = summarise_batches(
        sample.select("lang", "text").repartition(_TRAINING_TASKS),
        build_normal_equations,
        np.add,
    )
    blocks = np.array_split(
        np.arange(len(buckets)), len(buckets) // _BUCKETS_PER_BATCH + 1
    )
    landmark_kernel = sum(
        rows.T @ rows for rows in map(unpack_landmark_rows, blocks)
    ) * np.outer(scales, scales)
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    gram = whitening.T @ sums[:, : len(scales)] @ whitening
    moments = whitening.T @ sums[:, len(scales) :]
    coefficients = scales[:, None] * (whitening @ ridge_inverse(gram, ridge) @ moments)
    weights = np.vstack(
        [unpack_landmark_rows(block) @ coefficients for block in blocks]
    )
    landmarks_bc.destroy()
    return LanguageModel(languages, longest_gram, buckets, weights)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add the highest-scoring language for the full text as ``lang_pred`` and its regression output as ``score``.

    The score is clipped to [0, 1] and is low for text unlike any training language. Ties resolve to the first
    language in sort order. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    ``model`` is None. Rows are processed independently. Other columns pass through unless they share an output's name.
    """
    df = alias_passthrough_columns(documents, "text")
    if model is None:
        undetermined = df.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
        return restore_passthrough_columns(
            undetermined, documents, "lang_pred", "score"
        )
    languages = model.languages
    longest_gram = model.longest_gram
    # The broadcast matrix is at most 2**20 rows with one weight per language, regardless of corpus size.
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.buckets, model.weights)
    )

    @F.arrow_udf("struct<lang string, score double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        buckets, weights = model_bc.value
        scores = _project_ngram_vectors(
            texts, longest_gram, buckets, lambda indices: weights[indices]
        ).round(6)
        predictions = [
            pa.array(languages).take(scores.argmax(axis=1)),
            pa.array(scores.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(predictions, ["lang", "score"])

    # Mark the UDF nondeterministic to prevent pushdown of filters on its result, which would evaluate it twice.
    df = df.withColumn(
        "best", predict_language.asNondeterministic()(F.col("text").cast("string"))
    )
    result_cols = {
        "lang_pred": F.when(has_letter(), F.col("best.lang")).otherwise(UNDETERMINED),
        "score": F.when(has_letter(), F.col("best.score")).otherwise(0.0),
    }
    return restore_passthrough_columns(
        df.withColumns(result_cols), documents, *result_cols
    )


def extract_ngram_buckets(
    texts: pa.Array, longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's distinct (text index, bucket) pairs, ignoring case and treating ASCII non-letters as spaces."""
    padding = " " * max(longest_gram - 1, 1)
    padded = [f"{padding}{text}{padding}" for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), "<u4")
    key_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS,
        [len(text) for text in padded],
    )
    distinct_keys = np.empty(0, np.uint32)
    for start in range(0, len(key_prefixes), 4 * _SLICE_BYTES):
        chunk_prefixes = key_prefixes[start : start + 4 * _SLICE_BYTES]
        chars = code_points[start : start + len(chunk_prefixes) + len(padding)]
        chars = np.where(
            (chars > 127) | (chars - np.uint32(ord("a")) < 26),
            chars,
            np.uint32(ord(" ")),
        )
        ngram_hashes = np.zeros(len(chunk_prefixes), np.uint32)
        keys = [distinct_keys]
        for offset in range(longest_gram):
            ngram_hashes = (
                ngram_hashes + chars[offset : offset + len(chunk_prefixes)]
            ) * _HASH_MULTIPLIER
            keys.append(chunk_prefixes | ngram_hashes >> (32 - _BUCKET_BITS))
        sorted_keys = np.sort(np.concatenate(keys))
        distinct_keys = sorted_keys[find_run_starts(sorted_keys)]
    return distinct_keys >> _BUCKET_BITS, distinct_keys & ((1 << _BUCKET_BITS) - 1)


def _project_ngram_vectors(
    texts: pa.Array,
    longest_gram: int,
    buckets: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by a matrix with one row per entry in ``buckets``.

    ``get_rows`` returns matrix rows by index. Only the rows needed by each slice of texts are requested.
    """
    bucket_to_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    projections = []
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        text_indices, ngram_buckets = extract_ngram_buckets(text_slice, longest_gram)
        norms = np.sqrt(np.bincount(text_indices, minlength=len(text_slice)))
        bucket_indices = bucket_to_index[ngram_buckets]
        text_indices = text_indices[bucket_indices >= 0]
        bucket_indices = bucket_indices[bucket_indices >= 0]
        is_used = np.bincount(bucket_indices, minlength=1) > 0
        used_indices = np.flatnonzero(is_used)
        projection = 0.0
        presence = np.zeros((len(text_slice), len(used_indices)), bool)
        presence[text_indices, (np.cumsum(is_used) - 1)[bucket_indices]] = True
        for start in range(0, max(len(used_indices), 1), _BUCKETS_PER_BATCH):
            rows = get_rows(used_indices[start : start + _BUCKETS_PER_BATCH])
            projection = (
                projection
                + presence[:, start : start + _BUCKETS_PER_BATCH].astype(rows.dtype)
                @ rows
            )
        projections.append(projection / norms[:, None])
    return np.vstack(projections)


def _sample_training_data(
    documents: DataFrame, sample_per_language: int, max_languages: int
) -> DataFrame:
    """Return a stratified sample of (lang, text, place), where ``place`` is the rank within each language.

    A hash-based prefilter limits the shuffle to slightly more texts than needed.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & has_letter())
    labelled = labelled.select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("string")
    )
    counts = labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError("every language needs a landmark; raise n_landmarks")
    rates = [(lang, (1.1 * sample_per_language + 30) / count) for lang, count in counts]
    hash_fraction = F.pmod(
        F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")), F.lit(1 << 52)
    ) / (1 << 52)
    sampled = stored(
        labelled.join(
            F.broadcast(
                create_small_dataframe(
                    documents.sparkSession, rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .filter(hash_fraction < F.col("rate"))
        .select(
            "lang",
            hash_fraction.alias("draw"),
            F.xxhash64("text").alias("content"),
            "text",
        )
        .distinct(),
        "language-sample",
    )
    join_keys = ["lang", "draw", "content"]
    ranked = get_top_n_per_key(
        sampled.select(join_keys), ["lang"], join_keys[1:], sample_per_language
    )
    return sampled.join(F.broadcast(ranked), join_keys).select("lang", "text", "place")


def _build_landmarks(
    texts: DataFrame, longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of the landmarks' buckets and a packed presence bitmap over them for each landmark."""

    @F.arrow_udf("binary")
    def encode_bitmaps(texts: pa.Array) -> pa.Array:
        def encode_text(text: pa.Array) -> bytes:
            presence = np.zeros(1 << _BUCKET_BITS, bool)
            presence[extract_ngram_buckets(text, longest_gram)[1]] = True
            return zlib.compress(np.packbits(presence), 1)

        return pa.array(
            [encode_text(texts[i : i + 1]) for i in range(len(texts))], pa.binary()
        )

    landmark_rows = sorted(
        texts.select("lang", "place", encode_bitmaps("text").alias("bitmap")).collect()
    )
    bitmaps = [
        np.frombuffer(zlib.decompress(row.bitmap), np.uint8) for row in landmark_rows
    ]
    buckets = np.flatnonzero(np.unpackbits(reduce(np.bitwise_or, bitmaps)))
    return buckets, np.array(
        [
            np.packbits(np.unpackbits(bits)[buckets], bitorder="little")
            for bits in bitmaps
        ]
    )
