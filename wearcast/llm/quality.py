"""A document quality classifier based on simple text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel on the standardised statistics.
Ridge regression on these features needs only the normal equations, which are aggregated per partition, so training
uses all labelled rows. Isotonic regression then calibrates the ridge scores into probabilities. It is fitted to
leave-one-out scores, which have a closed form for ridge, to avoid the optimistic bias of in-sample scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import SEED
from wearcast.llm.batches import (
    RunHasher,
    Words,
    concat_ranges,
    iter_row_and_text_slices,
    find_run_starts,
    hash_words,
)
from wearcast.llm.frames import stored
from wearcast.llm.ridge import ridge_inverse
from wearcast.operators.partitions import as_matrix, summarise

N_FOURIER_FEATURES = 256
RIDGE_PENALTY = 0.1

_CHARACTER_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "words_without_letters",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
)

_CALIBRATION_BINS = 2048
# Lower bound on the standard deviation, so standardising does not amplify statistics that barely vary in training.
_MIN_FEATURE_SCALE = 0.05


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's doc_id and ``STATISTICS``, computed on its full text. Ratios are square-root transformed.

    Null, empty or blank text has no words. Rows are processed independently, so null and duplicate doc_ids are
    preserved. Empty input gives empty output. Other columns are ignored.
    """

    def compute_partition_statistics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_row_and_text_slices(batches):
            yield pa.record_batch(
                [batch["doc_id"], *_compute_batch_statistics(texts)],
                ["doc_id", *STATISTICS],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        compute_partition_statistics,
        ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)]),
    )


@dataclass(frozen=True)
class FourierFeatureMap:
    """Features whose dot products approximate ``exp(-|x - y|**2 / (2 * len(x)))`` for standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatureMap:
        """Sample random frequencies for ``n_features`` features, one frequency per cosine and sine pair."""
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, normal_samples / (scale[:, None] * np.sqrt(len(centre))))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive label rate as its intercept, plus an isotonic calibration curve."""

    features: FourierFeatureMap
    base_rate: float
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of statistics."""
        raw_scores = self.base_rate + self.features(statistics) @ self.weights
        return np.interp(raw_scores, self.ridge_scores, self.probabilities)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = N_FOURIER_FEATURES,
    ridge: float = RIDGE_PENALTY,
    seed: int = SEED,
) -> QualityModel | None:
    """Fit the model to ``labels`` (doc_id, quality) in three passes over the narrow table of labelled statistics.

    Labels other than 0 and 1, null doc_ids and texts without words are ignored. Multiple labels for a document
    are averaged. Returns None if no training rows remain.
    """
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    columns = [*STATISTICS, "target"]
    training_data = stored(
        statistics.filter("log_words > 0").join(targets, "doc_id").select(*columns),
        "labelled-statistics",
    )
    n_rows, *moments = training_data.agg(
        F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)
    ).first()
    if not n_rows:
        return None
    means, stddevs = np.reshape(moments, (2, -1))
    feature_map = FourierFeatureMap.draw(
        means[:-1], np.maximum(stddevs[:-1], _MIN_FEATURE_SCALE), n_features, seed
    )
    base_rate = means[-1]

    def compute_normal_equations(batch: np.ndarray) -> np.ndarray:
        features = feature_map(batch[:, :-1])
        return features.T @ np.column_stack([features, batch[:, -1] - base_rate])

    normal_equations = summarise(
        training_data, columns, compute_normal_equations, np.add
    )
    inverse = ridge_inverse(normal_equations[:, :-1], ridge)
    weights = inverse @ normal_equations[:, -1]

    def compute_calibration_bins(batch: np.ndarray) -> np.ndarray:
        features = feature_map(batch[:, :-1])
        target = batch[:, -1]
        leverage = np.sum((features @ inverse) * features, axis=1)
        loo_scores = np.clip(
            target - (target - base_rate - features @ weights) / (1 - leverage),
            -0.5,
            1.5,
        )
        bins = ((loo_scores + 0.5) / 2 * (_CALIBRATION_BINS - 1)).astype(int)
        return np.stack(
            [
                np.bincount(bins, values, _CALIBRATION_BINS)
                for values in (None, loo_scores, target)
            ],
            axis=1,
        )

    return QualityModel(
        feature_map,
        base_rate,
        weights,
        *fit_isotonic_curve(
            summarise(training_data, columns, compute_calibration_bins, np.add)
        ),
    )


def score_quality(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """Return doc_id and a ``score`` in [0, 1]. Texts without words score 0; others score 0.5 if ``model`` is None."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch.select(STATISTICS))
            scores = np.where(
                batch["log_words"].to_numpy() > 0,
                model.probability(values) if model else 0.5,
                0.0,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores.round(9)})

    return statistics.mapInArrow(score_batches, "doc_id long, score double")


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to bins of (row count, score sum, label sum) by pooling adjacent violators.

    Returns the mean score of each non-empty bin and the mean label of its pool.
    """
    bins = bins[bins[:, 0] > 0]
    pools = []
    for n_rows, _, label_sum in bins:
        pool = np.array([label_sum, n_rows, 1])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    label_sum, n_rows, n_bins = np.transpose(pools)
    return bins[:, 1] / bins[:, 0], np.repeat(label_sum / n_rows, n_bins.astype(int))


def _compute_batch_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    row_indices = words.owners()
    n_words = np.maximum(words.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / n_words

    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ]
    )
    n_characters = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    ratios = [
        byte_counts[:, list(class_bytes)].sum(axis=1) / n_characters
        for class_bytes in _CHARACTER_CLASSES.values()
    ]

    vocabulary, word_ids = words.vocabulary()
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    ratios += [
        average_over_words(has_letter & (word_lengths <= 3)),
        average_over_words(~has_letter),
    ]

    hasher = RunHasher(hash_words(vocabulary, word_ids))
    for ngram_size in (1, 2, 5):
        n_ngrams = np.maximum(words.counts - ngram_size + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_ngrams)
        keys = np.sort(
            row_indices[starts] << 40
            | (hasher.at(starts, ngram_size) >> np.uint64(24)).view(np.int64)
        )
        group_starts = find_run_starts(keys)
        if ngram_size == 1:
            max_word_repeats = np.zeros(len(texts), np.int64)
            np.maximum.at(
                max_word_repeats,
                keys[group_starts] >> 40,
                np.diff(group_starts, append=len(keys)) - 1,
            )
            ratios.append(max_word_repeats / n_words)
        ratios.append(
            (n_ngrams - np.bincount(keys[group_starts] >> 40, minlength=len(texts)))
            / np.maximum(n_ngrams, 1)
        )
    return [
        np.log1p(words.counts),
        np.log1p(average_over_words(word_lengths)),
        *np.sqrt(ratios),
    ]
