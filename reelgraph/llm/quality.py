"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel with a fixed-size linear model, so
each task accumulates the normal equations for its rows and the driver solves one small system, regardless of the
training set size. Isotonic regression on leave-one-out scores then calibrates the scores into probabilities.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from reelgraph.llm.batches import (
    flatten_to_bytes,
    is_run_start,
    sum_over_tasks,
    with_text_results,
)
from reelgraph.llm.words import owners, shingles, split_words

SENTENCE_MARKS = ".,;:?'\"()-"
# Byte categories whose proportions are used as statistics. Others, such as lowercase or non-ASCII, get no feature.
BYTE_KINDS = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": SENTENCE_MARKS,
    "symbols": "".join(sorted(set(string.punctuation) - set(SENTENCE_MARKS))),
    "line_breaks": "\n",
    "spaces": " \t",
}
STATISTICS = (
    *BYTE_KINDS,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "distinct_trigrams",
    "top_trigram",
)
SHORT_WORD_BYTES = 3
# Z-scores are clipped to this magnitude so that outliers are treated like the most extreme training examples.
MAX_Z_SCORE = 4
ROWS_PER_CHUNK = 2048
# Raw scores are binned so that the calibration input stays small regardless of the row count.
CALIBRATION_EDGES = np.linspace(-0.5, 1.5, 1025)

_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(BYTE_KINDS.values()) if chr(byte) in chars),
        len(BYTE_KINDS),
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel on the standardised statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features for each frequency, followed by an all-ones intercept column."""
        angles = ((statistics - self.mean) / self.deviation).clip(
            -MAX_Z_SCORE, MAX_Z_SCORE
        ) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression on Fourier features, with a monotonic calibration curve from raw scores to probabilities."""

    features: FourierFeatureMap
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Add a `score` column, the probability of label 1, to the output of `with_statistics`."""

        @arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            raw_scores = [
                self.features(chunk) @ self.weights
                for chunk in _split_into_chunks(_to_matrix(statistics))
            ]
            return pa.array(np.interp(np.concatenate(raw_scores), *self.curve))

        return doc_stats.withColumn("score", predict_probability("statistics"))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` over each full text. Null or empty text yields all zeros."""
    data, offsets = flatten_to_bytes(texts)
    n_kinds = len(BYTE_KINDS) + 1
    words = split_words(texts)
    kinds = owners(offsets) * n_kinds + np.frombuffer(
        data.translate(_KIND_OF_BYTE), np.uint8
    )
    kind_counts = np.bincount(kinds, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    )[:, :-1]
    n_words = np.diff(words.bounds)
    lengths = words.ends - words.starts
    text_indices = owners(words.bounds)
    inv_word_count = 1 / np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.sqrt(kind_counts / np.maximum(np.diff(offsets), 1)[:, None]),
            np.log1p(n_words),
            np.log1p(np.bincount(text_indices, lengths, len(texts)) * inv_word_count),
            np.bincount(text_indices, lengths <= SHORT_WORD_BYTES, len(texts))
            * inv_word_count,
            *_distinct_and_top_ratios(words.hashes, words.bounds),
            *_distinct_and_top_ratios(*shingles(words, 3)),
        ]
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` array column.

    The values depend only on the text, so nulls in other columns and duplicate rows have no effect. Null text
    is treated as empty. An existing `statistics` column is replaced and all other columns are preserved.
    """

    def compute_statistics(texts: pa.Array) -> dict[str, pa.Array]:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return {
            "statistics": pa.ListArray.from_arrays(
                offsets, text_statistics(texts).ravel()
            )
        }

    return with_text_results(docs, compute_statistics, "statistics array<double>")


def fit_quality(
    examples: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 42,
) -> QualityModel:
    """Fit a model on all rows with `statistics` and a `label` in [0, 1]. If there are none, every score is 0.5.

    `bandwidth` is the kernel width in standard deviations. The input is scanned three times, so materialize it first.
    """
    examples = examples.select("statistics", col("label").cast("double")).filter(
        col("label").between(0, 1)
    )
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), n_frequencies)
    )
    feature_map = FourierFeatureMap(*_compute_mean_and_std(examples), frequencies)
    n_features = 2 * n_frequencies + 1

    def accumulate_normal_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for statistics, labels in _iter_labelled_chunks(batch):
            augmented = np.column_stack([feature_map(statistics), labels])
            acc += augmented.T @ augmented

    equations = sum_over_tasks(
        examples, accumulate_normal_equations, (n_features + 1, n_features + 1)
    )
    gram_inverse = np.linalg.inv(equations[:-1, :-1] + penalty * np.eye(n_features))
    weights = gram_inverse @ equations[:-1, -1]

    def accumulate_calibration_bins(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for statistics, labels in _iter_labelled_chunks(batch):
            scores = predict_leave_one_out(
                feature_map(statistics), labels, weights, gram_inverse
            )
            np.add.at(
                acc,
                CALIBRATION_EDGES.searchsorted(scores),
                np.column_stack([scores**0, scores, labels]),
            )

    bins = sum_over_tasks(
        examples, accumulate_calibration_bins, (len(CALIBRATION_EDGES) + 1, 3)
    )
    return QualityModel(feature_map, weights, fit_isotonic_curve(bins))


def predict_leave_one_out(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> np.ndarray:
    """Compute the leave-one-out ridge prediction for each training row in closed form."""
    leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
    return (features @ weights - leverage * labels) / (1 - leverage)


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in sorted (count, score sum, label sum) bins; return each pool's mean score and label."""
    pools = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools or [[1, 0, 0.5]]).T
    return score_sums / counts, label_sums / counts


def _distinct_and_top_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct hashes and the relative frequency of its most common hash."""
    text_indices = owners(offsets)
    sizes = np.maximum(np.diff(offsets), 1)
    run_starts = np.flatnonzero(
        is_run_start(np.sort(text_indices << 32 | (hashes >> 32).view(np.int64)))
    )
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(
        max_counts,
        text_indices[run_starts],
        np.diff(run_starts, append=len(text_indices)),
    )
    return (
        np.bincount(text_indices[run_starts], minlength=len(sizes)) / sizes,
        max_counts / sizes,
    )


def _compute_mean_and_std(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def accumulate_moments(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc += [
            (_to_matrix(batch["statistics"]) ** power).sum(axis=0) for power in range(3)
        ]

    sums = sum_over_tasks(examples, accumulate_moments, (3, len(STATISTICS)))
    mean, mean_square = sums[1:] / np.maximum(sums[0], 1)
    return mean, np.sqrt(np.maximum(mean_square - mean**2, 1e-4))


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return np.asarray(statistics.flatten()).reshape(-1, len(STATISTICS))


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(ROWS_PER_CHUNK, len(rows), ROWS_PER_CHUNK))


def _iter_labelled_chunks(batch: pa.RecordBatch) -> zip:
    return zip(
        _split_into_chunks(_to_matrix(batch["statistics"])),
        _split_into_chunks(batch["label"].to_numpy()),
    )
