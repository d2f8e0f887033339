"""Score document quality by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), which reduces the
fit to one small linear system. Each partition computes partial sums of the normal equations, so
all labelled rows are used. Isotonic regression on leave-one-out scores calibrates the output to
probabilities.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    map_batches,
    sum_over_partitions,
    slice_text_batches,
)
from trendrank.llm.calibration import Calibration, fit_calibration
from trendrank.llm.corpus import select_id_and_text, read_corpus
from trendrank.llm.words import (
    NOT_NEWLINE,
    NOT_SPACE,
    build_byte_table,
    split_words,
    hash_windows,
)
from trendrank.sources.scratch import materialize

# Byte classes whose fraction of the text is used as a statistic.
_BYTE_CLASSES = {
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "spaces": rb"[ \t]",
    "line_breaks": rb"\n",
    "stops": rb"[.,;:]",
    "exclamations": rb"[!?]",
    "symbols": rb"[#*$%&|<>=_~^@{}\[\]\\/+]",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "repeated_words",
    "top_word",
    "repeated_phrases",
    "repeated_lines",
)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot product approximates a Gaussian kernel, plus a bias."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, rows: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack([rows[name].to_numpy() for name in STATISTICS])
        angles = (values - self.mean) / self.scale @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(values))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the number of frequencies."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each input row."""

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                scores = self.calibration(self.features(batch) @ self.weights).round(6)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return map_batches(stats_df, score_batches, "doc_id bigint, score double")


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` computed over each row's full text.

    All statistics are 0 for null or empty text. Null and duplicate ids are preserved, other
    columns are ignored, and empty input gives no rows.
    """

    def compute_batch_stats(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_compute_statistics(batch["text"])}
            )

    stats_schema = ", ".join(f"{name} double" for name in STATISTICS)
    return map_batches(
        select_id_and_text(docs), compute_batch_stats, f"doc_id bigint, {stats_schema}"
    )


def fit_quality_model(
    stats_df: DataFrame,
    labels_df: DataFrame,
    *,
    frequencies: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``labels_df`` (``doc_id``, ``quality`` 0 or 1). Scans ``stats_df`` twice.

    ``bandwidth`` is the kernel width in standard deviations of the corpus. Label rows with nulls
    are skipped, and multiple labels for one id are averaged. With a single class every score
    equals that class, and with no labels every score is 0.5.
    """
    means = F.array(*(F.coalesce(F.avg(name), F.lit(0.0)) for name in STATISTICS))
    stddevs = F.array(
        *(F.greatest(F.stddev_pop(name), F.lit(0.01)) for name in STATISTICS)
    )
    mean, scale = map(np.array, stats_df.agg(means, stddevs).first())
    projection = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), frequencies)
    )
    feature_map = FourierFeatures(mean, scale, projection)
    n_features = feature_map.size

    targets_df = (
        labels_df.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    )
    train_df = materialize(stats_df.join(targets_df, "doc_id"))

    def sum_normal_equations(batches: Batches) -> np.ndarray:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            features = feature_map(batch)
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        return sums.ravel()

    sums = sum_over_partitions(
        train_df, sum_normal_equations, n_features * (n_features + 1), np.float64
    )
    sums = sums.reshape(n_features, n_features + 1)
    # Avoid np.linalg.inv: its threaded LU can deadlock in a process that has forked to start a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ sums[:, -1]

    def score_leave_one_out(batches: Batches) -> Batches:
        for batch in batches:
            features = feature_map(batch)
            label = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            score = (features @ weights - leverage * label) / (1 - leverage)
            yield pa.record_batch({"score": score, "label": label})

    calibration_df = map_batches(
        train_df, score_leave_one_out, "score double, label double"
    )
    return QualityModel(feature_map, weights, fit_calibration(calibration_df))


def kernel_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, training on two thirds of the labels and holding out the rest."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    stats_df = materialize(document_statistics(read_corpus(spark, data_dir)))
    model = fit_quality_model(
        stats_df, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(stats_df).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics, taking the square root of ratios to spread out small values."""
    data, offsets = get_bytes_and_offsets(texts)
    histograms = [
        np.bincount(data[start:end], minlength=256) for start, end in pairwise(offsets)
    ]
    class_masks = np.array(
        [list(build_byte_table(pattern)) for pattern in _BYTE_CLASSES.values()]
    )
    class_ratios = (
        class_masks @ np.array(histograms).T / np.maximum(np.diff(offsets), 1)
    )

    words = split_words(texts, NOT_SPACE)
    lines = split_words(texts, NOT_NEWLINE, lower=False)
    hashes = words.hashes()
    word_bytes = np.diff(np.append(0, np.cumsum(words.n_bytes))[words.offsets])
    repeated_word_ratio, top_word_ratio = _repetition_ratios(hashes, words.offsets)
    return {
        **dict(zip(_BYTE_CLASSES, np.sqrt(class_ratios))),
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(word_bytes / np.maximum(words.counts, 1)),
        "repeated_words": np.sqrt(repeated_word_ratio),
        "top_word": np.sqrt(top_word_ratio),
        "repeated_phrases": np.sqrt(
            _repetition_ratios(*hash_windows(hashes, words.offsets, 3))[0]
        ),
        "repeated_lines": np.sqrt(_repetition_ratios(lines.codes, lines.offsets)[0]),
    }


def _repetition_ratios(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio, both overall and for its most frequent value.

    The first occurrence of a value does not count as a duplicate.
    """
    sorted_values = np.concatenate(
        [np.sort(values[start:end]) for start, end in pairwise(offsets)]
    )
    is_run_start = np.ones(len(values) + 1, np.bool_)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    n_distinct = np.diff(np.searchsorted(run_starts, offsets))
    max_repeats = np.zeros_like(n_distinct)
    text_indices = np.repeat(np.arange(len(n_distinct)), n_distinct)
    np.maximum.at(max_repeats, text_indices, np.diff(run_starts) - 1)
    counts = np.diff(offsets)
    return (counts - n_distinct) / np.maximum(counts, 1), max_repeats / np.maximum(
        counts, 1
    )
