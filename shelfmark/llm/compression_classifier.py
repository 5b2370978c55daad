"""Compression-based text quality classifier that needs no features or vocabulary.

One Zstandard dictionary is trained on good texts and another on bad texts. A text's *advantage* is the number of bytes
saved by compressing with the good dictionary instead of the bad one, per byte of input. A logistic curve, fitted on
labelled texts held out from both dictionaries, converts the advantage to the probability that the text is good.

Texts are compressed in short, independent windows. In a single long frame, the compressor would increasingly match
against the text itself rather than the dictionary, so the advantage would shrink with text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, exp, pmod, xxhash64

from shelfmark.llm.batches import map_rows
from shelfmark.workspace import materialize, scratch_scope

BAD, GOOD = 0, 1

_MODEL_SCHEMA = "bad binary, good binary, window_bytes int, level int, slope double, intercept double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits, applied per label.

    At most ``sample_docs`` labelled documents are sampled, and about half are held out for calibration. From the rest,
    at most ``sample_windows`` distinct windows of ``window_bytes`` are used to train a dictionary of
    ``dictionary_bytes``.
    """

    sample_docs: int = 4_096
    sample_windows: int = 4_096
    window_bytes: int = 2_048
    dictionary_bytes: int = 110 << 10
    level: int = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Trained model holding both dictionaries, the compression settings and the calibration coefficients."""

    bad: bytes
    good: bytes
    window_bytes: int
    level: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs_df: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``advantage`` and ``score`` (the probability that the document is good) columns without a shuffle.

        The score depends only on the text, which is never truncated, so identical texts get identical scores. Duplicate
        rows are kept. Null and empty texts have an advantage of 0. Existing columns with these two names are
        overwritten; all others are preserved, including nulls. Empty input returns no rows.
        """
        odds_against = exp(-(self.slope * col("advantage") + self.intercept))
        return docs_df.withColumn("advantage", self._advantage(col(text))).withColumn(
            "score", 1 / (1 + odds_against)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier as Parquet to a new folder."""
        spark.createDataFrame([asdict(self)], _MODEL_SCHEMA).coalesce(1).write.parquet(
            folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CompressionClassifier:
        """Load a classifier written by ``save``."""
        return cls(**spark.read.parquet(folder).toArrow().to_pylist()[0])

    def _advantage(self, text: Column) -> Column:
        def compute_advantages(texts: pa.Array) -> pa.Array:
            bad_compressor = self._compressor(self.bad)
            good_compressor = self._compressor(self.good)

            def compute_advantage(content: bytes) -> float:
                windows = _split_into_windows(content, self.window_bytes)
                return sum(
                    len(bad_compressor.compress(window))
                    - len(good_compressor.compress(window))
                    for window in windows
                ) / (len(content) or 1)

            return pa.array(
                [compute_advantage(content.as_py() or b"") for content in texts],
                pa.float64(),
            )

        # Mark the UDF as nondeterministic so that filtering on the score does not compress every text twice.
        return arrow_udf(compute_advantages, "double").asNondeterministic()(
            text.cast("binary")
        )

    def _compressor(self, dictionary: bytes) -> zstandard.ZstdCompressor:
        # Use the same parameters and frame header size for both dictionaries so output sizes are comparable.
        params = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            source_size=self.window_bytes,
            dict_size=max(len(self.bad), len(self.good)),
            write_dict_id=0,
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    label: str = "quality",
    text: str = "text",
    key: str = "doc_id",
) -> CompressionClassifier:
    """Train a classifier on a sample of the documents labelled 1 (good) or 0 (bad) in ``labels_df``.

    Sampling is limited by ``config`` and is hash-based, so the same input always produces the same classifier. Scores
    reflect the class prior, which is computed over all labelled documents.

    Other label values, null keys, keys with no matching document and keys with conflicting labels are ignored.
    Duplicate keys resolve to the first text in byte order, and null texts are treated as empty. If either class is
    missing from the calibration set, as with empty input, every score is the class prior with add-one smoothing.
    """
    with scratch_scope():
        texts_df = docs_df.select(
            col(key).alias("key"), col(text).cast("binary").alias("text")
        )
        labelled_df = materialize(
            _filter_valid_labels(labels_df, key, label).join(
                texts_df, "key", "left_semi"
            )
        )
        class_counts = {BAD: 0, GOOD: 0} | dict(
            labelled_df.groupBy("label").count().collect()
        )

        class_samples = [
            _sample_by_hash(
                labelled_df.where(col("label") == class_id), "key", config.sample_docs
            )
            for class_id in class_counts
        ]
        # The broadcast is bounded at 2 * sample_docs keys.
        sample_df = texts_df.join(broadcast(DataFrame.union(*class_samples)), "key")
        sample_df = materialize(
            sample_df.groupBy("key", "label").agg(F.min("text").alias("text"))
        )

        # Split on the text hash so duplicates cannot leak between the training and calibration sets.
        is_calibration = pmod(xxhash64("text"), 2) == 0
        dictionaries = (
            _train_dictionary(
                sample_df.where(~is_calibration & (col("label") == class_id)), config
            )
            for class_id in class_counts
        )
        classifier = CompressionClassifier(
            *dictionaries, config.window_bytes, config.level
        )
        points = (
            classifier.score(sample_df.where(is_calibration))
            .select("advantage", "label")
            .collect()
        )
    slope, intercept = fit_logistic_curve(sorted(points), class_counts)
    return replace(classifier, slope=slope, intercept=intercept)


def fit_logistic_curve(
    points: list[tuple[float, int]], class_counts: Mapping[int, int]
) -> tuple[float, float]:
    """Fit Platt scaling to sampled ``(value, label)`` points and return the slope and intercept.

    Points are reweighted to match the population ``class_counts``. Targets are smoothed away from 0 and 1, which keeps
    the slope finite when the classes are perfectly separable.
    """
    coefs = np.array(
        [0.0, math.log((class_counts[GOOD] + 1) / (class_counts[BAD] + 1))]
    )
    values = np.array([value for value, _ in points])
    labels = np.array([label for _, label in points], int)
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all() or not values.std():
        return 0.0, float(coefs[1])
    weights = (np.array([class_counts[BAD], class_counts[GOOD]]) / sample_counts)[
        labels
    ]
    targets = np.array(
        [1 / (sample_counts[BAD] + 2), 1 - 1 / (sample_counts[GOOD] + 2)]
    )[labels]
    design = np.column_stack([values / values.std(), np.ones(len(values))])

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (weights * (targets - probs)))[0]
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0] / values.std()), float(coefs[1])


def _filter_valid_labels(labels_df: DataFrame, key: str, label: str) -> DataFrame:
    normalized_df = labels_df.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    )
    mean_labels_df = (
        normalized_df.where(col("label").isin(BAD, GOOD))
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    return mean_labels_df.where(col("label").isin(BAD, GOOD)).withColumn(
        "label", col("label").cast("int")
    )


def _sample_by_hash(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    return df.orderBy(xxhash64(column), column).limit(max_rows)


def _train_dictionary(sample_df: DataFrame, config: TrainingConfig) -> bytes:
    def explode_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (window,)
            for (content,) in rows
            for window in _split_into_windows(content or b"", config.window_bytes)
        )

    windows_df = map_rows(
        sample_df.select("text"), explode_windows, "excerpt binary"
    ).distinct()
    windows = sorted(
        _sample_by_hash(windows_df, "excerpt", config.sample_windows)
        .toArrow()["excerpt"]
        .to_pylist()
    )
    if sum(map(len, windows)) <= 2 * config.dictionary_bytes or len(windows) < 10:
        # Too little data to train on, so use the raw content as the dictionary.
        return b"".join(windows)[: config.dictionary_bytes]
    return zstandard.train_dictionary(
        config.dictionary_bytes, windows, k=256, d=8, level=config.level
    ).as_bytes()


def _split_into_windows(content: bytes, max_bytes: int) -> Iterator[bytes]:
    """Split ``content`` into the fewest nearly equal windows of at most ``max_bytes``."""
    num_windows = math.ceil(len(content) / max_bytes)
    return (
        content[len(content) * i // num_windows : len(content) * (i + 1) // num_windows]
        for i in range(num_windows)
    )
