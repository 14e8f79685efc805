"""Text quality classifier using regularised quadratic discriminant analysis on document-level features.

Each class is modelled as a Gaussian over transformed features. Its covariance is shrunk towards the pooled covariance
and then towards the overall variances (Friedman, "Regularized Discriminant Analysis", 1989). Fitting needs only sums,
which Spark aggregates over all labelled documents. The model stores each covariance's inverse Cholesky factor, so
scoring costs two small matrix products.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.corpus import coalesce_empty

FEATURE_NAMES = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "repeated_words",
    "repeated_triples",
    "stutter",
)

# Byte classes to count. Each non-ASCII character is counted once, by its UTF-8 lead byte, as a lowercase letter.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MASKS = np.array(
    [[value in byte_class for value in range(256)] for byte_class in BYTE_CLASSES],
    np.float64,
)

# Smooth the ratios with this many ordinary pseudo-words, so very short texts do not produce extreme values.
PRIOR_WORDS = 5
PRIOR_WORD_LENGTH = 5
MIN_VARIANCE = 1e-6


def extract_text_features(text: bytes) -> list[float]:
    """Return the features of a UTF-8 text in ``FEATURE_NAMES`` order: log lengths, then square roots of ratios."""
    words = text.split()
    lowercase, uppercase, digits, punctuation, symbols = (
        _BYTE_CLASS_MASKS @ np.bincount(np.frombuffer(text, np.uint8), None, 256)
    )
    n_words = len(words) + PRIOR_WORDS
    n_chars = (
        lowercase
        + uppercase
        + digits
        + punctuation
        + symbols
        + PRIOR_WORDS * PRIOR_WORD_LENGTH
    )
    ratios = (
        uppercase / n_chars,
        digits / n_chars,
        punctuation / n_chars,
        symbols / n_chars,
        (len(words) - len(set(words))) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
    )
    return [math.log(n_words), math.log(n_chars / n_words), *map(math.sqrt, ratios)]


def text_features_column(text: Column) -> Column:
    """Apply ``extract_text_features`` to a non-null text column and return an array column."""

    @F.arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_features(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    return extract_features_udf(text.cast("binary"))


@dataclass(frozen=True)
class Gaussian:
    """One class's Gaussian: its mean, inverse Cholesky factor, and ``log(prior / sqrt(det(covariance)))``."""

    mean: np.ndarray
    whitening: np.ndarray
    log_height: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            math.log(prior) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log_height`` minus half the squared Mahalanobis distance, omitting the constant all classes share."""
        return self.log_height - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from ``moments[label]``, each class's sum of ``outer(v, v)`` with ``v = [1, *features]``."""
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        outer_sums = moments[:, 1:, 1:]
        n_features = len(FEATURE_NAMES)
        n_samples = counts.sum()
        priors = (counts + 1) / (n_samples + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(np.zeros(n_features), np.eye(n_features), prior)
                    for prior in priors
                )
            )
        means = sums / counts[:, None]
        class_covs = (
            outer_sums / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        variances = np.diag(outer_sums.sum(axis=0)) / n_samples - np.square(
            sums.sum(axis=0) / n_samples
        )
        blended_covs = (1 - pooling) * class_covs + pooling * pooled_cov
        covariances = (1 - shrinkage) * blended_covs + np.diag(
            shrinkage * variances + MIN_VARIANCE
        )
        return cls(*map(Gaussian.of, means, covariances, priors))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Return the predicted probability of the good class for a column of feature arrays."""

        @F.arrow_udf("double")
        def score_udf(feature_arrays: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(feature_arrays)))

        return score_udf(features)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text features as ``statistics``. Null text is treated as empty."""
    return docs.select(
        "doc_id", text_features_column(coalesce_empty("text")).alias("statistics")
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.4,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model to the ``extract_document_features`` rows whose id has a ``quality`` of 0 or 1 in ``labels``.

    Other labels are ignored, and conflicting labels for an id resolve to the minimum. If either class is missing,
    the model scores every text with the smoothed fraction of good labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    examples = features.join(valid_labels, "doc_id").select("label", "statistics")
    moment_sums = (
        examples.mapInArrow(_compute_batch_moments, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for flat_index, value in moment_sums.collect():
        moments.flat[flat_index] = value
    return QualityModel.from_moments(moments, pooling, shrinkage)


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, preserving all columns. Requires no shuffle.

    The score depends only on the full text, so null or duplicate ids and other columns have no effect, and identical
    texts get the same score. Null text is treated as empty. Empty input yields an empty result.
    """
    return docs.filter(
        model.score(text_features_column(coalesce_empty("text"))) >= threshold
    )


def _to_feature_matrix(feature_arrays: pa.Array) -> np.ndarray:
    return feature_arrays.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        design_matrix = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
        samples_by_class = (
            design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
        )
        moments = np.ravel([samples.T @ samples for samples in samples_by_class])
        yield pa.record_batch({"cell": np.arange(len(moments)), "value": moments})
