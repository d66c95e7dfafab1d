"""Text quality classifier based on two Zstandard compression dictionaries.

One dictionary is trained on good texts and one on bad. A text compresses better with the dictionary
of the class it resembles. Logistic regression, fitted on held-out texts, converts the per-byte
difference in compressed size to a probability. Very short or very repetitive texts gain little from
either dictionary, so both properties are included as features that shift the decision boundary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from barloom.llm.fitting import (
    TrainingExamples,
    SampleLimits,
    sample_labelled_texts,
    sigmoid,
)
from barloom.llm.tasks import text_score

DICTIONARY_BYTES = 32 * 2**10
COMPRESSION_LEVEL = 3
# Long texts are chunked, or the compressor would soon match earlier text instead of the dictionary.
CHUNK_BYTES = 2048
# Smoothing term added to each length, so a byte saved by chance cannot decide a short text's score.
DAMPING_BYTES = 200
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Serialized compression dictionaries for bad and good texts."""

    bad: bytes = b""
    good: bytes = b""

    def compressed_sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's compressed size with the bad (row 0) and good (row 1) dictionaries."""
        sizes = np.empty((2, len(texts)))
        for row, content in zip(sizes, (self.bad, self.good)):
            dictionary = zstandard.ZstdCompressionDict(content)
            compress = zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, dictionary, write_dict_id=False
            ).compress
            row[:] = [
                sum(len(compress(chunk)) for chunk in _pieces(text)) for text in texts
            ]
        return sizes


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and their logistic calibration coefficients."""

    dictionaries: CompressionDictionaries
    calibration: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or empty."""
        return text_score(text, self.probabilities)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score an in-memory array of texts."""
        encoded = _encode_texts(texts)
        scores = sigmoid(
            _compute_compression_features(self.dictionaries, encoded) @ self.calibration
        )
        return np.where([bool(text) for text in encoded], scores, 0.0)


def train_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Train on a bounded sample of documents whose ``quality`` label is 1 (good) or 0 (bad).

    If either class has fewer than ``CALIBRATION_FOLDS`` examples, the model predicts the prior.
    """
    return fit_quality(sample_labelled_texts(docs, labels, "quality", limits))


def fit_quality(examples: TrainingExamples) -> QualityModel:
    """Train the dictionaries and calibrate them by cross-validation."""
    if examples.smaller_class < CALIBRATION_FOLDS:
        odds = examples.prior / (1 - examples.prior)
        return QualityModel(
            CompressionDictionaries(), np.array([0, 0, 0, np.log(odds)])
        )
    texts = np.array(_encode_texts(examples.texts), object)
    labels = examples.labels
    folds = (
        np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)) % CALIBRATION_FOLDS
    )
    features = np.empty((len(texts), 4))
    for fold in range(CALIBRATION_FOLDS):
        is_train = folds != fold
        features[~is_train] = _compute_compression_features(
            _train_dictionaries(texts[is_train], labels[is_train]), texts[~is_train]
        )
    return QualityModel(
        _train_dictionaries(texts, labels), _calibrate(features, examples)
    )


def _encode_texts(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.binary()).to_pylist()


def _pieces(text: bytes) -> list[bytes]:
    """Split the text into evenly sized chunks of at most ``CHUNK_BYTES``."""
    n_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _train_dictionaries(
    texts: np.ndarray, labels: np.ndarray
) -> CompressionDictionaries:
    """Train each dictionary on the distinct lines that occur only in its class.

    Dictionary training favours repeated content. Without this filtering, a site's boilerplate would
    end up in one dictionary by chance and determine the score of every text that contains it.
    """
    bad_lines, good_lines = (
        dict.fromkeys(b"\n".join(texts[labels == label]).splitlines())
        for label in (0, 1)
    )
    return CompressionDictionaries(
        _train_dictionary(
            b"\n".join(line for line in bad_lines if line not in good_lines)
        ),
        _train_dictionary(
            b"\n".join(line for line in good_lines if line not in bad_lines)
        ),
    )


def _train_dictionary(text: bytes) -> bytes:
    chunks = _pieces(text)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=200, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Not enough training data, so use the text itself as a raw-content dictionary.
        return text
    return dictionary.as_bytes()


def _compute_compression_features(
    dictionaries: CompressionDictionaries, texts: list[bytes]
) -> np.ndarray:
    """Return per-text features: size difference (%), shortness, repetitiveness and intercept."""
    sizes = np.fromiter(map(len, texts), float) + DAMPING_BYTES
    bad_sizes, good_sizes = dictionaries.compressed_sizes(texts)
    repetitiveness = np.log(
        sizes / (np.minimum(bad_sizes, good_sizes) + DAMPING_BYTES / 2)
    )
    intercept = np.ones(len(texts))
    size_diff_pct = 100 * (bad_sizes - good_sizes) / sizes
    return np.column_stack(
        [size_diff_pct, DAMPING_BYTES / sizes, repetitiveness, intercept]
    )


def _calibrate(
    features: np.ndarray, examples: TrainingExamples, l2_penalty: float = 0.01
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    weights = examples.weights
    for _ in range(60):
        scores = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (scores - examples.labels))
            + l2_penalty * coefficients
        )
        hessian = (features.T * weights * scores * (1 - scores)) @ features
        coefficients -= 0.5 * np.linalg.solve(
            hessian + l2_penalty * np.eye(len(gradient)), gradient
        )
    return coefficients
