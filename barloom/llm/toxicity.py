"""Toxicity scoring with a bidirectional recurrent network and attention pooling.

The network reads a text in overlapping windows. Each word enters as a word embedding, the mean
embedding of its character n-grams, and the counted evidence of both. A text is as toxic as its
worst window, so abuse at the end of a long text weighs as much as in a short one. Training follows
the same rule: a document's label is applied to the window that currently scores highest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from barloom.llm.fitting import (
    Adam,
    TrainingExamples,
    SampleLimits,
    Weights,
    sample_labelled_texts,
    sigmoid,
)
from barloom.llm.recurrent import ForwardPass, init_weights
from barloom.llm.tasks import text_score
from barloom.llm.word_inputs import (
    EVIDENCE_FEATURES,
    EvidenceCounts,
    count_evidence,
    extract_terms,
)
from barloom.llm.words import slices, expand_group_indices

WINDOW_WORDS = 96
STRIDE_WORDS = 80
INFERENCE_BATCH_WINDOWS = 512
TERMS_PER_BATCH = 2**14
HIDDEN_UNITS = 8
EMBEDDING_ROWS = 2**12
EMBEDDING_SIZE = 2
INPUT_SIZE = 2 * EMBEDDING_SIZE + EVIDENCE_FEATURES

TRAINING_STAGES = 3
STEPS_PER_STAGE = 80
BATCH_WINDOWS = 48
LEARNING_RATE = 0.03
# Embeddings enter at this scale, so that they learn more slowly than they could memorise.
EMBEDDING_GAIN = 0.05


@dataclass(frozen=True)
class _TextWindows:
    """Texts as overlapping windows of term numbers, with the fixed inputs of each term."""

    terms: np.ndarray
    present: np.ndarray
    texts: np.ndarray
    evidence: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_starts: np.ndarray
    gram_counts: np.ndarray

    def grams_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each n-gram of some terms: its term's place, its embedding row and its share."""
        counts = self.gram_counts[terms]
        owner, place = expand_group_indices(counts)
        return (
            owner,
            self.gram_rows[self.gram_starts[terms][owner] + place],
            1 / counts[owner],
        )

    def inputs(self, weights: Weights, terms: np.ndarray) -> np.ndarray:
        """The network's input for some terms, shaped (feature, term)."""
        owner, rows, shares = self.grams_of(terms)
        spelling = [
            np.bincount(owner, part.take(rows) * shares) for part in weights["grams"]
        ]
        learnt = np.vstack(
            [weights["words"].take(self.word_rows[terms], axis=1), *spelling]
        )
        return np.vstack(
            [EMBEDDING_GAIN * learnt, self.evidence[:, terms]], dtype=np.float32
        )

    def logits(self, weights: Weights) -> np.ndarray:
        """The network's output for every window."""
        terms = np.arange(len(self.word_rows), dtype=np.int32)
        inputs = np.empty((INPUT_SIZE, len(terms)), np.float16)
        for part in np.array_split(terms, 1 + len(terms) // TERMS_PER_BATCH):
            inputs[:, part] = self.inputs(weights, part)
        logits = np.empty(len(self.texts))
        for start in range(0, len(logits), INFERENCE_BATCH_WINDOWS):
            part = slice(start, start + INFERENCE_BATCH_WINDOWS)
            steps = (
                inputs.take(self.terms[:, part], axis=1)
                .astype(np.float32)
                .swapaxes(0, 1)
            )
            logits[part] = ForwardPass(weights, steps, self.present[:, part]).logits
        return logits


@dataclass(frozen=True)
class ToxicityModel:
    """The counted evidence, and the weights of the embeddings and the network."""

    evidence: EvidenceCounts | None
    weights: Weights

    def score(self, text: Column | str) -> Column:
        """The probability that a whole text is toxic; 0 for one that is null or has no words."""
        return text_score(text, self.probabilities)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """The scores of texts that are at hand."""
        scores = np.zeros(len(texts))
        if self.evidence is not None:
            windows = _build_windows(texts, self.evidence)
            np.maximum.at(scores, windows.texts, sigmoid(windows.logits(self.weights)))
        return scores


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    seed: int = 42,
) -> ToxicityModel:
    """Learn from a bounded sample of the documents whose ``toxic`` is 1 or 0.

    Without words from both classes there is nothing to learn, and every text scores 0.
    """
    return fit_toxicity(sample_labelled_texts(docs, labels, "toxic", bound), seed)


def fit_toxicity(examples: TrainingExamples, seed: int = 42) -> ToxicityModel:
    """Alternate between choosing each text's worst window and learning from those windows."""
    untrained = ToxicityModel(None, {})
    if examples.smaller_class == 0:
        return untrained
    evidence = count_evidence(examples.texts, examples.labels)
    if not evidence.word_counts.any(axis=0).all():
        return untrained
    windows = _build_windows(examples.texts, evidence, examples.labels)

    random = np.random.default_rng(seed)
    weights = init_weights(INPUT_SIZE, HIDDEN_UNITS, random)
    for table in ("words", "grams"):
        weights[table] = np.zeros((EMBEDDING_SIZE, EMBEDDING_ROWS), np.float32)
    optimiser = Adam(weights)
    rates = np.linspace(
        LEARNING_RATE, 0, TRAINING_STAGES * STEPS_PER_STAGE, endpoint=False
    )
    for stage, stage_rates in enumerate(np.split(rates, TRAINING_STAGES)):
        worst = _select_most_toxic_windows(
            windows,
            windows.logits(weights) if stage else _estimate_window_toxicity(windows),
        )
        classes = [
            worst[examples.labels[windows.texts[worst]] == label] for label in (0, 1)
        ]
        for rate in stage_rates.tolist():
            batch = np.concatenate(
                [random.choice(part, BATCH_WINDOWS // 2) for part in classes]
            )
            optimiser.step(_compute_gradients(weights, windows, batch, examples), rate)
    return ToxicityModel(evidence, weights)


def _build_windows(
    texts: pa.Array, evidence: EvidenceCounts, labels: np.ndarray | None = None
) -> _TextWindows:
    """Cut texts into windows. ``labels`` is given for the texts behind the evidence."""
    columns = [
        np.hstack(parts) for parts in zip(*_encode_texts(texts, evidence, labels))
    ]
    sequence, lengths, *inputs, gram_counts = columns
    overlap = WINDOW_WORDS - STRIDE_WORDS
    text, number = expand_group_indices(
        np.maximum(-((overlap - lengths) // STRIDE_WORDS), lengths > 0)
    )
    # A text's last window is moved back, so that it is full if the text is long enough.
    first = np.minimum(
        number * STRIDE_WORDS, np.maximum(lengths[text] - WINDOW_WORDS, 0)
    )
    starts = (np.cumsum(lengths) - lengths)[text] + first
    steps = np.arange(WINDOW_WORDS)
    terms = np.array([sequence.take(starts + step, mode="clip") for step in steps])
    gram_starts = np.cumsum(gram_counts, dtype=np.int32) - gram_counts
    return _TextWindows(
        terms, steps[:, None] < lengths[text], text, *inputs, gram_starts, gram_counts
    )


def _encode_texts(
    texts: pa.Array, evidence: EvidenceCounts, labels: np.ndarray | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Slice by slice: the texts as term numbers, their lengths, and the inputs of the terms."""
    terms_so_far = 0
    for rows in slices(texts):
        terms = extract_terms(texts[rows], per_text=labels is not None)
        yield (
            terms.sequence + terms_so_far,
            terms.text_lengths,
            evidence.features(terms, None if labels is None else labels[rows]).astype(
                np.float16
            ),
            (terms.hashes % EMBEDDING_ROWS).astype(np.uint16),
            (terms.grams[0] % EMBEDDING_ROWS).astype(np.uint16),
            terms.gram_counts.astype(np.int32),
        )
        terms_so_far += len(terms.hashes)


def _estimate_window_toxicity(windows: _TextWindows) -> np.ndarray:
    """A first guess at each window's toxicity, from the evidence of its most telling words."""
    telling = windows.evidence[:-2].sum(axis=0, dtype=np.float32) ** 4
    return (telling[windows.terms] * windows.present).sum(axis=0)


def _select_most_toxic_windows(windows: _TextWindows, scores: np.ndarray) -> np.ndarray:
    firsts = np.flatnonzero(np.diff(windows.texts, prepend=-1))
    return np.lexsort((-scores, windows.texts))[firsts]


def _compute_gradients(
    weights: Weights,
    windows: _TextWindows,
    batch: np.ndarray,
    examples: TrainingExamples,
) -> Weights:
    """The gradient of the log loss on a balanced batch, weighted back to the true class shares."""
    terms, spelled = np.unique(windows.terms[:, batch], return_inverse=True)
    steps = windows.inputs(weights, terms).take(spelled, axis=1).swapaxes(0, 1)
    reading = ForwardPass(weights, steps, windows.present[:, batch], learning=True)
    labels = examples.labels[windows.texts[batch]]
    shares = np.where(labels, examples.prior, 1 - examples.prior) / len(batch)
    errors = shares * (sigmoid(reading.logits) - labels)
    gradients, by_input = reading.gradients(errors.astype(np.float32))

    by_term = [
        EMBEDDING_GAIN * np.bincount(spelled.ravel(), by_input[:, feature].ravel())
        for feature in range(2 * EMBEDDING_SIZE)
    ]
    owner, gram_rows, gram_shares = windows.grams_of(terms)
    for table, rows, parts in (
        ("words", windows.word_rows[terms], by_term[:EMBEDDING_SIZE]),
        (
            "grams",
            gram_rows,
            [part[owner] * gram_shares for part in by_term[EMBEDDING_SIZE:]],
        ),
    ):
        gradients[table] = np.array(
            [np.bincount(rows, part, EMBEDDING_ROWS) for part in parts]
        )
    return gradients
