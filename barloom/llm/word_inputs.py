"""Word and character n-gram features for text classifiers.

Labels are scarce and document-level, so gradients alone cannot learn embeddings for rare words.
Each input therefore also includes count-based evidence, as in naive Bayes: how much more often the
word and its most predictive character n-grams occur in documents labelled 1.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    splitmix64,
    slices,
    expand_group_indices,
)

# Character n-gram sizes in bytes. Words are padded with a space on each side.
NGRAM_SIZES = (4, 6, 8)
NGRAM_BITS = 20
EVIDENCE_FEATURES = 3 + len(NGRAM_SIZES)
# Pseudocount that smooths the estimates for rare words towards the base rate.
PRIOR_COUNT = 8


@dataclass(frozen=True)
class Terms:
    """The distinct words in a batch of texts, with all their character n-grams.

    ``sequence`` encodes the texts as term ids. ``grams`` holds hash buckets, with one row per
    n-gram size; the columns for term ``t`` start at ``gram_starts[t]``.
    """

    sequence: np.ndarray
    text_lengths: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    @property
    def gram_starts(self) -> np.ndarray:
        """Each term's first column in ``grams``."""
        return np.cumsum(self.gram_counts) - self.gram_counts

    def repeats(self) -> np.ndarray:
        """For each entry of ``grams``, count its bucket's occurrences in the same text's terms."""
        text_keys = self.texts.repeat(self.gram_counts) << NGRAM_BITS
        frequencies = []
        for buckets in self.grams:
            _, inverse, counts = np.unique(
                text_keys + buckets, return_inverse=True, return_counts=True
            )
            frequencies.append(counts[inverse])
        return np.array(frequencies, np.uint32)


def extract_terms(texts: pa.Array, per_text: bool = False) -> Terms:
    """Split texts into distinct terms. With ``per_text``, deduplicate only within each text."""
    words = tokenize_alphanumeric(texts)
    hashes, (text_idx, _) = words.hashes(), expand_group_indices(words.counts)
    keys = hashes + splitmix64(text_idx.view(np.uint64)) if per_text else hashes
    encoded = pa.array(keys).dictionary_encode()
    sequence = encoded.indices.to_numpy()
    word_idx = np.empty(len(encoded.dictionary), np.int64)
    word_idx[sequence] = np.arange(len(sequence))
    return Terms(
        sequence,
        words.counts,
        hashes[word_idx],
        text_idx[word_idx],
        *_hash_ngrams(words, word_idx)
    )


def _hash_ngrams(
    words: TokenizedTexts, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = words.starts[word_idx]
    lengths = (words.ends - words.starts)[word_idx]
    counts = np.maximum(lengths + 3 - min(NGRAM_SIZES), 1)
    term_idx, offsets = expand_group_indices(counts)
    packed_bytes = words.read(
        starts[term_idx] - 1 + offsets, lengths[term_idx] + 2 - offsets
    )
    buckets = [
        splitmix64((packed_bytes << 64 - 8 * size) + size) >> 64 - NGRAM_BITS
        for size in NGRAM_SIZES
    ]
    return np.array(buckets, np.int32), counts


@dataclass(frozen=True)
class EvidenceCounts:
    """Per-label word document frequencies, and n-gram counts over each text's distinct words."""

    vocabulary: np.ndarray
    word_counts: np.ndarray
    gram_counts: np.ndarray
    common_rate: float

    def features(
        self, terms: Terms, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the evidence features of each term, shaped (feature, term).

        For training texts, pass ``train_labels`` to subtract each text's own occurrences from the
        counts (leave-one-out), so that it is encoded like an unseen text.
        """
        vocab_idx = np.searchsorted(self.vocabulary, terms.hashes)
        in_vocab = self.vocabulary.take(vocab_idx, mode="clip") == terms.hashes
        word_counts = (
            self.word_counts.take(vocab_idx, axis=0, mode="clip") * in_vocab[:, None]
        )
        gram_counts = self.gram_counts.take(terms.grams, axis=0)
        if train_labels is not None:
            one_hot = np.eye(2, dtype=word_counts.dtype)[train_labels[terms.texts]]
            word_counts = word_counts - one_hot
            gram_counts = (
                gram_counts
                - one_hot.repeat(terms.gram_counts, axis=0)
                * terms.repeats()[:, :, None]
            )
        max_gram_lifts = np.maximum.reduceat(
            self._lift(gram_counts), terms.gram_starts, axis=1
        )
        lifts = np.vstack([self._lift(word_counts), max_gram_lifts])
        return np.vstack([8 * lifts, 0.5 * np.log1p(word_counts.T, dtype=np.float32)])

    def _lift(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed positive rate, rescaled from 0 (base rate or lower) to 1 (certain).

        The result is squared so that noise from many weakly correlated words does not outweigh
        the few predictive ones.
        """
        negatives = counts[..., 0].astype(np.float32)
        positives = counts[..., 1].astype(np.float32)
        expected = negatives * (self.common_rate / (1 - self.common_rate))
        return np.square(
            np.maximum(positives - expected, 0) / (negatives + positives + PRIOR_COUNT)
        )


def count_evidence(texts: pa.Array, labels: np.ndarray) -> EvidenceCounts:
    """Count the words and n-grams of a training sample by label."""
    gram_counts = np.zeros((2**NGRAM_BITS, 2), np.uint32)
    hashes = []
    term_labels = []
    for rows in slices(texts):
        terms = extract_terms(texts[rows], per_text=True)
        hashes.append(terms.hashes)
        term_labels.append(labels[rows][terms.texts])
        flat_idx = 2 * terms.grams + term_labels[-1].repeat(terms.gram_counts)
        np.add.at(gram_counts.ravel(), flat_idx.ravel(), np.uint32(1))
    vocabulary = np.sort(np.unique_counts(np.concatenate(hashes)).values)
    word_counts = np.zeros((len(vocabulary), 2), np.uint32)
    for slice_hashes, slice_labels in zip(hashes, term_labels):
        np.add.at(
            word_counts.ravel(),
            2 * np.searchsorted(vocabulary, slice_hashes) + slice_labels,
            np.uint32(1),
        )
    negatives, positives = word_counts.sum(axis=0).tolist()
    return EvidenceCounts(
        vocabulary,
        word_counts,
        gram_counts,
        (positives + 1) / (negatives + positives + 2),
    )
