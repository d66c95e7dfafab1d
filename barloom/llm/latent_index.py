"""Latent semantic indexing to retrieve corpus passages similar to a set of query passages.

Each passage is a TF-IDF vector over hashed terms. A randomized SVD (Halko et al., 2011) of the
passage-term matrix gives a basis of a few hundred dimensions, in which every corpus passage is
compared with the queries by cosine similarity.

The matrix has one column per query term, since no other term can contribute to a match. Its rows
are the query passages and a sample of the corpus. The corpus rows stay on the executors: each pass
multiplies them by the current basis and returns only the product to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barloom.functions.draws import uniform
from barloom.llm.tasks import sum_over_partitions
from barloom.llm.words import tokenize_alphanumeric, slices, expand_group_indices
from barloom.sources.workspace import materialize

# A passage spans two adjacent blocks, so consecutive passages overlap by half.
BLOCK_WORDS = 16
TERM_BITS = 20
OVERSAMPLING = 16
POWER_ITERATIONS = 2
# Total weight of the corpus rows, relative to a total weight of 1 for the query rows.
CORPUS_WEIGHT = 0.25
# Number of blocks projected at a time, sized to fit in the CPU cache.
CHUNK_BLOCKS = 256


@dataclass(frozen=True)
class RetrievalConfig:
    """Index size and search thresholds.

    The basis has ``rank`` dimensions and is fitted on about ``fit_passages`` corpus passages. A
    candidate's cosine similarity to a query must reach both ``min_cosine`` and the similarity of a
    passage containing ``min_share`` of that query among unrelated words.
    """

    rank: int = 192
    fit_passages: int = 20_000
    min_cosine: float = 0.3
    min_share: float = 0.35
    seed: int = 42


@dataclass(frozen=True)
class Blocks:
    """Texts as rows of word hashes. Each text starts a new row, and its last row is zero-padded."""

    words: np.ndarray
    texts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Blocks":
        """Tokenize texts and split them into fixed-size blocks."""
        words = tokenize_alphanumeric(texts)
        text_idx, block_idx = expand_group_indices(-(-words.counts // BLOCK_WORDS))
        mask = (
            np.arange(BLOCK_WORDS)
            < (words.counts[text_idx] - block_idx * BLOCK_WORDS)[:, None]
        )
        rows = np.zeros(mask.shape, np.uint64)
        rows[mask] = words.hashes()
        return cls(rows, text_idx, block_idx)

    def around(self, indices: np.ndarray, before: int, after: int) -> np.ndarray:
        """Return the word hashes in a window around each block, zero-padded at text boundaries."""
        rows = indices[:, None] + np.arange(-before, after + 1)
        same_text = self.texts.take(rows, mode="clip") == self.texts[indices, None]
        in_bounds = same_text & (rows >= 0) & (rows < len(self.texts))
        words = self.words.take(rows, axis=0, mode="clip") * in_bounds[:, :, None]
        return words.reshape(len(indices), rows.shape[1] * BLOCK_WORDS)


@dataclass(frozen=True)
class CorpusProfile:
    """Corpus-wide IDF weights and a materialized sample of passages."""

    inverse_frequencies: np.ndarray
    sample: DataFrame
    sample_size: int


@dataclass(frozen=True)
class LatentIndex:
    """Term and query vectors in the latent space.

    ``columns`` maps each term to its row in ``term_vectors``. Out-of-vocabulary terms map to row 0,
    the zero vector. ``sought`` holds the query vectors.
    """

    columns: np.ndarray
    term_vectors: np.ndarray
    sought: np.ndarray

    @property
    def nbytes(self) -> int:
        """Per-task memory footprint of the index, in bytes."""
        return self.columns.nbytes + self.term_vectors.nbytes + self.sought.nbytes

    def candidates(
        self, blocks: Blocks, config: RetrievalConfig
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate batches as arrays of passage start blocks, query indices and cosines."""
        query_norms = _row_norms(self.sought)
        unit_queries = np.ascontiguousarray(self.sought.T / query_norms)
        term_indices = self.columns.take(words_to_terms(blocks.words).T)
        is_continuation = (blocks.numbers > 0).astype(np.float32)[:, None]
        for start in range(0, len(blocks.texts), CHUNK_BLOCKS):
            chunk = slice(start, start + CHUNK_BLOCKS + 1)
            vectors = _project(self.term_vectors, term_indices[:, chunk])
            vectors[:-1] += vectors[1:] * is_continuation[chunk][1:]
            projections = vectors[:CHUNK_BLOCKS] @ unit_queries
            hits = np.flatnonzero(projections >= config.min_share * query_norms)
            passage_idx, query_idx = np.divmod(hits, len(query_norms))
            cosines = projections.take(hits) / _row_norms(vectors)[passage_idx]
            is_similar = cosines >= config.min_cosine
            yield start + passage_idx[is_similar], query_idx[is_similar], cosines[
                is_similar
            ]


def words_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids. Padding maps to term 0."""
    return (word_hashes >> 64 - TERM_BITS).view(np.int64)


def profile_corpus(texts: DataFrame, config: RetrievalConfig) -> CorpusProfile:
    """Compute block-level IDF weights over all ``(doc_id, text)`` rows and sample passages."""

    def count_terms(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in slices(batch["text"]):
            terms = np.sort(
                words_to_terms(Blocks.of(batch["text"][rows]).words).astype(np.int32)
            )
            np.add.at(acc, terms[np.diff(terms, prepend=np.int32(0)) > 0], 1.0)
            acc[0] += len(terms)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"]):
                blocks = Blocks.of(batch["text"][rows])
                terms = words_to_terms(
                    blocks.around(np.arange(len(blocks.texts)), 0, 1)
                )
                yield pa.record_batch(
                    {"terms": pa.array(list(terms), pa.list_(pa.int64()))}
                )

    counts = sum_over_partitions(texts.select("text"), (2**TERM_BITS,), count_terms)
    in_sample = uniform(config.seed, "index", "doc_id") * float(counts[0]) < lit(
        config.fit_passages
    )
    sampled_texts = (
        texts.filter(in_sample)
        .select("text")
        .repartition(1 + config.fit_passages // 4000)
    )
    sample = materialize(
        sampled_texts.mapInArrow(extract_passages, "terms array<long>")
    )
    inverse_frequencies = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    return CorpusProfile(inverse_frequencies, sample, sample.count())


def build_index(
    queries: np.ndarray, corpus: CorpusProfile, config: RetrievalConfig
) -> LatentIndex:
    """Fit an index for ``queries``, which has one zero-padded row of word hashes per passage."""
    vocabulary = np.union1d(0, words_to_terms(queries))
    columns = np.zeros(2**TERM_BITS, np.min_scalar_type(len(vocabulary)))
    columns[vocabulary] = np.arange(len(vocabulary))
    idf = corpus.inverse_frequencies[vocabulary] * (vocabulary > 0)
    query_rows = columns.take(words_to_terms(queries))
    corpus_weight = CORPUS_WEIGHT * len(query_rows) / max(corpus.sample_size, 1)

    def compute_gram_product(basis: np.ndarray) -> np.ndarray:
        def accumulate_batch(product: np.ndarray, batch: pa.RecordBatch) -> None:
            terms = (
                batch["terms"].flatten().to_numpy().reshape(len(batch), 2 * BLOCK_WORDS)
            )
            _add_gram_product(product, columns.take(terms), idf, basis)

        product = corpus_weight * sum_over_partitions(
            corpus.sample, basis.shape, accumulate_batch
        )
        _add_gram_product(product, query_rows, idf, basis)
        return product

    basis = right_singular_vectors(
        compute_gram_product, len(vocabulary), config.rank, config.seed
    )
    term_vectors = np.ascontiguousarray(idf[:, None] * basis, np.float32)
    return LatentIndex(columns, term_vectors, _project(term_vectors, query_rows.T))


def right_singular_vectors(
    gram_product: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    rank: int,
    seed: int,
) -> np.ndarray:
    """Estimate the top right singular vectors of A, given only a function for ``A'A @ basis``."""
    shape = n_columns, min(rank + OVERSAMPLING, n_columns)
    product = np.random.default_rng(seed).normal(size=shape)
    for _ in range(POWER_ITERATIONS + 1):
        basis = np.linalg.qr(product).Q.astype(np.float32)
        product = gram_product(basis)
    rotation = np.linalg.eigh(basis.T @ product).eigenvectors
    return basis @ rotation[:, ::-1][:, :rank]


def _add_gram_product(
    product: np.ndarray, passages: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> None:
    """Add ``A'A @ basis`` to ``product`` in place.

    A holds the L2-normalized TF-IDF rows of ``passages``, which are given as column indices.
    """
    for start in range(0, len(passages), 64):
        columns, inverse = np.unique(passages[start : start + 64], return_inverse=True)
        matrix = np.zeros((len(inverse), len(columns)), np.float32)
        np.add.at(
            matrix, (np.arange(len(inverse))[:, None], inverse), idf[columns][inverse]
        )
        matrix /= _row_norms(matrix)[:, None]
        product[columns] += matrix.T @ (matrix @ basis[columns])


def _project(term_vectors: np.ndarray, term_indices: np.ndarray) -> np.ndarray:
    """Sum the term vectors of each passage. ``term_indices`` has shape (position, passage)."""
    vectors = term_vectors.take(term_indices[0], axis=0)
    for indices in term_indices[1:]:
        vectors += term_vectors.take(indices, axis=0)
    return vectors


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)
