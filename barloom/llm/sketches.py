"""Shingle sets, bottom-k sketches, and pairwise comparison of a tile within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from barloom.llm.words import splitmix64, tokenize_whitespace

PAD_VALUE = np.iinfo(np.int64).max
WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity between sets of ``shingle_words``-word shingles.
    ``miss_probability`` bounds the sketch filter's false negative rate for pairs at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and sizes must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never rejects a pair on the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def tolerated_misses(self) -> int:
        """Return the maximum number of mismatches allowed in a near-duplicate pair's union sketch.

        A mismatch is a value found in only one set. Each value mismatches with probability at most
        ``1 - threshold``, so the cutoff comes from the binomial tail.
        """
        size, tail_prob = self.sketch_size, 0.0
        for mismatches in range(size, 0, -1):
            prob = (1 - self.threshold) ** mismatches * self.threshold ** (
                size - mismatches
            )
            tail_prob += math.comb(size, mismatches) * prob
            if tail_prob > self.miss_probability:
                return mismatches
        return 0


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes; the first k form its sketch.

    A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
    """
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    rolling_hashes = hashes.copy()
    for shift in range(1, shingle_words):
        rolling_hashes *= WORD_MULTIPLIER
        rolling_hashes[:-shift] += hashes[shift:]
    shingles = splitmix64(rolling_hashes).view(np.int64)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            values = np.sort(shingles[start : end - shingle_words + 1])
            yield values[np.concatenate(([True], values[1:] != values[:-1]))]
        else:
            text_hash = (
                [xxhash.xxh3_64_intdigest(hashes[start:end])] if end > start else []
            )
            yield np.array(text_hash, np.uint64).view(np.int64)


def count_sketch_mismatches(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Count, per candidate, the bottom-k values of the union that appear in only one sketch.

    Rows are padded to k with ``PAD_VALUE``. The mismatch rate estimates the Jaccard distance.
    """
    k = candidates.shape[1]
    insert_idx = np.searchsorted(sketch, candidates)
    is_shared = sketch.take(insert_idx, mode="clip") == candidates
    union_rank = insert_idx + np.cumsum(~is_shared, axis=1)
    union_size = len(sketch) + ((candidates != PAD_VALUE) & ~is_shared).sum(axis=1)
    return np.minimum(union_size, k) - (is_shared & (union_rank < k)).sum(axis=1)


class _ShingleSets:
    """A tile's shingle sets, dictionary-encoded so that membership tests are array lookups."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        lists = column.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self._members = np.split(encoded.indices.to_numpy(), np.cumsum(self.sizes)[:-1])
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size between the set at ``row`` and each candidate set."""
        if not len(candidates):
            return candidates
        self._marks[self._members[row]] = True
        is_shared = self._marks.take(
            np.concatenate([self._members[i] for i in candidates.tolist()])
        )
        self._marks[self._members[row]] = False
        sizes = self.sizes[candidates]
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)


def link_tile(
    tile: pa.Table, config: SimilarityConfig, max_mismatches: int
) -> pa.Table:
    """Find near-duplicates in a tile and return a ``(node, root)`` forest that connects them.

    Each row holds a document's ``shingles``, its index keys (``listed``), its ``block`` and its
    current ``component``. In a two-block tile, only cross-block pairs are compared. Pairs that are
    already connected are skipped, so a near-duplicate group needs a linear number of comparisons.
    """
    index_keys = _ShingleSets(tile["listed"])
    sets = _ShingleSets(tile["shingles"])
    sizes = sets.sizes
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy()
    sketches = np.full((len(tile), config.sketch_size), PAD_VALUE)
    for sketch, shingles in zip(sketches, tile["shingles"]):
        sketch[: len(shingles)] = shingles.values[: config.sketch_size]
    numer, denom = config.ratio
    is_single_block = blocks.min() == blocks.max()
    roots = components.copy()

    for row, size in enumerate(sizes[:-1]):
        candidates = np.flatnonzero(
            (roots != roots[row]) & (is_single_block | (blocks != blocks[row]))
        )
        candidates = candidates[candidates > row]
        candidates = candidates[index_keys.overlaps(row, candidates) > 0]
        if not len(candidates):
            continue
        max_symmetric_diff = (
            (size + sizes[candidates]) * (denom - numer) // (denom + numer)
        )
        mismatches = count_sketch_mismatches(sketches[row, :size], sketches[candidates])
        candidates = candidates[
            mismatches <= np.minimum(max_symmetric_diff, max_mismatches)
        ]
        overlaps = sets.overlaps(row, candidates)
        duplicates = candidates[
            denom * overlaps >= numer * (size + sizes[candidates] - overlaps)
        ]
        if len(duplicates):
            roots_to_merge = np.append(roots[duplicates], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()

    changed = roots != components
    return pa.table({"node": components[changed], "root": roots[changed]})
