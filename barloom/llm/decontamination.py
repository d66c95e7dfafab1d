"""Detect documents that contain benchmark items, verbatim or paraphrased.

Items are split into passages. A latent semantic index retrieves similar corpus passages as
candidates, which are verified with two exact checks: how many of the passage's words appear in the
document in the same order, and whether the document contains the item's answer. Matching ignores
case, punctuation and whitespace.

The corpus is scanned but never shuffled. The benchmark is split into size-bounded shards with one
index each, and the indexes are sent to the executors in groups of about ``SCAN_INDEX_BYTES``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, struct

from barloom.llm.id_filters import drop_ids
from barloom.llm.latent_index import (
    BLOCK_WORDS,
    Blocks,
    CorpusProfile,
    LatentIndex,
    RetrievalConfig,
    build_index,
    profile_corpus,
)
from barloom.llm.subsequences import longest_common_runs, longest_common_subsequences
from barloom.llm.tasks import sanitize_utf8
from barloom.llm.words import tokenize_alphanumeric, slices, expand_group_indices
from barloom.operators.running import with_running_sums
from barloom.sources.workspace import materialize

ITEM_PASSAGE_WORDS = 24
ITEM_STRIDE_WORDS = 12
# Number of trailing words used as the answer when an item has no explicit one.
ITEM_SUFFIX_WORDS = 4
SHARD_BYTES = 128 * 2**10
SCAN_INDEX_BYTES = 64 * 2**20
CANDIDATE_BATCH_SIZE = 2048

LEAK_SCHEMA = (
    "doc_id long, item_id long, overlap double, common_words long, first_word long,"
    " cosine double, answer_found boolean"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    The document must contain an ``overlap`` fraction of one passage's words in order, within a
    window of ``spread`` times the passage length. ``overlap_with_answer`` is enough if it also
    contains the answer, or ``verbatim_words`` consecutive words of the passage. Fewer than
    ``min_words`` common words can match by chance, so shorter items must appear in full. Items
    shorter than ``min_item_words`` never match.
    """

    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    spread: float = 1.5
    verbatim_words: int = 13
    min_words: int = 8
    min_item_words: int = 4


@dataclass(frozen=True)
class _BenchmarkShard:
    """A benchmark shard: zero-padded passages of word hashes and the items they belong to."""

    passages: np.ndarray
    owners: np.ndarray
    ids: pa.Array
    answers: list[bytes]


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    answer_col: str | None = None,
    rule: LeakRule = LeakRule(),
    retrieval: RetrievalConfig = RetrievalConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per ``(doc_id, text)`` document and ``(item_id, text)`` item that it leaks.

    Each row describes the best-matching passage: its ``overlap`` and ``common_words``, the
    zero-based offset of its ``first_word`` in the document, the latent ``cosine`` similarity, and
    ``answer_found``. ``answer_col`` names the benchmark's answer column, if any.

    Null and empty texts never match, and an empty input produces no rows. Duplicate rows count
    once, null ids are preserved, and other columns are ignored.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    corpus_profile = profile_corpus(texts_df, retrieval)
    match_dfs = [docs_df.sparkSession.createDataFrame([], LEAK_SCHEMA).limit(0)]
    shards = (
        _build_item_passages(shard, rule)
        for shard in _iter_shards(benchmark_df, answer_col, shard_bytes)
    )
    for indexed_shards in _iter_index_groups(shards, corpus_profile, retrieval):
        match_dfs.append(
            materialize(_search_shards(texts_df, indexed_shards, rule, retrieval))
        )
    key_cols = match_dfs[0].columns[:2]
    metric_cols = match_dfs[0].columns[2:]
    best_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy(key_cols)
        .agg(F.max(struct(metric_cols)).alias("best"))
    )
    return best_df.select(*key_cols, "best.*")


def drop_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, answer_col: str | None = None
) -> DataFrame:
    """Drop documents that leak a benchmark item.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    leaks_df = find_leaks(docs_df, benchmark_df, answer_col)
    return drop_ids(docs_df, materialize(leaks_df.select("doc_id").distinct()))


def _iter_shards(
    benchmark_df: DataFrame, answer_col: str | None, shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield benchmark shards that exceed ``shard_bytes`` by at most one item."""
    items_df = benchmark_df.select(
        col("item_id").cast("long"),
        sanitize_utf8("text").alias("text"),
        sanitize_utf8(answer_col or lit("")).alias("answer"),
    ).distinct()
    item_bytes = octet_length("text") + octet_length("answer") + 8
    sharded_df = with_running_sums(items_df, [], items_df.columns, {"end": item_bytes})
    sharded_df = materialize(
        sharded_df.withColumn("shard", floor(col("end") / shard_bytes))
    )
    for (shard_id,) in sorted(sharded_df.select("shard").distinct().collect()):
        shard_items_df = sharded_df.filter(col("shard") == shard_id).select(
            "end", *items_df.columns
        )
        yield shard_items_df.toArrow().sort_by("end")


def _build_item_passages(shard: pa.Table, rule: LeakRule) -> _BenchmarkShard:
    """Split each item into evenly spaced, full-length passages that overlap by at least half."""
    text_tokens, answer_tokens = (
        tokenize_alphanumeric(shard[name].combine_chunks())
        for name in ("text", "answer")
    )
    hashes = text_tokens.hashes()
    lengths = text_tokens.counts
    max_starts = np.maximum(lengths - ITEM_PASSAGE_WORDS, 0)
    passage_counts = (1 + np.ceil(max_starts / ITEM_STRIDE_WORDS).astype(int)) * (
        lengths >= rule.min_item_words
    )
    item_idx, passage_idx = expand_group_indices(passage_counts)
    starts = (
        max_starts[item_idx]
        * passage_idx
        // np.maximum(passage_counts[item_idx] - 1, 1)
    )
    offsets = starts[:, None] + np.arange(ITEM_PASSAGE_WORDS)
    passages = hashes.take(text_tokens.bounds[item_idx, None] + offsets, mode="clip")
    answers = [
        (
            answer_hashes if len(answer_hashes) else text_hashes[-ITEM_SUFFIX_WORDS:]
        ).tobytes()
        for text_hashes, answer_hashes in zip(
            np.split(hashes, text_tokens.bounds[1:-1]),
            np.split(answer_tokens.hashes(), answer_tokens.bounds[1:-1]),
        )
    ]
    ids = shard["item_id"].combine_chunks()
    return _BenchmarkShard(
        passages * (offsets < lengths[item_idx, None]), item_idx, ids, answers
    )


def _iter_index_groups(
    shards: Iterator[_BenchmarkShard],
    corpus_profile: CorpusProfile,
    retrieval: RetrievalConfig,
) -> Iterator[list[tuple[_BenchmarkShard, LatentIndex]]]:
    """Index the shards and yield groups that exceed ``SCAN_INDEX_BYTES`` by at most one index."""
    indexed_shards = []
    for shard in shards:
        if len(shard.passages):
            indexed_shards.append(
                (shard, build_index(shard.passages, corpus_profile, retrieval))
            )
        if sum(index.nbytes for _, index in indexed_shards) >= SCAN_INDEX_BYTES:
            yield indexed_shards
            indexed_shards = []
    if indexed_shards:
        yield indexed_shards


def _search_shards(
    texts_df: DataFrame,
    indexed_shards: list[tuple[_BenchmarkShard, LatentIndex]],
    rule: LeakRule,
    retrieval: RetrievalConfig,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"]):
                doc_ids = batch["doc_id"][rows]
                blocks = Blocks.of(batch["text"][rows])
                for shard, index in indexed_shards:
                    for candidates in _rebatch_candidates(
                        index.candidates(blocks, retrieval)
                    ):
                        yield _verify_candidates(
                            doc_ids, blocks, shard, rule, *candidates
                        )

    return texts_df.mapInArrow(search_partition, LEAK_SCHEMA)


def _rebatch_candidates(
    batches: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Regroup candidates into batches of ``CANDIDATE_BATCH_SIZE``. The last may be smaller."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer = [np.concatenate(pair) for pair in zip(buffer, batch)] or list(batch)
        while len(buffer[0]) >= CANDIDATE_BATCH_SIZE:
            yield [column[:CANDIDATE_BATCH_SIZE] for column in buffer]
            buffer = [column[CANDIDATE_BATCH_SIZE:] for column in buffer]
    if buffer and len(buffer[0]):
        yield buffer


def _verify_candidates(
    doc_ids: pa.Array,
    blocks: Blocks,
    shard: _BenchmarkShard,
    rule: LeakRule,
    block_idx: np.ndarray,
    passage_idx: np.ndarray,
    cosine: np.ndarray,
) -> pa.RecordBatch:
    """Return the candidates that pass the subsequence and answer checks."""
    patterns = shard.passages[passage_idx]
    lengths = np.count_nonzero(patterns, axis=1)
    min_with_answer, min_without_answer = (
        np.minimum(
            np.maximum(np.ceil(fraction * lengths - 1e-9), rule.min_words), lengths
        )
        for fraction in (rule.overlap_with_answer, rule.overlap)
    )
    regions = blocks.around(block_idx, 2, 3)
    spans = np.ceil(rule.spread * lengths).astype(int)
    common_words, start = longest_common_subsequences(
        patterns, regions, spans, min_with_answer
    )
    is_copied = common_words >= min_without_answer
    borderline = np.flatnonzero((common_words > 0) & ~is_copied)
    is_copied[borderline] = (
        longest_common_runs(patterns[borderline], regions[borderline])
        >= rule.verbatim_words
    )

    doc_idx = blocks.texts[block_idx]
    item_idx = shard.owners[passage_idx]
    answer_found = np.zeros(len(block_idx), bool)
    current_doc = None
    doc_hashes = b""
    for row in np.flatnonzero(common_words):
        if doc_idx[row] != current_doc:
            current_doc = doc_idx[row]
            block_start, block_end = np.searchsorted(
                blocks.texts, [current_doc, current_doc + 1]
            )
            doc_hashes = blocks.words[block_start:block_end].tobytes()
        answer_found[row] = shard.answers[item_idx[row]] in doc_hashes
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "item_id": shard.ids.take(item_idx),
        "overlap": common_words / lengths,
        "common_words": common_words,
        "first_word": (blocks.numbers[block_idx] - 2) * BLOCK_WORDS + start,
        "cosine": cosine.astype(float).round(3),
        "answer_found": answer_found,
    }
    return pa.record_batch(columns).filter(answer_found | is_copied)
