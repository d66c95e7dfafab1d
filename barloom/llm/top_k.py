"""Exact top-k inner product search using the three-phase uniform threshold (Cao and Wang, 2004).

A score is a sum of partial scores, one for each slice of the dimensions. For a query, each block
of candidates has one score list per slice.

1. Each block emits the total scores of the top few entries in its lists. The k-th highest is a
   safe cutoff: a lower bound on every score in the true top k.
2. The cutoff is sent to all blocks. With m slices, an entry can only reach it if some partial
   score is at least cutoff / m, so each block collects the entries that meet that threshold.
3. Entries are pruned by their upper bounds, and exact scores are computed for the rest.

All lists of a block are processed in the same task. With many blocks, a query therefore shuffles
one score per block plus a small multiple of k, whereas a naive search shuffles k per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from barloom.learning.groups import apply_to_cogroups
from barloom.llm.words import expand_group_indices
from barloom.sources.workspace import materialize

LOWEST, HIGHEST = -(2**63), 2**63 - 1
MAX_SCORES_PER_BATCH = 2**21
# Phase 1 collects about GATHER_FACTOR * k entries, which makes the cutoff nearly tight.
GATHER_FACTOR = 4


@dataclass(frozen=True)
class TileLayout:
    """Rows per block and number of dimension slices. These affect performance, not results."""

    block_queries: int = 2048
    block_candidates: int = 8192
    slices: int = 2


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(scale * x)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, layout: TileLayout = TileLayout()
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ranks start at 1, ties go to the
    smaller id, and self-matches are excluded. Rows with a null id, vector or component are
    dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. Other columns are ignored.
    """
    queries, candidates = (
        materialize(_clean_vectors(df)) for df in (queries, candidates)
    )
    num_query_blocks = max(math.ceil(queries.count() / layout.block_queries), 1)
    num_candidate_blocks = max(
        math.ceil(candidates.count() / layout.block_candidates), 1
    )
    block_counts = {
        "query_block": num_query_blocks,
        "candidate_block": num_candidate_blocks,
    }

    def run_phase(query_df: DataFrame, scan_fn: partial) -> DataFrame:
        tiled_dfs = _replicate_to_tiles(
            query_df, "query_block", block_counts
        ), _replicate_to_tiles(candidates, "candidate_block", block_counts)
        matches = apply_to_cogroups(
            *tiled_dfs,
            list(block_counts),
            lambda left, right: _search_tile(left, right, layout.slices, scan_fn),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = matches.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    depth = min(k, math.ceil(GATHER_FACTOR * k / num_candidate_blocks))
    cutoffs = (
        run_phase(queries, partial(_scan_list_heads, depth=depth, length=k + 1))
        .filter(col("rank") == k)
        .select(col("query_id").alias("vec_id"), col("score").alias("cutoff"))
    )
    return run_phase(
        queries.join(cutoffs, "vec_id", "left"), partial(_scan_above_cutoff, k=k)
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _replicate_to_tiles(
    df: DataFrame, block_col: str, block_counts: dict[str, int]
) -> DataFrame:
    """Hash each row into one ``block_col`` block and replicate it to the other side's blocks."""
    for name, count in block_counts.items():
        block_id = pmod(xxhash64("vec_id"), count)
        all_ids = sequence(lit(0), lit(count - 1))
        df = df.withColumn(
            name, block_id.cast("int") if name == block_col else explode(all_ids)
        )
    return df


def _search_tile(
    queries: pa.Table, candidates: pa.Table, num_slices: int, scan_fn: partial
) -> pa.Table:
    """Apply ``scan_fn`` to a tile's partial scores, one batch of queries at a time."""
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    matches = [np.empty((3, 0), np.int64)]
    for batch, partial_scores in _iter_partial_scores(queries, candidates, num_slices):
        query_ids = batch["vec_id"].to_numpy()
        query_idx, cand_idx, scores = scan_fn(
            batch, partial_scores, query_ids[:, None] != candidate_ids
        )
        matches.append(
            np.array([query_ids[query_idx], candidate_ids[cand_idx], scores])
        )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _iter_partial_scores(
    queries: pa.Table, candidates: pa.Table, num_slices: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their exact partial scores, shaped (slice, query, candidate)."""
    if not len(queries) or not len(candidates):
        return
    left, right = _to_matrix(queries["vector"]), _to_matrix(candidates["vector"])
    dim = min(left.shape[1], right.shape[1])
    score_bound = dim * math.prod(
        np.abs(m.astype(float)).max(initial=0) for m in (left, right)
    )
    # Doubles represent integers below 2**53 exactly. Fall back to Python ints for larger values.
    dtype = float if score_bound * num_slices < 2**52 else object
    left, right = (
        np.array_split(m[:, :dim].astype(dtype), num_slices, 1) for m in (left, right)
    )
    batch_size = max(MAX_SCORES_PER_BATCH // (num_slices * len(candidates)), 1)
    for start in range(0, len(queries), batch_size):
        partial_scores = [
            lhs[start : start + batch_size] @ rhs.T for lhs, rhs in zip(left, right)
        ]
        yield queries.slice(start, batch_size), np.array(partial_scores)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), np.int64)
    matrix[expand_group_indices(lengths)] = list_array.flatten()
    return matrix


def _scan_list_heads(
    queries: pa.Table,
    partial_scores: np.ndarray,
    eligible: np.ndarray,
    depth: int,
    length: int,
) -> tuple[np.ndarray, ...]:
    """Phase 1: return each query's ``depth`` best totals among the top ``length`` of each list."""
    length = min(length, partial_scores.shape[2])
    top_mask = np.zeros(eligible.shape, bool)
    top_mask[
        np.arange(len(queries))[:, None],
        np.argpartition(partial_scores, -length)[:, :, -length:],
    ] = True
    return _top_k_per_query(
        *_compute_total_scores(partial_scores, *np.nonzero(top_mask & eligible)), depth
    )


def _scan_above_cutoff(
    queries: pa.Table, partial_scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Phases 2 and 3: return the tile's entries that meet the cutoff, at most ``k`` per query."""
    cutoffs = queries["cutoff"].fill_null(LOWEST).to_numpy()
    thresholds = (
        cutoffs.astype(partial_scores.dtype) + len(partial_scores) - 1
    ) // len(partial_scores)
    thresholds[cutoffs == LOWEST] = partial_scores.min()
    query_idx, cand_idx = np.nonzero(
        (partial_scores.max(axis=0) >= thresholds[:, None]) & eligible
    )
    # A partial score that missed the threshold is bounded above by threshold - 1.
    upper_bounds = np.maximum(
        partial_scores[:, query_idx, cand_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    unpruned = np.maximum(upper_bounds, LOWEST) >= cutoffs[query_idx]
    query_idx, cand_idx, scores = _compute_total_scores(
        partial_scores, query_idx[unpruned], cand_idx[unpruned]
    )
    meets_cutoff = scores >= cutoffs[query_idx]
    return _top_k_per_query(
        query_idx[meets_cutoff], cand_idx[meets_cutoff], scores[meets_cutoff], k
    )


def _compute_total_scores(
    partial_scores: np.ndarray, query_idx: np.ndarray, cand_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    totals = partial_scores[:, query_idx, cand_idx].sum(axis=0)
    return query_idx, cand_idx, np.clip(totals, LOWEST, HIGHEST).astype(np.int64)


def _top_k_per_query(
    query_idx: np.ndarray, cand_idx: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` entries per query, breaking ties by the lower candidate index."""
    order = np.lexsort((cand_idx, ~scores, query_idx))
    top_idx = order[expand_group_indices(np.bincount(query_idx))[1] < k]
    return query_idx[top_idx], cand_idx[top_idx], scores[top_idx]
