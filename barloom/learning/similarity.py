"""Approximate nearest neighbour search for similar days across all symbols.

Comparing all pairs is infeasible, so a hierarchical k-means tree partitions the reference rows into
small cells. Each query descends the tree by beam search, followed by an exact search of the leaf
cells it reaches. The tree is bounded in size and broadcast, so cell assignment needs no shuffle.
Cells with the same parent form a region: a reference row is shuffled once, and a query once for
each region it probes.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from barloom.columns import BAR_KEY, FEATURES, SEED
from barloom.functions.draws import uniform
from barloom.learning.groups import (
    FITTING_TASKS_PER_CORE,
    apply_to_groups,
    apply_to_cogroups,
)
from barloom.learning.vectors import DEFAULT_NUM_NEIGHBOURS, find_nearest_neighbours
from barloom.sources.workspace import materialize

NEIGHBOUR_KEY = ("neighbour_symbol", "neighbour_date")
NEIGHBOUR_COLUMNS = (*NEIGHBOUR_KEY, "neighbour_target")
# Target rows per task on each side of the cogroup. Larger regions are split into several blocks.
BLOCK_ROWS = 2**19
SAMPLE_PER_BLOCK = 1024
QUERY_BATCH_SIZE = 2**15
# This many centroids take 50 MB. Beyond this limit, cells get larger and their count stays fixed.
MAX_CELLS = 2**18
COARSE_CELLS = 1024
MAX_BROADCAST_KEYS = 100_000
SAMPLE_PER_CENTRE = 40
K_MEANS_ITERATIONS = 10


class _TreeLevel(NamedTuple):
    """The cells at one tree level, each with its parent's index in the previous level."""

    names: list[str]
    parents: np.ndarray
    centres: np.ndarray


def find_similar_days(
    queries_df: DataFrame,
    reference_df: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    n_probes: int = 8,
    rows_per_cell: int = 1024,
    max_branching: int = 512,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours in ``reference_df`` per query, with exact distances.

    Each query searches ``n_probes`` cells of about ``rows_per_cell`` rows; increasing either improves
    recall at proportionally higher cost. Trees with more than ``COARSE_CELLS`` cells get a few
    extra probes. Both DataFrames are read several times; materialize them if they are expensive.
    """
    vector = array(*FEATURES).alias("vector")
    queries_df = queries_df.select(*BAR_KEY, vector)
    points_df = _cap_duplicates(reference_df, k).select(*BAR_KEY, "target", vector)
    points_df = points_df.toDF(*NEIGHBOUR_COLUMNS, "vector")
    tree = _fit_tree(points_df, rows_per_cell, max_branching)
    beam_width = max(n_probes, k) + _count_extra_probes(len(tree.value[-1].names))
    candidates_df = _search_regions(queries_df, points_df, tree, beam_width, k)
    ranked_df = _top_k_per_group(
        candidates_df, BAR_KEY, ["distance", *NEIGHBOUR_KEY], k
    )
    return ranked_df.select(*BAR_KEY, "neighbour_rank", *NEIGHBOUR_COLUMNS, "distance")


def _cap_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Keep only the first ``k`` rows for each distinct feature vector.

    Further duplicates can never be neighbours, and clustering cannot separate them. Hashes are
    counted first, so only rows whose hash occurs more than ``k`` times are shuffled and compared.
    """
    hashed_df = df.withColumn("digest", xxhash64(*FEATURES))
    hot_keys_df = _broadcast_if_small(
        hashed_df.groupBy("digest").count().filter(col("count") > k)
    )
    capped_df = _top_k_per_group(
        hashed_df.join(hot_keys_df, "digest", "left_semi"), FEATURES, BAR_KEY, k
    )
    remaining_df = hashed_df.join(hot_keys_df, "digest", "left_anti")
    return remaining_df.select(df.columns).union(capped_df.select(df.columns))


def _fit_tree(
    points_df: DataFrame, rows_per_cell: int, max_branching: int
) -> Broadcast:
    """Fit the hierarchical k-means tree and broadcast its levels, starting with the single root."""
    sc = points_df.sparkSession.sparkContext
    levels = [_TreeLevel([""], np.zeros(1, np.intp), np.zeros((1, len(FEATURES))))]
    for rows_per_child in _cell_sizes(points_df.count(), rows_per_cell, max_branching):
        assigned_df = points_df.withColumn("cell", lit(""))
        if len(levels) > 1:
            assigned_df = _route_to_cells(points_df, sc.broadcast(levels), 1)
        centroids = (
            _fit_centres(assigned_df, rows_per_child, 2 * max_branching)
            .toArrow()
            .sort_by("child")
        )
        parents = np.searchsorted(levels[-1].names, centroids["cell"].to_pylist())
        levels = [
            *levels,
            _TreeLevel(centroids["child"].to_pylist(), parents, _to_matrix(centroids)),
        ]
    return sc.broadcast(levels)


def _cell_sizes(n_rows: int, rows_per_cell: int, max_branching: int) -> list[float]:
    """Return the target cell size at each tree level, or an empty list if all rows fit in one cell."""
    n_cells = min(max(n_rows / rows_per_cell, 1), MAX_CELLS)
    n_levels = math.ceil(math.log(n_cells, max_branching))
    return [n_rows / n_cells ** (level / n_levels) for level in range(1, n_levels + 1)]


def _count_extra_probes(n_cells: int) -> int:
    """Return two probes per doubling beyond ``COARSE_CELLS``, as finer cells have more neighbours."""
    return max(0, math.ceil(2 * math.log2(n_cells / COARSE_CELLS)))


def _top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("neighbour_rank", rank).filter(col("neighbour_rank") <= k)


def _fit_centres(
    points_df: DataFrame, rows_per_child: float, max_children: int
) -> DataFrame:
    """Compute each cell's child centroids by running k-means on a sample of its rows."""

    def fit_k_means(sample: pa.Table) -> pa.Table:
        x = _to_matrix(sample.sort_by("draw"))
        centroids = x[: sample["children"][0].as_py()]
        for _ in range(K_MEANS_ITERATIONS):
            assignments = find_nearest_neighbours(x, centroids, 1)[0][:, 0]
            centroids = np.array(
                [
                    x[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        centroids = centroids[np.unique(find_nearest_neighbours(x, centroids, 1)[0])]
        cell = sample["cell"][0].as_py()
        child_names = [f"{cell}/{i}" for i in range(len(centroids))]
        return pa.table(
            {
                "cell": [cell] * len(centroids),
                "child": child_names,
                "vector": list(centroids),
            }
        )

    n_children = least(
        ceil(col("count") / rows_per_child), lit(min(max_children, BLOCK_ROWS))
    )
    sample_df = (
        points_df.join(_broadcast_if_small(points_df.groupBy("cell").count()), "cell")
        .withColumns(
            {
                "children": n_children,
                "draw": uniform(SEED, "cell", "cell", *NEIGHBOUR_KEY),
            }
        )
        .filter(col("draw") * col("count") < col("children") * SAMPLE_PER_CENTRE)
        .select("cell", "children", "draw", "vector")
    )
    schema = "cell string, child string, vector array<double>"
    return apply_to_groups(sample_df, ["cell"], fit_k_means, schema)


def _route_to_cells(df: DataFrame, tree: Broadcast, beam_width: int) -> DataFrame:
    """Assign each row to its ``beam_width`` nearest cells, emitting it once per ``region``.

    ``cells`` lists the assigned cells in that region, and ``cell`` is the name of the first one.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = tree.value
        names = pa.array(levels[-1].names)
        for batch in batches:
            x = _to_matrix(pa.table(batch))
            row_idx = np.arange(len(x))
            cell_idx = np.zeros(len(x), np.intp)
            for level in levels[1:]:
                row_idx, cell_idx, _ = _nearest_in_cells(
                    x, row_idx, cell_idx, level.centres, level.parents, beam_width
                )
            row_idx, cell_idx = np.divmod(
                np.sort(row_idx * len(names) + cell_idx), len(names)
            )
            region = levels[-1].parents[cell_idx]
            offsets = np.flatnonzero(np.diff(row_idx * len(names) + region, prepend=-1))
            cells = pa.ListArray.from_arrays(
                np.append(offsets, len(cell_idx)), cell_idx
            )
            new_columns = [
                pa.array(region[offsets]),
                cells,
                names.take(cell_idx[offsets]),
            ]
            yield pa.record_batch(
                [*batch.take(row_idx[offsets]).columns, *new_columns], list(fields)
            )

    fields = dict(df.dtypes) | {
        "region": "bigint",
        "cells": "array<bigint>",
        "cell": "string",
    }
    return df.mapInArrow(route_batches, ", ".join(map(" ".join, fields.items())))


def _search_regions(
    queries_df: DataFrame,
    points_df: DataFrame,
    tree: Broadcast,
    beam_width: int,
    k: int,
) -> DataFrame:
    """Find each query's ``k`` nearest points in its probed cells, for each block of each region."""

    def search_block(queries: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by([(name, "ascending") for name in NEIGHBOUR_COLUMNS])
        point_vectors = _to_matrix(points)
        point_cells = _explode_cells(points)[1]
        pairs = []
        for start in range(0, max(len(queries), 1), QUERY_BATCH_SIZE):
            batch = queries.slice(start, QUERY_BATCH_SIZE)
            row_idx, point_idx, distance = _nearest_in_cells(
                _to_matrix(batch), *_explode_cells(batch), point_vectors, point_cells, k
            )
            left = batch.select(BAR_KEY).take(row_idx)
            right = points.select(NEIGHBOUR_COLUMNS).take(point_idx)
            pairs.append(
                pa.table([*left.columns, *right.columns, distance], list(fields))
            )
        return pa.concat_tables(pairs)

    def estimate_block_counts(
        df: DataFrame, beam_width: int, output_col: str
    ) -> DataFrame:
        # An estimate is sufficient because the block count does not affect the results.
        fraction = min(SAMPLE_PER_BLOCK / BLOCK_ROWS, 1.0)
        regions = _route_to_cells(df.sample(fraction, SEED), tree, beam_width).groupBy(
            "region"
        )
        return regions.agg(ceil(count("*") / (fraction * BLOCK_ROWS)).alias(output_col))

    query_blocks_df = estimate_block_counts(queries_df, beam_width, "query_block")
    block_counts_df = _broadcast_if_small(
        query_blocks_df.join(
            estimate_block_counts(points_df, 1, "point_block"), "region", "full"
        )
    )

    def salt_and_replicate(
        df: DataFrame, hash_cols: Sequence[str], salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.drop("cell")
            .join(block_counts_df, "region", "left")
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(*hash_cols), col(salt_col)))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
        )

    fields = dict(
        queries_df.select(*BAR_KEY).dtypes + points_df.select(*NEIGHBOUR_COLUMNS).dtypes
    )
    fields["distance"] = "double"
    return apply_to_cogroups(
        salt_and_replicate(
            _route_to_cells(queries_df, tree, beam_width),
            BAR_KEY,
            "query_block",
            "point_block",
        ),
        salt_and_replicate(
            _route_to_cells(points_df, tree, 1),
            NEIGHBOUR_COLUMNS,
            "point_block",
            "query_block",
        ),
        ["region", "query_block", "point_block"],
        search_block,
        ", ".join(map(" ".join, fields.items())),
        FITTING_TASKS_PER_CORE,
    )


def _nearest_in_cells(
    x: np.ndarray,
    row_idx: np.ndarray,
    cell_idx: np.ndarray,
    points: np.ndarray,
    point_cells: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, point indices and distances of each row's ``k`` nearest points.

    ``row_idx`` (sorted ascending) and ``cell_idx`` pair rows of ``x`` with the cells they probe.
    ``point_cells`` gives the cell of each point. Ties go to the first point.
    """
    probe_rank = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
    width = k * (probe_rank.max(initial=0) + 1)
    candidates, distances = np.full((len(x), width), len(points)), np.full(
        (len(x), width), np.inf
    )
    points_by_cell = _group_indices(point_cells)
    for cell, probe_idx in _group_indices(cell_idx).items():
        if cell in points_by_cell:
            index, distance = find_nearest_neighbours(
                x[row_idx[probe_idx]], points[points_by_cell[cell]], k
            )
            out_idx = row_idx[probe_idx, None], k * probe_rank[
                probe_idx, None
            ] + np.arange(index.shape[1])
            candidates[out_idx], distances[out_idx] = (
                points_by_cell[cell][index],
                distance,
            )
    top_k_idx = np.lexsort((candidates, distances))[:, :k]
    candidates, distances = (
        np.take_along_axis(values, top_k_idx, 1) for values in (candidates, distances)
    )
    is_valid = candidates < len(points)
    return is_valid.nonzero()[0], candidates[is_valid], distances[is_valid]


def _group_indices(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort(kind="stable")
    distinct, offsets = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, offsets[1:])))


def _broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Hint a broadcast join for few keys, otherwise a shuffle hash join (many keys partition well)."""
    lookup_df = materialize(lookup_df)
    return lookup_df.hint(
        "broadcast" if lookup_df.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def _explode_cells(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    cells = table["cells"].combine_chunks()
    row_idx = np.arange(len(cells)).repeat(cells.value_lengths().to_numpy())
    return row_idx, cells.flatten().to_numpy()


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
