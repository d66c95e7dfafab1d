"""Task-local feature vector utilities: conversion from Arrow and nearest-neighbour search."""

import numpy as np
import pyarrow as pa

from barloom.columns import FEATURES

DEFAULT_NUM_NEIGHBOURS = 5
# Number of distances computed per block, sized so that the search fits in the CPU cache.
BLOCK_DISTANCES = 2**17
# Use enough lanes (strided column groups) per neighbour that the nearest points rarely share one.
LANES_PER_NEIGHBOUR = 24


def feature_matrix(table: pa.Table) -> np.ndarray:
    """Return the feature columns as a (rows, features) array."""
    return np.column_stack([table[name].to_numpy() for name in FEATURES])


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, k: int, own: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and Euclidean distances of each query's ``k`` nearest points.

    Ties are broken by lowest index. ``own`` holds one point index to exclude per query. If fewer
    than ``k`` points are available, all are returned. A matrix product selects candidates up to the
    k-th distance plus a rounding tolerance, and these are then ranked by exact distance.
    """
    k = min(k, len(points) - (own is not None))
    indices = np.empty((len(queries), k), np.intp)
    distances = np.empty((len(queries), k))
    if k == 0:
        return indices, distances
    squared_norms = np.square(points).sum(axis=1)
    block_rows = max(1, BLOCK_DISTANCES // len(points))
    for start in range(0, len(queries), block_rows):
        rows = slice(start, start + block_rows)
        block = queries[rows]
        approx_scores = (-2 * block) @ points.T
        approx_scores += squared_norms
        if own is not None:
            approx_scores[np.arange(len(block)), own[rows]] = np.inf
        tolerance = 1e-12 * (squared_norms.max() + np.square(block).sum(axis=1))
        threshold = kth_smallest_upper_bound(approx_scores, k) + tolerance
        query_idx, point_idx = np.divmod(
            np.flatnonzero(approx_scores <= threshold[:, None]), len(points)
        )
        exact_distances = np.linalg.norm(block[query_idx] - points[point_idx], axis=1)
        query_offsets = np.searchsorted(query_idx, np.arange(len(block)))
        top_k = np.lexsort((point_idx, exact_distances, query_idx))[
            query_offsets[:, None] + np.arange(k)
        ]
        indices[rows], distances[rows] = point_idx[top_k], exact_distances[top_k]
    return indices, distances


def kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each row's k-th smallest value: its k-th smallest lane minimum."""
    lane_size = values.shape[1] // (LANES_PER_NEIGHBOUR * k)
    if lane_size > 1:
        n_lanes = values.shape[1] // lane_size
        values = (
            values[:, : lane_size * n_lanes]
            .reshape(len(values), lane_size, n_lanes)
            .min(axis=1)
        )
    return np.partition(values, k - 1, axis=1)[:, k - 1]
