"""Exact inference on a forest with pairwise potentials, by sum-product message passing."""

import numpy as np


def group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Group node indices by depth, starting at 1, so each level can be processed as a batch."""
    return np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )[1:]


def compute_marginals(
    parents: np.ndarray,
    levels: list[np.ndarray],
    node_scores: np.ndarray,
    edge_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal state probabilities of each node and each parent-child edge.

    Scores are log-potentials, shaped (node, state) and (node, parent state, state).
    Edge marginals are 0 for root nodes.
    """
    subtree_scores = node_scores.copy()
    edge_probs = np.zeros_like(edge_scores)
    # Upward pass: each node sends its parent the subtree's log-likelihood for each parent state.
    for nodes in reversed(levels):
        joint = edge_scores[nodes] + subtree_scores[nodes, None, :]
        message = _logsumexp(joint)
        edge_probs[nodes] = np.exp(joint - message[:, :, None])
        np.add.at(subtree_scores, parents[nodes], message)
    # Downward pass: P(parent, child) = P(parent) * P(child | parent).
    node_probs = np.exp(subtree_scores - _logsumexp(subtree_scores)[:, None])
    for nodes in levels:
        edge_probs[nodes] *= node_probs[parents[nodes], :, None]
        node_probs[nodes] = np.einsum("nps->ns", edge_probs[nodes])
    return node_probs, edge_probs


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    scores_by_state = np.ascontiguousarray(np.moveaxis(scores, -1, 0))
    max_scores = scores_by_state.max(axis=0)
    return max_scores + np.log(np.exp(scores_by_state - max_scores).sum(axis=0))
