"""Learned partitions of a vector space (Dong et al. 2020), fitted on a bounded sample.

The sample's k-NN graph is split into balanced partitions with few cut edges. A small classifier is trained on
these assignments to extend them to all vectors. A second classifier predicts which partitions contain a query's
neighbours; under the inner product, these often differ from the query's own partition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from foldline.llm.batches import concat_ranges
from foldline.llm.fitting import minimize_lbfgs

GRAPH_DEGREE = 15
_GRAPH_BLOCK_ROWS = 512
_SMOOTHING_STEPS = 20
_REFINEMENTS = 8
_FIT_STEPS = 40
_RIDGE = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours by inner product."""
    degree = min(GRAPH_DEGREE, len(vectors))
    queries = l2_normalize(vectors).astype(np.float32)
    targets = (vectors / np.abs(vectors).max()).astype(np.float32)
    blocks = (
        queries[start : start + _GRAPH_BLOCK_ROWS]
        for start in range(0, len(vectors), _GRAPH_BLOCK_ROWS)
    )
    return np.concatenate(
        [
            np.argpartition(block @ targets.T, -degree)[:, -degree:].copy()
            for block in blocks
        ]
    )


def _rank_within_groups(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return each node's 0-based rank within its group, by ascending score."""
    sizes = np.bincount(groups)
    ranks = np.empty(len(groups), np.int64)
    ranks[np.lexsort([scores, groups])] = concat_ranges(np.zeros_like(sizes), sizes)
    return ranks


def _count_votes(
    nodes: np.ndarray, labels: np.ndarray, n_nodes: int, n_partitions: int
) -> np.ndarray:
    return (
        np.bincount(nodes * n_partitions + labels, minlength=n_nodes * n_partitions)
        .reshape(n_nodes, n_partitions)
        .astype(float)
    )


def _assign_with_capacity(votes: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each node to its top-voted partition with spare capacity, highest vote counts first."""
    labels = np.full(len(votes), -1)
    remaining = np.full(votes.shape[1], capacity)
    while (unassigned := np.flatnonzero(labels < 0)).size:
        preferred = np.where(remaining > 0, votes[unassigned], -1).argmax(axis=1)
        accepted = (
            _rank_within_groups(preferred, -votes[unassigned, preferred])
            < remaining[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        remaining -= np.bincount(preferred[accepted], minlength=len(remaining))
    return labels


def partition_graph(graph: np.ndarray, depth: int, seed: int) -> np.ndarray:
    """Assign each node to one of ``2 ** depth`` partitions, none larger than the average size rounded up.

    Partitions are recursively bisected at the median of a random signal smoothed over their internal edges, which
    approximates a spectral cut. Nodes are then reassigned to their neighbours' partitions as capacity allows.
    """
    n_nodes = len(graph)
    rng = np.random.default_rng(seed)
    src = np.repeat(np.arange(n_nodes), graph.shape[1])
    dst = graph.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    labels = np.zeros(n_nodes, np.int64)
    for _ in range(depth):
        is_internal = labels[src] == labels[dst]
        sizes = np.bincount(labels)[labels]
        internal_src = src[is_internal]
        internal_dst = dst[is_internal]
        signal = rng.normal(size=n_nodes)
        degrees = np.bincount(internal_src, minlength=n_nodes) + 1
        for _ in range(_SMOOTHING_STEPS):
            signal = (
                signal + np.bincount(internal_src, signal[internal_dst], n_nodes)
            ) / degrees
            signal -= np.bincount(labels, signal)[labels] / sizes
        labels = 2 * labels + (2 * _rank_within_groups(labels, signal) >= sizes)
    for _ in range(_REFINEMENTS):
        labels = _assign_with_capacity(
            _count_votes(src, labels[dst], n_nodes, 2**depth), -(-n_nodes // 2**depth)
        )
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier from normalized vectors to partitions. The last row of the weights is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, targets: np.ndarray, n_partitions: int) -> Router:
        """Fit on soft labels: the distribution of partition ids in each vector's row of ``targets``."""
        nodes = np.repeat(np.arange(len(targets)), targets.shape[1])
        soft_labels = (
            _count_votes(nodes, targets.ravel(), len(targets), n_partitions)
            / targets.shape[1]
        )
        inputs = np.column_stack([l2_normalize(vectors), np.ones(len(vectors))])

        def objective(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ flat_weights.reshape(inputs.shape[1], -1)
            logits -= logits.max(axis=1, keepdims=True)
            logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
            gradient = (inputs.T @ (np.exp(logits) - soft_labels)).ravel() / len(
                inputs
            ) + _RIDGE * flat_weights
            return (
                _RIDGE / 2 * (flat_weights @ flat_weights)
                - (soft_labels * logits).sum() / len(inputs),
                gradient,
            )

        fitted = minimize_lbfgs(
            objective, np.zeros(inputs.shape[1] * n_partitions), _FIT_STEPS
        )
        return cls(fitted.reshape(-1, n_partitions))

    def route(self, vectors: np.ndarray, n_routes: int) -> np.ndarray:
        """Return the top ``n_routes`` partitions for each vector, most probable first."""
        logits = l2_normalize(vectors) @ self.weights[:-1] + self.weights[-1]
        ranked = (
            logits.argmax(axis=1)[:, None]
            if n_routes == 1
            else np.argsort(-logits, axis=1, kind="stable")
        )
        return ranked[:, :n_routes].astype(np.int32)


def fit_routers(vectors: np.ndarray, depth: int, seed: int) -> tuple[Router, Router]:
    """Fit and return the index router, which assigns vectors to ``2 ** depth`` partitions, and the query router."""
    graph = build_knn_graph(vectors)
    index_router = Router.fit(
        vectors, partition_graph(graph, depth, seed)[:, None], 2**depth
    )
    return index_router, Router.fit(
        vectors, index_router.route(vectors, 1)[graph, 0], 2**depth
    )
