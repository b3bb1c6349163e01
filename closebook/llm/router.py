"""Learned partitions of a vector space (Dong et al., "Learning Space Partitions for Nearest Neighbor Search", 2020).

A sample's k-NN graph is split into balanced partitions, and a softmax classifier is trained to generalise them to
all vectors. Doing this at two levels, for regions and then within each, gives many partitions from bounded samples.
"""

import math
from typing import NamedTuple

import numpy as np

from closebook.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

SAMPLE_ROWS_PER_PART = 32

_GRAPH_DEGREE = 12
_MAX_IMBALANCE = 1.05


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


class Router(NamedTuple):
    """A softmax classifier that predicts a vector's partition from its direction."""

    weights: np.ndarray
    bias: np.ndarray

    def log_probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return log probabilities with one row per unit vector and one column per partition."""
        logits = points @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition."""
        return (normalise_vectors(vectors) @ self.weights + self.bias).argmax(axis=1)

    def among(self, parts: list[int]) -> "Router":
        """Return a router restricted to the given partitions, renumbered from 0."""
        return Router(self.weights[:, parts], self.bias[parts])


class RouterTree(NamedTuple):
    """A two-level router: `top` selects a region, and that region's router selects a partition.

    Partitions are numbered consecutively in region order.
    """

    top: Router
    regions: list[Router]

    @property
    def parts_per_region(self) -> list[int]:
        """The number of partitions in each region."""
        return [len(router.bias) for router in self.regions]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition within its most probable region."""
        regions = self.top.homes(vectors)
        parts = lengths_to_offsets(self.parts_per_region)[regions]
        for region in np.unique(regions):
            parts[regions == region] += self.regions[region].homes(
                vectors[regions == region]
            )
        return parts

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, sorted by descending probability."""
        points = normalise_vectors(vectors)
        region_log_probs = self.top.log_probabilities(points)
        joint_log_probs = [
            region_log_probs[:, [region]] + router.log_probabilities(points)
            for region, router in enumerate(self.regions)
        ]
        return np.argsort(-np.hstack(joint_log_probs), axis=1)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each unit vector's `degree` nearest neighbours, usually including the vector itself."""
    degree = min(degree, len(points))
    blocks = np.array_split(points, math.ceil(len(points) / 512))
    return np.vstack(
        [
            np.argpartition(block @ points.T, -degree, axis=1)[:, -degree:].copy()
            for block in blocks
        ]
    )


def _assign_with_capacity(affinity: np.ndarray) -> np.ndarray:
    """Assign each node to its highest-affinity partition with remaining capacity.

    An oversubscribed partition accepts the nodes with the highest affinity first.
    """
    num_nodes, num_parts = affinity.shape
    capacity = np.full(num_parts, math.ceil(_MAX_IMBALANCE * num_nodes / num_parts))
    labels = np.full(num_nodes, -1)
    while len(unassigned := np.flatnonzero(labels < 0)):
        best_part = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, best_part], best_part))
        counts = np.diff(run_offsets(best_part[order]))
        accepted = order[
            concat_ranges(np.zeros_like(counts), counts) < capacity[best_part[order]]
        ]
        labels[unassigned[accepted]] = best_part[accepted]
        capacity -= np.bincount(best_part[accepted], minlength=num_parts)
    return labels


def _neighbour_shares(
    graph: np.ndarray, labels: np.ndarray, num_parts: int
) -> np.ndarray:
    """Return the fraction of each node's edges, incoming and outgoing, that connect to each partition."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    flat_idx = np.concatenate(
        (src * num_parts + labels[dst], dst * num_parts + labels[src])
    )
    edge_counts = np.bincount(flat_idx, minlength=len(graph) * num_parts).reshape(
        -1, num_parts
    )
    return (edge_counts / edge_counts.sum(axis=1, keepdims=True)).astype(np.float32)


def balanced_partition(
    graph: np.ndarray, initial_affinity: np.ndarray, num_iterations: int = 12
) -> np.ndarray:
    """Compute balanced partitions with a small edge cut, using size-constrained two-hop label propagation."""
    labels = _assign_with_capacity(initial_affinity)
    for _ in range(num_iterations):
        shares = _neighbour_shares(graph, labels, initial_affinity.shape[1])
        labels = _assign_with_capacity(
            shares + sum(shares[neighbours] for neighbours in graph.T) / graph.shape[1]
        )
    return labels


def _fit_classifier(
    points: np.ndarray, targets: np.ndarray, rng: np.random.Generator, steps: int = 300
) -> Router:
    """Fit a softmax classifier by minimising the cross-entropy against soft targets with Adam.

    The points are centred and scaled during training, so that convergence does not depend on a region's spread.
    """
    centre = points.mean(axis=0)
    scale = max(np.linalg.norm(points - centre, axis=1).mean(), 1e-6)
    inputs = (points - centre) / scale
    num_parts = targets.shape[1]
    router = Router(
        np.zeros((points.shape[1], num_parts), np.float32),
        np.zeros(num_parts, np.float32),
    )
    first_moments = [np.zeros_like(param) for param in router]
    second_moments = [np.zeros_like(param) for param in router]
    for step in range(1, steps + 1):
        batch = rng.integers(len(points), size=512)
        error = (
            np.exp(router.log_probabilities(inputs[batch])) - targets[batch]
        ) / len(batch)
        learning_rate = (
            0.3
            * (1 - step / (steps + 1))
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            router,
            (inputs[batch].T @ error, error.sum(axis=0)),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return Router(router.weights / scale, router.bias - centre @ router.weights / scale)


def fit_router(sample: np.ndarray, num_parts: int, seed: int = 0) -> Router:
    """Fit a router with `num_parts` partitions, or fewer if the sample has too few distinct directions.

    It is trained on the partitions of each point's neighbours, not just that of the point itself. The result does
    not depend on the order of the sample.
    """
    rng = np.random.default_rng(seed)
    points = np.unique(normalise_vectors(sample), axis=0)
    num_parts = min(num_parts, len(points) // SAMPLE_ROWS_PER_PART)
    if num_parts <= 1:
        return Router(
            np.zeros((points.shape[1], 1), np.float32), np.zeros(1, np.float32)
        )
    graph = build_knn_graph(points, _GRAPH_DEGREE)
    initial_centres = points[rng.choice(len(points), num_parts, replace=False)]
    labels = balanced_partition(graph, points @ initial_centres.T)
    return _fit_classifier(points, _neighbour_shares(graph, labels, num_parts), rng)
