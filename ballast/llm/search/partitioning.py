"""Learn a space partitioning from the k-NN graph of a sample (Dong, Indyk, Razenshteyn and Wagner, 2020)."""

import math
from dataclasses import dataclass

import numpy as np

from ballast.llm.adam import Adam

# Maximum partition size, relative to an even split of the sample.
MAX_IMBALANCE = 1.1
SEEDING_STEPS = 10
REFINING_STEPS = 15
TRAINING_STEPS = 1_000
TRAINING_BATCH = 512
INITIAL_LEARNING_RATE = 0.05

# Standardised components are clipped to this limit, so that one extreme outlier cannot distort routing for the rest.
_OUTLIER_LIMIT = 1e3


@dataclass(frozen=True)
class Scaling:
    """A robust scaler that centres vectors on the median and divides by the median nonzero absolute deviation."""

    centre: np.ndarray
    spread: float

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Scaling":
        """Fit the scaling to a sample."""
        centre = np.median(vectors, axis=0)
        deviations = np.abs(vectors - centre)
        return cls(
            centre,
            float(np.median(deviations[deviations > 0])) if deviations.any() else 1.0,
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Standardise and clip the vectors, then append a column of ones for the classifier's intercept."""
        limit = _OUTLIER_LIMIT * self.spread
        return np.hstack(
            [
                np.clip(vectors - self.centre, -limit, limit) / self.spread,
                np.ones((len(vectors), 1)),
            ]
        )


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours."""

    scaling: Scaling
    weights: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each partition for each vector."""
        return self.scaling.apply(vectors) @ self.weights

    def routes(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, sorted by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(
    vectors: np.ndarray, edges: np.ndarray, num_partitions: int, seed: int
) -> Router:
    """Partition the graph and train a router to predict the partition distribution of each row's neighbourhood.

    `edges` holds pairs of row indices.
    """
    rng = np.random.default_rng(seed)
    scaling = Scaling.of(vectors)
    inputs = scaling.apply(vectors)
    labels = partition_graph(inputs, edges, num_partitions, rng)
    targets = _count_neighbours_by_partition(labels, edges, num_partitions) + (
        labels[:, None] == np.arange(num_partitions)
    )
    targets = targets / targets.sum(axis=1, keepdims=True)

    weights = np.zeros((inputs.shape[1], num_partitions))
    optimiser = Adam(weights)
    for lr in np.linspace(INITIAL_LEARNING_RATE, 0, TRAINING_STEPS, endpoint=False):
        batch = rng.integers(len(inputs), size=min(TRAINING_BATCH, len(inputs)))
        logits = inputs[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        optimiser.step(
            inputs[batch].T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]),
            lr,
        )
    return Router(scaling, weights)


def partition_graph(
    vectors: np.ndarray,
    edges: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return a partition label for each row, keeping partition sizes balanced and the edge cut small.

    Initialises with balanced k-means, then repeatedly moves each row to the partition that contains the most of its
    neighbours, subject to capacity.
    """
    capacity = math.ceil(MAX_IMBALANCE * len(vectors) / num_partitions)
    centroids = vectors[rng.choice(len(vectors), num_partitions, replace=False)]
    for _ in range(SEEDING_STEPS):
        similarity = (
            2 * vectors @ centroids.T
            - (centroids**2).sum(axis=1)
            - (vectors**2).sum(axis=1, keepdims=True)
        )
        labels = _assign_with_capacity(similarity, capacity)
        for partition in np.unique(labels):
            centroids[partition] = vectors[labels == partition].mean(axis=0)

    # Scale similarity to a magnitude below 1, so that it only breaks ties between equal neighbour counts.
    tie_break = (similarity / (1 - similarity.min(axis=1, keepdims=True))).astype(
        np.float32
    )
    assignments = [labels]
    for _ in range(REFINING_STEPS):
        assignments.append(
            _assign_with_capacity(
                _count_neighbours_by_partition(assignments[-1], edges, num_partitions)
                + tie_break,
                capacity,
            )
        )
    return min(
        assignments,
        key=lambda assignment: np.count_nonzero(
            assignment[edges[:, 0]] != assignment[edges[:, 1]]
        ),
    )


def _count_neighbours_by_partition(
    labels: np.ndarray, edges: np.ndarray, num_partitions: int
) -> np.ndarray:
    flat_indices = (edges * num_partitions + labels[edges[:, ::-1]]).ravel()
    return (
        np.bincount(flat_indices, minlength=len(labels) * num_partitions)
        .reshape(len(labels), num_partitions)
        .astype(np.float32)
    )


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each row to its highest-affinity partition with remaining capacity.

    An oversubscribed partition accepts the rows with the highest affinity, and the rest are retried in the next round.
    """
    labels = np.full(len(affinity), -1)
    remaining_capacity = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        choices = np.where(
            remaining_capacity > 0, affinity[unassigned], -np.inf
        ).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, choices], choices))
        unassigned = unassigned[order]
        choices = choices[order]
        is_accepted = (
            np.arange(len(choices)) - np.searchsorted(choices, choices)
            < remaining_capacity[choices]
        )
        labels[unassigned[is_accepted]] = choices[is_accepted]
        remaining_capacity -= np.bincount(
            choices[is_accepted], minlength=len(remaining_capacity)
        )
    return labels
