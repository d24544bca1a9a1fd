"""Select medoids from a bounded matrix of distances between candidates and weighted points."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NUM_RESTARTS = 3
# Swaps on the full dataset continue while they gain this fraction of the cost, or of the reduction
# so far relative to a single medoid. In sparse data that reduction is a small part of the cost.
MIN_SWAP_GAIN = 0.01


class MedoidAssignment:
    """Distances from each point to its two nearest medoids, used to evaluate swap costs."""

    def __init__(self, medoid_distances: np.ndarray, weights: np.ndarray):
        padded = np.vstack([medoid_distances, np.full(len(weights), np.inf)])
        self.first, self.second = np.sort(padded, axis=0)[:2]
        membership = np.eye(len(medoid_distances))[medoid_distances.argmin(axis=0)]
        self.orphaned = membership * weights[:, None]
        self.kept = (1 - membership) * weights[:, None]
        self.cost = self.first @ weights

    def costs_after_swap(self, distances: np.ndarray) -> np.ndarray:
        """Return the total cost after each candidate-medoid swap (Schubert and Rousseeuw 2019)."""
        retained_cost = np.minimum(distances, self.first) @ self.kept
        return retained_cost + np.minimum(distances, self.second) @ self.orphaned

    def costs_in_place(self, distances: np.ndarray) -> np.ndarray:
        """Compute :meth:`costs_after_swap` in place, overwriting ``distances`` to avoid copies."""
        reassigned_cost = (
            np.minimum(distances, self.second, out=distances) @ self.orphaned
        )
        return (
            np.minimum(distances, self.first, out=distances) @ self.kept
            + reassigned_cost
        )


def choose_medoids(
    distances: np.ndarray,
    weights: np.ndarray,
    count: int,
    extra_starts: Iterable[int] = (),
) -> list[int]:
    """Return the best ``count`` medoids across restarts, or fewer if more would not reduce cost."""
    starts = [
        int((distances @ weights).argmin()),
        *range(len(distances))[-NUM_RESTARTS:],
    ]
    starts += extra_starts
    trials = (fit_medoids(distances, weights, count, [start]) for start in starts)
    return min(
        trials, key=lambda medoids: np.float32(distances[medoids].min(axis=0) @ weights)
    )


def fit_medoids(
    distances: np.ndarray,
    weights: np.ndarray,
    count: int,
    initial_medoids: Iterable[int],
) -> list[int]:
    """Greedily add medoids, then swap them until convergence (PAM: Kaufman and Rousseeuw 1990)."""
    medoids = list(initial_medoids)
    tolerance = 1e-12 * (distances @ weights).min()
    while len(medoids) < count:
        gains = np.maximum(distances[medoids].min(axis=0) - distances, 0) @ weights
        if gains.max() <= tolerance:
            break
        medoids.append(int(gains.argmax()))
    while True:
        assignment = MedoidAssignment(distances[medoids], weights)
        costs = assignment.costs_after_swap(distances)
        candidate, medoid_index = np.unravel_index(costs.argmin(), costs.shape)
        if (
            not costs[candidate, medoid_index]
            < assignment.cost * (1 - 1e-6) - tolerance
        ):
            return medoids
        medoids[medoid_index] = int(candidate)
