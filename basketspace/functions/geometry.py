"""Cost functions and centre updates for the k-means variants."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np

from basketspace.functions.columns import sql_double_literal, weighted_sum
from basketspace.functions.metrics import Euclidean, Mahalanobis, Manhattan, Metric


class ClusteringObjective(ABC):
    """An objective whose per-point cost is the ``metric`` distance to a centre to the ``power``."""

    metric: Metric
    power: int

    def costs(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the cost of assigning each point to each centre."""
        return self.metric.precise_distances(points, centres) ** self.power

    def cheapest(
        self, points: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's lowest-cost cluster and its cost.

        Costs are compared in single precision so that ties resolve as in :meth:`cheapest_sql`.
        """
        costs = self.costs(points, centres)
        clusters = costs.astype(np.float32).argmin(axis=1)
        return clusters, costs[np.arange(len(points)), clusters]

    def cheapest_sql(
        self, terms: Sequence[str], assignment_centres: np.ndarray, centres: np.ndarray
    ) -> str:
        """Build SQL for a ``(cost, cluster, distance)`` struct of the lowest-cost cluster.

        ``assignment_centres`` determine ``cost`` and ``cluster``; ``distance`` is measured to the
        corresponding row of ``centres``.
        """
        candidates = (
            f"named_struct('cost', float({self._cost_sql(terms, assignment_centre)}), 'cluster', {cluster}, "
            f"'distance', pow({self._cost_sql(terms, centre)}, 1 / {self.power}))"
            for cluster, (assignment_centre, centre) in enumerate(
                zip(assignment_centres, centres)
            )
        )
        null_struct = "cast(null as struct<cost float, cluster int, distance double>)"
        return f"least({', '.join([*candidates, null_struct, null_struct])})"

    @abstractmethod
    def _cost_sql(self, terms: Sequence[str], centre: np.ndarray) -> str:
        """Build the SQL form of :meth:`costs` for one centre, given one SQL term per dimension."""

    @abstractmethod
    def recentre(
        self, points: np.ndarray, weights: np.ndarray, centres: np.ndarray
    ) -> np.ndarray:
        """Return the optimal centres; ``weights[i, j]`` is the weight of point i in cluster j."""


def pull(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's weighted sum of offsets from its centre, additive across batches.

    Summing offsets instead of coordinates keeps the mean of identical points exact.
    """
    return weights.T @ (points - centres[weights.argmax(axis=1)])


class KMeansObjective(ClusteringObjective):
    """Squared Euclidean distance to the mean, in the coordinates that ``metric`` encodes."""

    power = 2

    def __init__(self, metric: Mahalanobis | None = None):
        self.metric = metric or Euclidean()

    def _cost_sql(self, terms: Sequence[str], centre: np.ndarray) -> str:
        if isinstance(self.metric, Mahalanobis):
            centred = [
                f"{t} - {sql_double_literal(o)}"
                for t, o in zip(terms, self.metric.origin)
            ]
            terms = [weighted_sum(centred, axis) for axis in self.metric.transform.T]
        return " + ".join(
            f"pow({t} - {sql_double_literal(c)}, 2)" for t, c in zip(terms, centre)
        )

    def recentre(
        self, points: np.ndarray, weights: np.ndarray, centres: np.ndarray
    ) -> np.ndarray:
        return centres + pull(points, weights, centres) / weights.sum(axis=0)[:, None]


class KMediansObjective(ClusteringObjective):
    """Manhattan distance to the coordinate-wise median."""

    metric, power = Manhattan(), 1

    def costs(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return self.metric.distances(centres, points).T

    def _cost_sql(self, terms: Sequence[str], centre: np.ndarray) -> str:
        return " + ".join(
            f"abs({t} - {sql_double_literal(c)})" for t, c in zip(terms, centre)
        )

    def recentre(
        self, points: np.ndarray, weights: np.ndarray, centres: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [
                np.quantile(
                    points[w > 0], 0.5, axis=0, weights=w[w > 0], method="inverted_cdf"
                )
                for w in weights.T
            ]
        )
