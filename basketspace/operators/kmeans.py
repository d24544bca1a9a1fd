"""k-means and its Manhattan and Mahalanobis variants over all customers.

Several k-means++ initializations are fitted on a coreset of all customers. The first scan
evaluates each on the full table and keeps the one with the lowest cost. Lloyd's iterations then
run until convergence, one scan each, with tasks returning only per-cluster sums. Multiple models
share the same scans. MLlib's ``KMeans`` supports neither medians nor multiple initializations,
and would fit each model separately.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from basketspace.functions.geometry import ClusteringObjective, KMediansObjective, pull
from basketspace.operators.ranking import medians
from basketspace.operators.summaries import build_customer_coresets
from basketspace.operators.tasks import fold_batches

log = logging.getLogger(__name__)

SUMMARY_SIZE = 2048
NUM_INITS = 10
# A fit has converged when reassignment would reduce the cost by at most COST_TOLERANCE and move
# at most REASSIGNMENT_TOLERANCE of the customers. Both are fractions of the total.
COST_TOLERANCE = 1e-4
REASSIGNMENT_TOLERANCE = 0.01
MAX_SCANS = 200


@dataclass(frozen=True, eq=False)
class Segments:
    """A clustering model.

    Customers are assigned using ``dividers``, the previous iteration's centroids, and ``centres``
    are the centroids of the resulting clusters. The two nearly coincide. ``sizes`` and ``costs``
    are computed by assigning customers to the nearest of ``centres``.
    """

    geometry: ClusteringObjective
    centres: np.ndarray
    dividers: np.ndarray | None = None
    sizes: np.ndarray | None = None
    costs: np.ndarray | None = None

    def membership(self, feature_exprs: Sequence[str] | None = None) -> Column:
        """Return a struct of each training customer's ``cluster`` and ``distance`` to its centroid.

        The feature vector is ``vec``, unless ``feature_exprs`` gives its elements as SQL.
        """
        return self._assign(self.dividers, feature_exprs)

    def nearest(self, feature_exprs: Sequence[str] | None = None) -> Column:
        """Return the :meth:`membership` struct for unseen customers, using the nearest centroid."""
        return self._assign(self.centres, feature_exprs)

    def _assign(
        self, assignment_centroids: np.ndarray, feature_exprs: Sequence[str] | None
    ) -> Column:
        feature_exprs = feature_exprs or [
            f"vec[{i}]" for i in range(self.centres.shape[-1])
        ]
        return expr(
            self.geometry.cheapest_sql(
                feature_exprs, assignment_centroids, self.centres
            )
        ).dropFields("cost")


@dataclass(frozen=True, eq=False)
class _ScanStats:
    """Statistics for one model from a single scan.

    ``moved`` is the number of reassigned points and ``saved`` is the resulting cost reduction.
    """

    sizes: np.ndarray
    costs: np.ndarray
    pull: np.ndarray
    moved: int
    saved: float
    worst_cost: float
    worst_point: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, model: Segments) -> _ScanStats:
        objective = model.geometry
        centroids = model.centres
        num_clusters = len(model.centres)
        clusters, costs = objective.cheapest(points, centroids)
        num_reassigned = len(points)
        cost_reduction = np.inf
        if model.dividers is not None:
            prev_clusters = objective.cheapest(points, model.dividers)[0]
            prev_costs = (
                np.abs(points - centroids[prev_clusters]) ** objective.power
            ).sum(axis=1)
            num_reassigned = np.sum(clusters != prev_clusters)
            cost_reduction = np.sum((prev_costs - costs)[clusters != prev_clusters])
        return cls(
            np.bincount(clusters, minlength=num_clusters),
            np.bincount(clusters, costs, num_clusters),
            pull(points, np.eye(num_clusters)[clusters], centroids),
            num_reassigned,
            cost_reduction,
            costs.max(),
            points[costs.argmax()],
        )

    def merge(self, other: _ScanStats) -> _ScanStats:
        worst = max(
            self,
            other,
            key=lambda stats: (stats.worst_cost, stats.worst_point.tobytes()),
        )
        additive_fields = ("sizes", "costs", "pull", "moved", "saved")
        return replace(
            worst, **{n: getattr(self, n) + getattr(other, n) for n in additive_fields}
        )


def has_converged(
    num_reassigned: int, num_customers: int, cost_reduction: float, cost: float
) -> bool:
    """Return whether the reassignment count and cost reduction are both within tolerance."""
    return (
        num_reassigned <= REASSIGNMENT_TOLERANCE * num_customers
        and cost_reduction <= COST_TOLERANCE * cost
    )


def fit_segments(
    points: DataFrame, objective: ClusteringObjective, runs: Sequence[tuple[int, int]]
) -> list[Segments]:
    """Fit a model on the materialized ``points`` for each ``(cluster count, seed)`` in ``runs``.

    A model has fewer clusters than requested only if there are too few distinct points.
    """
    ((coreset_rows, weights),) = build_customer_coresets(
        points, [objective.metric], SUMMARY_SIZE
    )
    if not len(coreset_rows):
        empty = np.zeros(0)
        return [Segments(objective, empty, empty, empty, empty) for _ in runs]
    coreset = objective.metric.points_of(coreset_rows)
    converged_models = {}
    active_models = {
        run: _fit_initial_models(objective, coreset, weights, *run) for run in runs
    }
    for scan in range(1, MAX_SCANS + 1):
        models = [
            model for candidates in active_models.values() for model in candidates
        ]
        stats_by_model = dict(zip(models, _collect_scan_stats(points, models)))
        for run, candidates in list(active_models.items()):
            best = min(
                candidates,
                key=lambda model: np.float32(stats_by_model[model].costs.sum()),
            )
            active_models[run] = [
                _update_model(points, best, stats_by_model[best], wanted=run[0])
            ]
            if active_models[run][0].sizes is not None:
                converged_models[run] = active_models.pop(run)[0]
        if not active_models:
            log.info("%d clusterings settled after %d scans", len(runs), scan)
            return [converged_models[run] for run in runs]
    raise RuntimeError(f"the clustering did not settle within {MAX_SCANS} scans")


def _collect_scan_stats(
    points: DataFrame, models: Sequence[Segments]
) -> list[_ScanStats]:
    metric = models[0].geometry.metric

    def compute_batch_stats(batch: pa.RecordBatch) -> list[_ScanStats]:
        encoded = metric.points_of(batch)
        return [_ScanStats.of(encoded, model) for model in models]

    def merge_stats(
        left: list[_ScanStats], right: list[_ScanStats]
    ) -> list[_ScanStats]:
        return list(map(_ScanStats.merge, left, right))

    return fold_batches(points.select("vec"), compute_batch_stats, merge_stats)


def _update_model(
    points: DataFrame, model: Segments, stats: _ScanStats, wanted: int
) -> Segments:
    """Reseed or drop empty clusters, finalize a converged model, or update its centroids."""
    centroids = model.centres[stats.sizes > 0]
    if len(centroids) < wanted and stats.worst_cost > 0:
        return Segments(model.geometry, np.vstack([centroids, stats.worst_point]))
    if len(centroids) < len(model.centres):
        return Segments(model.geometry, centroids)
    if has_converged(stats.moved, stats.sizes.sum(), stats.saved, stats.costs.sum()):
        return replace(model, sizes=stats.sizes, costs=stats.costs)
    if isinstance(model.geometry, KMediansObjective):
        return Segments(
            model.geometry, _exact_medians(points, model), dividers=centroids
        )
    return Segments(
        model.geometry,
        centroids + stats.pull / stats.sizes[:, None],
        dividers=centroids,
    )


def _exact_medians(points: DataFrame, model: Segments) -> np.ndarray:
    """Compute per-cluster medians by ranking values, since they cannot be derived from sums."""
    values = points.withColumn("cluster", model.nearest()["cluster"]).select(
        "cluster", posexplode("vec").alias("dimension", "value")
    )
    median_table = medians(values, ["cluster", "dimension"], "value").toArrow()
    centroids = model.centres.copy()
    centroids[
        median_table["cluster"].to_numpy(), median_table["dimension"].to_numpy()
    ] = median_table["median"].to_numpy()
    return centroids


def _fit_initial_models(
    objective: ClusteringObjective,
    points: np.ndarray,
    weights: np.ndarray,
    count: int,
    seed: int,
) -> list[Segments]:
    rng = np.random.default_rng(seed)
    initializations = (
        _init_centroids(objective, points, weights, count, rng)
        for _ in range(NUM_INITS)
    )
    return [
        Segments(
            objective, _run_lloyd_iterations(objective, points, weights, centroids)
        )
        for centroids in initializations
    ]


def _init_centroids(
    objective: ClusteringObjective,
    points: np.ndarray,
    weights: np.ndarray,
    count: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Initialize centroids with greedy k-means++ (Arthur and Vassilvitskii 2007).

    Each step samples three candidates and keeps the one with the lowest total cost.
    """
    centroids = []
    costs = np.full((len(weights), 1), np.inf)
    sampling_weights = weights
    while len(centroids) < count and sampling_weights.any():
        candidates = points[
            rng.choice(len(weights), 3, p=sampling_weights / sampling_weights.sum())
        ]
        candidate_costs = np.minimum(costs, objective.costs(points, candidates))
        best = (weights @ candidate_costs).argmin()
        centroids.append(candidates[best])
        costs = candidate_costs[:, [best]]
        sampling_weights = weights * candidate_costs[:, best]
    return np.stack(centroids)


def _run_lloyd_iterations(
    objective: ClusteringObjective,
    points: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
) -> np.ndarray:
    """Run Lloyd's iterations on the coreset until the cost converges."""
    prev_cost = np.inf
    while True:
        clusters, costs = objective.cheapest(points, centroids)
        if not weights @ costs < prev_cost * (1 - COST_TOLERANCE):
            return centroids
        membership_weights = np.eye(len(centroids))[clusters] * weights[:, None]
        non_empty = membership_weights.any(axis=0)
        prev_cost = weights @ costs
        centroids = objective.recentre(
            points, membership_weights[:, non_empty], centroids[non_empty]
        )
