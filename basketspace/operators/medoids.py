"""Distributed k-medoids clustering for any metric, including those with no meaningful centroid.

Evaluating every customer as a medoid against every other would be quadratic, so each step
bounds one side of the comparison. All metrics share the same scans.

1. Initialise the medoids from a weighted coreset of all customers.
2. In one scan, score every customer against the coreset as a replacement for each medoid.
3. In further scans, evaluate the top candidates on all customers and swap while the cost drops.
4. If the medoids have changed significantly, repeat from step 2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from basketspace.functions.metrics import Metric, nearest, top_k_smallest_indices
from basketspace.functions.swaps import MIN_SWAP_GAIN, MedoidAssignment, choose_medoids
from basketspace.operators.ranking import top_per_group
from basketspace.operators.summaries import build_customer_coresets
from basketspace.operators.tasks import (
    Arrays,
    batch_column,
    to_column_dict,
    fold_batches,
    map_batches,
    schema_ddl,
)

SWAP_CANDIDATES_PER_MEDOID = 48
# On inputs this small a single tie can cause a poor local optimum, so restart from every customer.
SMALL_CUSTOMER_COUNT = 32

BatchScore = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True, eq=False)
class Medoids:
    """Fitted medoids. ``customers`` is sorted by ``user_id``; the row index is the cluster ID."""

    metric: Metric
    customers: pa.Table

    def nearest(self) -> Column:
        """Return a struct of the nearest medoid's ``cluster``, ``medoid_id`` and ``distance``."""
        metric, customers = self.metric, self.customers

        def assign_clusters(values: pa.Array) -> Arrays:
            targets = metric.points_of(customers)
            clusters, distances = nearest(
                metric.precise_distances(metric.encode(values), targets)
            )
            ids = customers["user_id"].to_numpy()[clusters]
            return {"cluster": clusters, "medoid_id": ids, "distance": distances}

        return batch_column(
            assign_clusters,
            "cluster int, medoid_id bigint, distance double",
            metric.column,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster``, with its medoid's ``user_id`` and full vector or set."""
        cluster_ids = pa.array(range(len(self.customers)), pa.int32())
        columns = {
            name: values.combine_chunks()
            for name, values in to_column_dict(self.customers).items()
        }
        return spark.createDataFrame(
            pa.table({"cluster": cluster_ids, **columns})
        ).coalesce(1)

    @classmethod
    def from_table(cls, metric: Metric, medoids_df: DataFrame) -> Medoids:
        return cls(metric, medoids_df.drop("cluster").toArrow().sort_by("user_id"))


def fit_medoids(
    points_df: DataFrame, metrics: Sequence[Metric], count: int
) -> list[Medoids]:
    """Fit ``count`` medoids per metric on the materialized ``points_df``.

    Returns fewer medoids if there are not enough distinct points.
    """
    coresets = build_customer_coresets(points_df, metrics)
    if not len(coresets[0][0]):
        return [Medoids(metric, coresets[0][0]) for metric in metrics]
    searches = [
        _MedoidSearch(metric, *coreset, count)
        for metric, coreset in zip(metrics, coresets)
    ]
    active_searches = searches
    while active_searches:
        for search, swap_candidates in zip(
            active_searches, _find_swap_candidates(points_df, active_searches)
        ):
            search.admit(swap_candidates)
        active_searches = improved_searches = _apply_swaps(points_df, active_searches)
        while improved_searches:
            improved_searches = _apply_swaps(points_df, improved_searches)
    return [
        Medoids(search.metric, search.medoids.sort_by("user_id")) for search in searches
    ]


class _MedoidSearch:
    """Search state for one metric. ``chosen`` indexes the current medoids in ``candidates``."""

    def __init__(
        self, metric: Metric, coreset: pa.Table, weights: np.ndarray, count: int
    ):
        self.metric, self.candidates = metric, coreset
        self.summary = metric.points_of(coreset)
        self.weights = weights
        distances = metric.distances(self.summary, self.summary)
        start_indices = (
            range(len(weights)) if weights.sum() <= SMALL_CUSTOMER_COUNT else ()
        )
        self.chosen = choose_medoids(distances, weights, count, start_indices)

    @property
    def medoids(self) -> pa.Table:
        return self.candidates.take(self.chosen)

    def screening(self) -> BatchScore:
        """Build a batch scorer for the coreset cost of swapping each customer with each medoid."""
        metric, coreset = self.metric, self.summary
        assignment = MedoidAssignment(
            metric.distances(metric.points_of(self.medoids), coreset), self.weights
        )
        tolerance = 1e-9 * assignment.first

        def compute_tile_costs(tile: np.ndarray) -> np.ndarray:
            # Ignore self-matches: a coreset point's weight also represents other customers, so
            # its zero distance to itself would overstate the gain.
            if not tile.min() > tolerance.max():
                tile = np.where(tile > tolerance, tile, assignment.first)
            return assignment.costs_in_place(tile)

        def score_batch(batch: pa.RecordBatch) -> np.ndarray:
            tiles = metric.tiled(metric.points_of(batch), coreset)
            return np.vstack([compute_tile_costs(tile) for tile in tiles]).astype(
                np.float32
            )

        return score_batch

    def admit(self, swap_candidates: pa.Table) -> None:
        medoids = self.medoids
        swap_candidates = swap_candidates.select(medoids.column_names).cast(
            medoids.schema
        )
        self.candidates = pa.concat_tables([medoids, swap_candidates])
        self.chosen = list(range(len(medoids)))

    def pricing(self) -> BatchScore:
        """Build a batch scorer for the total and within-cluster cost of each candidate swap."""
        metric, index_by_value = self.metric, {}
        values = (
            row.values.to_numpy().tobytes() for row in self.candidates[metric.column]
        )
        first_indices = [
            index_by_value.setdefault(value, idx) for idx, value in enumerate(values)
        ]
        # Deduplicate first: many candidates are identical or shortlisted for several medoids.
        unique_indices, inverse = np.unique(first_indices, return_inverse=True)
        candidates = metric.points_of(self.candidates.take(unique_indices))
        medoid_indices = inverse[self.chosen]

        def compute_tile_costs(tile: np.ndarray) -> np.ndarray:
            assignment = MedoidAssignment(tile.T[medoid_indices], np.ones(len(tile)))
            cluster_costs = tile.T @ assignment.orphaned
            return np.stack([assignment.costs_in_place(tile.T), cluster_costs])

        def compute_batch_costs(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                map(
                    compute_tile_costs,
                    metric.tiled(metric.points_of(batch), candidates),
                )
            )[:, inverse]

        return compute_batch_costs

    def swap(self, costs: np.ndarray) -> bool:
        """Apply the best single swap, or use every cluster's best candidate if that costs less.

        Returns whether the cost over all customers improved enough to continue searching.
        """
        # Cast to float32 so that equal candidates tie regardless of summation order.
        swap_costs, cluster_costs = costs.astype(np.float32)
        current_cost = swap_costs[self.chosen[0], 0]
        best_indices = cluster_costs.argmin(axis=0).tolist()
        update_all_cost = (
            cluster_costs.min(axis=0).sum()
            if len(set(best_indices)) == len(best_indices)
            else np.inf
        )
        if update_all_cost < swap_costs.min() * (1 - 1e-6):
            self.chosen = best_indices
        elif swap_costs.min() < current_cost:
            candidate_idx, medoid_idx = np.unravel_index(
                swap_costs.argmin(), swap_costs.shape
            )
            self.chosen[medoid_idx] = int(candidate_idx)
        clustering_gain = max(
            cluster_costs.sum(axis=1).min() - current_cost, 1e-3 * current_cost
        )
        return current_cost - min(
            update_all_cost, swap_costs.min()
        ) > MIN_SWAP_GAIN * min(current_cost, clustering_gain)


def _find_swap_candidates(
    points_df: DataFrame, searches: Sequence[_MedoidSearch]
) -> list[pa.Table]:
    """Return each search's top replacement candidates per medoid, selected by coreset cost."""
    scorers = [search.screening() for search in searches]

    def select_batch_candidates(batch: pa.RecordBatch) -> Iterator[Arrays]:
        batch = batch.sort_by("user_id")
        for search_idx, scorer in enumerate(scorers):
            scores = np.ascontiguousarray(scorer(batch).T)
            top_indices = top_k_smallest_indices(scores, SWAP_CANDIDATES_PER_MEDOID)
            medoid_indices = np.repeat(
                np.arange(len(top_indices)), top_indices.shape[1]
            )
            rows = top_indices.ravel()
            yield to_column_dict(batch.take(rows)) | {
                "search": np.full(len(rows), search_idx),
                "place": medoid_indices,
                "score": scores[medoid_indices, rows],
            }

    schema = f"{schema_ddl(points_df)}, search int, place int, score float"
    candidates_df = map_batches(points_df, select_batch_candidates, schema)
    keys = ["search", "place"]
    order_by = ["score", "user_id"]
    top_candidates = top_per_group(
        candidates_df, keys, order_by, SWAP_CANDIDATES_PER_MEDOID, "rank"
    ).toArrow()
    return [
        top_candidates.filter(pc.field("search") == i).sort_by("user_id")
        for i in range(len(searches))
    ]


def _apply_swaps(
    points_df: DataFrame, searches: Sequence[_MedoidSearch]
) -> list[_MedoidSearch]:
    """Evaluate and apply swaps in one scan, and return the searches that are still improving."""
    scorers = [search.pricing() for search in searches]
    total_costs = fold_batches(
        points_df,
        lambda batch: [scorer(batch) for scorer in scorers],
        lambda acc, batch_costs: list(map(np.add, acc, batch_costs)),
    )
    return [
        search for search, costs in zip(searches, total_costs) if search.swap(costs)
    ]
