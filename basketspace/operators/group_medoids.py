"""k-medoids for many groups in parallel, with each model stored as DataFrame rows.

A group's coreset provides its initial candidates and medoids. Every other site is screened
against the coreset, and the best are added as candidates. Each medoid-candidate swap is then
evaluated on all of the group's points, shard by shard, and the best swap is applied until none
reduces the cost enough. Groups whose medoids changed are screened again.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct

from basketspace.functions.metrics import nearest, top_k_smallest_indices
from basketspace.functions.swaps import MIN_SWAP_GAIN, MedoidAssignment, choose_medoids
from basketspace.operators.medoids import SWAP_CANDIDATES_PER_MEDOID
from basketspace.operators.ranking import top_per_group
from basketspace.operators.summaries import (
    CORESET_SIZE,
    Metrics,
    PointGroups,
    get_group_metric,
)
from basketspace.operators.tasks import (
    Arrays,
    apply_group_models,
    to_column_dict,
    map_groups,
    schema_ddl,
)
from basketspace.sources.workspace import materialize

_SWAP_COSTS_SCHEMA = "group bigint, joins bigint, leaves bigint, cost double, current double, alone double"
_CLUSTERS_SCHEMA = "id bigint, cluster int"


def cluster_sites(groups: PointGroups, count: int) -> DataFrame:
    """Return the ``id`` and ``cluster`` of every site.

    A group with fewer than ``count`` distinct sites gets fewer clusters.
    """
    metrics = groups.metrics
    schema = f"{schema_ddl(groups.summary)}, is_medoid boolean"
    init_medoids = partial(_init_medoids, metrics, count)
    candidates = materialize(
        map_groups(groups.summary, ["group"], init_medoids, schema)
    )
    # A small group is its own coreset, so it has already been evaluated on all of its points.
    unconverged_groups = groups.sizes.filter(col("size") > CORESET_SIZE)
    while not unconverged_groups.isEmpty():
        new_candidates = _find_swap_candidates(groups, candidates, unconverged_groups)
        candidates = materialize(candidates.unionByName(new_candidates))
        swaps = materialize(_find_best_swaps(groups, candidates, unconverged_groups))
        unconverged_groups = groups.sizes.join(swaps, "group", "left_semi")
        while not swaps.isEmpty():
            candidates = materialize(_apply_swaps(candidates, swaps))
            updated_groups = groups.sizes.join(swaps, "group", "left_semi")
            swaps = materialize(_find_best_swaps(groups, candidates, updated_groups))
    medoids = candidates.filter("is_medoid")
    assign = partial(_assign, metrics)
    return apply_group_models(
        groups.sites, medoids, groups.sizes, "id", assign, _CLUSTERS_SCHEMA
    )


def _init_medoids(metrics: Metrics, count: int, summary: pa.Table) -> Arrays:
    metric = get_group_metric(summary, metrics)
    summary = summary.sort_by("id")
    points = metric.points_of(summary)
    medoid_indices = choose_medoids(
        metric.distances(points, points), summary["weight"].to_numpy(), count
    )
    return to_column_dict(summary) | {
        "is_medoid": np.isin(np.arange(len(summary)), medoid_indices)
    }


def _find_swap_candidates(
    groups: PointGroups, candidates: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Find the top replacements for each medoid among sites that are not yet candidates."""
    screen = partial(_screen_candidates, groups.metrics)
    schema = f"{schema_ddl(groups.sites)}, leaves bigint, score float"
    scored = apply_group_models(groups.sites, candidates, sizes, "id", screen, schema)
    group_keys = ["group", "leaves"]
    order_by = ["score", "id"]
    best = top_per_group(
        scored, group_keys, order_by, SWAP_CANDIDATES_PER_MEDOID, "rank"
    ).dropDuplicates(["id"])
    # New candidates get zero weight so that they do not affect the coreset.
    best = best.withColumns({"weight": lit(0.0), "is_medoid": lit(False)})
    return best.select(*candidates.columns)


def _screen_candidates(
    metrics: Metrics, rows: pa.Table, candidates: pa.Table
) -> Arrays:
    """For each medoid, return the shard's sites with the lowest post-swap cost on the coreset."""
    metric = get_group_metric(rows, metrics)
    rows = rows.sort_by("id")
    candidates = candidates.sort_by("id")
    medoids = candidates.filter(candidates["is_medoid"])
    weights = candidates["weight"].to_numpy()
    coreset = metric.points_of(candidates.filter(weights > 0))
    assignment = MedoidAssignment(
        metric.distances(metric.points_of(medoids), coreset), weights[weights > 0]
    )
    costs = assignment.costs_after_swap(
        metric.distances(metric.points_of(rows), coreset)
    )
    is_new = ~np.isin(rows["id"].to_numpy(), candidates["id"].to_numpy())
    scores = np.ascontiguousarray(np.where(is_new, costs.T, np.inf), np.float32)
    top_indices = top_k_smallest_indices(scores, SWAP_CANDIDATES_PER_MEDOID)
    medoid_indices = np.nonzero(is_new[top_indices])[0]
    site_indices = top_indices[is_new[top_indices]]
    swap_columns = {
        "leaves": medoids["id"].take(medoid_indices),
        "score": scores[medoid_indices, site_indices],
    }
    return to_column_dict(rows.take(site_indices)) | swap_columns


def _apply_swaps(candidates: DataFrame, swaps: DataFrame) -> DataFrame:
    remains_medoid = col("is_medoid") & ~col("id").eqNullSafe(col("leaves"))
    swapped = candidates.join(swaps, "group", "left")
    swapped = swapped.withColumn(
        "is_medoid", remains_medoid | col("id").eqNullSafe(col("joins"))
    )
    return swapped.select(*candidates.columns)


def _find_best_swaps(
    groups: PointGroups, candidates: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return each group's best swap, if it exceeds the minimum gain.

    ``joins`` is the id of the new medoid and ``leaves`` is the id of the medoid it replaces.
    """
    compute_costs = partial(_compute_swap_costs, groups.metrics)
    cost_aggs = (
        F.sum(name).cast("float").alias(name) for name in ("cost", "current", "alone")
    )
    current_cost = F.min("current")
    best_swap = F.min(struct("cost", "joins", "leaves")).alias("best")
    clustering_gain = greatest(F.min("alone") - current_cost, 1e-3 * current_cost)
    exceeds_min_gain = current_cost - F.min("cost") > MIN_SWAP_GAIN * least(
        current_cost, clustering_gain
    )
    return (
        apply_group_models(
            groups.sites, candidates, sizes, "id", compute_costs, _SWAP_COSTS_SCHEMA
        )
        .groupBy("group", "joins", "leaves")
        .agg(*cost_aggs)
        .groupBy("group")
        .agg(best_swap, exceeds_min_gain.alias("pays"))
        .filter("pays")
        .select("group", "best.joins", "best.leaves")
    )


def _compute_swap_costs(
    metrics: Metrics, rows: pa.Table, candidates: pa.Table
) -> Arrays:
    metric = get_group_metric(rows, metrics)
    ids = candidates["id"].to_numpy()
    is_medoid = candidates["is_medoid"].to_numpy()
    distances = metric.distances(metric.points_of(candidates), metric.points_of(rows))
    assignment = MedoidAssignment(distances[is_medoid], rows["weight"].to_numpy())
    costs = assignment.costs_after_swap(distances)
    return {
        "group": pa.repeat(rows["group"][0], costs.size),
        "joins": np.repeat(ids, costs.shape[1]),
        "leaves": np.tile(ids[is_medoid], len(ids)),
        "cost": costs.ravel(),
        "current": np.full(costs.size, assignment.cost),
        "alone": np.repeat(distances @ rows["weight"].to_numpy(), costs.shape[1]),
    }


def _assign(metrics: Metrics, rows: pa.Table, medoids: pa.Table) -> Arrays:
    metric = get_group_metric(rows, metrics)
    points = metric.points_of(rows), metric.points_of(medoids.sort_by("id"))
    return {"id": rows["id"], "cluster": nearest(metric.precise_distances(*points))[0]}
