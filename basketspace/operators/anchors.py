"""Exact nearest-neighbour search for anchor customers, in a single scan of all customers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, count_if, inline, lit, struct

from basketspace.functions.columns import TIE_DECIMALS, round_for_comparison
from basketspace.functions.metrics import Metric, top_k_smallest_indices
from basketspace.functions.skew import explode_shards, assign_shard
from basketspace.operators.ranking import top_per_group
from basketspace.operators.tasks import Arrays, apply_group_models
from basketspace.sources.workspace import materialize

# Anchors and customers per task, and anchors per distance computation batch within a task.
ANCHORS_PER_BLOCK = 8192
ROWS_PER_SHARD = 8192
ANCHORS_PER_STEP = 256


def find_anchor_neighbours(
    points: DataFrame, anchors: DataFrame, metrics: Sequence[Metric], count: int
) -> DataFrame:
    """Return the ``count`` nearest neighbours per metric and anchor in materialized ``points``.

    Each anchor block is paired with each customer shard, and each pair emits only its nearest
    candidates. Self-matches are excluded, and ties are broken by ascending ``user_id``.
    """
    anchor_points = materialize(
        points.join(anchors.select("user_id"), "user_id", "left_semi")
    )
    block_spec = lit(max(anchor_points.count(), 1)), ANCHORS_PER_BLOCK
    anchor_points = anchor_points.withColumn(
        "block", assign_shard("user_id", *block_spec)
    )
    sizes = anchor_points.select("block", lit(points.count()).alias("size")).distinct()
    replicated = points.withColumn("block", explode_shards(*block_spec))
    search = partial(_search, metrics, count)
    schema = "metric string, anchor_id bigint, neighbour_id bigint, distance double"
    candidates = apply_group_models(
        replicated, anchor_points, sizes, "user_id", search, schema, ROWS_PER_SHARD
    )
    order = [round_for_comparison("distance"), "neighbour_id"]
    ranked = top_per_group(
        candidates, ["metric", "anchor_id"], order, count, "neighbour_rank"
    )
    return ranked.select(
        "metric", "anchor_id", "neighbour_rank", "neighbour_id", "distance"
    )


def shared_neighbours(neighbours: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Count the neighbours shared by each pair of metrics, per anchor.

    ``neighbours`` may contain an anchor with a null neighbour, which yields a count of 0.
    """
    metric_flags = neighbours.groupBy("anchor_id", "neighbour_id").agg(
        *(bool_or(col("metric") == name).alias(name) for name in metrics)
    )
    pair_counts = (
        struct(
            lit(a).alias("metric_a"),
            lit(b).alias("metric_b"),
            count_if(col(a) & col(b)).cast("int").alias("shared_neighbours"),
        )
        for a, b in combinations(sorted(metrics), 2)
    )
    overlaps = metric_flags.groupBy("anchor_id").agg(array(*pair_counts).alias("rows"))
    return overlaps.select("anchor_id", inline("rows"))


def _search(
    metrics: Sequence[Metric], count: int, rows: pa.Table, anchors: pa.Table
) -> Arrays:
    rows, results = rows.sort_by("user_id"), []
    user_ids = rows["user_id"].to_numpy()
    for metric in metrics:
        points = metric.points_of(rows)
        for batch in anchors.to_batches(ANCHORS_PER_STEP):
            anchor_ids = batch["user_id"].to_numpy()
            distances = metric.precise_distances(points, metric.points_of(batch)).T
            nearest = top_k_smallest_indices(
                np.ascontiguousarray(distances).round(TIE_DECIMALS), count + 1
            )
            anchor_idx, hit_idx = np.nonzero(user_ids[nearest] != anchor_ids[:, None])
            names = np.full(len(anchor_idx), metric.name)
            row_idx = nearest[anchor_idx, hit_idx]
            results.append(
                (
                    names,
                    anchor_ids[anchor_idx],
                    user_ids[row_idx],
                    distances[anchor_idx, row_idx],
                )
            )
    columns = map(np.concatenate, zip(*results))
    return dict(zip(("metric", "anchor_id", "neighbour_id", "distance"), columns))
