"""Mergeable coresets: a few hundred weighted points that represent all points in a group.

Each shard assigns its points to the nearest seed and sorts them by distance to that seed.
Consecutive points are binned, and each bin is replaced by its weighted median point, carrying the
bin's total weight. Bins are smaller where points are distant or sparse, so outliers and small
clusters stay represented. Shards are tree-merged with the same step (Har-Peled and Mazumdar 2004).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, lit

from basketspace.functions.keys import content_hash
from basketspace.functions.metrics import Metric, Points
from basketspace.functions.skew import assign_shard
from basketspace.operators.tasks import Arrays, to_column_dict, map_groups, schema_ddl
from basketspace.sources.workspace import materialize

CORESET_SIZE = 512
ROWS_PER_SHARD = 8192
SHARDS_PER_MERGE = 16
# Number of seeds added in each round, in addition to the farthest point.
SEED_BATCHES = (1, 2, 4, 8, 16, 24)

Metrics = Mapping[str, Metric]


def summarize(
    points: DataFrame,
    keys: Sequence[str],
    metrics: Metrics,
    max_group_size: int,
    size: int = CORESET_SIZE,
) -> DataFrame:
    """Reduce each group to a coreset of at most ``size`` rows, preserving its total ``weight``.

    Input rows have an ``id``, a ``weight``, a ``metric`` name and a ``size`` column with the
    group's row count, which is at most ``max_group_size``. Groups that already fit are unchanged.
    Without a ``metric`` column, a coreset is built for each of the ``metrics``, but the input is
    shuffled only once.
    """

    def reduce_shard(shard: pa.Table) -> Arrays:
        if len(shard) <= size:
            return to_column_dict(shard)
        shard, metric = shard.sort_by("id"), get_group_metric(shard, metrics)
        rows, weights = _build_coreset(
            metric, metric.points_of(shard), shard["weight"].to_numpy(), size
        )
        return to_column_dict(shard.take(rows)) | {"weight": weights}

    def reduce_per_metric(shard: pa.Table) -> Arrays:
        tables = (
            shard.append_column("metric", pa.repeat(name, len(shard)))
            for name in metrics
        )
        return to_column_dict(
            pa.concat_tables(pa.table(reduce_shard(rows)) for rows in tables)
        )

    rows = points.withColumn(
        "shard", assign_shard("id", col("size"), ROWS_PER_SHARD)
    ).drop("size")
    if "metric" in rows.columns:
        rows = map_groups(rows, [*keys, "shard"], reduce_shard, schema_ddl(rows))
    else:
        group_keys = [key for key in (*keys, "shard") if key != "metric"]
        rows = map_groups(
            rows, group_keys, reduce_per_metric, f"{schema_ddl(rows)}, metric string"
        )
    num_shards = math.ceil(max_group_size / ROWS_PER_SHARD)
    while num_shards > 1:
        merged = rows.withColumn("shard", floor(col("shard") / SHARDS_PER_MERGE))
        rows = map_groups(merged, [*keys, "shard"], reduce_shard, schema_ddl(rows))
        num_shards = math.ceil(num_shards / SHARDS_PER_MERGE)
    return rows.drop("shard")


def build_customer_coresets(
    points: DataFrame, metrics: Sequence[Metric], size: int = CORESET_SIZE
) -> list[tuple[pa.Table, np.ndarray]]:
    """Return a coreset of the materialized ``points`` for each metric, as rows and weights."""
    metrics_by_name = {metric.name: metric for metric in metrics}
    count = points.count()
    rows = points.withColumns(
        {"id": col("user_id"), "weight": lit(1.0), "size": lit(max(count, 1))}
    )
    coresets = (
        summarize(rows, ["metric"], metrics_by_name, count, size)
        .toArrow()
        .sort_by("id")
    )
    tables = (coresets.filter(pc.field("metric") == name) for name in metrics_by_name)
    return [
        (table.select(points.columns), table["weight"].to_numpy()) for table in tables
    ]


def get_group_metric(rows: pa.Table, metrics: Metrics) -> Metric:
    return metrics[rows["metric"][0].as_py()]


class PointGroups:
    """Materialized points with ``group``, a unique ``id``, the group's ``metric`` and its column.

    Identical points in a group are deduplicated into one weighted *site* and processed once.
    """

    def __init__(self, points: DataFrame, metrics: Metrics):
        self.metrics = metrics
        self.column = next(iter(metrics.values())).column
        self._keyed = points.withColumn("key", content_hash("group", self.column))
        shared_cols = (
            first(name).alias(name) for name in ("group", "metric", self.column)
        )
        site_aggs = F.min("id").alias("id"), F.count("*").cast("double").alias("weight")
        self._sites = materialize(
            self._keyed.groupBy("key").agg(*shared_cols, *site_aggs)
        )
        self.sites = self._sites.drop("key")
        self.sizes = materialize(
            self.sites.groupBy("group").agg(F.count("*").alias("size"))
        )
        self.largest = self.sizes.agg(F.max("size")).first()[0] or 0
        sites_with_size = self.sites.join(self.sizes, "group")
        self.summary = materialize(
            summarize(sites_with_size, ["group"], metrics, self.largest)
        )

    def per_point(self, results: DataFrame) -> DataFrame:
        """Join per-site ``results`` back to every point's ``group``, ``id`` and ``metric``."""
        by_key = self._sites.select("key", "id").join(results, "id").drop("id")
        return self._keyed.drop(self.column).join(by_key, "key").drop("key")


def _build_coreset(
    metric: Metric, points: Points, weights: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the coreset points and their aggregated weights."""
    labels, dists = _nearest_seeds(metric, points, weights)
    order = np.lexsort((dists, labels))
    labels = labels[order]
    dists = dists[order]
    weights = weights[order]
    terms = weights, weights * dists, weights / np.bincount(labels, weights)[labels]
    importance = sum(term / term.sum() for term in terms if term.any())
    midpoints = (np.cumsum(importance) - importance / 2) / importance.sum()
    bins = np.where(
        dists > 0, (midpoints * (size - 2 * len(set(labels)))).astype(int), -1
    )
    starts = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(bins, prepend=-2))
    totals = np.add.reduceat(weights, starts)
    return (
        order[np.searchsorted(np.cumsum(weights), np.cumsum(totals) - totals / 2)],
        totals,
    )


def _nearest_seeds(
    metric: Metric, points: Points, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample seeds by weighted distance; return each point's nearest seed and distance to it."""
    # Single precision keeps floating-point noise from reordering equal distances.
    min_distances = metric.distances(points, points[:1])[:, 0].astype(np.float32)
    labels = np.zeros(len(points), np.int64)
    for count in SEED_BATCHES:
        cum_costs = np.cumsum(weights * min_distances)
        sampled = np.searchsorted(
            cum_costs, cum_costs[-1] * (np.arange(count) + 0.5) / count
        )
        seeds = np.unique([*sampled, min_distances.argmax()])
        distances = metric.distances(points, points[seeds]).astype(np.float32)
        is_closer = distances.min(axis=1) < min_distances
        labels[is_closer] = seeds[distances[is_closer].argmin(axis=1)]
        min_distances[is_closer] = distances[is_closer].min(axis=1)
    return labels, min_distances
