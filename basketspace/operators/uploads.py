"""Validation and per-upload analysis of customer samples with user-defined feature vectors.

Neither the number of uploads nor their size is bounded, so statistics and models are stored as
DataFrame rows, and large uploads are processed in shards.
"""

from __future__ import annotations

import math
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    when,
)

from basketspace.functions.batches import to_list_array
from basketspace.functions.metrics import (
    Cosine,
    Euclidean,
    Jaccard,
    Manhattan,
    dense_metric,
)
from basketspace.functions.moments import moments_from_arrow
from basketspace.operators.advice import advise
from basketspace.operators.group_medoids import cluster_sites
from basketspace.operators.moments import fingerprints, group_moments
from basketspace.operators.neighbours import nearest_neighbours
from basketspace.operators.summaries import PointGroups
from basketspace.operators.tasks import Arrays, apply_group_models, ensure_parallelism
from basketspace.operators.tsne import site_positions
from basketspace.session import run_concurrently
from basketspace.settings import Settings, Thresholds
from basketspace.sources.workspace import materialize

# Metrics to apply to encoded vectors. Mahalanobis reduces to Euclidean after whitening.
_ENCODED_METRICS = {
    "euclidean": Euclidean(),
    "manhattan": Manhattan(),
    "cosine": Cosine(),
    "jaccard": Jaccard(),
    "mahalanobis": Euclidean(),
}


def vector_rejection_reason() -> Column:
    """Return the reason ``vec`` fails row-level validation, or null if it is valid."""
    # The NaN check returns null, not false, if the array contains a null.
    is_finite = ~array_contains("vec", math.nan)
    is_finite &= (array_min("vec") > -math.inf) & (array_max("vec") < math.inf)
    return (
        when(col("vec").isNull(), "null_vector")
        .when(size("vec") == 0, "empty_vector")
        .when(~coalesce(is_finite, lit(False)), "not_finite")
    )


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Keep rows with a valid ``vec`` and add its length as ``dimensions``."""
    return rows.filter(vector_rejection_reason().isNull()).withColumn(
        "dimensions", size("vec")
    )


def count_rows_by_shape(valid_rows: DataFrame) -> DataFrame:
    """Count rows per upload and vector length, as ``size``."""
    return valid_rows.groupBy("upload_id", "dimensions").agg(F.count("*").alias("size"))


def most_common_shapes(shape_counts: DataFrame) -> DataFrame:
    """Return each upload's most common ``dimensions`` (the largest if tied) and its ``size``."""
    most_common = F.max(struct("size", "dimensions")).alias("best")
    return (
        shape_counts.groupBy("upload_id").agg(most_common).select("upload_id", "best.*")
    )


def upload_advice(moments: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Derive each upload's fingerprint, rule, recommended metric and reason from its moments."""
    stats = fingerprints(moments, ["upload_id"])
    return advise(
        stats.withColumn("dimensions", col("dimensions").cast("int")), thresholds
    )


class Uploads:
    """Uploaded rows with columns ``row_id``, ``upload_id`` and ``vec``.

    A row is *usable* if its vector is valid and has the most common length in its upload.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def shapes(self) -> DataFrame:
        """The ``dimensions`` and usable row count (``size``) of each upload."""
        return materialize(
            most_common_shapes(count_rows_by_shape(filter_valid_rows(self.rows)))
        )

    @property
    def usable(self) -> DataFrame:
        """The usable rows, each with the ``size`` of its upload."""
        valid_rows = filter_valid_rows(ensure_parallelism(self.rows, "row_id"))
        return valid_rows.join(self.shapes, ["upload_id", "dimensions"])

    @property
    def unusable(self) -> DataFrame:
        """The rejected rows, each with its rejection ``reason``."""
        length_error = when(size("vec") != col("dimensions"), "other_length")
        return (
            self.rows.join(self.shapes, "upload_id", "left")
            .select(
                *self.rows.columns,
                coalesce(vector_rejection_reason(), length_error).alias("reason"),
            )
            .filter(col("reason").isNotNull())
        )

    @cached_property
    def moments(self) -> DataFrame:
        """One row of moments for each upload that has usable rows."""
        max_size = self.shapes.agg(F.max("size")).first()[0] or 0
        return materialize(
            group_moments(self.usable, ["upload_id"], "row_id", max_size)
        )

    def cosine_neighbours(self, count: int, recall: float, seed: int) -> DataFrame:
        """Find the ``count`` nearest other rows in each row's upload, by cosine distance."""
        # For unit vectors, cosine distance is half the squared Euclidean distance. Zero vectors
        # map to an extra dimension, giving distance 0 to each other and 1 to all other vectors.
        unit_vec = expr(
            "aggregate(vec, 0D, (squares, x) -> squares + x * x, squares -> array_append("
            "transform(vec, x -> if(squares = 0, 0D, x / sqrt(squares))), double(squares = 0)))"
        )
        # Scale by the maximum absolute value first to avoid underflow or overflow when squaring.
        scaled = expr(
            "aggregate(vec, 0D, (top, x) -> greatest(top, abs(x)),"
            " top -> transform(vec, x -> if(top = 0, 0D, x / top)))"
        )
        normalized = self.usable.withColumn("vec", scaled).select(
            "upload_id", "row_id", unit_vec
        )
        points = materialize(normalized.toDF("group", "id", "vec"))
        neighbours = nearest_neighbours(
            points, count, seed, recall, lambda dist: dist * dist / 2
        )
        return neighbours.withColumnsRenamed({"id": "row_id", "group": "upload_id"})

    def atlases(self, advice: DataFrame, settings: Settings) -> DataFrame:
        """Compute each usable row's ``cluster`` and t-SNE position with its upload's ``metric``."""
        rows = self.usable.select("upload_id", "row_id", "vec")
        models = self.moments.join(advice.select("upload_id", "metric"), "upload_id")
        sizes = self.shapes.select("upload_id", "size")
        encode = partial(_encode, settings.ridge)
        schema = "group bigint, id bigint, metric string, vec array<double>"
        points = materialize(
            apply_group_models(rows, models, sizes, "row_id", encode, schema)
        )
        groups = PointGroups(points, _ENCODED_METRICS)
        clusters, positions = run_concurrently(
            points.sparkSession,
            lambda: materialize(cluster_sites(groups, settings.clusters)),
            lambda: site_positions(groups, settings.tsne, settings.seed),
        )
        embeddings = groups.per_point(clusters.join(positions, "id"))
        keys = col("id").alias("row_id"), col("group").alias("upload_id")
        return embeddings.select(*keys, "metric", "cluster", "x", "y")


def _encode(ridge: float, rows: pa.Table, upload: pa.Table) -> Arrays:
    """Encode vectors for their upload's metric, scaled to a range suitable for float32."""
    moments = next(moments_from_arrow(upload))
    metric = dense_metric(upload["metric"][0].as_py(), moments, ridge)
    points = metric.points_of(rows)
    if metric.name in ("euclidean", "manhattan"):
        points = np.ldexp(
            points - moments.low, -np.frexp((moments.high - moments.low).max())[1]
        )
    keys = {"group": rows["upload_id"], "id": rows["row_id"]}
    return keys | {
        "metric": pa.repeat(metric.name, len(rows)),
        "vec": to_list_array(points),
    }
