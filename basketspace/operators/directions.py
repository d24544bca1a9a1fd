"""Spherical k-means on purchase sets: each centroid is the mean of its members' unit vectors.

Centroids are stored as a table with one row per product and joined to the customers' purchases.
Every product therefore keeps its own weight, regardless of catalog size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from basketspace.functions.columns import total
from basketspace.operators.kmeans import MAX_SCANS, has_converged
from basketspace.operators.medoids import fit_medoids
from basketspace.operators.purchases import PurchaseSpace
from basketspace.sources.workspace import materialize


def fit_cosine_segments(space: PurchaseSpace, count: int) -> DataFrame:
    """Fit from initial medoids and return each customer's ``cluster`` and cosine ``distance``."""
    (medoids,) = fit_medoids(space.points, [space.metric("cosine")], count)
    initial_assignments = materialize(
        space.points.withColumn("cluster", medoids.nearest()["cluster"])
    )
    count = len(medoids.customers)
    if not count:
        return initial_assignments.selectExpr("user_id", "cluster", "0D as distance")
    assignments = initial_assignments
    is_reassigned = col("cluster") != col("best.cluster")
    for _ in range(MAX_SCANS):
        scored = materialize(_distances_to_centres(assignments, count))
        *convergence_stats, non_empty_clusters = scored.agg(
            count_if(is_reassigned),
            F.count("*"),
            total(col("distance") - col("best.distance"), is_reassigned),
            F.sum("distance"),
            collect_set("best.cluster"),
        ).first()
        if has_converged(*convergence_stats):
            return scored.select("user_id", "cluster", "distance")
        scored = space.points.join(scored, "user_id")
        assignments = scored.withColumn(
            "cluster", _reassign_cluster(scored, non_empty_clusters, count)
        )
    raise RuntimeError(f"the clustering did not settle within {MAX_SCANS} scans")


def _distances_to_centres(assignments: DataFrame, count: int) -> DataFrame:
    """Return each customer's ``distance`` to their centroid, and the nearest one as ``best``."""
    entries = assignments.withColumn("unit", 1 / sqrt(size("items")))
    entries = entries.select(
        "user_id", "cluster", "unit", explode("items").alias("product_id")
    )
    sums = (expr(f"sum(if(cluster = {c}, unit, 0)) as sum_{c}") for c in range(count))
    centroids = materialize(entries.groupBy("product_id").agg(*sums))
    norms = centroids.selectExpr(
        *(f"sqrt(sum(sum_{c} * sum_{c}))" for c in range(count))
    ).first()
    distances = [
        greatest(1 - expr(f"sum(unit * sum_{c})") / norm, lit(0.0))
        for c, norm in enumerate(norms)
    ]
    # Cast to single precision so that equal distances tie regardless of summation order.
    candidates = (
        struct(distance.cast("float").alias("distance"), lit(c).alias("cluster"))
        for c, distance in enumerate(distances)
    )
    assigned_distance = array(*distances)[col("cluster")]
    best = array_min(array(*candidates))
    by_customer = entries.join(centroids, "product_id").groupBy("user_id", "cluster")
    return by_customer.agg(assigned_distance.alias("distance"), best.alias("best"))


def _reassign_cluster(scored: DataFrame, wanted: list[int], count: int) -> Column:
    """Assign the nearest cluster, without leaving any cluster empty.

    ``wanted`` lists the clusters that are nearest to at least one customer. Every other cluster
    retains its worst-fitting purchase set.
    """
    if len(wanted) == count:
        return col("best.cluster")
    items_hash = xxhash64("items")
    emptied_clusters = scored.filter(~col("cluster").isin(wanted)).groupBy("cluster")
    retained_hashes = dict(
        emptied_clusters.agg(
            max_by(items_hash, struct("best.distance", items_hash))
        ).collect()
    )
    return when(items_hash.isin(*retained_hashes.values()), col("cluster")).otherwise(
        col("best.cluster")
    )
