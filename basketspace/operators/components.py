"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

The iteration count grows with the logarithm of component size rather than with path length.
Each step is a per-node minimum and a join, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from basketspace.functions.skew import prepare_for_skew_join
from basketspace.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node id) and ``size`` for edges ``(a, b)``."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    edges = materialize(
        non_loop_edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    sizes = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    leaves = edges.join(prepare_for_skew_join(sizes), "low").select(
        "high", "low", "size"
    )
    return leaves.union(sizes.select("low", "low", "size")).toDF(
        "node", "component", "size"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller neighbour."""
    return prepare_for_skew_join(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = edges.join(
        _min_neighbours(edges), col("low") == col("node"), "left"
    )
    return edges_with_min.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = edges.join(_min_neighbours(edges), col("high") == col("node"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(stack(lit(2), "high", lit(True), "low", lit(False)))
    by_node = endpoints.toDF("node", "is_leaf").groupBy("node")
    violation_flags = by_node.agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
