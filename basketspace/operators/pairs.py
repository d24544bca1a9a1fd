"""Distances for given customer pairs, and aggregate statistics of pairwise distances."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from basketspace.functions.columns import explode_rows, round_for_comparison
from basketspace.functions.distances import (
    set_distance,
    vector_distance,
    vector_distance_columns,
)
from basketspace.functions.metrics import Metric
from basketspace.functions.skew import (
    explode_shards,
    assign_shard,
    prepare_for_skew_join,
)
from basketspace.operators.profiles import ProfileSpace
from basketspace.operators.purchases import PurchaseSpace
from basketspace.operators.ranking import value_ranks, weighted_percentiles
from basketspace.operators.sampling import with_draw_rank
from basketspace.operators.tasks import Arrays, batch_column, map_cogroups
from basketspace.sources.workspace import materialize

# Customers per side of one tile of the sample's distance matrix.
TILE_SIDE = 4096
# With this many pairs the rank of an estimated percentile has a standard error near 0.1%.
QUANTILE_PAIRS = 250_000


def profile_distances(
    pairs_df: DataFrame, space: ProfileSpace, metrics: Sequence[str]
) -> DataFrame:
    """Add one distance column per metric, null where ``id_a`` or ``id_b`` has no profile.

    Only the raw vectors are joined, because the derived columns are several times larger.
    """
    num_dimensions = len(space.names)
    derived_cols = []
    for side in "ab":
        vec_col = f"vec_{side}"
        whitened = (
            space.coordinates(space.whitening, vec_col)
            if "mahalanobis" in metrics
            else []
        )
        derived_cols += vector_distance_columns(
            [col(vec_col)[i] for i in range(num_dimensions)], whitened, f"_{side}"
        )
    joined_df = _join_pair_customers(pairs_df, space.points).select(
        *pairs_df.columns, *derived_cols
    )
    return joined_df.select(
        *pairs_df.columns,
        *(vector_distance(name, num_dimensions).alias(name) for name in metrics),
    )


def purchase_distances(
    pairs_df: DataFrame, space: PurchaseSpace, metrics: Sequence[str]
) -> DataFrame:
    """Add ``shared_products`` and one distance column per metric, null if either set is missing.

    The smaller product set of each pair is exploded and semi-joined to the customer-product rows
    of the larger one. This avoids copying a very large set to every pair it appears in.
    """
    sizes_df = space.points.select("user_id", size("items").alias("size"))
    id_a, id_b, size_a, size_b = (
        col(name) for name in ("id_a", "id_b", "size_a", "size_b")
    )
    a_is_smaller = (size_a < size_b) | ((size_a == size_b) & (id_a < id_b))
    pair_keys = {
        "smaller": when(a_is_smaller, id_a).otherwise(id_b),
        "larger": when(a_is_smaller, id_b).otherwise(id_a),
    }
    sized_pairs_df = materialize(
        _join_pair_customers(pairs_df, sizes_df).withColumns(pair_keys)
    )
    has_sets = size_a.isNotNull() & size_b.isNotNull()
    overlaps_df = (
        sized_pairs_df.filter(has_sets & (id_a != id_b))
        .select(*pair_keys)
        .distinct()
        .join(space.points.withColumnRenamed("user_id", "smaller"), "smaller")
        .select(*pair_keys, explode("items").alias("product_id"))
        .join(
            space.cells.withColumnRenamed("user_id", "larger"),
            ["larger", "product_id"],
            "semi",
        )
        .groupBy(*pair_keys)
        .count()
    )
    shared_count = when(
        has_sets, when(id_a == id_b, size_a).otherwise(zeroifnull("count"))
    )
    return sized_pairs_df.join(
        prepare_for_skew_join(overlaps_df), list(pair_keys), "left"
    ).select(
        *pairs_df.columns,
        shared_count.alias("shared_products"),
        *(
            set_distance(name, size_a, size_b, shared_count).alias(name)
            for name in metrics
        ),
    )


def purchase_mahalanobis(pairs_df: DataFrame, space: PurchaseSpace) -> DataFrame:
    """Add the Mahalanobis ``distance`` over the purchase flags of the common products."""
    metric = space.mahalanobis
    num_products = len(metric.products)

    def pack_flags(items: pa.Array) -> Arrays:
        return {"bits": list(map(bytes, np.packbits(metric.flags(items) > 0, axis=1)))}

    def unpack_flags(bits: pa.Array) -> np.ndarray:
        buffer = b"".join(
            bits.fill_null(bytes(math.ceil(num_products / 8))).to_pylist()
        )
        rows = np.frombuffer(buffer, np.uint8).reshape(
            len(bits), math.ceil(num_products / 8)
        )
        return np.unpackbits(rows, axis=1, count=num_products).astype(float)

    def compute_distances(bits_a: pa.Array, bits_b: pa.Array) -> Arrays:
        whitened = (unpack_flags(bits_a) - unpack_flags(bits_b)) @ metric.transform
        return {"distance": np.linalg.norm(whitened, axis=1)}

    # Pack the flags so that the join shuffles only one bit per common product.
    packed_flags = batch_column(pack_flags, "bits binary", "items")["bits"].alias(
        "bits"
    )
    flags_df = materialize(space.points.select("user_id", packed_flags))
    distance = batch_column(compute_distances, "distance double", "bits_a", "bits_b")[
        "distance"
    ]
    has_sets = col("bits_a").isNotNull() & col("bits_b").isNotNull()
    return _join_pair_customers(pairs_df, flags_df).select(
        *pairs_df.columns, when(has_sets, distance).alias("distance")
    )


def rank_agreement(distances_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute pairwise Spearman correlations of the metrics, skipping rows where any is null."""
    non_null_df = materialize(distances_df).dropna(subset=list(metrics))
    values_df = non_null_df.select(
        "pair_id",
        explode_rows(
            {"metric": name, "value": round_for_comparison(name)} for name in metrics
        ),
    )
    # Tied values share their mean rank; ranks are centred so that their products can be summed.
    centred_rank = (col("before") + (col("count") - col("whole")) / 2).alias("rank")
    ranks_df = value_ranks(values_df, ["metric"], "value").select(
        "metric", "value", centred_rank
    )
    rank_cols = (F.max(when(col("metric") == m, col("rank"))).alias(m) for m in metrics)
    pivoted_df = (
        values_df.join(ranks_df, ["metric", "value"]).groupBy("pair_id").agg(*rank_cols)
    )

    def build_correlation_struct(a: str, b: str) -> Column:
        denominator = sqrt(F.sum(col(a) * col(a)) * F.sum(col(b) * col(b)))
        correlation = try_divide(F.sum(col(a) * col(b)), denominator)
        return struct(lit(a), lit(b), count("*"), correlation)

    row_type = "struct<metric_a string, metric_b string, pair_count bigint, rank_correlation double>"
    rows = array(
        *(
            build_correlation_struct(a, b).cast(row_type)
            for a, b in combinations(sorted(metrics), 2)
        )
    )
    return pivoted_df.agg(rows.cast(f"array<{row_type}>").alias("rows")).select(
        inline("rows")
    )


def mean_distances(points_df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Compute each customer's exact mean distance to all other customers, one column per metric.

    The upper triangle of the distance matrix is split into tiles, and each task reduces its tile
    to one sum per customer, so individual pairs are never emitted. The cost is still quadratic,
    so use this on samples only.
    """
    num_points = points_df.count()
    metric_names = [metric.name for metric in metrics]
    shard_id = assign_shard("user_id", lit(max(num_points, 1)), TILE_SIDE)
    all_shard_ids = explode_shards(lit(max(num_points, 1)), TILE_SIDE)
    in_upper_triangle = col("row") <= col("column")
    left_df = points_df.select(
        "user_id", "vec", shard_id.alias("row"), all_shard_ids.alias("column")
    )
    right_df = points_df.select(
        "user_id", "vec", all_shard_ids.alias("row"), shard_id.alias("column")
    )
    left_df = left_df.filter(in_upper_triangle)
    right_df = right_df.filter(in_upper_triangle)

    def sum_tile(left: pa.Table, right: pa.Table) -> Arrays:
        # Diagonal tiles have the same customers on both sides; halve them to avoid double counting.
        weight = 0.5 if left["row"][0] == left["column"][0] else 1.0
        sums = (
            weight * m.mutual_totals(m.points_of(left), m.points_of(right))
            for m in metrics
        )
        ids = np.concatenate([left["user_id"], right["user_id"]])
        return {"user_id": ids, **dict(zip(metric_names, sums))}

    schema = ", ".join(["user_id bigint", *(f"{name} double" for name in metric_names)])
    return (
        map_cogroups(left_df, right_df, ["row", "column"], sum_tile, schema)
        .groupBy("user_id")
        .agg(
            *(
                try_divide(F.sum(name), lit(num_points - 1)).alias(name)
                for name in metric_names
            )
        )
    )


def distance_quantiles(
    space: PurchaseSpace, metrics: Sequence[str], percentiles: Sequence[int], seed: int
) -> DataFrame:
    """Estimate distance percentiles over all pairs of distinct customers.

    Customers are arranged in a ring in seeded random order, and each is paired with the next
    few. Every customer appears in the same number of pairs, which gives lower variance than
    independently sampled pairs (Blom 1976). For small inputs every pair is generated once, so
    the percentiles are exact.
    """
    num_customers = max(space.size, 1)
    max_offset = min(num_customers // 2, math.ceil(QUANTILE_PAIRS / num_customers))
    ring_df = materialize(with_draw_rank(space.points, seed)).select(
        (col("draw_rank") - 1).alias("place"), "items"
    )
    offset, position = col("step"), col("place")
    pairs_df = (
        ring_df.withColumn("step", explode(sequence(lit(0), lit(max_offset))))
        # Drop self-pairs and the duplicate pairs formed by customers opposite each other.
        .filter((offset > 0) & ((2 * offset < num_customers) | (position < offset)))
        .select(
            ((position + offset) % num_customers).alias("place"),
            col("items").alias("others"),
        )
        .join(ring_df, "place")
    )
    size_counts_df = pairs_df.groupBy(
        size("items").alias("size_a"),
        size("others").alias("size_b"),
        size(array_intersect("items", "others")).alias("shared"),
    ).count()
    size_cols = [col(name) for name in ("size_a", "size_b", "shared")]
    distances_df = size_counts_df.select(
        "count",
        explode_rows(
            {"metric": m, "distance": set_distance(m, *size_cols)} for m in metrics
        ),
    )
    return weighted_percentiles(
        distances_df, ["metric"], "distance", col("count"), percentiles
    )


def _join_pair_customers(pairs_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Left-join both customers' columns to each pair, suffixed with ``_a`` and ``_b``.

    A customer who appears in many pairs is a hot key on the pairs side only, so Spark can split
    the skewed partition.
    """
    customers_df = customers_df.withColumnRenamed("user_id", "id")
    for side in "ab":
        suffixed_df = customers_df.toDF(
            *(f"{column}_{side}" for column in customers_df.columns)
        )
        pairs_df = pairs_df.join(suffixed_df, f"id_{side}", "left")
    return pairs_df
