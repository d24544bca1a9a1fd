"""Customer similarity jobs: nearest neighbours, lookalike pairs and lookalike groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from basketspace.functions.metrics import Euclidean
from basketspace.operators import anchors, set_join
from basketspace.operators.components import connected_components
from basketspace.operators.neighbours import nearest_neighbours
from basketspace.operators.set_neighbours import approximate_neighbours
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULTS, Settings

NEIGHBOUR_COUNT = 10
EXACT_NEIGHBOUR_COUNT = 5
# Approximate search targets: recall, and fraction of the true neighbours' total similarity.
PROFILE_RECALL = 0.97
PURCHASE_QUALITY = 0.86
# Manhattan distance is omitted because it gives the same ranking as Euclidean distance on sets.
OVERLAP_METRICS = ("cosine", "euclidean", "jaccard")


def anchor_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the ten profiles nearest to each anchor customer, under each metric."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.profiles
    anchor_customers = ctx.table("anchor_customers")
    metrics = [space.metric(name) for name in settings.metrics]
    return anchors.find_anchor_neighbours(
        space.points, anchor_customers, metrics, NEIGHBOUR_COUNT
    )


def neighbour_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nearest purchase neighbours shared by each pair of metrics, per anchor."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.purchases
    anchor_customers = ctx.table("anchor_customers")
    metrics = [space.metric(name) for name in OVERLAP_METRICS]
    neighbours = anchors.find_anchor_neighbours(
        space.points, anchor_customers, metrics, NEIGHBOUR_COUNT
    )
    anchor_ids = space.points.join(anchor_customers, "user_id", "semi").select(
        col("user_id").alias("anchor_id")
    )
    with_all_anchors = neighbours.unionByName(anchor_ids, allowMissingColumns=True)
    return anchors.shared_neighbours(with_all_anchors, OVERLAP_METRICS)


def nearest_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the exact five nearest neighbours of each customer profile, by Euclidean distance."""
    ctx = JobContext(spark, data_dir, settings)
    return _profile_neighbours(ctx, Euclidean(), EXACT_NEIGHBOUR_COUNT, recall=1.0)


def approx_mahalanobis_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the approximate k-NN graph (k=10) of all profiles, by Mahalanobis distance."""
    ctx = JobContext(spark, data_dir, settings)
    return _profile_neighbours(
        ctx, ctx.profiles.metric("mahalanobis"), NEIGHBOUR_COUNT, PROFILE_RECALL
    )


def approx_jaccard_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ten approximate Jaccard neighbours per customer, trading accuracy for scalability."""
    ctx = JobContext(spark, data_dir, settings)
    item_sets = ctx.purchases.points
    seed = settings.seed
    return approximate_neighbours(item_sets, NEIGHBOUR_COUNT, PURCHASE_QUALITY, seed)


def similar_customer_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find all customer pairs whose purchase sets meet the size and similarity thresholds."""
    ctx = JobContext(spark, data_dir, settings)
    return _exact_lookalikes(ctx).customer_pairs()


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find lookalike pairs with an approximate join, which is cheaper but may miss a few."""
    ctx = JobContext(spark, data_dir, settings)
    lookalikes = set_join.approximate_lookalikes(
        ctx.purchases.points,
        settings.lookalike_similarity,
        settings.lookalike_min_products,
        settings.seed,
    )
    return lookalikes.customer_pairs().drop("shared_products")


def lookalike_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group customers by the connected components of the purchase similarity graph."""
    ctx = JobContext(spark, data_dir, settings)
    groups = connected_components(_exact_lookalikes(ctx).edges())
    return groups.toDF("user_id", "group_id", "group_size")


def lookalike_set_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each customer to a purchase set id and list the links between similar distinct sets.

    This is equivalent to listing customer pairs, but customers with identical sets add only one
    row each.
    """
    lookalikes = _exact_lookalikes(
        JobContext(spark, data_dir, settings), list_everyone=True
    )
    members = lookalikes.members.selectExpr(
        "'member'", "set_id", "user_id", "bigint(size)", "0D"
    )
    ordered_ids = least("set_a", "set_b"), greatest("set_a", "set_b")
    rows = members.union(
        lookalikes.links.select(
            lit("link"), *ordered_ids, "shared_products", "distance"
        )
    )
    return rows.toDF("row_kind", "set_id", "other_id", "shared_products", "distance")


def _profile_neighbours(
    ctx: JobContext, metric: Euclidean, count: int, recall: float
) -> DataFrame:
    points = ctx.profiles.points.select(lit(0), "user_id", "vec").toDF(
        "group", "id", "vec"
    )
    neighbours = nearest_neighbours(
        points, count, ctx.settings.seed, recall, metric=metric
    )
    return neighbours.drop("group").withColumnRenamed("id", "user_id")


def _exact_lookalikes(
    ctx: JobContext, list_everyone: bool = False
) -> set_join.Lookalikes:
    min_similarity = ctx.settings.lookalike_similarity
    min_size = ctx.settings.lookalike_min_products
    return set_join.exact_lookalikes(
        ctx.purchases.points, min_similarity, min_size, list_everyone
    )
