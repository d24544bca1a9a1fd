"""Customer segmentation jobs: clustering by metric, segment summaries and model persistence."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit

from basketspace.operators import segments
from basketspace.operators.baskets import HISTORY_SPLIT, LATEST_SPLIT
from basketspace.operators.directions import fit_cosine_segments
from basketspace.operators.features import customer_features
from basketspace.operators.medoids import Medoids
from basketspace.operators.profiles import fill_null_exprs
from basketspace.operators.sampling import draw
from basketspace.operators.tasks import arrays_to_dataframe
from basketspace.plans.context import JobContext
from basketspace.session import run_concurrently
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources.workspace import materialize

SWEEP_COUNTS = range(2, 11)
TOP_PRODUCTS = 10
JACCARD_MODEL = "jaccard_model"


def kmeans_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all customer profiles with k-means."""
    ctx = JobContext(spark, data_dir, settings)
    model = segments.kmeans(ctx.profiles, settings.clusters, settings.seed)
    return _assign_customers(ctx.profiles.points, model.membership())


def manhattan_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all customer profiles with k-medians, which is robust to outliers."""
    ctx = JobContext(spark, data_dir, settings)
    model = segments.kmedians(ctx.profiles, settings.clusters, settings.seed)
    return _assign_customers(ctx.profiles.points, model.membership())


def mahalanobis_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all profiles by Mahalanobis distance, which accounts for scale and correlation."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.profiles
    model = segments.kmeans(space, settings.clusters, settings.seed, space.whitening)
    return _assign_customers(space.points, model.membership())


def cosine_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all customers by cosine distance between purchase vectors over all products."""
    ctx = JobContext(spark, data_dir, settings)
    return fit_cosine_segments(ctx.purchases, settings.clusters)


def jaccard_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all customers by Jaccard distance and save the medoids' product sets."""
    ctx = JobContext(spark, data_dir, settings)
    return _assign_customers(ctx.purchases.points, publish_jaccard_model(ctx).nearest())


def segment_top_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten most distinctive products for each Jaccard segment."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.purchases
    medoids = _jaccard_medoids(ctx)
    segmented = materialize(
        space.points.withColumn("cluster", medoids.nearest()["cluster"])
    )
    top_products = materialize(space.distinctive_products(segmented, TOP_PRODUCTS))
    matched_products = ctx.shop.products.join(top_products, "product_id", "left_semi")
    product_names = matched_products.select("product_id", "product_name").distinct()
    medoid_ids = lit(medoids.customers["user_id"].to_pylist()).cast("array<bigint>")
    return top_products.join(product_names, "product_id", "left").select(
        "cluster",
        "product_rank",
        medoid_ids[col("cluster")].alias("medoid_id"),
        "product_id",
        "product_name",
        "buyers",
        "share_gap",
    )


def segment_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run k-means on z-scored profiles and return each segment's size and feature means."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.profiles
    model = segments.kmeans(space, settings.clusters, settings.seed, space.scaling)
    means = (
        avg(col("vec")[index]).alias(name) for index, name in enumerate(space.names)
    )
    segmented = space.points.withColumn("cluster", model.membership()["cluster"])
    return segmented.groupBy("cluster").agg(count("*").alias("customers"), *means)


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return k-means centroids and costs for k from 2 to 10, to help choose k."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.profiles
    models = segments.kmeans_runs(space, [(k, settings.seed) for k in SWEEP_COUNTS])
    rows = [
        (
            k,
            cluster,
            model.sizes[cluster],
            model.costs[cluster],
            *model.centres[cluster],
        )
        for k, model in zip(SWEEP_COUNTS, models)
        if len(model.centres) == k
        for cluster in range(k)
    ]
    schema = {"k": "int", "cluster": "int", "customers": "bigint", "cost": "double"}
    schema |= dict.fromkeys(space.names, "double")
    arrays = dict(zip(schema, np.array(rows).reshape(-1, len(schema)).T))
    return arrays_to_dataframe(spark, arrays, ", ".join(map(" ".join, schema.items())))


def sample_model_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit k-means on the sample, save it, and score the other customers with the saved model."""
    ctx = JobContext(spark, data_dir, settings)
    features = ctx.profiles.features
    sampled_features = draw(features, settings.sample_size, settings.seed).drop(
        "draw_rank"
    )
    sample_space = ctx.profile_space(sampled_features)
    fitted = segments.kmeans(sample_space, settings.clusters, settings.seed)
    model = segments.SegmentModel(sample_space.fills, fitted.centres)
    model_df = ctx.output.publish("segment_model", model.to_table(spark))

    out_of_sample = features.join(sample_space.features, "user_id", "left_anti")
    scored = _assign_customers(
        out_of_sample, segments.SegmentModel.from_table(model_df).assign()
    )
    sample_assignments = _assign_customers(sample_space.points, fitted.membership())
    all_assignments = sample_assignments.withColumn("in_sample", lit(True)).unionByName(
        scored.withColumn("in_sample", lit(False))
    )
    return all_assignments.select("user_id", "in_sample", "cluster", "distance")


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag customers who change segment when their latest order is added, with centroids fixed."""
    ctx = JobContext(spark, data_dir, settings)
    model, updated_features = run_concurrently(
        spark,
        lambda: segments.kmeans(ctx.profiles, settings.clusters, settings.seed),
        lambda: materialize(
            customer_features(
                ctx.shop, settings.features, [HISTORY_SPLIT, LATEST_SPLIT]
            )
        ),
    )
    old = model.membership()
    new = model.nearest(fill_null_exprs(ctx.profiles.fills))
    before = ctx.profiles.points.select(
        "user_id", old["cluster"].alias("cluster_before")
    )
    after = updated_features.select("user_id", new["cluster"].alias("cluster_after"))
    cluster_changed = coalesce(
        col("cluster_before") != col("cluster_after"), lit(False)
    )
    return after.join(before, "user_id", "left").select(
        "user_id", "cluster_before", "cluster_after", cluster_changed.alias("moved")
    )


def publish_jaccard_model(ctx: JobContext) -> Medoids:
    """Fit the Jaccard medoids and publish their complete product sets."""
    medoids = _jaccard_medoids(ctx)
    ctx.output.publish(JACCARD_MODEL, medoids.to_table(ctx.spark))
    return medoids


def _jaccard_medoids(ctx: JobContext) -> Medoids:
    return segments.kmedoids(ctx.purchases, ["jaccard"], ctx.settings.clusters)[
        "jaccard"
    ]


def _assign_customers(points: DataFrame, assignment: Column) -> DataFrame:
    return points.withColumn("assignment", assignment).select("user_id", "assignment.*")
