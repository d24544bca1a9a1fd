"""2D customer projections, with aggregates and samples of them for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, floor

from basketspace.functions.metrics import Euclidean
from basketspace.operators import purchase_axes, segments
from basketspace.operators.sampling import draw
from basketspace.operators.tsne import customer_map
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULTS, Settings


def atlas_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project every customer onto the first two principal components of the profiles."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.profiles.points.select("user_id", *ctx.profiles.map_position())


def atlas_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bin the PCA projection into a unit grid, to plot all customers without a row limit."""
    ctx = JobContext(spark, data_dir, settings)
    positions = ctx.profiles.points.select(*ctx.profiles.map_position())
    return positions.groupBy(
        floor("x").alias("cell_x"), floor("y").alias("cell_y")
    ).agg(
        count("*").alias("customers"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
    )


def atlas_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a deterministic sample of the projection; PCA and k-means use all customers."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.profiles
    cluster = segments.kmeans(space, settings.clusters, settings.seed).membership()[
        "cluster"
    ]
    sample = draw(space.points, settings.extract_size, settings.seed)
    extract = sample.select("user_id", *space.map_position(), cluster.alias("cluster"))
    return ctx.output.publish("atlas_extract", extract)


def purchase_atlas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project every customer onto the first two principal components of the purchase matrix."""
    ctx = JobContext(spark, data_dir, settings)
    return purchase_axes.compute_pca_coordinates(ctx.purchases, settings.seed)


def tsne_atlas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Embed every customer's z-scored profile with t-SNE, which preserves neighbourhoods."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.profiles
    # t-SNE amplifies tiny differences, so cast through float to drop noise in the statistics.
    z_scores = (
        array(*space.coordinates(space.scaling))
        .cast("array<float>")
        .cast("array<double>")
    )
    points = space.points.withColumn("vec", z_scores)
    return customer_map(points, Euclidean(), settings.tsne, settings.seed)
