"""Jobs that compute distances between customers and compare distance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketspace.operators import pairs
from basketspace.operators.sampling import draw
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources.workspace import materialize

OUTLIER_COUNT = 100
DISTANCE_PERCENTILES = (5, 25, 50, 75, 95)


def compare_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute profile distances for each requested pair, one column per configured metric."""
    ctx = JobContext(spark, data_dir, settings)
    return pairs.profile_distances(
        ctx.table("customer_pairs"), ctx.profiles, settings.metrics
    )


def metric_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise rank correlations between metrics over the requested customer pairs."""
    ctx = JobContext(spark, data_dir, settings)
    metrics = settings.metrics
    distances = pairs.profile_distances(
        ctx.table("customer_pairs"), ctx.profiles, metrics
    )
    return pairs.rank_agreement(distances, metrics)


def purchase_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute purchase set distances for each requested pair, over all products."""
    ctx = JobContext(spark, data_dir, settings)
    return pairs.purchase_distances(
        ctx.table("customer_pairs"), ctx.purchases, ctx.set_metrics
    )


def purchase_mahalanobis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each requested pair's Mahalanobis distance over commonly purchased products."""
    ctx = JobContext(spark, data_dir, settings)
    return pairs.purchase_mahalanobis(ctx.table("customer_pairs"), ctx.purchases)


def sample_mean_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sampled customer's mean distance to the rest of the sample, per metric."""
    ctx = JobContext(spark, data_dir, settings)
    space = ctx.profiles
    sample = materialize(draw(space.points, settings.sample_size, settings.seed))
    return pairs.mean_distances(
        sample, [space.metric(name) for name in settings.metrics]
    )


def mahalanobis_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the top 100 outlier customers by Mahalanobis distance from the mean profile."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.profiles.outliers(OUTLIER_COUNT)


def distance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate purchase distance quantiles to show how well each metric separates customers."""
    ctx = JobContext(spark, data_dir, settings)
    seed = settings.seed
    return pairs.distance_quantiles(
        ctx.purchases, ctx.set_metrics, DISTANCE_PERCENTILES, seed
    )
