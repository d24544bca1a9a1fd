"""Jobs that build, refresh and profile customer features and purchase sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from basketspace.operators import features, purchases
from basketspace.operators.baskets import HISTORY_SPLIT, LATEST_SPLIT, weighted_lines
from basketspace.operators.feature_store import FeatureStore, content_version
from basketspace.plans.context import JobContext
from basketspace.session import run_concurrently
from basketspace.settings import DEFAULTS, Settings

FEATURE_PERCENTILES = (1, 25, 50, 75, 99)


def customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the behavioural feature table, one row per customer."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.output.publish("customer_features", ctx.features)


def refresh_customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store historical features, then incrementally merge in each customer's latest order.

    Both batches are versioned by content, so reruns with the same ``output_dir`` are idempotent:
    unchanged batches are reused, and a changed batch replaces its previous version.
    """
    ctx = JobContext(spark, data_dir, settings)
    store = FeatureStore(spark, ctx.output.path("feature_store"), settings.features)
    history, latest = features.aggregate_activity_by_split(
        ctx.shop, settings.features, [HISTORY_SPLIT, LATEST_SPLIT]
    )
    base_version, batch_version = run_concurrently(
        spark, lambda: content_version(history), lambda: content_version(latest)
    )
    store.apply_activity(history, batch=0, version=base_version)
    store.apply_activity(latest, batch=1, version=f"{base_version}_{batch_version}")
    return store.after(batch=1)


def category_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the distinct departments that each customer buys from."""
    ctx = JobContext(spark, data_dir, settings)
    return features.category_spread(weighted_lines(ctx.shop, "departments"))


def purchase_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the sparse binary customer-product purchase matrix."""
    ctx = JobContext(spark, data_dir, settings)
    item_sets = purchases.purchase_sets(ctx.cells)
    return ctx.output.publish("purchase_sets", item_sets).select(
        "user_id",
        size("items").cast("bigint").alias("product_count"),
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
    )


def standardized_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return imputed, z-scored features, so that none dominates because of its scale."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.profiles.standardized()


def feature_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each feature: null count, range, mean, stddev, zero rate and whether it is binary."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.profiles.statistics()


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of each feature, to reveal long tails and unequal scales."""
    ctx = JobContext(spark, data_dir, settings)
    return features.estimate_quantiles(ctx.features, FEATURE_PERCENTILES)


def feature_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the feature correlation matrix, with nulls where a feature is constant."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.profiles.matrix_table(ctx.profiles.moments.correlation(), "correlation")


def regularized_covariance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the regularised covariance matrix used for the Mahalanobis distance."""
    ctx = JobContext(spark, data_dir, settings)
    covariance = ctx.profiles.moments.covariance(settings.ridge)
    return ctx.profiles.matrix_table(covariance, "covariance")


def product_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations between the purchase flags of commonly purchased products."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.purchases.product_correlation()
