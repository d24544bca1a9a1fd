"""Jobs that compute fingerprints and recommend distance metrics for the two vector spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from basketspace.operators.advice import advise, assess_metrics
from basketspace.operators.moments import fingerprints
from basketspace.operators.uploads import Uploads
from basketspace.plans.context import JobContext
from basketspace.session import run_concurrently
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources.workspace import materialize


def profile_fingerprint(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the profiles' sparsity, scale variance, binary ratio and strongest correlation."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.profiles.fingerprint()


def purchase_fingerprint(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the four fingerprint statistics for the sparse customer-product matrix."""
    ctx = JobContext(spark, data_dir, settings)
    return ctx.purchases.fingerprint()


def recommend_metric(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend a distance metric for each vector space, with the reason."""
    ctx = JobContext(spark, data_dir, settings)
    advice = advise(_space_fingerprints(ctx), settings.thresholds)
    return ctx.output.report("advice", advice).select(
        "space", "rule_no", "metric", "reason"
    )


def metric_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assess each metric's suitability for both vector spaces and every upload, with reasons."""
    ctx = JobContext(spark, data_dir, settings)
    spaces, moments = run_concurrently(
        spark,
        lambda: _space_fingerprints(ctx),
        lambda: Uploads(ctx.table("customer_uploads")).moments,
    )
    name = concat(lit("upload:"), "upload_id")
    uploads = (
        fingerprints(moments, ["upload_id"]).withColumn("space", name).drop("upload_id")
    )
    datasets = materialize(
        spaces.unionByName(uploads).withColumnRenamed("space", "dataset")
    )
    return assess_metrics(datasets, "dataset", settings.thresholds)


def _space_fingerprints(ctx: JobContext) -> DataFrame:
    profiles, purchases = ctx.both_spaces
    profile_stats, purchase_stats = run_concurrently(
        ctx.spark,
        lambda: profiles.fingerprint().select(lit(profiles.name).alias("space"), "*"),
        lambda: purchases.fingerprint().select(lit(purchases.name).alias("space"), "*"),
    )
    return profile_stats.unionByName(purchase_stats)
