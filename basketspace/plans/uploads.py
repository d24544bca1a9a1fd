"""Metric recommendations, correlations, neighbours and t-SNE embeddings for customer uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketspace.operators import uploads
from basketspace.operators.moments import correlations
from basketspace.plans.context import JobContext
from basketspace.session import run_concurrently
from basketspace.settings import DEFAULTS, Settings

NEIGHBOUR_COUNT = 10
# Target recall for the approximate nearest neighbour search.
RECALL = 0.95


def upload_advice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics for each upload and recommend a metric, with the reason."""
    ctx = JobContext(spark, data_dir, settings)
    return uploads.upload_advice(_load_uploads(ctx).moments, settings.thresholds)


def upload_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the correlation matrix of each upload, for any number of dimensions."""
    ctx = JobContext(spark, data_dir, settings)
    return correlations(_load_uploads(ctx).moments, ["upload_id"])


def approx_cosine_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ten approximate nearest cosine neighbours for each valid row within its upload."""
    ctx = JobContext(spark, data_dir, settings)
    neighbours = _load_uploads(ctx).cosine_neighbours(
        NEIGHBOUR_COUNT, RECALL, settings.seed
    )
    return neighbours.select(
        "row_id", "neighbour_rank", "upload_id", "neighbour_id", "distance"
    )


def segment_uploads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each upload, cluster it by its recommended metric and publish a t-SNE embedding."""
    ctx = JobContext(spark, data_dir, settings)
    output, batch = ctx.output, _load_uploads(ctx)
    recommendations = uploads.upload_advice(batch.moments, settings.thresholds)
    recommendations = output.report("upload_advice", recommendations)
    embeddings, _ = run_concurrently(
        spark,
        lambda: batch.atlases(recommendations, settings),
        lambda: output.publish("unusable_rows", batch.unusable),
    )
    # Rebalance to write one file per upload, splitting only oversized uploads.
    rebalanced = embeddings.hint("rebalance", "upload_id")
    return output.publish("upload_atlases", rebalanced, partition_by=["upload_id"])


def _load_uploads(ctx: JobContext) -> uploads.Uploads:
    return uploads.Uploads(ctx.table("customer_uploads"))
