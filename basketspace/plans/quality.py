"""Join audits, data profiling and data quality reports for the basket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketspace.operators import audits, health, profiling
from basketspace.operators.baskets import history_lines, weighted_lines, with_catalog
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULTS, Settings

PREVIEW_ROWS = 5


def stage_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and columns of each input and join stage, to locate join fan-out."""
    ctx = JobContext(spark, data_dir, settings)
    return audits.stage_shapes(ctx.shop)


def filter_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the joined lines dropped by the history filter, by reason."""
    ctx = JobContext(spark, data_dir, settings)
    return audits.filter_audit(ctx.shop)


def join_key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the null keys, orphan rows and fan-out that each left join silently allows."""
    ctx = JobContext(spark, data_dir, settings)
    return audits.audit_join_keys(ctx.shop)


def split_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the orders per split label, sorted by descending count."""
    ctx = JobContext(spark, data_dir, settings)
    return profiling.split_distribution(ctx.shop.orders)


def basket_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return summary statistics for all basket lines."""
    ctx = JobContext(spark, data_dir, settings)
    return profiling.summarize(weighted_lines(ctx.shop, "departments"))


def column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the name, type and null count of every column of the basket lines."""
    ctx = JobContext(spark, data_dir, settings)
    return profiling.column_profile(weighted_lines(ctx.shop, "departments", "aisles"))


def preview_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first five basket lines in a deterministic order."""
    ctx = JobContext(spark, data_dir, settings)
    # The catalog join can duplicate lines but never drops them, so it is safe to limit first.
    first_lines = profiling.preview(history_lines(ctx.shop), PREVIEW_ROWS)
    return profiling.preview(with_catalog(first_lines, ctx.shop), PREVIEW_ROWS)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customers, orders and products per department to profile large loads."""
    ctx = JobContext(spark, data_dir, settings)
    return profiling.estimate_distinct_counts(weighted_lines(ctx.shop, "departments"))


def health_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all data quality checks on the basket lines and warn if any fail."""
    ctx = JobContext(spark, data_dir, settings)
    lines = weighted_lines(ctx.shop, "departments")
    report = ctx.output.report(
        "health", health.health_report(lines, settings.min_departments)
    )
    health.verdict(report, "the basket lines")
    return report.drop("offending")


def check_binary_domain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct values of ``reordered`` and flag those other than 0 and 1."""
    ctx = JobContext(spark, data_dir, settings)
    return health.reorder_flag_values(weighted_lines(ctx.shop))


def check_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the duplicate (customer, order, product) keys in the basket lines."""
    ctx = JobContext(spark, data_dir, settings)
    return health.duplicate_lines(weighted_lines(ctx.shop))
