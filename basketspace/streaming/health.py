"""Daily data quality monitoring for streaming order lines."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, isnull, lit

from basketspace.functions.columns import total, utc_date
from basketspace.operators.health import DataQualityWarning
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULTS, Settings
from basketspace.streaming.runner import for_each_batch, versioned_table

_LINE_KEY = ("order_day", "order_id", "product_id")
_ROW_CHECKS = {
    "null_order_id": "order_id is null",
    "null_product_id": "product_id is null",
    "null_reordered": "reordered is null",
    "non_binary": "reordered not in (0, 1)",
}
_CHECK_NAMES = (*_ROW_CHECKS, "duplicate_lines")


def stream_daily_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain data quality violation counts per UTC day; late-arriving rows update past days.

    Each micro-batch adds its counts to the affected days. To detect duplicates across batches,
    previously seen keys are stored in a table, from which only the affected days are read.
    """
    ctx = JobContext(spark, data_dir, settings)
    lines = ctx.stream("order_lines", ordered_at="timestamp")
    lines = lines.withColumn("order_day", utc_date("ordered_at"))
    seen_keys = versioned_table(ctx.output, "seen_lines", _aggregate_by_key(lines))
    daily_health = versioned_table(
        ctx.output,
        "daily_health",
        _aggregate_by_day(_aggregate_by_key(lines)),
        ["order_day"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = seen_keys.write(_aggregate_by_key(batch_df), batch_id)
        if not seen_keys.is_empty(before=batch_id):
            # Safe to collect (one row per day); filtering on the dates lets the scan skip older files.
            dates = [
                row.order_day for row in counts.select("order_day").distinct().collect()
            ]
            date_filter = col("order_day").isin(dates) | (
                isnull("order_day") & (None in dates)
            )
            duplicates = _cross_batch_duplicates(
                seen_keys.read(before=batch_id).filter(date_filter), counts
            )
            for extra_counts in (
                duplicates,
                daily_health.read(before=batch_id).filter(date_filter),
            ):
                counts = counts.unionByName(extra_counts, allowMissingColumns=True)
        _warn_on_failed_checks(
            daily_health.write(_aggregate_by_day(counts), batch_id), batch_id
        )

    for_each_batch(lines, ctx.output, "daily_health", process_batch)
    return daily_health.read()


def _aggregate_by_key(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_LINE_KEY).agg(
        F.count("*").alias("line_count"),
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in _ROW_CHECKS.items()
        ),
        (F.count("*") - 1).alias("duplicate_lines"),
    )


def _aggregate_by_day(counts: DataFrame) -> DataFrame:
    sum_exprs = (total(name).alias(name) for name in ("line_count", *_CHECK_NAMES))
    return (
        counts.groupBy("order_day")
        .agg(*sum_exprs)
        .withColumn("passed", greatest(*_CHECK_NAMES) == 0)
    )


def _cross_batch_duplicates(seen_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Count one extra duplicate for each previously seen key, using null-safe equality."""
    duplicate_keys = seen_df.select(*_LINE_KEY).intersect(batch_df.select(*_LINE_KEY))
    return duplicate_keys.withColumn("duplicate_lines", lit(1))


def _warn_on_failed_checks(daily_df: DataFrame, batch_id: int) -> None:
    failed_df = daily_df.filter(~col("passed"))
    count, first_day, last_day = failed_df.agg(
        F.count("*"), F.min("order_day"), F.max("order_day")
    ).first()
    if count:
        message = f"batch {batch_id}: {count} days fail the health checks, from {first_day} to {last_day}"
        warnings.warn(message, DataQualityWarning, stacklevel=1)
