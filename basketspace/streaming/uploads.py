"""Streaming updates to the recommended distance metric for each upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketspace.functions.moments import MOMENTS_SCHEMA
from basketspace.operators import uploads
from basketspace.operators.moments import group_moments, merge_moments
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources.versioned import VersionedTable
from basketspace.sources.workspace import materialize
from basketspace.streaming.runner import for_each_batch, versioned_table

_SHAPE = ["upload_id", "dimensions"]


def stream_upload_advice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each upload's fingerprint and recommended metric.

    Input rows are not stored. The state is one row of mergeable moments per upload and vector
    length, which allows the most common length to change at any time.
    """
    ctx = JobContext(spark, data_dir, settings)
    thresholds = settings.thresholds
    schema = f"upload_id bigint, dimensions int, {MOMENTS_SCHEMA}"
    moments_table = VersionedTable(
        spark, ctx.output.path("upload_moments"), schema, _SHAPE
    )
    template_df = uploads.upload_advice(moments_table.read(before=0), thresholds)
    advice_table = versioned_table(
        ctx.output, "current_upload_advice", template_df, ["upload_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_counts = materialize(uploads.count_rows_by_shape(batch_df))
        max_group_size = row_counts.agg(F.max("size")).first()[0] or 0
        batch_moments = group_moments(
            batch_df.join(row_counts, _SHAPE), _SHAPE, "row_id", max_group_size
        )
        previous_moments = moments_table.read(before=batch_id).join(
            row_counts, _SHAPE, "left_semi"
        )
        moments_table.write(
            merge_moments(previous_moments.unionByName(batch_moments), _SHAPE), batch_id
        )

        affected_df = moments_table.read(before=batch_id + 1).join(
            row_counts, "upload_id", "left_semi"
        )
        usable_df = affected_df.join(
            uploads.most_common_shapes(affected_df), _SHAPE, "left_semi"
        )
        advice_table.write(uploads.upload_advice(usable_df, thresholds), batch_id)

    valid_df = uploads.filter_valid_rows(ctx.stream("customer_uploads"))
    for_each_batch(valid_df, ctx.output, "current_upload_advice", process_batch)
    return advice_table.read().drop("rule_no", "reason")
