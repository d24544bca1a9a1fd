"""Streaming ingestion of CSV files, order lines and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from basketspace.operators.baskets import join_basket_tables
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources import deliveries
from basketspace.sources.workspace import materialize
from basketspace.streaming.runner import (
    for_each_batch,
    append_stream,
    upsert_stream,
    versioned_table,
)


def stream_csv_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally load order line CSV files, deduplicating redelivered files."""
    ctx = JobContext(spark, data_dir, settings)
    files = ctx.stream("order_files").filter(col("kind") == "order_lines")
    # The state store holds one digest per distinct file, not the file contents.
    deduplicated_files = files.withColumn(
        "key", deliveries.delivery_key()
    ).dropDuplicates(["key"])
    records = deliveries.parse_records(deduplicated_files, "order_lines")
    lines_table = versioned_table(ctx.output, "csv_lines", deliveries.accepted(records))
    quarantine_table = versioned_table(
        ctx.output, "csv_quarantine", deliveries.rejected([records])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        lines_table.write(deliveries.accepted(parsed_df), batch_id)
        quarantine_table.write(deliveries.rejected([parsed_df]), batch_id)

    for_each_batch(records, ctx.output, "csv_lines", process_batch)
    return lines_table.read().drop("kind", "file_id")


def stream_basket_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join incoming order lines to orders and the catalog, and append them to the basket table."""
    ctx = JobContext(spark, data_dir, settings)
    lines = join_basket_tables(ctx.shop.replace(order_lines=ctx.stream("order_lines")))
    return append_stream(lines, ctx.output, "arrived_basket_lines")


def stream_order_matching(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each order's match status, whether the order or its lines arrive first.

    The two streams are unioned and aggregated by order. A stream-stream join would instead keep
    every line in state, and could emit unmatched rows only after the watermark had passed.
    """
    ctx = JobContext(spark, data_dir, settings)
    orders = ctx.stream("orders").select(
        "order_id", "user_id", "eval_set", lit(0).alias("lines")
    )
    lines = ctx.stream("order_lines").select("order_id", lit(1).alias("lines"))
    status = (
        when(F.min("lines") == 1, "no_order")
        .when(F.sum("lines") == 0, "no_lines")
        .otherwise("matched")
    )
    order_states = (
        orders.unionByName(lines, allowMissingColumns=True)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max("eval_set").alias("eval_set"),
            F.sum("lines").alias("line_count"),
            status.alias("status"),
        )
    )
    return upsert_stream(order_states, ctx.output, "order_states", ["order_id"])
