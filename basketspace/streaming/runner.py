"""Helpers for running checkpointed streaming queries over the available input files.

None of the streams uses a watermark, because late data must never be dropped. State therefore
grows with the number of distinct keys, so it is stored in RocksDB or Parquet, never on the heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from basketspace.plans.context import JobContext
from basketspace.sources.tables import Shop
from basketspace.sources.versioned import VersionedTable
from basketspace.sources.workspace import Output

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def for_each_batch(
    stream_df: DataFrame,
    output: Output,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent.
    """
    _run_to_completion(
        stream_df.writeStream.outputMode("update").foreachBatch(handler), output, name
    )


def for_each_shop_batch(
    ctx: JobContext,
    name: str,
    handler: Callable[[Shop, int], None],
    **extra_columns: str,
) -> None:
    """Call ``handler`` with a ``Shop`` holding each micro-batch of order lines, and the batch ID.

    Orders are filtered to the batch's order ID range. When IDs increase over time, each batch
    reads only a few recent order files instead of scanning the full table.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        min_id, max_id = lines.agg(F.min("order_id"), F.max("order_id")).first()
        orders = ctx.shop.orders.filter(col("order_id").between(min_id, max_id))
        handler(ctx.shop.replace(order_lines=lines, orders=orders), batch_id)

    for_each_batch(
        ctx.stream("order_lines", **extra_columns), ctx.output, name, process_batch
    )


def upsert_stream(
    stream_df: DataFrame, output: Output, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into a table, and return that table."""
    table = versioned_table(output, name, stream_df, keys)
    for_each_batch(stream_df, output, name, table.write)
    return table.read()


def append_stream(stream_df: DataFrame, output: Output, name: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return that table."""
    _run_to_completion(
        stream_df.writeStream.format("parquet").option("path", output.path(name)),
        output,
        name,
    )
    return output.spark.read.schema(stream_df.schema).parquet(output.path(name))


def versioned_table(
    output: Output, name: str, template_df: DataFrame, keys: Sequence[str] = ()
) -> VersionedTable:
    """Return the versioned output table ``name`` with the schema of ``template_df``."""
    return VersionedTable(output.spark, output.path(name), template_df.schema, keys)


def _run_to_completion(writer: DataStreamWriter, output: Output, name: str) -> None:
    writer = writer.option("checkpointLocation", output.path(f"checkpoints/{name}"))
    with _query_start_lock, _apply_state_defaults(output.spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
