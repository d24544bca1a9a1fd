"""Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Split skewed join partitions even if it requires an extra shuffle.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# On-disk bytes of order lines per shuffle partition: about a million rows.
LINE_BYTES_PER_TASK = 6 << 20
# Rows of IDs expand to tens of times their compressed size in a sort or aggregation, so Spark's
# default partition sizes would cause spills.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    FORCE_SKEW_JOIN_KEY: "true",
    # A job generates more classes than the default codegen cache holds, and jobs share many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a call site for each column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-task arrays are too short-lived to justify the overhead of huge pages.
    "spark.executorEnv.NUMPY_MADVISE_HUGEPAGE": "0",
    "spark.executorEnv.ARROW_DEFAULT_MEMORY_POOL": "system",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("basketspace")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimisation in an externally created session, unless already configured."""
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")


def tune_partitioning(spark: SparkSession, order_line_bytes: int) -> None:
    """Scale the partition count with the size of the order lines to keep partitions small.

    If more than one partition per core is needed, raise the shuffle partition count when it is too
    low and apply any ``SMALL_PARTITION_CONF`` options that the session has not set.
    """
    num_partitions = order_line_bytes // LINE_BYTES_PER_TASK
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    for key, value in SMALL_PARTITION_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
