"""Data skew helpers that distribute hot keys across multiple tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, explode, lit, pmod, sequence, xxhash64


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join with a skewed DataFrame.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle, but an aggregate on the join key reuses its existing partitioning. Coalescing
    to at least as many partitions moves no data but hides that partitioning, forcing a new shuffle.
    """
    return agg_df.coalesce(1 << 20)


def assign_shard(id_col: str, group_size: Column, rows_per_shard: int) -> Column:
    """Hash each row to a shard of its group, with about ``rows_per_shard`` rows per shard."""
    return pmod(xxhash64(id_col), ceil(group_size / rows_per_shard))


def explode_shards(group_size: Column, rows_per_shard: int) -> Column:
    """Generate one row for each shard that :func:`assign_shard` uses for a group."""
    return explode(sequence(lit(0), ceil(group_size / rows_per_shard) - 1))


def can_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether broadcasts are enabled and materialized ``df`` has at most ``max_rows``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return not threshold.startswith("-") and df.count() <= max_rows
