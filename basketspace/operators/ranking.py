"""Top-N, running totals and medians that avoid shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, spark_partition_id

from basketspace.sources.workspace import materialize


def top_n_with_rank(
    df: DataFrame, order_by: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, with a 1-based rank.

    A single task merges the top rows of all partitions, so ``count`` or ``df`` must be small.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).withColumn(rank_col, row_number)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based rank.

    Spark limits each group to ``count`` rows on the map side, so hot keys do not skew
    the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum (``before``) and total (``whole``) of ``weight``.

    Rows are range-partitioned and summed in parallel; each partition is then offset by the
    group's total in the preceding partitions. Rows must be unique on ``keys`` and ``order_by``,
    and the keys must not be null.
    """
    # Range boundaries come from a random sample, so materialize to keep partition ids stable.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": spark_partition_id(), "_weight": weight.cast("bigint")}
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            *keys,
            "_range",
            (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
                "_start"
            ),
            F.sum("_sum").over(group_window).alias("whole"),
        )
    )
    running_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumn(
            "before",
            col("_start") + F.sum("_weight").over(running_window) - col("_weight"),
        )
        .drop("_range", "_start", "_weight")
    )


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return each group's distinct values with weighted ``count``, ``before`` and ``whole``."""
    counts = df.groupBy(*keys, value_col).agg(F.sum(lit(weight)).alias("count"))
    return with_running_total(counts, keys, [value_col], col("count"))


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the smallest value per group whose cumulative weight reaches each percentile."""
    threshold = col("whole") * col("percent")
    return (
        value_ranks(df, keys, value_col, weight)
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter(col("before") * 100 < threshold)
        .filter((col("before") + col("count")) * 100 >= threshold)
        .select(*keys, "percent", value_col)
    )


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median``, averaging the two middle values for even counts."""
    midpoint = col("whole") / 2
    is_middle = (col("before") <= midpoint) & (col("before") + col("count") >= midpoint)
    middle_values = value_ranks(df, keys, value_col).filter(is_middle)
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
