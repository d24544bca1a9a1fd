"""Helpers for running NumPy code on Arrow data in tasks, with Spark partitioning and merging.

The ``compute`` callbacks return their results as a mapping from column names to arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketspace.functions.skew import explode_shards, assign_shard
from basketspace.sources.workspace import materialize

State = TypeVar("State")
Arrays = Mapping[str, Any]

# Maximum number of partial results merged at each node of a tree aggregation.
FAN_IN = 32


def spread(frame: DataFrame, keys: Sequence[str], tasks_per_core: int = 1) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to use all cores.

    Spark sizes shuffle partitions by bytes, which leaves cores idle when the data is small
    but CPU-intensive to process.
    """
    spark = frame.sparkSession
    min_partitions = tasks_per_core * spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(max(min_partitions, shuffle_partitions), *keys)


def ensure_parallelism(table: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized table by ``key`` if it has fewer partitions than cores."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table
        if table.rdd.getNumPartitions() >= cores
        else table.repartition(cores, key)
    )


def arrays_to_dataframe(spark: SparkSession, arrays: Arrays, schema: str) -> DataFrame:
    """Create a DataFrame from a small, driver-side result."""
    spark_schema, arrow_schema = _parse_schemas(schema)
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


def to_column_dict(rows: pa.Table | pa.RecordBatch) -> dict[str, Any]:
    return dict(zip(rows.column_names, rows.columns))


def schema_ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in frame.dtypes)


def batch_column(
    compute: Callable[..., Arrays], schema: str, *inputs: str | Column
) -> Column:
    """Apply ``compute`` to the ``inputs`` as an Arrow UDF that returns a struct column."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def run(*arrays: pa.Array) -> pa.Array:
        return pa.record_batch(compute(*arrays), schema=arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and run it twice.
    return arrow_udf(run, spark_schema).asNondeterministic()(*inputs)


def map_batches(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterator[Arrays]],
    schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply the generator ``compute`` to each non-empty Arrow batch.

    Batches within a partition are concatenated until they reach ``min_rows``.
    """
    spark_schema, arrow_schema = _parse_schemas(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty = filter(len, batches)
        for batch in non_empty:
            while (
                len(batch) < min_rows
                and (next_batch := next(non_empty, None)) is not None
            ):
                batch = pa.concat_batches([batch, next_batch])
            yield from (
                pa.record_batch(arrays, schema=arrow_schema)
                for arrays in compute(batch)
            )

    return frame.mapInArrow(run, spark_schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Arrays],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group. The caller is responsible for bounding group size."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.table(compute(group), schema=arrow_schema)

    return spread(frame, keys).groupBy(*keys).applyInArrow(run, spark_schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table, pa.Table], Arrays],
    schema: str,
    tasks_per_core: int = 1,
) -> DataFrame:
    """Cogroup two DataFrames and apply ``compute`` for each key present on both sides."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def run(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not len(left_rows) or not len(right_rows):
            return arrow_schema.empty_table()
        return pa.table(compute(left_rows, right_rows), schema=arrow_schema)

    # Both sides often share lineage; toDF assigns new attribute ids to avoid ambiguous columns.
    left_grouped, right_grouped = (
        spread(side.toDF(*side.columns), keys, tasks_per_core).groupBy(*keys)
        for side in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(run, spark_schema)


def apply_group_models(
    rows: DataFrame,
    models: DataFrame,
    sizes: DataFrame,
    row_id: str,
    compute: Callable[[pa.Table, pa.Table], Arrays],
    schema: str,
    rows_per_shard: int = 2048,
) -> DataFrame:
    """Run ``compute(rows, model)`` on each shard of the groups listed in ``sizes``.

    ``sizes`` has two columns: the group key and ``size``. Large groups are split into shards
    and the group's rows in ``models`` are replicated to each shard, so no task has to hold all
    models or an entire group in memory.
    """
    key, size = sizes.columns[0], col("size")
    shard = assign_shard(row_id, size, rows_per_shard)
    all_shards = explode_shards(size, rows_per_shard)
    sharded = rows.join(sizes, key).select(*rows.columns, shard.alias("shard"))
    # An outer join streams the shards, so no task holds all replicas of a large group's model.
    shards = spread(sizes.select(key, all_shards.alias("shard")), [key, "shard"])
    replicated_models = shards.join(models, key, "left")
    return map_cogroups(sharded, replicated_models, [key, "shard"], compute, schema)


def fold_batches(
    table: DataFrame,
    summarize: Callable[[pa.RecordBatch], State],
    combine: Callable[[State, State], State],
) -> State | None:
    """Reduce a materialized table to one small state on the driver, or None if it is empty.

    Partial states are tree-aggregated, ``FAN_IN`` at a time and in a deterministic order.
    """

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = map(summarize, filter(len, batches))
        first = next(states, None)
        if first is not None:
            yield pa.record_batch(
                {"state": [cloudpickle.dumps(reduce(combine, states, first))]}
            )

    def merge_states(states: Sequence[bytes]) -> State:
        return reduce(combine, map(cloudpickle.loads, sorted(states)))

    def merge_branch(group: pa.Table) -> Arrays:
        state = cloudpickle.dumps(merge_states(group["state"].to_pylist()))
        return {"state": [state], "branch": group["branch"][:1]}

    partials = table.mapInArrow(fold_partition, "state binary")
    partials = partials.withColumn("branch", spark_partition_id().cast("bigint"))
    num_branches = table.rdd.getNumPartitions()
    while num_branches > FAN_IN:
        merged = partials.withColumn("branch", floor(col("branch") / FAN_IN))
        partials = map_groups(
            merged, ["branch"], merge_branch, "state binary, branch bigint"
        )
        num_branches = math.ceil(num_branches / FAN_IN)
    states = [bytes(row.state) for row in partials.collect()]
    return merge_states(states) if states else None


def materialize_partitioned(frame: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame with at least one partition per core, for CPU-intensive passes."""
    table = materialize(frame)
    repartitioned = ensure_parallelism(table, key)
    return table if repartitioned is table else materialize(repartitioned)


def _parse_schemas(ddl: str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(ddl)
    return spark_schema, to_arrow_schema(spark_schema)
