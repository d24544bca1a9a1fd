"""Per-group moments, fingerprints and correlations of vectors.

To scale with both the number and the size of groups, each group is aggregated per shard and the
partial aggregates are tree-merged without being collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from basketspace.functions.batches import to_matrix
from basketspace.functions.moments import (
    MOMENTS_SCHEMA,
    Moments,
    moments_from_arrow,
    moments_to_arrays,
)
from basketspace.operators.advice import FINGERPRINT_SCHEMA
from basketspace.operators.tasks import (
    FAN_IN,
    Arrays,
    map_batches,
    map_groups,
    assign_shard,
)

ROWS_PER_SHARD = 8192


def group_moments(
    vectors_df: DataFrame, keys: Sequence[str], id_col: str, max_group_size: int
) -> DataFrame:
    """Compute one row of moments per group.

    Each row of ``vectors_df`` has a ``vec`` and a ``size``, an upper bound on its group's row
    count. ``max_group_size`` bounds all group sizes and sets the depth of the merge tree.
    """

    def aggregate_shard(shard: pa.Table) -> Arrays:
        moments = Moments.of(to_matrix(shard.sort_by(id_col)["vec"]))
        return {**_first_row(shard, [*keys, "shard"]), **moments_to_arrays([moments])}

    shard_id = assign_shard(id_col, col("size"), ROWS_PER_SHARD).alias("shard")
    sharded_df = vectors_df.select(*keys, shard_id, id_col, "vec")
    schema = _build_keyed_schema(sharded_df, [*keys, "shard"], MOMENTS_SCHEMA)
    partials_df = map_groups(sharded_df, [*keys, "shard"], aggregate_shard, schema)
    num_shards = math.ceil(max_group_size / ROWS_PER_SHARD)
    while num_shards > 1:
        regrouped_df = partials_df.withColumn("shard", floor(col("shard") / FAN_IN))
        partials_df = merge_moments(regrouped_df, [*keys, "shard"])
        num_shards = math.ceil(num_shards / FAN_IN)
    return partials_df.drop("shard")


def merge_moments(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments by key, sorted by mean for determinism. Expects few rows per key."""

    def merge_group(group: pa.Table) -> Arrays:
        parts = sorted(moments_from_arrow(group), key=lambda part: part.mean.tobytes())
        return {
            **_first_row(group, keys),
            **moments_to_arrays([reduce(Moments.merge, parts)]),
        }

    return map_groups(
        partials_df,
        keys,
        merge_group,
        _build_keyed_schema(partials_df, keys, MOMENTS_SCHEMA),
    )


def fingerprints(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's fingerprint, the summary statistics used to choose a metric."""

    def compute_fingerprints(batch: pa.RecordBatch) -> Iterator[Arrays]:
        rows = [moments.fingerprint() for moments in moments_from_arrow(batch)]
        statistics = {name: [row[name] for row in rows] for name in rows[0]}
        yield {key: batch[key] for key in keys} | statistics

    return map_batches(
        moments_df,
        compute_fingerprints,
        _build_keyed_schema(moments_df, keys, FINGERPRINT_SCHEMA),
    )


def correlations(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations of each group's non-constant dimensions, numbered from 1."""

    def compute_correlations(batch: pa.RecordBatch) -> Iterator[Arrays]:
        for row_idx, moments in enumerate(moments_from_arrow(batch)):
            a, b = moments.varying_pairs()
            columns = {
                "dim_a": a + 1,
                "dim_b": b + 1,
                "correlation": moments.correlation()[a, b],
            }
            yield {
                key: pa.repeat(batch[key][row_idx], len(a)) for key in keys
            } | columns

    schema = _build_keyed_schema(
        moments_df, keys, "dim_a int, dim_b int, correlation double"
    )
    return map_batches(moments_df, compute_correlations, schema)


def _first_row(table: pa.Table, columns: Sequence[str]) -> Arrays:
    return {name: table[name][:1] for name in columns}


def _build_keyed_schema(df: DataFrame, keys: Sequence[str], value_schema: str) -> str:
    types = dict(df.dtypes)
    return ", ".join([*(f"{key} {types[key]}" for key in keys), value_schema])
