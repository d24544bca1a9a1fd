"""Exact top-k inner product search using No Random Access (NRA; Fagin, Lotem and Naor 2003).

Each shard of vectors is indexed as one sorted list per dimension. A query scans each list in
descending order of score contribution. Any unseen value lies between the last value read and the
end of the list, which gives lower and upper bounds on every score. The scan stops once no vector
outside the k highest lower bounds can qualify, and exact scores are computed only for those k.

Spark cogroups query blocks with vector shards and merges the per-shard results, so neither side is
broadcast or collected. Queries in a block share a single scan of each list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    transform,
)

from basketspace.functions.skew import explode_shards, assign_shard
from basketspace.llm.corpus import disable_huge_pages
from basketspace.llm.words import owners, concat_ranges
from basketspace.operators.tasks import Arrays, map_cogroups
from basketspace.sources.workspace import materialize

QUANTIZATION_SCALE = 64
ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 4096
QUERIES_PER_STEP = 128
# Fractions of each list at which the stopping condition is checked.
SCAN_DEPTHS = (1 / 8, 1 / 2, 7 / 8, 1)
HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x) and materialize ``vec_id`` and ``vector``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the squared
    norm would overflow 64 bits. Rows are deduplicated by id, keeping the smallest vector.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    scaled_df = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("scaled")
    )
    # Null, NaN and infinite components all fail this comparison.
    fits_int64 = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x) < 9e18
    vector = transform("scaled", lambda x: floor(x)).alias("vector")
    valid_df = scaled_df.filter(col("vec_id").isNotNull() & fits_int64).select(
        "vec_id", vector
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top k.

    Both DataFrames must be in the format returned by :func:`quantize`. Self-matches are excluded
    by id, and all other vectors are returned if there are at most k. Ties are broken by ascending
    id. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shard_spec = lit(max(vectors.count(), 1)), rows_per_shard
    block_spec = lit(max(queries.count(), 1)), queries_per_block
    query_df = queries.select(
        "vec_id",
        "vector",
        assign_shard("vec_id", *block_spec),
        explode_shards(*shard_spec),
    )
    vector_df = vectors.select(
        "vec_id",
        "vector",
        explode_shards(*block_spec),
        assign_shard("vec_id", *shard_spec),
    )
    query_df, vector_df = (
        df.toDF("vec_id", "vector", "block", "shard") for df in (query_df, vector_df)
    )
    hits = map_cogroups(
        query_df, vector_df, ["block", "shard"], partial(_search_shard, k), HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(k: int, asked: pa.Table, stored: pa.Table) -> Arrays:
    disable_huge_pages()
    stored = stored.sort_by("vec_id")
    query_ids = asked["vec_id"].to_numpy()
    vec_ids = stored["vec_id"].to_numpy()
    queries, vectors = _to_padded_matrices(asked, stored)
    # Fetch one extra result, since a query may match itself.
    top_rows, _ = find_top_k_rows(queries, vectors, min(k + 1, len(vec_ids)))
    scores = np.column_stack(
        [(queries * vectors[rows]).sum(axis=1) for rows in top_rows.T]
    )
    query_idx, hit_idx = np.nonzero(vec_ids[top_rows] != query_ids[:, None])
    return {
        "query_id": query_ids[query_idx],
        "vec_id": vec_ids[top_rows[query_idx, hit_idx]],
        "score": scores[query_idx, hit_idx],
    }


def _to_padded_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    """Yield each table's vectors as matrix rows, zero-padded to a common width."""
    vector_columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in vector_columns]
    for vectors, counts in zip(vector_columns, lengths):
        matrix = np.zeros(
            (len(vectors), np.concatenate(lengths).max(initial=1)), np.int64
        )
        matrix[owners(counts), concat_ranges(0, counts)] = vectors.flatten().to_numpy()
        yield matrix


def find_top_k_rows(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's unordered top-k row indices and scan depth; lower indices win ties."""
    dtype = _select_exact_dtype(queries, vectors)
    # A negative weight needs an ascending scan, so treat it as a positive weight on the negated list.
    weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]).astype(dtype)
    sorted_lists = _SortedLists(np.vstack([vectors.T, -vectors.T]).astype(dtype))
    top_rows = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for depth in np.unique(np.ceil(np.multiply(SCAN_DEPTHS, len(vectors))).astype(int)):
        lower, upper = sorted_lists.read_to(depth)
        pending = np.flatnonzero(depths == 0)
        for start in range(0, len(pending), QUERIES_PER_STEP):
            batch = pending[start : start + QUERIES_PER_STEP]
            resolved, rows = _find_resolved_queries(
                weights[batch] @ lower, weights[batch] @ upper, k
            )
            top_rows[batch[resolved]], depths[batch[resolved]] = rows, depth
        if depths.all():
            break
    return top_rows, depths


def _find_resolved_queries(
    lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries whose bounds already determine the top k, along with those k rows."""
    threshold = np.partition(lower, -k, axis=1)[:, -k, None]
    candidates = np.flatnonzero(np.count_nonzero(upper > threshold, axis=1) <= k)
    lower = lower[candidates]
    upper = upper[candidates]
    threshold = threshold[candidates]
    above = lower > threshold
    tied = lower == threshold
    # Up to the last tied row needed to fill the top k, matching the threshold is enough to qualify.
    wins_ties = np.cumsum(tied, axis=1, dtype=np.int32) - tied < k - above.sum(
        1, keepdims=True
    )
    in_top_k = above | tied & wins_ties
    can_qualify = ~in_top_k & ((upper > threshold) | (upper == threshold) & wins_ties)
    is_resolved = ~can_qualify.any(axis=1)
    return candidates[is_resolved], np.nonzero(in_top_k[is_resolved])[1].reshape(-1, k)


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents all score bounds exactly."""
    max_score = np.abs(queries).sum(axis=1, dtype=float).max() * np.abs(vectors).max()
    return (
        np.float32 if max_score < 2**24 else np.float64 if max_score < 2**53 else object
    )


class _SortedLists:
    """Per-dimension lists with one value per row, scanned in descending order."""

    def __init__(self, values: np.ndarray):
        self._rows = np.argsort(-values, axis=1)
        self._values = np.take_along_axis(values, self._rows, axis=1)
        self._least = np.repeat(self._values[:, -1:], values.shape[1], axis=1)
        self._depth = 0

    def read_to(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Advance the scan to ``depth`` and return each row's lower and upper bound per list."""
        new_range = slice(self._depth, depth)
        np.put_along_axis(
            self._least, self._rows[:, new_range], self._values[:, new_range], axis=1
        )
        self._depth = depth
        return self._least, np.maximum(self._least, self._values[:, depth - 1, None])
