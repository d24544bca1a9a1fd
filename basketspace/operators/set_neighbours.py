"""Approximate nearest neighbours of every purchase set by Jaccard distance.

Customers are sorted by a short MinHash signature, which puts similar sets close together as in
an LSH forest (Bawa, Condie and Ganesan 2005). The sorted rows are split into equal-sized blocks
and each block is searched exactly. Block size does not depend on the data distribution, so
neither hot products nor duplicate sets cause task skew. More orderings are added until the
results reach the target quality, measured against an exact search for a sample of customers.
"""

from __future__ import annotations

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    posexplode,
    transform,
    xxhash64,
)

from basketspace.functions.batches import SetBatch, to_list_array
from basketspace.functions.columns import round_for_comparison, total
from basketspace.functions.metrics import SetMetric, top_k_smallest_indices
from basketspace.functions.minhash import min_hashes
from basketspace.operators.anchors import find_anchor_neighbours
from basketspace.operators.ranking import top_per_group, with_running_total
from basketspace.operators.sampling import draw
from basketspace.operators.tasks import Arrays, batch_column, map_groups
from basketspace.session import run_concurrently
from basketspace.sources.workspace import materialize

log = logging.getLogger(__name__)

BLOCK_SIZE = 1024
SIGNATURE_LENGTH = 4
ORDERINGS_PER_WAVE = 3
MAX_WAVES = 200
PROBE_COUNT = 250

_JACCARD = SetMetric("jaccard")


def approximate_neighbours(
    sets: DataFrame, count: int, quality: float, seed: int
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each customer, excluding self-matches.

    ``sets`` must be materialized. Reported distances are exact. ``quality`` is the minimum ratio
    of the results' total similarity to that of the true neighbours, over the sampled customers.
    """
    size = sets.count()
    if size <= BLOCK_SIZE:
        return _top_k_neighbours(
            _search_blocks(sets.withColumn("block", lit("all")), count), count
        )

    sample = materialize(draw(sets.select("user_id"), PROBE_COUNT, seed))
    exact_score, neighbours = run_concurrently(
        sets.sparkSession,
        lambda: _total_similarity(
            find_anchor_neighbours(sets, sample, [_JACCARD], count)
        ),
        lambda: materialize(
            _top_k_neighbours(
                _search_blocks(_assign_blocks(sets, size, seed), count), count
            )
        ),
    )
    for iteration in range(1, MAX_WAVES):
        score = _total_similarity(neighbours.join(sample, "user_id", "left_semi"))
        log.info(
            "wave %d: similarity %.1f of an attainable %.1f",
            iteration,
            score,
            exact_score,
        )
        if score >= quality * exact_score:
            return neighbours
        candidates = _search_blocks(_assign_blocks(sets, size, seed + iteration), count)
        neighbours = materialize(
            _top_k_neighbours(
                neighbours.drop("neighbour_rank").unionByName(candidates), count
            )
        )
    raise RuntimeError(
        f"the neighbours did not reach quality {quality} in {MAX_WAVES} waves"
    )


def _assign_blocks(sets: DataFrame, size: int, seed: int) -> DataFrame:
    """Assign each set to one ``block`` per MinHash ordering, for a single iteration."""

    def compute_signatures(hashed_items: pa.Array) -> Arrays:
        hashed_sets = SetBatch.from_arrow(hashed_items)
        values = min_hashes(hashed_sets, ORDERINGS_PER_WAVE * SIGNATURE_LENGTH, seed)
        # Pack the low 16 bits of four values into one int64 that acts as a composite sort key.
        return {"signatures": to_list_array(values.astype(np.uint16).view(np.int64))}

    hashed_items = transform("items", lambda item: xxhash64(item))
    signatures = sets.select(
        "user_id",
        batch_column(
            compute_signatures, "signatures array<bigint>", hashed_items
        ).alias("signed"),
    ).select("user_id", posexplode("signed.signatures").alias("ordering", "signature"))
    ranked = with_running_total(
        signatures, ["ordering"], ["signature", "user_id"], lit(1)
    )
    block_index = expr(f"before * {math.ceil(size / BLOCK_SIZE)} div whole")
    blocks = ranked.select(
        "user_id", concat_ws("/", "ordering", block_index).alias("block")
    )
    return blocks.join(sets, "user_id")


def _search_blocks(blocks: DataFrame, count: int) -> DataFrame:
    schema = "user_id bigint, neighbour_id bigint, distance double"
    return map_groups(blocks, ["block"], partial(_search_block, count=count), schema)


def _search_block(block: pa.Table, count: int) -> Arrays:
    block = block.sort_by("user_id")
    ids = block["user_id"].to_numpy()
    sets = SetBatch.from_arrow(block["items"])
    tile_results = []
    for distances in _JACCARD.tiled(sets, sets):
        nearest = top_k_smallest_indices(distances, count + 1)
        tile_results.append((nearest, np.take_along_axis(distances, nearest, axis=1)))
    nearest, distances = map(np.concatenate, zip(*tile_results))
    non_self = np.nonzero(nearest != np.arange(len(ids))[:, None])
    return {
        "user_id": ids[non_self[0]],
        "neighbour_id": ids[nearest[non_self]],
        "distance": distances[non_self],
    }


def _top_k_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    """Deduplicate each customer's candidates (a few dozen at most); keep the nearest ``count``."""
    distinct = candidates.repartition("user_id").dropDuplicates(
        ["user_id", "neighbour_id"]
    )
    order = [round_for_comparison("distance"), "neighbour_id"]
    ranked = top_per_group(distinct, ["user_id"], order, count, "neighbour_rank")
    return ranked.select("user_id", "neighbour_rank", "neighbour_id", "distance")


def _total_similarity(neighbours: DataFrame) -> float:
    return neighbours.agg(total(1 - col("distance"))).first()[0]
