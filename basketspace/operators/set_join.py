"""Jaccard similarity self-join over purchase sets, using blocking to avoid a cross join.

Identical sets are deduplicated first. Each distinct set is assigned to a few *cells* (blocking
keys), chosen so that similar sets share one. The number of cells depends only on the set, so
shuffle size is linear in the input. Adjacent cells form a partition, within which a task splits
oversized buckets and compares the sets. No cell is dropped or capped. A hot product's cell is
split by the next shared product; a cell that is still too large is salted into slices, which are
compared pairwise in separate tasks.

Sets are shuffled as product frequency ranks. The size of each set and of the rank lookup is
bounded by the product catalogue.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    size,
    xxhash64,
)

from basketspace.functions.batches import SetBatch, concat_ranges
from basketspace.functions.keys import content_hash
from basketspace.functions.minhash import invert_min_hashes, min_hashes
from basketspace.functions.prefixes import (
    SimilarPairBatches,
    PrefixSearch,
    JaccardThreshold,
    steps,
)
from basketspace.functions.skew import (
    explode_shards,
    can_broadcast,
    assign_shard,
    prepare_for_skew_join,
)
from basketspace.operators.tasks import Arrays, fold_batches, map_batches, spread
from basketspace.sources.workspace import materialize

# Target number of customers with identical sets per shard when expanding customer pairs.
HOSTS_PER_SHARD = 512
# Maximum number of duplicate ids to broadcast; above this, use a shuffle anti join.
SMALL_REPLICATION_LIMIT = 1_000_000
# Target entries per partition; a slice of an oversized partition holds at most twice as many.
ENTRIES_PER_GROUP = 1 << 16
# Slicing replicates sets, so a cell that needs more slices than this is split where possible.
MAX_SLICES = 2
PAIR_CELLS = 1 << 17
# Filtering this many candidate pairs costs about as much as sorting one more entry.
MEETINGS_PER_ENTRY = 4
MAX_KEY_LENGTH = 4
# MinHash LSH false negative probability for a pair exactly at the similarity threshold.
MISS_PROBABILITY = 0.03
BAND_LENGTH = 3
BAND_CELLS = 1 << 17

_ENTRY_SCHEMA = (
    "part int, slices int, buckets binary, set_id bigint, size int, tail binary"
)
_OVERLAP_SCHEMA = "set_a bigint, set_b bigint, sizes bigint, shared bigint"


@dataclass(frozen=True)
class Lookalikes:
    """Similarity join result, stored compactly as pairs of distinct sets.

    ``members`` maps each customer to a ``set_id`` (the smallest ``user_id`` with an identical
    set) and the set's ``size``. ``links`` holds the similar pairs of distinct sets: ``set_a``,
    ``set_b``, ``shared_products`` and ``distance``.
    """

    members: DataFrame
    links: DataFrame

    def customer_pairs(self) -> DataFrame:
        """Return every pair of similar customers, with ``id_a < id_b``.

        Customers with identical sets all pair with each other, so the output is quadratic in the
        size of such a group. The expansion is sharded across tasks; :meth:`edges` avoids it.
        """
        counts = self.members.groupBy("set_id", "size").agg(
            F.count("*").alias("copies")
        )
        self_links = counts.filter(col("copies") > 1).select(
            "set_id", "set_id", col("size").cast("bigint"), lit(0.0)
        )
        counts = counts.select(col("set_id").alias("set_b"), "copies")
        count = col("copies")
        members = self.members.select("user_id", "set_id")
        right = members.toDF("b", "set_b").join(counts, "set_b")
        right = right.select(
            "b", "set_b", assign_shard("b", count, HOSTS_PER_SHARD).alias("shard")
        )
        # A task buffers the entire fan-out of a row, so repartition after each expansion.
        links = self.links.union(self_links).join(counts, "set_b")
        left = spread(members.toDF("a", "set_a").join(links, "set_a"), ["a", "set_b"])
        sharded = left.withColumn("shard", explode_shards(count, HOSTS_PER_SHARD))
        return (
            spread(sharded, ["set_b", "shard"])
            .join(right, ["set_b", "shard"])
            .filter((col("set_a") != col("set_b")) | (col("a") < col("b")))
            .select(
                least("a", "b").alias("id_a"),
                greatest("a", "b").alias("id_b"),
                "shared_products",
                "distance",
            )
        )

    def edges(self) -> DataFrame:
        """Return edges ``a``, ``b`` with the same connected components as the full pair list."""
        duplicates = self.members.filter(col("user_id") != col("set_id"))
        edges = duplicates.select("user_id", "set_id").union(
            self.links.select("set_a", "set_b")
        )
        return edges.toDF("a", "b")


def exact_lookalikes(
    sets: DataFrame, similarity: float, min_size: int, list_everyone: bool = False
) -> Lookalikes:
    """Find all similar pairs among sets with at least ``min_size`` products.

    If ``list_everyone`` is set, smaller sets are included in ``members`` but have no links.
    """
    sets = sets if list_everyone else sets.filter(size("items") >= min_size)
    return _search(
        sets,
        min_size,
        lambda s: _PrefixBlocking(s, JaccardThreshold(similarity, min_size)),
    )


def approximate_lookalikes(
    sets: DataFrame, similarity: float, min_size: int, seed: int
) -> Lookalikes:
    """Find similar pairs with MinHash LSH. May miss a few, but returns no false positives."""
    sets = sets.filter(size("items") >= min_size)
    return _search(
        sets,
        min_size,
        lambda s: _MinHashBlocking(s, JaccardThreshold(similarity, min_size), seed),
    )


def _search(
    sets: DataFrame,
    min_size: int,
    make_strategy: Callable[[DataFrame], _BlockingStrategy],
) -> Lookalikes:
    """Deduplicate the materialized ``sets`` and find similar pairs among the distinct ones.

    Duplicates are detected by content hash, which avoids shuffling the item arrays for that step.
    """
    keyed = sets.select(
        "user_id", size("items").alias("size"), content_hash("items").alias("key")
    )
    set_ids = prepare_for_skew_join(
        keyed.groupBy("key").agg(F.min("user_id").alias("set_id"))
    )
    members = materialize(
        keyed.join(set_ids, "key").select("user_id", "set_id", "size")
    )
    is_duplicate = (col("user_id") != col("set_id")) & (col("size") >= min_size)
    duplicate_ids = members.filter(is_duplicate).select(col("user_id").alias("set_id"))
    eligible = sets.filter(size("items") >= min_size).selectExpr(
        "user_id as set_id", "items"
    )
    if can_broadcast(duplicate_ids, SMALL_REPLICATION_LIMIT):
        distinct = eligible.join(broadcast(duplicate_ids), "set_id", "left_anti")
    else:
        distinct = materialize(eligible.join(duplicate_ids, "set_id", "left_anti"))
    return Lookalikes(members, _find_similar_pairs(distinct, make_strategy(distinct)))


class _BlockingStrategy(ABC):
    """Assigns sets to cells (``cells`` in total) and searches a range of cells for pairs."""

    cells: int

    def __init__(self, sets: DataFrame, threshold: JaccardThreshold):
        item_counts = (
            sets.select(explode("items").alias("item")).groupBy("item").count()
        )
        item_counts = item_counts.withColumn("hash", xxhash64("item")).toArrow()
        by_count = item_counts.sort_by([("count", "ascending"), ("item", "ascending")])
        self.products = by_count["item"].to_numpy()
        self.threshold = threshold
        self.buyers = by_count["count"].to_numpy()
        self.hashes = by_count["hash"].to_numpy()
        self.rank_type = np.min_scalar_type(len(self.products))

    def ranked(self, batch: pa.RecordBatch) -> SetBatch:
        """Encode each set as sorted product frequency ranks, where 0 is the rarest product."""
        sets = SetBatch.from_arrow(batch["items"])
        ranks = pc.index_in(sets.items, pa.array(self.products)).to_numpy()
        shifts = sets.owners * len(self.products)
        return SetBatch(
            sets.offsets, (np.sort(shifts + ranks) - shifts).astype(self.rank_type)
        )

    def divide(self, crowded: np.ndarray) -> bool:
        """Split the skewed cells flagged in ``crowded`` and return whether any were split."""
        return False

    @abstractmethod
    def enter(self, batch: pa.RecordBatch, sets: SetBatch) -> np.ndarray:
        """Return the row, cell, bucket and skippable prefix length of each blocking entry."""

    @abstractmethod
    def search(
        self, search: PrefixSearch, buckets: np.ndarray, end: int
    ) -> SimilarPairBatches:
        """Find the similar pairs in a partition whose cell ids are below ``end``."""


class _PrefixBlocking(_BlockingStrategy):
    """Exact prefix filtering: one cell per product that could be a pair's rarest shared product.

    A hot product's cell is split into one cell per possible next shared product. These pair cells
    are numbered after all single-product cells.
    """

    def __init__(self, sets: DataFrame, threshold: JaccardThreshold):
        super().__init__(sets, threshold)
        self.cells, self.divided = len(self.products), np.zeros(
            len(self.products), bool
        )

    def divide(self, crowded: np.ndarray) -> bool:
        if not crowded.any() or self.threshold.needed(2 * self.threshold.min_size) < 2:
            return False
        self.cells, self.divided = len(self.products) + PAIR_CELLS, crowded
        return True

    def enter(self, batch: pa.RecordBatch, sets: SetBatch) -> np.ndarray:
        prefix_lengths = self.threshold.prefix(sets.sizes)
        positions = concat_ranges(sets.offsets[:-1], prefix_lengths)
        is_split = self.divided[sets.items[positions]]
        single_pos = positions[~is_split]
        pos_a = positions[is_split]
        pair_counts = (sets.offsets[:-1] + prefix_lengths)[sets.owners[pos_a]] - pos_a
        pos_a, pos_b = np.repeat(pos_a, pair_counts), concat_ranges(
            pos_a + 1, pair_counts
        )
        pair_cells = (
            sets.items[pos_a].astype(np.int64) * 81_007 + sets.items[pos_b]
        ) % PAIR_CELLS
        positions = np.append(single_pos, pos_a)
        rows = sets.owners[positions]
        cells = np.append(sets.items[single_pos], len(self.products) + pair_cells)
        return np.stack(
            [rows, cells, np.zeros_like(rows), positions - sets.offsets[rows]]
        )

    def search(
        self, search: PrefixSearch, buckets: np.ndarray, end: int
    ) -> SimilarPairBatches:
        return search.starting_below(end)


class _MinHashBlocking(_BlockingStrategy):
    """MinHash LSH: one bucket per band, in the cell of the band's rarest min-hashed product.

    Sets that match on a band also share that product. Many bands of a set map to the same product,
    so they share one copy of the set. Bands of only hot products are hashed into additional cells.
    """

    def __init__(self, sets: DataFrame, threshold: JaccardThreshold, seed: int):
        super().__init__(sets, threshold)
        p_match = min(threshold.similarity**BAND_LENGTH, 0.999)
        self.bands = math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-p_match))
        self.seed = seed
        self.first_best_seller = int(np.searchsorted(self.buyers, ENTRIES_PER_GROUP))
        self.cells = self.first_best_seller + BAND_CELLS

    def enter(self, batch: pa.RecordBatch, sets: SetBatch) -> np.ndarray:
        hashes = SetBatch(sets.offsets, self.hashes[sets.items])
        signatures = min_hashes(hashes, self.bands * BAND_LENGTH, self.seed)
        keys = signatures.reshape(-1, BAND_LENGTH).sum(axis=1).view(np.int64)
        rows = np.repeat(np.arange(len(sets)), self.bands)
        buckets = (keys >> 24).astype(np.int32)
        item_hashes = invert_min_hashes(signatures, self.seed).ravel()
        ranks = pc.index_in(item_hashes, pa.array(self.hashes)).to_numpy()
        min_ranks = ranks.reshape(-1, BAND_LENGTH).min(axis=1)
        limit = self.first_best_seller
        cells = np.where(min_ranks < limit, min_ranks, limit + keys % BAND_CELLS)
        return np.stack([rows, cells, buckets, np.zeros_like(rows)])

    def search(
        self, search: PrefixSearch, buckets: np.ndarray, end: int
    ) -> SimilarPairBatches:
        return search.within(buckets)


def _find_similar_pairs(sets: DataFrame, routing: _BlockingStrategy) -> DataFrame:
    """Find similar pairs that share a cell and bucket among the materialized distinct ``sets``."""
    search_params = MAX_KEY_LENGTH, MEETINGS_PER_ENTRY
    ends, slices = _plan_partitions(sets, routing)

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.concat_batches(list(batches))
        group = group.sort_by([("size", "ascending"), ("set_id", "ascending")])
        buckets = _unpack(group["buckets"], np.dtype(np.int32))
        group = group.drop_columns("buckets").take(buckets.owners)
        ids = group["set_id"].to_numpy()
        sizes = group["size"].to_numpy().astype(np.int64)
        suffixes = _unpack(group["tail"], routing.rank_type)
        search = PrefixSearch(suffixes, sizes, routing.threshold, *search_params)
        end = ends[group["part"][0].as_py()]
        for a, b, overlap in routing.search(search, buckets.items, end):
            pairs = {"set_a": ids[a], "set_b": ids[b]}
            yield pa.record_batch(
                pairs | {"sizes": sizes[a] + sizes[b], "shared": overlap}
            )

    keys = ["part", "slices"]
    overlap = F.max("shared")
    groups = spread(_entries(sets, routing, ends, slices), keys).groupBy(*keys)
    # Take the max: the partition of a pair's rarest shared product counts the full overlap,
    # while others may undercount.
    return (
        groups.applyInArrow(compare_sets, _OVERLAP_SCHEMA)
        .groupBy("set_a", "set_b")
        .agg(overlap, 1 - overlap / (F.max("sizes") - overlap))
        .toDF("set_a", "set_b", "shared_products", "distance")
    )


def _plan_partitions(
    sets: DataFrame, routing: _BlockingStrategy
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition cells by entry count; return each partition's end and slice count."""

    def count_entries(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            routing.enter(batch, routing.ranked(batch))[1], minlength=routing.cells
        )

    cell_sizes = fold_batches(sets, count_entries, np.add)
    cell_sizes = np.zeros(1, np.int64) if cell_sizes is None else cell_sizes
    if routing.divide(cell_sizes >= 2 * ENTRIES_PER_GROUP * MAX_SLICES):
        cell_sizes = fold_batches(sets, count_entries, np.add)
    starts = [part.start for part in steps(cell_sizes, ENTRIES_PER_GROUP)]
    slices = np.add.reduceat(cell_sizes, starts) // (2 * ENTRIES_PER_GROUP) + 1
    return np.array([*starts[1:], len(cell_sizes)]), slices


def _entries(
    sets: DataFrame, routing: _BlockingStrategy, ends: np.ndarray, slices: np.ndarray
) -> DataFrame:
    """Emit each set with its buckets, once per partition and slice pair that it belongs to."""

    def emit_entries(batch: pa.RecordBatch) -> Iterator[Arrays]:
        ranked = routing.ranked(batch)
        ids = batch["set_id"].to_numpy()
        entries = routing.enter(batch, ranked)
        entries[1] = np.searchsorted(ends, entries[1], side="right")
        # Deduplicate by (set, partition, bucket), keeping the longest suffix, which covers the rest.
        order = np.lexsort(
            ((entries[2] << 32) + entries[3], (entries[0] << 32) + entries[1])
        )
        entries = entries[:, order]
        entries = entries[:, np.diff(entries[:3], prepend=-1).any(axis=0)]
        starts = np.flatnonzero(np.diff(entries[:2], prepend=-1).any(axis=0))
        buckets = SetBatch(
            np.append(starts, entries.shape[1]), entries[2].astype(np.int32)
        )
        entries = entries[:, starts]
        entries[2] = np.arange(len(starts))
        fan_out = slices[entries[1]]
        for chunk in steps(fan_out * ranked.sizes[entries[0]]):
            rows, parts, bucket_rows, skipped = np.repeat(
                entries[:, chunk], fan_out[chunk], axis=1
            )
            bucket_lists = buckets[bucket_rows]
            slice_a = batch["lot"].to_numpy()[rows] % slices[parts]
            slice_b = concat_ranges(np.zeros_like(fan_out[chunk]), fan_out[chunk])
            lengths = ranked.sizes[rows] - skipped
            suffixes = ranked.items[
                concat_ranges(ranked.offsets[rows] + skipped, lengths)
            ]
            yield {
                "part": parts,
                "slices": np.minimum(slice_a, slice_b) * slices[parts]
                + np.maximum(slice_a, slice_b),
                "buckets": _pack(bucket_lists.items, bucket_lists.sizes),
                "set_id": ids[rows],
                "size": ranked.sizes[rows],
                "tail": _pack(suffixes, lengths),
            }

    return map_batches(
        sets.withColumn("lot", xxhash64("set_id")), emit_entries, _ENTRY_SCHEMA
    )


def _pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack(packed: pa.Array, dtype: np.dtype) -> SetBatch:
    """Decode the output of :func:`_pack`. The array must not be a slice of another array."""
    offsets = (
        np.append(0, np.cumsum(pc.binary_length(packed).to_numpy())) // dtype.itemsize
    )
    values = np.frombuffer(packed.buffers()[2], dtype, offsets[-1])
    return SetBatch(offsets, values.astype(np.int64))
