"""Find similar pairs within a bounded group of sets using prefix filtering.

With products sorted by ascending frequency, a minimum overlap bounds the position of the next
shared product in each set (Bayardo, Ma and Srikant 2007). A large bucket can therefore be split
by each possible next shared product without losing any similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from basketspace.functions.batches import SetBatch, find_in_sorted, concat_ranges

BITMAP_WORDS = 4
# Number of entries, candidate pairs or products expanded per batch.
BATCH_SIZE = 1 << 17
# Prevents floating-point error in threshold * size from shifting an integer bound.
EPSILON = 1e-9

SimilarPairBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class BucketEntries(NamedTuple):
    """Assignments of sets to buckets. The next shared product is in ``items[start:stop]``.

    ``key`` is ``2 * bucket`` for an *index* entry and ``2 * bucket + 1`` for a *probe* entry.
    Each probe is compared with the smaller indexed sets in its bucket.
    """

    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def take(self, indices: np.ndarray) -> BucketEntries:
        return BucketEntries(*(column[indices] for column in self))

    def buckets(self) -> np.ndarray:
        """Return the offset, index count and probe count of each bucket with candidate pairs."""
        offsets = np.flatnonzero(np.diff(self.key >> 1, prepend=-1))
        n_probes = np.add.reduceat(self.key & 1, offsets)
        n_indexed = np.diff(offsets, append=len(self.key)) - n_probes
        has_distinct = np.minimum.reduceat(self.row, offsets) < np.maximum.reduceat(
            self.row, offsets
        )
        return np.stack([offsets, n_indexed, n_probes])[
            :, has_distinct & (n_indexed > 0) & (n_probes > 0)
        ]


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard ``similarity`` for sets of at least ``min_size`` products."""

    similarity: float
    min_size: int

    def needed(self, size_sums: np.ndarray) -> np.ndarray:
        overlap_ratio = self.similarity / (1 + self.similarity)
        return np.maximum(np.ceil(overlap_ratio * size_sums - EPSILON), 1).astype(
            np.int64
        )

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.ceil(self.similarity * sizes - EPSILON), self.min_size
        ).astype(np.int64)

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the length of the prefix that must hold the first product shared with a match."""
        return sizes - self.needed(sizes + self.smallest_partner(sizes)) + 1

    def size_class(self, sizes: np.ndarray) -> np.ndarray:
        """Return each size's class ``c``, covering ``[min_size * 2**c, min_size * 2**(c + 1))``."""
        return np.frexp(sizes // self.min_size)[1].astype(np.int64) - 1


@dataclass(frozen=True, eq=False)
class PrefixSearch:
    """A similarity search over sets sorted by ascending ``sizes``.

    ``tails`` holds a suffix of each set as ascending product ranks. Any omitted leading products
    are treated as not shared.
    """

    tails: SetBatch
    sizes: np.ndarray
    threshold: JaccardThreshold
    max_key_length: int
    meetings_per_entry: float

    def within(self, bucket_ids: np.ndarray) -> SimilarPairBatches:
        """Return the rows and overlap of all similar pairs within each bucket; pairs may repeat."""
        entries = self._enter(np.unique(bucket_ids, return_inverse=True)[1])
        return self._search(entries, entries.buckets(), 0)

    def starting_below(self, rank: int) -> SimilarPairBatches:
        """Like :meth:`within`, for similar pairs whose first shared product is below ``rank``."""
        entries = self._enter(np.zeros(len(self.sizes), np.int64))
        n_below = np.bincount(
            self.tails.owners[self.tails.items < rank], minlength=len(self.sizes)
        )
        fanout = np.minimum(entries.stop - entries.start, n_below[entries.row])
        entries = self._lengthen(entries, fanout)
        return self._search(entries, entries.buckets(), 1)

    def _enter(self, bucket_ids: np.ndarray) -> BucketEntries:
        """Index each set in its own size class and add probes in the classes of smaller matches."""
        threshold = self.threshold
        sizes = self.sizes
        rows = np.arange(len(self.sizes))
        min_sizes = threshold.smallest_partner(sizes)
        own_class = threshold.size_class(sizes)
        min_class = threshold.size_class(min_sizes)
        probe_rows = np.repeat(rows, own_class - min_class + 1)
        probe_classes = concat_ranges(min_class, own_class - min_class + 1)
        match_sizes = np.append(
            sizes,
            np.maximum(min_sizes[probe_rows], threshold.min_size << probe_classes),
        )
        rows = np.append(rows, probe_rows)
        classes = np.append(own_class, probe_classes)
        keys = 2 * (bucket_ids[rows] * (own_class.max() + 1) + classes) + (
            np.arange(len(rows)) >= len(own_class)
        )
        stops = (
            self.tails.offsets[rows + 1]
            - threshold.needed(sizes[rows] + match_sizes)
            + 1
        )
        entries = BucketEntries(keys, rows, self.tails.offsets[rows], stops).take(
            np.argsort(keys)
        )
        return entries.take(entries.start < entries.stop)

    def _lengthen(self, entries: BucketEntries, fanout: np.ndarray) -> BucketEntries:
        """Renumber the sorted buckets from 0, then extend each key with its set's next products."""
        bucket_ids = np.cumsum(np.diff(entries.key >> 1, prepend=-1) > 0) - 1
        positions = concat_ranges(entries.start, fanout)
        keys = np.repeat(2 * self._ranks * bucket_ids + (entries.key & 1), fanout)
        keys += 2 * self.tails.items[positions]
        rows = np.repeat(entries.row, fanout)
        stops = np.repeat(entries.stop + 1, fanout)
        return BucketEntries(keys, rows, positions + 1, stops).take(np.argsort(keys))

    def _search(
        self, entries: BucketEntries, buckets: np.ndarray, depth: int
    ) -> SimilarPairBatches:
        offsets, n_indexed, n_probes = buckets
        cum_fanout = np.append(0, np.cumsum(entries.stop - entries.start))
        fanout = cum_fanout[offsets + n_indexed + n_probes] - cum_fanout[offsets]
        n_pairs = n_indexed * n_probes
        max_depth = min(
            self.max_key_length, self.threshold.needed(2 * self.threshold.min_size)
        )
        should_split = (n_pairs > self.meetings_per_entry * fanout) & (
            depth < max_depth
        )
        large_buckets = np.flatnonzero(should_split)
        for batch in steps(fanout[large_buckets]):
            bucket_ids = large_buckets[batch]
            extended = entries.take(
                concat_ranges(
                    offsets[bucket_ids], n_indexed[bucket_ids] + n_probes[bucket_ids]
                )
            )
            extended = self._lengthen(extended, extended.stop - extended.start)
            children = extended.buckets()
            parents = extended.key[children[0]] // (2 * self._ranks)
            # Split only if it reduces comparisons: near duplicates recur in every child bucket.
            should_split[bucket_ids] = (
                np.bincount(parents, children[1] * children[2], len(bucket_ids))
                < n_pairs[bucket_ids]
            )
            yield from self._search(
                extended, children[:, should_split[bucket_ids][parents]], depth + 1
            )
        offsets, n_indexed, n_probes = buckets[:, ~should_split]
        probe_rows = entries.row[concat_ranges(offsets + n_indexed, n_probes)]
        offsets = np.repeat(offsets, n_probes)
        n_indexed = np.repeat(n_indexed, n_probes)
        for batch in steps(n_indexed):
            a = entries.row[concat_ranges(offsets[batch], n_indexed[batch])]
            b = np.repeat(probe_rows[batch], n_indexed[batch])
            in_order = np.flatnonzero(a < b)
            yield from self._compare(a[in_order], b[in_order])

    def _compare(self, a: np.ndarray, b: np.ndarray) -> SimilarPairBatches:
        """Apply the bitmap filter (Sandes, Teodoro and Melo 2020), then verify exact overlaps."""
        suffixes = self.tails
        min_overlap = self.threshold.needed(self.sizes[a] + self.sizes[b])
        slack = suffixes.sizes[a] + suffixes.sizes[b] - 2 * min_overlap
        for word in self._bitmaps:
            slack -= np.bitwise_count(word[a] ^ word[b])
            remaining = np.flatnonzero(slack >= 0)
            a = a[remaining]
            b = b[remaining]
            slack = slack[remaining]
        pairs = np.stack(np.divmod(np.unique(a * len(suffixes) + b), len(suffixes)))
        for batch in steps(suffixes.sizes[pairs[0]]):
            a, b = pairs[:, batch]
            left_sets = suffixes[a]
            found, _ = find_in_sorted(
                self._cells, b[left_sets.owners] * self._ranks + left_sets.items
            )
            overlap = np.bincount(left_sets.owners[found], minlength=len(a))
            is_similar = overlap >= self.threshold.needed(self.sizes[a] + self.sizes[b])
            yield a[is_similar], b[is_similar], overlap[is_similar]

    @cached_property
    def _ranks(self) -> int:
        return int(self.tails.items.max()) + 1

    @cached_property
    def _cells(self) -> np.ndarray:
        return self.tails.owners * self._ranks + self.tails.items

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        """XOR bitmaps whose Hamming distance is a lower bound on the sets' symmetric difference."""
        items = self.tails.items
        words = np.zeros(BITMAP_WORDS * len(self.tails), np.int64)
        word_indices = (items >> 6) % BITMAP_WORDS * len(self.tails) + self.tails.owners
        np.bitwise_xor.at(words, word_indices, 1 << (items & 63))
        return words.view(np.uint64).reshape(BITMAP_WORDS, -1)


def steps(costs: np.ndarray, size: int = BATCH_SIZE) -> Iterator[slice]:
    """Split ``costs`` into slices that each sum to less than ``size``, excluding the last item."""
    starts = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // size, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts, len(costs)]))
