"""NumPy views of Arrow columns: dense matrices and sparse rows of product ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Cells per distance matrix tile; small enough to fit in the CPU cache.
TILE_CELLS = 1 << 16
# Cells per indicator or overlap count matrix, at one or two bytes per cell.
COUNT_CELLS = 1 << 20


def _flatten_list_column(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], column.flatten().to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    offsets, values = _flatten_list_column(column)
    return values.reshape(len(column), offsets[1])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def tile_slices(
    n_rows: int, n_cols: int, max_cells: int = TILE_CELLS
) -> Iterator[slice]:
    """Yield row slices that tile a matrix, each with up to ``max_cells`` cells (min. one row)."""
    step = max(1, max_cells // max(1, n_cols))
    return (slice(start, min(n_rows, start + step)) for start in range(0, n_rows, step))


def find_in_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in ``sorted_array``, and their positions in it."""
    positions = np.searchsorted(sorted_array, values)
    found = positions < len(sorted_array)
    found[found] = sorted_array[positions[found]] == values[found]
    return found, positions[found]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True, eq=False)
class SetBatch:
    """Product sets in CSR layout; row ``i`` holds ``items[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def from_arrow(cls, column: ArrowColumn) -> SetBatch:
        return cls(*_flatten_list_column(column))

    @classmethod
    def from_owners(
        cls, row_idx: np.ndarray, items: np.ndarray, n_rows: int
    ) -> SetBatch:
        """Build a batch of ``n_rows`` sets from ``items`` and their ascending row indices."""
        return cls(np.searchsorted(row_idx, np.arange(n_rows + 1)), items)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice | np.ndarray) -> SetBatch:
        if (
            isinstance(rows, slice)
            and (span := range(len(self))[rows])
            and span.step == 1
        ):
            offsets = self.offsets[span.start : span.stop + 1]
            return SetBatch(offsets - offsets[0], self.items[offsets[0] : offsets[-1]])
        sizes = self.sizes[rows]
        items = self.items[concat_ranges(self.offsets[:-1][rows], sizes)]
        return SetBatch(np.concatenate([[0], np.cumsum(sizes)]), items)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each entry in ``items``."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def flags(self, products: np.ndarray) -> np.ndarray:
        """Return a purchase indicator matrix for the given ascending product ids."""
        found, col_idx = find_in_sorted(products, self.items)
        indicators = np.zeros((len(self), len(products)), np.float32)
        indicators[self.owners[found], col_idx] = 1
        return indicators

    def sums_of(self, matrix: np.ndarray, dtype: np.dtype = float) -> np.ndarray:
        """For each set, sum the rows of ``matrix`` indexed by its items."""
        # Sort by descending size so that the sets with an n-th item form a contiguous prefix.
        order = np.argsort(-self.sizes)
        starts = self.offsets[order]
        sums = np.zeros((len(self), matrix.shape[1]), dtype)
        for n, n_rows in enumerate(
            (len(self) - np.cumsum(np.bincount(self.sizes))[:-1]).tolist()
        ):
            block = sums[:n_rows]
            block += matrix.take(self.items[starts[:n_rows] + n], axis=0)
        return sums.take(np.argsort(order), axis=0)

    def overlaps(self, targets: SetBatch) -> np.ndarray:
        """Return the intersection size of each row with each target."""
        return self.overlap_counts(targets).astype(np.float32)

    def overlap_counts(self, targets: SetBatch) -> np.ndarray:
        """Return :meth:`overlaps` in the smallest unsigned dtype guaranteed to hold the counts.

        Frequent products are counted by summing dense indicator rows and the long tail through
        posting lists, so this stays fast with both large catalogs and heavily skewed products.
        """
        index = targets._buyer_index
        row_idx, item_idx = index.find(self)
        dtype = np.min_scalar_type(
            min(self.sizes.max(initial=0), targets.sizes.max(initial=0))
        )
        is_frequent = item_idx < len(index.flags)
        frequent = SetBatch.from_owners(
            row_idx[is_frequent], item_idx[is_frequent], len(self)
        )
        counts = frequent.sums_of(index.flags, dtype)
        row_idx = row_idx[~is_frequent]
        item_idx = item_idx[~is_frequent]
        flat_idx = np.repeat(row_idx * len(targets), index.lengths[item_idx])
        flat_idx += index.buyers[
            concat_ranges(index.starts[item_idx], index.lengths[item_idx])
        ]
        np.add.at(counts.reshape(-1), flat_idx, dtype.type(1))
        return counts

    def weighted_overlaps(self, targets: SetBatch, weights: np.ndarray) -> np.ndarray:
        """Compute ``overlaps(targets) @ weights`` from per-product sums, avoiding pairwise work."""
        index = targets._buyer_index
        (target_idx, target_items), (row_idx, items) = index.find(targets), index.find(
            self
        )
        return np.bincount(
            row_idx, np.bincount(target_items, weights[target_idx])[items], len(self)
        )

    @cached_property
    def _buyer_index(self) -> _InvertedIndex:
        return _InvertedIndex(self)


class _InvertedIndex:
    """An index from each product to the rows that contain it, most frequent products first.

    Every product has a posting list; the most frequent also have a dense indicator row.
    """

    def __init__(self, sets: SetBatch):
        order = np.argsort(sets.items)
        product_stats = np.unique(
            sets.items[order], return_index=True, return_counts=True
        )
        freq_order = np.argsort(-product_stats[2])
        self.products, self.starts, self.lengths = (
            column[freq_order] for column in product_stats
        )
        self.buyers = sets.owners[order]
        n_dense = min(
            np.sum(self.lengths > len(sets) / 256), 4 * COUNT_CELLS // max(len(sets), 1)
        )
        starts = self.starts[:n_dense]
        lengths = self.lengths[:n_dense]
        self.flags = np.zeros((n_dense, len(sets)), np.uint8)
        self.flags[
            np.repeat(np.arange(n_dense), lengths),
            self.buyers[concat_ranges(starts, lengths)],
        ] = 1

    def find(self, sets: SetBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and ``products`` position of each indexed item in ``sets``."""
        positions = (
            pc.index_in(sets.items, pa.array(self.products)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(positions >= 0)
        return sets.owners[matched], positions[matched]
