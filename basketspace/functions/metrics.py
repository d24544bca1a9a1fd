"""The five distance metrics between a batch of customers and a bounded set of targets.

Clustering, scoring and maps use the :class:`Metric` interface, so each works with any metric
in either vector space. For explicit customer pairs, see :mod:`basketspace.functions.distances`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketspace.functions.batches import (
    COUNT_CELLS,
    ArrowColumn,
    SetBatch,
    tile_slices,
    to_matrix,
)
from basketspace.functions.moments import Moments, whitening


@dataclass(frozen=True, eq=False)
class NormedSets:
    """Sets of column indices, each with its precomputed squared norm under a metric."""

    sets: SetBatch
    norms: np.ndarray

    def __len__(self) -> int:
        return len(self.norms)

    def __getitem__(self, rows: slice | np.ndarray) -> NormedSets:
        return NormedSets(self.sets[rows], self.norms[rows])


Points = np.ndarray | SetBatch | NormedSets
DistanceFunction = Callable[[Points], np.ndarray]

# Distances within this relative tolerance count as a tie.
_TIE_TOLERANCE = 1e-12


class Metric(ABC):
    """A distance metric on the values of the DataFrame column ``column``."""

    name: str
    column = "vec"

    def encode(self, values: ArrowColumn) -> Points:
        """Convert an Arrow column to the point representation that this metric operates on."""
        return to_matrix(values)

    def points_of(self, customers: pa.Table | pa.RecordBatch) -> Points:
        return self.encode(customers[self.column])

    @abstractmethod
    def against(self, targets: Points) -> DistanceFunction:
        """Return a function that computes the distance from each input row to each target."""

    def distances(self, rows: Points, targets: Points) -> np.ndarray:
        """Return the pairwise distance matrix between ``rows`` and ``targets``."""
        return np.vstack(list(self.tiled(rows, targets)))

    def precise_distances(self, rows: Points, targets: Points) -> np.ndarray:
        """Return :meth:`distances` at full precision, for use where ties matter."""
        return self.distances(rows, targets)

    def tiled(self, rows: Points, targets: Points) -> Iterator[np.ndarray]:
        """Yield :meth:`distances` one tile of rows at a time."""
        distance_fn = self.against(targets)
        return (
            distance_fn(rows[tile]) for tile in tile_slices(len(rows), len(targets))
        )

    def totals(self, rows: Points, targets: Points, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum of distances to all targets."""
        return np.concatenate([tile @ weights for tile in self.tiled(rows, targets)])

    def mutual_totals(self, rows: Points, targets: Points) -> np.ndarray:
        """Concatenate the unweighted :meth:`totals` from rows to targets and targets to rows."""
        directions = (rows, targets), (targets, rows)
        return np.concatenate(
            [self.totals(a, b, np.ones(len(b))) for a, b in directions]
        )


class Euclidean(Metric):
    """L2 distance: the square root of the sum of squared differences."""

    name = "euclidean"

    def against(self, targets: np.ndarray) -> DistanceFunction:
        target_terms = np.vstack(
            [-2 * targets.T, np.ones(len(targets)), _squared_norms(targets)]
        )

        def compute_distances(rows: np.ndarray) -> np.ndarray:
            sq_norms = _squared_norms(rows)
            sq_dists = (
                np.column_stack([rows, sq_norms, np.ones(len(rows))]) @ target_terms
            )
            # Recompute close pairs directly; the expanded form suffers catastrophic cancellation.
            i, j = np.divmod(
                np.flatnonzero(sq_dists < 1e-6 * sq_norms[:, None]), len(targets)
            )
            sq_dists[i, j] = _squared_norms(rows[i] - targets[j])
            return np.sqrt(sq_dists, out=sq_dists)

        return compute_distances

    def precise_distances(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.stack([_squared_norms(rows - target) for target in targets], axis=1)
        )

    def mutual_totals(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the totals in both directions, evaluating each pair only once."""
        row_sums, col_sums = zip(
            *((t.sum(axis=1), t.sum(axis=0)) for t in self.tiled(rows, targets))
        )
        return np.concatenate([*row_sums, sum(col_sums)])


class Mahalanobis(Euclidean):
    """Euclidean distance after whitening with ``(vector - origin) @ transform``."""

    name = "mahalanobis"

    def __init__(self, origin: np.ndarray, transform: np.ndarray):
        self.origin, self.transform = origin, transform

    def encode(self, values: ArrowColumn) -> np.ndarray:
        """Whiten term by term, because a matrix product may round identical rows differently."""
        centred = to_matrix(values) - self.origin
        return sum(
            np.outer(feature, row) for feature, row in zip(centred.T, self.transform)
        )


class Manhattan(Metric):
    """L1 distance: the sum of absolute differences."""

    name = "manhattan"

    def against(self, targets: np.ndarray) -> DistanceFunction:
        targets_by_dim = np.ascontiguousarray(targets.T)

        def compute_distances(rows: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(rows), len(targets)))
            diffs = np.empty_like(sums)
            for row_vals, target_vals in zip(rows.T, targets_by_dim):
                sums += np.abs(
                    np.subtract(row_vals[:, None], target_vals, out=diffs), out=diffs
                )
            return sums

        return compute_distances

    def totals(
        self, rows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute totals from prefix sums over each sorted dimension, avoiding pairwise work."""
        sums = np.zeros(len(rows))
        for x, y in zip((rows - targets[0]).T, (targets - targets[0]).T):
            order = np.argsort(y)
            n_below = np.searchsorted(y[order], x)
            cum_weight, cum_sum = (
                np.cumsum(np.append(0, v[order])) for v in (weights, weights * y)
            )
            sums += (
                x * (2 * cum_weight[n_below] - cum_weight[-1])
                + cum_sum[-1]
                - 2 * cum_sum[n_below]
            )
        return sums


class Cosine(Metric):
    """Cosine distance: 1 minus the cosine similarity of two vectors."""

    name = "cosine"

    def encode(self, values: ArrowColumn) -> np.ndarray:
        """Normalise the vectors to unit length.

        Zero vectors map to an extra axis, at distance 0 from each other and 1 from all others.
        """
        vectors = to_matrix(values)
        vectors = np.column_stack([vectors, ~vectors.any(axis=1)])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.sqrt(_squared_norms(vectors))[:, None]

    def against(self, targets: np.ndarray) -> DistanceFunction:
        return lambda rows: _snap_to_zero(1 - rows @ targets.T, 1)

    def totals(
        self, rows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute totals by a dot product with the weighted target sum, avoiding pairwise work."""
        offset_sum = weights @ (targets - targets[0])
        sums = weights.sum() * (1 - rows @ targets[0]) - rows @ offset_sum
        return _snap_to_zero(sums, weights.sum())


class Jaccard(Metric):
    """1 minus the intersection over union of the non-zero dimensions; 0 for two zero vectors."""

    name = "jaccard"

    def encode(self, values: ArrowColumn) -> np.ndarray:
        return (to_matrix(values) != 0).astype(float)

    def against(self, targets: np.ndarray) -> DistanceFunction:
        target_sizes = targets.sum(axis=1)

        def compute_distances(rows: np.ndarray) -> np.ndarray:
            overlap = rows @ targets.T
            union = rows.sum(axis=1, keepdims=True) + target_sizes - overlap
            return (union - overlap) / np.maximum(union, 1)

        return compute_distances

    def totals(
        self, rows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute totals over the targets' distinct sparsity patterns; profiles have only a few."""
        packed = np.packbits(targets.astype(bool), axis=1)
        patterns = packed.view(f"V{packed.shape[1]}").ravel()
        _, unique_idx, inverse = np.unique(
            patterns, return_index=True, return_inverse=True
        )
        counts = np.bincount(inverse, weights)
        return np.concatenate(
            [tile @ counts for tile in self.tiled(rows, targets[unique_idx])]
        )


class SetMetric(Metric):
    """One of the four metrics on binary purchase vectors that need only set sizes and overlap."""

    column = "items"

    def __init__(self, name: str):
        self.name = name

    def encode(self, values: ArrowColumn) -> SetBatch:
        return SetBatch.from_arrow(values)

    def against(self, targets: SetBatch) -> DistanceFunction:
        return lambda rows: self._measure(
            rows.overlap_counts(targets), rows.sizes, targets.sizes
        )

    def tiled(self, rows: SetBatch, targets: SetBatch) -> Iterator[np.ndarray]:
        """Yield distance tiles, counting overlaps in larger blocks since they use less memory."""
        for block in tile_slices(len(rows), len(targets), COUNT_CELLS):
            overlap = rows[block].overlap_counts(targets)
            sizes = rows.sizes[block]
            for tile in tile_slices(len(sizes), len(targets)):
                yield self._measure(overlap[tile], sizes[tile], targets.sizes)

    def totals(
        self, rows: SetBatch, targets: SetBatch, weights: np.ndarray
    ) -> np.ndarray:
        """Compute totals, avoiding pairwise work when the distance is linear in the overlap."""
        if self.name == "manhattan":
            size_sums = rows.sizes * weights.sum() + targets.sizes @ weights
            return size_sums - 2.0 * rows.weighted_overlaps(targets, weights)
        if self.name == "cosine":
            dot_products = rows.weighted_overlaps(
                targets, weights / np.sqrt(targets.sizes)
            )
            sums = weights.sum() - dot_products / np.sqrt(rows.sizes)
            return _snap_to_zero(sums, weights.sum() * (rows.sizes + len(targets)))
        return super().totals(rows, targets, weights)

    def _measure(
        self, overlap: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
    ) -> np.ndarray:
        """Compute distances using narrow integers where possible, then one float array in place."""
        if self.name == "cosine":
            unique_sizes, inverse = np.unique(sizes_a, return_inverse=True)
            buffer = np.sqrt(np.outer(unique_sizes, sizes_b)).take(inverse, axis=0)
        else:
            dtype = np.min_scalar_type(sizes_a.max(initial=0) + sizes_b.max(initial=0))
            union = sizes_a.astype(dtype)[:, None] + sizes_b.astype(dtype) - overlap
            buffer = (union if self.name == "jaccard" else union - overlap).astype(
                float
            )
        if self.name in ("cosine", "jaccard"):
            return np.subtract(1, np.divide(overlap, buffer, out=buffer), out=buffer)
        return np.sqrt(buffer, out=buffer) if self.name == "euclidean" else buffer


class SetMahalanobis(Euclidean):
    """Mahalanobis distance between binary purchase vectors over the given products.

    Each customer buys few of these products, so the sets are kept sparse: an inner product takes
    one addition per purchased product instead of one multiplication per available product.
    """

    name = "mahalanobis"
    column = "items"

    def __init__(self, products: np.ndarray, transform: np.ndarray):
        self.products = products
        self.transform = transform

    def flags(self, values: ArrowColumn) -> np.ndarray:
        return SetBatch.from_arrow(values).flags(self.products).astype(float)

    def encode(self, values: ArrowColumn) -> NormedSets:
        batch = SetBatch.from_arrow(values)
        col_idx = (
            pc.index_in(batch.items, pa.array(self.products)).fill_null(-1).to_numpy()
        )
        sets = SetBatch.from_owners(
            batch.owners[col_idx >= 0], col_idx[col_idx >= 0], len(batch)
        )
        sq_norms = np.zeros(len(sets))
        for tile in tile_slices(len(sets), self.transform.shape[1]):
            sq_norms[tile] = _squared_norms(sets[tile].sums_of(self.transform))
        return NormedSets(sets, sq_norms)

    def against(self, targets: NormedSets) -> DistanceFunction:
        target_vecs = self._whitened(targets)
        cross_terms = self.transform @ (-2 * target_vecs.T)

        def compute_distances(rows: NormedSets) -> np.ndarray:
            sq_dists = rows.sets.sums_of(cross_terms)
            sq_norms = rows.norms[:, None]
            sq_dists += sq_norms
            sq_dists += targets.norms
            # Recompute close pairs directly; the expanded form suffers catastrophic cancellation.
            i, j = np.divmod(np.flatnonzero(sq_dists < 1e-6 * sq_norms), len(targets))
            if len(i):
                unique_idx, inverse = np.unique(i, return_inverse=True)
                row_vecs = self._whitened(rows[unique_idx])[inverse]
                sq_dists[i, j] = _squared_norms(row_vecs - target_vecs[j])
            return np.sqrt(sq_dists, out=sq_dists)

        return compute_distances

    def precise_distances(self, rows: NormedSets, targets: NormedSets) -> np.ndarray:
        target_vecs, distance_fn = self._whitened(targets), super().precise_distances
        tiles = (
            self._whitened(rows[tile])
            for tile in tile_slices(len(rows), target_vecs.shape[1])
        )
        return np.vstack(
            [np.zeros((0, len(targets))), *(distance_fn(t, target_vecs) for t in tiles)]
        )

    def _whitened(self, points: NormedSets) -> np.ndarray:
        return points.sets.sums_of(self.transform)


_PLAIN_METRICS = {cls.name: cls for cls in (Euclidean, Manhattan, Cosine, Jaccard)}


def dense_metric(name: str, moments: Moments, ridge: float) -> Metric:
    """Create the metric ``name`` for dense vectors with the given statistics."""
    if name == Mahalanobis.name:
        return Mahalanobis(moments.mean, whitening(moments.covariance(), ridge))
    return _PLAIN_METRICS[name]()


def nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of each row's nearest target, breaking ties by lowest index."""
    threshold = distances.min(axis=1, keepdims=True) * (1 + _TIE_TOLERANCE)
    nearest_idx = (distances <= threshold).argmax(axis=1)
    return nearest_idx, distances[np.arange(len(nearest_idx)), nearest_idx]


def top_k_smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` smallest values, sorted by index.

    Ties are broken by lowest index.
    """
    count = min(count, values.shape[1])
    kth_smallest = np.partition(values, count - 1, axis=1)[:, count - 1, None]
    row_idx, col_idx = np.divmod(
        np.flatnonzero(values <= kth_smallest), values.shape[1]
    )
    is_tied = values[row_idx, col_idx] == kth_smallest[row_idx, 0]
    col_idx = col_idx[np.argsort(2 * row_idx + is_tied, kind="stable")]
    starts = np.searchsorted(row_idx, np.arange(len(values)))
    return np.sort(col_idx[starts[:, None] + np.arange(count)], axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _snap_to_zero(distances: np.ndarray, n_terms: float | np.ndarray) -> np.ndarray:
    """Zero out, in place, cosine distances (or their sums) within floating-point error of 0."""
    distances[distances < 4e-15 * n_terms] = 0
    return distances
