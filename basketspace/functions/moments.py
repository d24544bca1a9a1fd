"""Mergeable summary statistics of dense vectors, for covariance, correlation and data profiling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MOMENTS_SCHEMA = (
    "size bigint, mean array<double>, comoments array<double>, low array<double>, "
    "high array<double>, zeros array<bigint>, ones array<bigint>"
)
_ARRAY_FIELDS = ("mean", "comoments", "low", "high", "zeros", "ones")


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics of ``size`` vectors; ``comoments`` sums the products of centred values."""

    size: int
    mean: np.ndarray
    comoments: np.ndarray
    low: np.ndarray
    high: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        mins = vectors.min(axis=0)
        maxs = vectors.max(axis=0)
        # Clip so that a constant dimension has an exact mean and a variance of exactly 0.
        mean = vectors.mean(axis=0).clip(mins, maxs)
        centred = vectors - mean
        n_zeros = (vectors == 0).sum(axis=0)
        n_ones = (vectors == 1).sum(axis=0)
        return cls(len(vectors), mean, centred.T @ centred, mins, maxs, n_zeros, n_ones)

    @classmethod
    def of_nothing(cls, n_dims: int) -> Moments:
        zeros = np.zeros(n_dims)
        return cls(0, zeros, np.zeros((n_dims, n_dims)), zeros, zeros, zeros, zeros)

    def merge(self, other: Moments) -> Moments:
        """Combine the statistics of two sets of vectors (Chan, Golub and LeVeque 1979)."""
        size = self.size + other.size
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.size * other.size / size)
        return Moments(
            size,
            self.mean + delta * (other.size / size),
            self.comoments + other.comoments + correction,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.zeros + other.zeros,
            self.ones + other.ones,
        )

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance()))

    @property
    def varying(self) -> np.ndarray:
        """The indices of the non-constant dimensions."""
        return np.flatnonzero(self.deviations > 0)

    def covariance(self, ridge: float = 0.0) -> np.ndarray:
        """Return the sample covariance (0 if ``size < 2``) with ``ridge`` added to the diagonal."""
        return self.comoments / max(self.size - 1, 1) + ridge * np.eye(len(self.mean))

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either dimension is constant."""
        std = np.where(self.deviations > 0, self.deviations, np.nan)
        correlation = (self.covariance() / np.outer(std, std)).clip(-1, 1)
        np.fill_diagonal(correlation, std / std)
        return correlation

    def varying_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices ``a < b`` of all pairs of non-constant dimensions."""
        first, second = np.triu_indices(len(self.varying), 1)
        return self.varying[first], self.varying[second]

    def fingerprint(self) -> dict[str, float | None]:
        """Return the shape of the data and the four statistics used to select a metric."""
        n_dims = len(self.mean)
        std = self.deviations[self.varying]
        correlations = np.abs(self.correlation()[self.varying_pairs()])
        n_binary_dims = int(np.sum(self.zeros + self.ones == self.size))
        return {
            "customers": self.size,
            "dimensions": n_dims,
            "sparsity": (
                int(self.zeros.sum()) / (self.size * n_dims) if self.size else None
            ),
            "scale_variance": float(std.max() / std.min()) if std.size else None,
            "binary_ratio": n_binary_dims / n_dims if self.size else None,
            "max_correlation": float(correlations.max()) if correlations.size else None,
        }


def moments_to_arrays(moments: Iterable[Moments]) -> dict[str, list]:
    """Convert ``moments`` to the columns of ``MOMENTS_SCHEMA``, one row per item."""
    rows = list(moments)
    arrays = {
        name: [getattr(row, name).ravel() for row in rows] for name in _ARRAY_FIELDS
    }
    return {"size": [row.size for row in rows], **arrays}


def moments_from_arrow(table: pa.Table | pa.RecordBatch) -> Iterator[Moments]:
    """Yield one :class:`Moments` per row of a table that matches ``MOMENTS_SCHEMA``."""
    for row_idx in range(len(table)):
        arrays = {
            name: table[name][row_idx].values.to_numpy() for name in _ARRAY_FIELDS
        }
        arrays["comoments"] = arrays["comoments"].reshape(len(arrays["mean"]), -1)
        yield Moments(table["size"][row_idx].as_py(), **arrays)


def whitening(covariance: np.ndarray, ridge: float) -> np.ndarray:
    """Return ``W`` such that the norm of ``(a - b) @ W`` is the Mahalanobis distance of a and b.

    The covariance is scaled to unit diagonal first, so features of any scale keep their precision.
    ``W`` is triangular, which halves the number of terms in a column expression that applies it.
    """
    regularized = covariance + ridge * np.eye(len(covariance))
    scale = np.sqrt(np.diag(regularized))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(regularized / np.outer(scale, scale))
    tolerance = np.finfo(float).eps * len(covariance)
    if not ridge and np.any(eigenvalues <= 100 * tolerance):
        raise ValueError("the covariance matrix is singular; turn regularisation on")
    transform = (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, tolerance)) / scale[:, None]
    )
    return np.linalg.qr(transform.T, mode="r").T


def principal_axes(covariance: np.ndarray, count: int) -> np.ndarray:
    """Return the top ``count`` unit eigenvectors as sign-normalised columns.

    Components with negligible variance are returned as zero columns.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvectors = eigenvectors * (eigenvalues > 1e-15 * eigenvalues[-1])
    return orient_axes(eigenvectors[:, ::-1][:, :count], count)


def orient_axes(axes: np.ndarray, count: int) -> np.ndarray:
    """Flip each column so its largest loading is positive, and zero-pad to ``count`` columns."""
    max_loading_idx = np.abs(axes).round(12).argmax(axis=0)
    axes = axes * np.sign(axes[max_loading_idx, np.arange(axes.shape[1])])
    return np.pad(axes, ((0, 0), (0, count - axes.shape[1])))
