"""MinHash signatures: two sets collide in a value with probability equal to Jaccard similarity."""

from __future__ import annotations

import numpy as np

from basketspace.functions.batches import SetBatch


def min_hashes(hashed_sets: SetBatch, count: int, seed: int) -> np.ndarray:
    """Compute ``count`` MinHash values per non-empty set of 64-bit item hashes (Broder 1997)."""
    items = hashed_sets.items.view(np.uint64)
    starts = hashed_sets.offsets[:-1]
    factors = _odd_factors(count, seed)
    return np.stack([np.minimum.reduceat(items * f, starts) for f in factors], axis=1)


def invert_min_hashes(signatures: np.ndarray, seed: int) -> np.ndarray:
    """Recover the item hashes from :func:`min_hashes`; odd factors are invertible modulo 2**64."""
    inverses = [
        pow(int(factor), -1, 1 << 64)
        for factor in _odd_factors(signatures.shape[1], seed)
    ]
    return (signatures * np.array(inverses, np.uint64)).view(np.int64)


def _odd_factors(count: int, seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed).integers(1 << 64, size=count, dtype=np.uint64) | 1
    )
