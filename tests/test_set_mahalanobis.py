"""Mahalanobis distances between purchase sets are exact and use a sparse representation."""

import tracemalloc

import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose

from basketspace.functions.metrics import SetMahalanobis


def make_metric_and_sets(count: int) -> tuple[SetMahalanobis, list[list[int]]]:
    rng = np.random.default_rng(4)
    sets = [
        np.unique(rng.integers(0, 900, size)).tolist()
        for size in rng.integers(1, 30, count)
    ]
    return SetMahalanobis(np.arange(0, 600, 2), rng.normal(size=(300, 280))), sets


def test_set_batch_is_not_densified():
    metric, sets = make_metric_and_sets(10_000)
    column = pa.array(sets)
    tracemalloc.start()
    points = metric.encode(column)
    metric.totals(points, points[:200], np.ones(200))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < metric.flags(column).nbytes / 2


def test_distances_match_euclidean_on_whitened_indicators():
    metric, sets = make_metric_and_sets(60)
    column = pa.array([sets[0], *sets, [1, 3], list(range(900))])
    points = metric.encode(column)
    whitened = metric.flags(column) @ metric.transform
    expected = np.linalg.norm(whitened[:, None] - whitened, axis=2)
    for result in (
        metric.distances(points, points),
        metric.precise_distances(points, points),
    ):
        assert_allclose(result, expected, rtol=1e-11, atol=1e-11)
        assert result[0, 1] == 0 and not result.diagonal().any()
