"""Tests that medoid cost evaluation uses little memory and overlaps are exact in narrow dtypes."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from basketspace.functions.batches import SetBatch
from basketspace.functions.metrics import SetMetric
from basketspace.functions.swaps import MedoidAssignment
from basketspace.operators import medoids

SET_METRICS = ["euclidean", "manhattan", "cosine", "jaccard"]


def customers(count: int) -> pa.Table:
    rng = np.random.default_rng(3)
    sets = [
        np.unique(rng.zipf(1.3, size) % 5000) for size in rng.integers(1, 30, count)
    ]
    return pa.table({"user_id": np.arange(count), "items": sets})


@pytest.mark.parametrize("name", SET_METRICS)
def test_swap_cost_evaluation_does_not_materialize_full_distance_matrix(name):
    table, metric = customers(10_000), SetMetric(name)
    search = medoids._MedoidSearch(metric, table[:100], np.ones(100), 6)
    search.admit(table.take(np.arange(288) % 250))
    distances = metric.distances(
        metric.points_of(table), metric.points_of(search.candidates)
    ).T
    assignment = MedoidAssignment(distances[search.chosen], np.ones(len(table)))
    tracemalloc.start()
    costs = search.pricing()(table.to_batches()[0])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert_allclose(
        costs, [assignment.costs_after_swap(distances), distances @ assignment.orphaned]
    )
    assert peak_bytes < distances.nbytes / 2


def test_overlap_counts_are_exact_for_empty_small_and_large_sets():
    sets = [
        [],
        list(range(300)),
        list(range(70_000)),
        *customers(600)["items"].to_pylist(),
    ]
    batch = SetBatch.from_arrow(pa.array(sets))
    python_sets = list(map(set, sets))
    for row_slice in (slice(0, 2), slice(0, 40), slice(3, 40)):
        expected = [[len(a & b) for b in python_sets] for a in python_sets[row_slice]]
        assert batch[row_slice].overlap_counts(batch).tolist() == expected


@pytest.mark.parametrize("name", SET_METRICS)
def test_totals_match_weighted_distance_sums(name):
    metric = SetMetric(name)
    weights = np.arange(1.0, 51)
    points = metric.points_of(customers(400))
    expected = metric.distances(points, points[:50]) @ weights
    assert_allclose(metric.totals(points, points[:50], weights), expected, rtol=1e-12)
