"""Known-value and property-based tests for the metrics and statistics computed on batches."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose

from basketspace.functions.batches import to_list_array
from basketspace.functions.distances import vector_distance, vector_distance_columns
from basketspace.functions.metrics import (
    Mahalanobis,
    SetMetric,
    dense_metric,
    top_k_smallest_indices,
)
from basketspace.functions.moments import Moments, whitening
from basketspace.operators.advice import advise
from basketspace.settings import METRICS, Thresholds
from tests import brute_force as brute

NON_MAHALANOBIS_METRICS = [name for name in METRICS if name != "mahalanobis"]

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
matrices = arrays(
    float,
    st.tuples(st.integers(1, 12), st.integers(1, 5)),
    elements=st.sampled_from([0, 0, 1, -1, 0.1, 2.5, 40]),
)


@pytest.mark.parametrize("name", METRICS)
@deterministic_settings
@given(vectors=matrices)
def test_dense_metrics_match_brute_force(name, vectors):
    metric = dense_metric(name, Moments.of(vectors), brute.RIDGE)
    points = metric.encode(to_list_array(vectors))
    expected = brute.distances(vectors, name)
    assert_allclose(metric.distances(points, points), expected, rtol=1e-6, atol=1e-9)
    assert_allclose(
        metric.precise_distances(points, points), expected, rtol=1e-6, atol=1e-9
    )
    weights = 1.0 + np.arange(len(vectors)) % 3
    totals = metric.totals(points, points, weights)
    assert_allclose(totals, expected @ weights, rtol=1e-6, atol=1e-9)
    assert not np.diag(metric.distances(points, points)).any()


@pytest.mark.parametrize("name", NON_MAHALANOBIS_METRICS)
@deterministic_settings
@given(sets=st.lists(st.sets(st.integers(0, 20), min_size=1), min_size=1, max_size=40))
def test_set_metrics_match_dense_metrics_on_binary_vectors(name, sets):
    metric = SetMetric(name)
    points = metric.encode(pa.array([[-1], *map(sorted, sets)]).slice(1))
    flags = np.array([[product in items for product in range(21)] for items in sets])
    assert_allclose(
        metric.distances(points, points), brute.distances(flags, name), atol=1e-12
    )


@pytest.mark.parametrize("name", NON_MAHALANOBIS_METRICS)
def test_distance_column_expressions_match_brute_force(spark, name):
    vectors = [[1.0, 0.0, 2.0], [0.0, 0.0, 4.0], [0.0, 0.0, 0.0], [-0.1, 0.7, 0.3]]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in vectors for b in vectors], ["a", "b"]
    )
    inputs_df = pairs_df.select(
        *(
            c
            for s in "ab"
            for c in vector_distance_columns([pairs_df[s][i] for i in range(3)])
        )
    )
    sides = sorted("ab" * (len(inputs_df.columns) // 2))
    inputs_df = inputs_df.toDF(
        *(f"{column}_{side}" for column, side in zip(inputs_df.columns, sides))
    )
    actual = [row[0] for row in inputs_df.select(vector_distance(name, 3)).collect()]
    assert_allclose(actual, brute.distances(vectors, name).ravel(), atol=1e-12)
    expected_by_metric = {
        "euclidean": 2.236068,
        "manhattan": 3,
        "cosine": 0.105573,
        "jaccard": 0.5,
    }
    assert actual[1] == pytest.approx(expected_by_metric[name], abs=1e-6)


def test_mahalanobis_scales_by_standard_deviation():
    metric = Mahalanobis(np.zeros(3), whitening(np.diag([1.0, 1.0, 4.0]), ridge=0))
    points = metric.encode(pa.array([[1.0, 0.0, 2.0], [0.0, 0.0, 4.0]]))
    assert metric.distances(points, points)[0, 1] == pytest.approx(2**0.5)


def test_whitening_is_independent_of_batch_size():
    vectors = np.random.default_rng(0).normal(size=(37, 10))
    metric = dense_metric("mahalanobis", Moments.of(vectors), brute.RIDGE)
    encoded_rows = [metric.encode(to_list_array(vector[None])) for vector in vectors]
    assert np.array_equal(
        np.vstack(encoded_rows), metric.encode(to_list_array(vectors))
    )


def test_singular_covariance_requires_regularisation():
    with pytest.raises(ValueError, match="singular"):
        whitening(np.ones((2, 2)), ridge=0)
    assert np.isfinite(whitening(np.full((2, 2), 1e14), ridge=1e-5)).all()


@deterministic_settings
@given(vectors=matrices, offset=st.sampled_from([0, 1e6]))
def test_merged_moments_match_moments_of_combined_rows(vectors, offset):
    first = vectors + offset
    second = vectors[::2] * 3 + offset
    merged = Moments.of(first).merge(Moments.of(second))
    combined = np.vstack([first, second])
    assert_allclose(merged.covariance(), brute.covariance(combined), atol=1e-7)
    assert merged.fingerprint() == pytest.approx(
        Moments.of(combined).fingerprint(), abs=1e-5
    )


@deterministic_settings
@given(values=matrices, count=st.integers(1, 6))
def test_top_k_smallest_indices_breaks_ties_by_column_index(values, count):
    expected = np.sort(np.argsort(values, axis=1, kind="stable")[:, :count])
    assert np.array_equal(top_k_smallest_indices(values, count), expected)


def test_advise_applies_first_matching_rule(spark):
    cases = [
        (0.95 - 1e-12, 50.0, 0.4, 0.9, 1, "jaccard"),
        (0.99, 50.0, 0.39, 0.9, 2, "cosine"),
        (0.94, 50.0, 1.0, 0.6, 3, "mahalanobis"),
        (0.5, 10.0, 1.0, None, 4, "manhattan"),
        (0.5, None, 0.4, 0.59, 5, "jaccard"),
        (0.5, 9.9, 0.39, 0.59, 6, "euclidean"),
        (None, None, None, None, 6, "euclidean"),
    ]
    columns = [
        "sparsity",
        "scale_variance",
        "binary_ratio",
        "max_correlation",
        "rule",
        "choice",
    ]
    stats_df = spark.createDataFrame(cases, columns)
    advice = advise(stats_df, Thresholds()).collect()
    assert [(row.rule_no, row.metric) for row in advice] == [case[4:] for case in cases]
    assert "max_correlation 0.6000" in advice[2].reason
    assert advise(stats_df, Thresholds(sparsity=0.5)).collect()[5].metric == "cosine"
